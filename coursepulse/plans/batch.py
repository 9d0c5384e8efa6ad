"""The end-to-end snapshot run: every core learner analysis written as its own table.

Subscription periods are computed once, written, and read back by every
analysis that needs paid status; the watch-time buckets are derived from the
written daily watch time, and the career-track funnels from the written
track-progress table.  Reading written tables back cuts each
downstream plan's lineage, so a lost executor late in the run recomputes from
Parquet, not from the raw exports.

Each analysis has its own table under the output folder (``<out>/<analysis>``),
and readers see the last finished run of it, so a rerun replaces all outputs.
An analysis that fails raises and fails the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.config import DEFAULT_AS_OF
from coursepulse.plans.activity import engaged_student_count, onboarding_status
from coursepulse.plans.courses import course_rating_values, course_watch_metrics
from coursepulse.plans.exams import exam_attempts
from coursepulse.plans.subscriptions import (
    certificate_paid_status,
    daily_engagement,
    daily_watch_time,
    subscription_periods,
)
from coursepulse.plans.tracks import track_funnel, track_funnel_wide, track_progress
from coursepulse.plans.watch_buckets import paid_watch_buckets, pre_conversion_watch_buckets
from coursepulse.sources import Tables, result_dir
from coursepulse.sources.batches import publish

ANALYSES = (
    "engaged_student_count",
    "subscription_periods",
    "daily_watch_time",
    "onboarding_status",
    "daily_engagement",
    "course_watch_metrics",
    "course_rating_values",
    "exam_attempts",
    "certificate_paid_status",
    "track_progress",
    "track_funnel_wide",
    "track_funnel",
    "pre_conversion_watch_buckets",
    "paid_watch_buckets",
)


def learner_analytics_batch(tables: Tables, out_root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write each core analysis under ``out_root``; return ``(analysis,
    row_count)`` counted from the written tables."""
    t = tables
    written: dict[str, DataFrame] = {}

    def put(name: str, df: DataFrame) -> DataFrame:
        written[name] = publish(df, f"{out_root}/{name}")
        return written[name]

    periods = put("subscription_periods", subscription_periods(t.student_purchases))
    put("engaged_student_count", engaged_student_count(t.student_engagement))
    watched = put("daily_watch_time", daily_watch_time(t.student_learning, periods))
    put("onboarding_status", onboarding_status(t.student_info, t.student_engagement))
    put("daily_engagement", daily_engagement(t.student_engagement, periods))
    put("course_watch_metrics", course_watch_metrics(t.course_info, t.student_learning))
    put("course_rating_values", course_rating_values(t.course_ratings))
    put("exam_attempts", exam_attempts(t.student_exams, t.exam_info))
    put("certificate_paid_status", certificate_paid_status(t.student_certificates, periods))
    progress = put(
        "track_progress",
        track_progress(
            t.student_career_track_enrollments,
            t.student_exams,
            t.exam_info,
            t.career_track_info,
            t.student_certificates,
        ),
    )
    put("track_funnel_wide", track_funnel_wide(progress))
    put("track_funnel", track_funnel(progress))
    put(
        "pre_conversion_watch_buckets",
        pre_conversion_watch_buckets(t.student_info, t.student_purchases, watched, as_of, by_day=True),
    )
    put("paid_watch_buckets", paid_watch_buckets(t.student_info, periods, watched, as_of, by_day=True))

    counts = [
        written[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("analysis"), F.col("row_count").cast("bigint")
        )
        for name in ANALYSES
    ]
    result = counts[0]
    for frame in counts[1:]:
        result = result.unionByName(frame)
    return result


def run_learner_analytics_batch(spark: SparkSession, base: str) -> DataFrame:
    return learner_analytics_batch(Tables(spark, base), result_dir(spark, "learner_analytics_batch", base))
