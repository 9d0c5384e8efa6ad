"""Each reusable operator run on the platform tables it was built for.

These jobs expose the building blocks of the analyses directly, one job per
operator, so that an intermediate result (a buyer flag, a conversion window,
a paid span) can be inspected or reused on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.config import DEFAULT_AS_OF, EXAM_COURSE, EXAM_TRACK_FINAL, PLAN_MONTHS
from coursepulse.operators import (
    bucketize,
    conversion_window,
    derive_periods,
    flag_in_period,
    flag_membership,
    funnel_counts,
    milestone_flags,
    per_member_usage,
    period_envelope,
    stages_to_rows,
    sum_in_window,
)
from coursepulse.plans.subscriptions import subscription_periods
from coursepulse.plans.watch_buckets import PRE_CONVERSION_EDGES
from coursepulse.sources import Tables


def _people(t: Tables) -> DataFrame:
    return t.student_info.select("student_id", "date_registered").distinct()


def run_derive_periods(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct purchase with its interval; refund date kept beside it."""
    purchases = Tables(spark, base).student_purchases.dropDuplicates(["purchase_id"])
    return derive_periods(
        purchases, "date_purchased", "purchase_type", PLAN_MONTHS, end_override="date_refunded"
    ).select("purchase_id", "student_id", "purchase_type", "date_purchased", "date_refunded", "date_start", "date_end")


def run_flag_in_period(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct exam attempt with whether the student was paying that day."""
    t = Tables(spark, base)
    attempts = t.student_exams.select("exam_attempt_id", "student_id", "date_exam_completed").distinct()
    return flag_in_period(attempts, subscription_periods(t.student_purchases), "student_id", "date_exam_completed")


def run_flag_membership(spark: SparkSession, base: str) -> DataFrame:
    """Each registered student with 1 if they ever bought, else 0."""
    t = Tables(spark, base)
    return flag_membership(_people(t), t.student_purchases, "student_id", "is_buyer")


def run_conversion_window(spark: SparkSession, base: str) -> DataFrame:
    """Each registered student's window from registration to first purchase
    (or the cutoff) and whether they converted."""
    t = Tables(spark, base)
    return conversion_window(
        _people(t), t.student_purchases, "student_id", "date_registered", "date_purchased", DEFAULT_AS_OF,
        end_as="window_end", converted_as="converted",
    )


def run_period_envelope(spark: SparkSession, base: str) -> DataFrame:
    """Each buyer's span from first period start to last end, capped at the cutoff."""
    periods = subscription_periods(Tables(spark, base).student_purchases)
    return period_envelope(periods, "student_id", DEFAULT_AS_OF)


def run_sum_in_window(spark: SparkSession, base: str) -> DataFrame:
    """Minutes each registered student watched from registration to the cutoff."""
    t = Tables(spark, base)
    windows = _people(t).withColumn("window_end", F.lit(DEFAULT_AS_OF))
    return sum_in_window(
        windows, t.student_learning, "student_id", "date_watched", "minutes_watched",
        "date_registered", "window_end", total_as="minutes_in_window",
    )


def run_bucketize(spark: SparkSession, base: str) -> DataFrame:
    """Each student's lifetime minutes (rounded) in the pre-conversion bucket scheme."""
    totals = Tables(spark, base).student_learning.groupBy("student_id").agg(
        F.round(F.sum("minutes_watched"), 2).cast("decimal(22,2)").alias("total_minutes")
    )
    return bucketize(totals, "total_minutes", PRE_CONVERSION_EDGES)


def _exam_stages() -> dict:
    category = F.col("exam_category")
    return {
        "attempts": F.count(F.lit(1)),
        "examinees": F.count_distinct("student_id"),
        "passes": F.sum(F.when(F.col("exam_passed") == 1, 1).otherwise(0)),
        "course_exam_attempts": F.sum(F.when(category == EXAM_COURSE, 1).otherwise(0)),
        "final_exam_attempts": F.sum(F.when(category == EXAM_TRACK_FINAL, 1).otherwise(0)),
    }


def _exam_funnel(t: Tables) -> DataFrame:
    attempts = t.student_exams.join(t.exam_info.select("exam_id", "exam_category"), "exam_id")
    return funnel_counts(attempts, "exam_category", _exam_stages())


def run_funnel_counts(spark: SparkSession, base: str) -> DataFrame:
    """Exam stage counts per exam category, one row per category."""
    return _exam_funnel(Tables(spark, base))


def run_stages_to_rows(spark: SparkSession, base: str) -> DataFrame:
    """The exam stage counts as labelled rows, one per stage and category."""
    labels = {name: name.replace("_", " ") for name in _exam_stages()}
    return stages_to_rows(_exam_funnel(Tables(spark, base)), "exam_category", labels)


def run_per_member_usage(spark: SparkSession, base: str) -> DataFrame:
    """Per course id in the viewing table: minutes, distinct viewers and minutes per viewer."""
    usage = per_member_usage(
        Tables(spark, base).student_learning, "course_id", "student_id", "minutes_watched",
        total_as="minutes_watched", members_as="viewers", per_member_as="minutes_per_viewer",
    )
    return usage.withColumn("minutes_per_viewer", F.col("minutes_per_viewer").cast("double"))


def run_milestone_flags(spark: SparkSession, base: str) -> DataFrame:
    """Each registered student with a 0/1 flag per kind of activity."""
    t = Tables(spark, base)
    return milestone_flags(
        _people(t),
        ["student_id"],
        {
            "engaged": t.student_engagement,
            "watched": t.student_learning,
            "bought": t.student_purchases,
            "examined": t.student_exams,
            "certified": t.student_certificates,
        },
    )
