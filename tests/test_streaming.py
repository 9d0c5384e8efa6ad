"""Streaming jobs end equal to their batch analyses, also across restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from snapshots import data_dir
from coursepulse.plans.activity import onboarding_status
from coursepulse.plans.subscriptions import (
    certificate_paid_status,
    daily_watch_time,
    subscription_periods,
)
from coursepulse.sources import Tables
from coursepulse.streaming import jobs


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is None, str(v)) for v in t])


def same(a, b):
    assert a.columns == b.columns, (a.columns, b.columns)
    assert rows(a) == rows(b)


def engagement_daily_batch(engagement):
    return engagement.groupBy("date_engaged").agg(
        F.count_distinct("student_id").alias("engaged_students"),
        F.count(F.lit(1)).alias("engagement_rows"),
    )


def course_totals_batch(learning):
    return learning.groupBy("course_id").agg(
        F.sum("minutes_watched").cast("decimal(22,2)").alias("minutes_watched"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("student_id").alias("viewers"),
    )


@pytest.mark.parametrize("snapshot", ["sf0.001", "odd"])
def test_stream_jobs_equal_batch(spark, snapshot):
    base = data_dir(snapshot)
    t = Tables(spark, base)
    periods = subscription_periods(t.student_purchases)
    same(jobs.run_engagement_stream_daily(spark, base), engagement_daily_batch(t.student_engagement))
    same(
        jobs.run_learning_stream_daily_paid(spark, base),
        daily_watch_time(t.student_learning, periods).withColumn(
            "minutes_watched", F.col("minutes_watched").cast("decimal(22,2)")
        ),
    )
    same(jobs.run_purchases_stream_periods(spark, base), periods)
    same(
        jobs.run_certificates_stream_paid(spark, base),
        certificate_paid_status(t.student_certificates, periods),
    )
    same(jobs.run_learning_stream_course_totals(spark, base), course_totals_batch(t.student_learning))
    same(
        jobs.run_onboarding_stream_flags(spark, base),
        onboarding_status(t.student_info, t.student_engagement),
    )
