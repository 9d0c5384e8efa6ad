"""Student tables stored in buckets by student, for analyses that run again and again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from coursepulse.plans.subscriptions import daily_watch_time, subscription_periods
from coursepulse.sources import Tables, work_dir
from coursepulse.sources.buckets import store_in_buckets

BUCKETS = 64


def store_viewing_and_periods(
    learning: DataFrame, purchases: DataFrame, path: str, name: str, buckets: int = BUCKETS
) -> tuple[DataFrame, DataFrame]:
    """Viewing records and subscription periods as tables ``<name>_viewing`` and ``<name>_periods``."""
    return (
        store_in_buckets(learning, f"{name}_viewing", f"{path}/viewing", "student_id", buckets),
        store_in_buckets(subscription_periods(purchases), f"{name}_periods", f"{path}/periods", "student_id", buckets),
    )


def run_daily_watch_time_from_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Daily watch time with paid status, computed without a shuffle once the buckets are stored."""
    t = Tables(spark, base)
    run = uuid.uuid4().hex
    path = work_dir(spark, "student_buckets", run)
    viewing, periods = store_viewing_and_periods(t.student_learning, t.student_purchases, path, f"students_{run}")
    return daily_watch_time(viewing, periods)
