"""Keyed merges of later exports into maintained tables.

A merge writes its batch beside the earlier ones and returns the table as it
now stands.  Batch numbers rise; a batch merged again after a stop is never
counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.columns import MINUTES_TOTAL
from coursepulse.plans.subscriptions import subscription_periods
from coursepulse.sources.batches import latest_rows, read_batches, write_batch


def current_periods(batches: DataFrame) -> DataFrame:
    return latest_rows(batches, ["purchase_id"])


def merge_subscription_periods(purchases: DataFrame, target: str, batch: int) -> DataFrame:
    """Insert the periods of new purchases and replace those of known ones
    (a refund set since the last export moves ``date_end``)."""
    periods = subscription_periods(purchases)
    write_batch(periods, target, batch)
    return current_periods(read_batches(purchases.sparkSession, target, periods.schema))


def student_totals(learning: DataFrame) -> DataFrame:
    """Per student: exact minutes (null if all null), records and last watch day."""
    return learning.groupBy("student_id").agg(
        F.sum("minutes_watched").cast(MINUTES_TOTAL).alias("total_minutes"),
        F.count(F.lit(1)).alias("records"),
        F.max("date_watched").alias("last_watched"),
    )


def current_totals(batches: DataFrame) -> DataFrame:
    return batches.groupBy("student_id").agg(
        F.sum("total_minutes").cast(MINUTES_TOTAL).alias("total_minutes"),
        F.sum("records").alias("records"),
        F.max("last_watched").alias("last_watched"),
    )


def merge_student_totals(learning: DataFrame, target: str, batch: int) -> DataFrame:
    """Add a batch of viewing records into the per-student totals."""
    totals = student_totals(learning)
    write_batch(totals, target, batch)
    return current_totals(read_batches(learning.sparkSession, target, totals.schema))
