"""Totals of a measure inside each key's own date window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_in_window(
    windows: DataFrame,
    facts: DataFrame,
    key: str,
    at: str,
    value: str,
    start: str,
    end: str,
    total_as: str = "total",
    by_day: bool = False,
) -> DataFrame:
    """Sum ``value`` over each key's facts dated within ``[start, end]``.

    ``windows`` holds one row per key.  Result: the rows of ``windows`` with
    ``total_as`` = the exact sum inside the window (NULL if every value inside
    is NULL), 0 when the key has no fact inside it.  A key whose facts all
    have NULL dates cannot be placed in or out of its window and is dropped;
    a key with no facts at all is kept with 0.

    Facts are first reduced to one row per (key, date) with partial
    aggregation, so a heavy key contributes at most one row per day to the
    shuffle join; the viewing table is scanned once.  ``by_day`` says that
    ``facts`` has one row per key and date already.
    """
    daily = facts.select(key, at, F.col(value).alias("__v")) if by_day else facts.groupBy(key, at).agg(F.sum(value).alias("__v"))
    daily = daily.withColumn("__m", F.lit(1))
    cols = windows.columns
    joined = windows.join(daily, key, "left")
    inside = F.col(at).between(F.col(start), F.col(end))
    agg = joined.groupBy(*cols).agg(
        F.count("__m").alias("__n"),
        F.max(inside).alias("__hit"),
        F.sum(F.when(inside, F.col("__v"))).alias("__s"),
    )
    kept = agg.where((F.col("__n") == 0) | F.col("__hit").isNotNull())
    total = F.when(F.col("__hit"), F.col("__s")).otherwise(F.lit(0))
    return kept.withColumn(total_as, F.round(total, 2).cast("decimal(22,2)")).drop(
        "__n", "__hit", "__s"
    )
