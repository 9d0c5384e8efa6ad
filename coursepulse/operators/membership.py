"""Presence flags and per-key windows built from a first event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flag_membership(df: DataFrame, other: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag`` = 1 when the row's ``key`` occurs in ``other``, else 0.

    NULL keys in ``other`` match nobody.  ``other`` is reduced to its distinct
    keys (partial aggregation before the shuffle) and left-joined, so this is
    one shuffle of a key set rather than a NOT IN over the whole table.
    """
    marker = (
        other.select(key)
        .where(F.col(key).isNotNull())
        .distinct()
        .withColumn("__hit", F.lit(1))
    )
    out = df.join(marker, key, "left")
    return out.withColumn(flag, F.coalesce(F.col("__hit"), F.lit(0))).drop("__hit")


def conversion_window(
    entities: DataFrame,
    events: DataFrame,
    key: str,
    start: str,
    at: str,
    as_of,
    end_as: str = "window_end",
    converted_as: str = "converted",
) -> DataFrame:
    """Window from ``start`` to the key's first event, or to ``as_of``.

    The first event is not capped at ``as_of``.  Adds ``end_as`` and a 0/1
    ``converted_as``.  Events are reduced to one row per key before the join.
    """
    first = events.groupBy(key).agg(F.min(at).alias("__first"))
    out = entities.join(first, key, "left")
    return (
        out.withColumn(end_as, F.coalesce(F.col("__first"), F.lit(as_of)))
        .withColumn(converted_as, F.when(F.col("__first").isNotNull(), 1).otherwise(0))
        .drop("__first")
    )
