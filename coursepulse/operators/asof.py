"""As-of matching: what was last true before each moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_last_event(
    moments: DataFrame, events: DataFrame, key: str, at: str, event_at: str, event: Column, into: str
) -> DataFrame:
    """``moments`` plus ``into``: the key's last ``event`` at or before ``at``, NULL if there is none.

    Of events at the same time the largest wins.  Both tables become one
    sequence per key, in which the last event is carried forward, so a key's
    events are read once however many moments it has, and one shuffle brings both
    together.  Events and moments without a key or time match nothing.
    """
    happened = events.where(F.col(key).isNotNull() & F.col(event_at).isNotNull()).select(
        F.col(key).alias("_key"), F.col(event_at).alias("_at"), F.lit(0).alias("_kind"), event.alias("_event")
    )
    asked = moments.select(
        F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_kind"), F.struct(*moments.columns).alias("_moment")
    )
    so_far = (
        Window.partitionBy("_key").orderBy("_at", "_kind", "_event").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        happened.unionByName(asked, allowMissingColumns=True)
        .withColumn(into, F.last("_event", ignorenulls=True).over(so_far))
        .where("_kind = 1")
        .select("_moment.*", into)
    )
