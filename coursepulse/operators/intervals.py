"""Date intervals: deriving them, point-in-interval flags and merged spans.

None of these knows about students or purchases; column names are arguments.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def plan_months(plan: Column, months: Mapping[int, int]) -> Column:
    """Months of a plan code; NULL for an unknown or NULL code."""
    expr = None
    for code, n in months.items():
        expr = (F if expr is None else expr).when(plan == F.lit(code), F.lit(n))
    return expr


def derive_periods(
    df: DataFrame,
    start: str,
    plan: str,
    plan_months_map: Mapping[int, int],
    end_override: str | None = None,
    start_as: str = "date_start",
    end_as: str = "date_end",
) -> DataFrame:
    """Add an interval ``[start_as, end_as]`` for each row.

    The natural end is ``start`` plus the plan's months, clamped to month end
    (``add_months``: Jan 31 + 1 month = Feb 28).  A non-NULL ``end_override``
    replaces it outright, even when later; an unknown plan gives a NULL end.
    No shuffle: a pure projection.
    """
    natural = F.add_months(F.col(start), plan_months(F.col(plan), plan_months_map))
    end = natural if end_override is None else F.coalesce(F.col(end_override), natural)
    return df.withColumn(start_as, F.col(start)).withColumn(end_as, end)


def in_period_flag(at: Column, start: Column, end: Column) -> Column:
    """0/1/NULL flag for one fact against one interval.

    Both bounds NULL (no interval matched) gives 0; otherwise the inclusive
    range test, which is NULL when it cannot be decided (NULL end or date).
    """
    return F.when(start.isNull() & end.isNull(), F.lit(0)).otherwise(
        at.between(start, end).cast("int")
    )


def flag_in_period(
    facts: DataFrame,
    periods: DataFrame,
    key: str,
    at: str,
    flag: str = "paid",
    start: str = "date_start",
    end: str = "date_end",
) -> DataFrame:
    """Point-in-time flag: does any of the key's intervals contain ``at``?

    Returns the rows of ``facts`` with ``flag`` = the largest non-NULL
    per-interval flag (1 inside, 0 outside, 0 with no interval, NULL when every
    interval is undecidable).  Each key brings its distinct intervals as one
    array, so the join neither multiplies facts nor needs regrouping, and
    adaptive execution can split a key with very many facts between tasks.
    """
    intervals = periods.groupBy(F.col(key).alias("__k")).agg(
        F.collect_set(F.struct(F.col(start).alias("s"), F.col(end).alias("e"))).alias("__intervals")
    )
    flags = F.transform("__intervals", lambda i: in_period_flag(F.col(at), i["s"], i["e"]))
    joined = facts.join(intervals, facts[key] == intervals["__k"], "left")
    return joined.select(
        *facts.columns, F.when(F.col("__intervals").isNull(), 0).otherwise(F.array_max(flags)).alias(flag)
    )


def period_envelope(
    periods: DataFrame,
    key: str,
    as_of,
    start: str = "date_start",
    end: str = "date_end",
    start_as: str = "span_start",
    end_as: str = "span_end",
    days_as: str = "span_days",
) -> DataFrame:
    """Earliest start to latest end per key, the end capped at ``as_of``.

    ``least`` skips NULLs, so a key whose ends are all NULL ends at ``as_of``.
    The length in days has no +1 and is negative when the start follows
    ``as_of``.  Gaps between intervals are inside the envelope.
    """
    env = periods.groupBy(key).agg(
        F.min(start).alias(start_as),
        F.least(F.max(end), F.lit(as_of)).alias(end_as),
    )
    return env.withColumn(days_as, F.datediff(F.col(end_as), F.col(start_as)))


def merge_intervals(
    df: DataFrame,
    key: str,
    start: str,
    end: str,
    member: str | None = None,
    adjacent_days: int = 1,
) -> DataFrame:
    """Merge each key's overlapping or adjacent intervals into maximal spans.

    Intervals whose start is at most ``adjacent_days`` after the running
    latest end of the earlier ones join the same span.  Rows with a NULL end
    must be removed by the caller.  Output: ``key, span_start, span_end`` and,
    if ``member`` is given, ``members`` = distinct members in the span.  One
    shuffle by ``key``; the ordering is per key, so a key's intervals are
    sorted within its own task.
    """
    order = Window.partitionBy(key).orderBy(F.col(start), F.col(end))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max(F.col(end)).over(before)
    starts_new = F.when(
        prev_end.isNull() | (F.col(start) > F.date_add(prev_end, adjacent_days)), 1
    ).otherwise(0)
    tagged = df.withColumn("__new", starts_new).withColumn(
        "__span", F.sum("__new").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    aggs = [F.min(start).alias("span_start"), F.max(end).alias("span_end")]
    if member is not None:
        aggs.append(F.count_distinct(member).alias("members"))
    return tagged.groupBy(key, "__span").agg(*aggs).drop("__span")


def explode_days(df: DataFrame, start: str, end: str, day_as: str = "day") -> DataFrame:
    """One row per calendar day of each row's ``[start, end]`` (inclusive)."""
    return df.withColumn(day_as, F.explode(F.sequence(F.col(start), F.col(end))))

