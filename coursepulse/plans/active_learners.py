"""Distinct learners over any range of days, from one small stored sketch per day.

A student who is active on several days counts once, so daily counts cannot be
added up.  Sketches can be merged: a range of days costs one sketch per day,
however many rows the activity tables hold.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.sources import Tables, result_dir
from coursepulse.sources.batches import publish

# Two to this power registers give a standard error of about 0.8%; a sketch takes 16 KB at most.
SKETCH_BITS = 14

ROLLING_DAYS = (7, 28, 90)


def daily_learner_sketches(learning: DataFrame, engagement: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """``(day, learners)``: a sketch of the students who watched or engaged, for every day with any."""
    active = learning.select("student_id", F.col("date_watched").alias("day")).unionByName(
        engagement.select("student_id", F.col("date_engaged").alias("day"))
    )
    return active.dropna().groupBy("day").agg(F.hll_sketch_agg("student_id", bits).alias("learners"))


def learners_between(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row with ``approx_learners``: distinct students active from ``first`` to ``last``, both included."""
    merged = sketches.where(F.col("day").between(first, last)).agg(F.hll_union_agg("learners").alias("learners"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("learners"), F.lit(0)).alias("approx_learners"))


def rolling_active_learners(sketches: DataFrame, windows: Sequence[int] = ROLLING_DAYS) -> DataFrame:
    """``(day, window_days, approx_learners)``: students active in the days that end with each active day.

    All days go through one task: a few thousand small rows for ten years of activity.
    """
    days = sketches.withColumn("_n", F.unix_date("day"))
    spans = [(n, Window.orderBy("_n").rangeBetween(1 - n, Window.currentRow)) for n in windows]
    rolled = days.select(
        "day", *[F.hll_sketch_estimate(F.hll_union_agg("learners").over(span)).alias(str(n)) for n, span in spans]
    )
    return reduce(
        DataFrame.unionByName,
        [rolled.select("day", F.lit(n).alias("window_days"), F.col(str(n)).alias("approx_learners")) for n in windows],
    )


def run_rolling_active_learners(spark: SparkSession, base: str) -> DataFrame:
    """Store the snapshot's daily sketches, and answer from them alone."""
    t = Tables(spark, base)
    sketches = daily_learner_sketches(t.student_learning, t.student_engagement)
    return rolling_active_learners(publish(sketches, result_dir(spark, "daily_learner_sketches", base)))
