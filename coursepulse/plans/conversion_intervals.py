"""Conversion rates by registration month, with intervals that show how far chance alone moves them."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.config import DEFAULT_AS_OF
from coursepulse.functions.columns import month_start
from coursepulse.sources import Tables

RESAMPLES = 200
COVERAGE = 0.95


def _weight(key: str, resample: str) -> Column:
    """How often a row is drawn in a resample: Poisson with mean 1, told by a hash of its key."""
    drawn = F.pmod(F.xxhash64(key, resample), F.lit(1 << 52)) / F.lit(float(1 << 52))
    below, steps = 0.0, []
    for n in range(8):
        below += math.exp(-1) / math.factorial(n)
        steps.append(F.when(drawn >= below, 1).otherwise(0))
    return sum(steps[1:], steps[0])


def conversion_rate_intervals(
    students: DataFrame, purchases: DataFrame, as_of: dt.date = DEFAULT_AS_OF, resamples: int = RESAMPLES, coverage: float = COVERAGE
) -> DataFrame:
    """``(month, students, converted, rate, low, high)``: the share of students who bought by ``as_of``.

    ``low`` and ``high`` bound the middle ``coverage`` of the rates in ``resamples``
    Poisson resamples of the month's students.  Every student's weights follow from
    their id, so one pass does it, and the result never depends on how rows are
    distributed.  Each task sums its students by month and resample before anything is shuffled.
    """
    people = students.where(F.col("date_registered") <= F.lit(as_of)).groupBy("student_id").agg(F.min("date_registered").alias("registered"))
    buyers = purchases.where(F.col("date_purchased") <= F.lit(as_of)).select("student_id", F.lit(1).alias("bought")).distinct()
    rows = people.join(buyers, "student_id", "left").select("student_id", month_start("registered").alias("month"), F.coalesce("bought", F.lit(0)).alias("bought"))
    # Resample 0 is the data itself.
    drawn = rows.select("student_id", "month", "bought", F.explode(F.sequence(F.lit(0), F.lit(resamples))).alias("resample"))
    weight = F.when(F.col("resample") == 0, 1).otherwise(_weight("student_id", "resample"))
    rates = (
        drawn.groupBy("month", "resample")
        .agg(F.sum(weight).alias("n"), F.sum(weight * F.col("bought")).alias("converted"))
        .withColumn("rate", F.try_divide("converted", "n"))
    )
    own, resampled = F.col("resample") == 0, F.when(F.col("resample") > 0, F.col("rate"))
    tail = (1 - coverage) / 2
    return rates.groupBy("month").agg(
        F.max(F.when(own, F.col("n"))).alias("students"), F.max(F.when(own, F.col("converted"))).alias("converted"),
        F.max(F.when(own, F.col("rate"))).alias("rate"),
        F.percentile(resampled, F.lit(tail)).alias("low"), F.percentile(resampled, F.lit(1 - tail)).alias("high"),
    )


def run_conversion_rate_intervals(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return conversion_rate_intervals(t.student_info, t.student_purchases)
