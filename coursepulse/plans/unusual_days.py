"""Days on which a course was watched far more or far less than usual."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.config import DEFAULT_AS_OF
from coursepulse.functions.columns import MINUTES_TOTAL
from coursepulse.sources import Tables

# Weeks earlier and later whose same weekday tells what is usual.
WEEKS = 4
# A gap this many times the course's median gap is unusual.
MIN_SCORE = 6


def unusual_watch_days(
    learning: DataFrame, as_of: dt.date = DEFAULT_AS_OF, weeks: int = WEEKS, min_score: float = MIN_SCORE
) -> DataFrame:
    """``(course_id, day, minutes, usual, score)`` for the days that stand out.

    ``usual`` is the median of the same weekday in the ``weeks`` before and after,
    as far as the course's own span reaches, so weekly peaks and seasons are
    usual.  ``score`` is the distance from it over the course's median distance; a course that
    is never off has no rows.  Days without viewing count as 0 minutes.
    """
    watched = (
        learning.where(F.col("date_watched") <= F.lit(as_of))
        .groupBy("course_id", F.col("date_watched").alias("day"))
        # Whole hundredths of a minute, so that medians and comparisons are exact.
        .agg(F.coalesce(F.sum("minutes_watched") * 100, F.lit(0)).cast("bigint").alias("n"))
    )
    span = watched.groupBy("course_id").agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    days = span.select("course_id", F.explode("days").alias("day")).join(watched, ["course_id", "day"], "left").fillna(0, ["n"])
    by_day = Window.partitionBy("course_id").orderBy("day")
    shifts = [sign * 7 * week for week in range(1, weeks + 1) for sign in (-1, 1)]
    near = F.array_sort(F.array_compact(F.array(*[F.lag("n", shift).over(by_day) for shift in shifts])))
    size = F.size("near")
    middle = (F.get("near", ((size - 1) / 2).cast("int")) + F.get("near", (size / 2).cast("int"))) / 2
    judged = days.withColumn("near", near).where(size > 0).withColumn("usual", middle).withColumn("gap", F.col("n") - F.col("usual"))
    spreads = judged.groupBy("course_id").agg(F.median(F.abs("gap")).alias("spread")).where("spread > 0")
    return (
        judged.join(spreads, "course_id")
        .where(F.abs("gap") > min_score * F.col("spread"))
        .select(
            "course_id", "day", (F.col("n").cast("decimal(20,0)") / 100).cast(MINUTES_TOTAL).alias("minutes"),
            (F.col("usual") / 100).alias("usual"), (F.col("gap") / F.col("spread")).alias("score"),
        )
    )


def run_unusual_watch_days(spark: SparkSession, base: str) -> DataFrame:
    return unusual_watch_days(Tables(spark, base).student_learning)
