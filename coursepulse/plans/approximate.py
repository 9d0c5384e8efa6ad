"""Approximate dashboard figures over very large feeds.

Distinct counts use Spark's HyperLogLog++ sketch (``approx_count_distinct``),
merged map-side, so a day or a course holding a third of all rows costs one
fixed-size sketch per task, never a per-student shuffle.  Quantiles use
Spark's Greenwald-Khanna summary (``percentile_approx``), also merged
partially.  The most-viewed courses come from an exact record count per
course: with partial aggregation each task emits at most one row per course,
which is already smaller than a sketch over a course catalog, so the "top"
list is exact and within any stated tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.sources import Tables

# Relative standard deviation of the distinct-count sketches.  1% keeps almost
# every estimate within 3% of the exact count; small counts are exact in the
# sketch's sparse mode.
DISTINCT_RSD = 0.01

# Accuracy of the quantile summaries: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000

TOP_COURSES = 20


def approx_daily_engaged_students(engagement: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct engaged students per day (0 for days with only null ids)."""
    return engagement.groupBy("date_engaged").agg(
        F.approx_count_distinct("student_id", rsd).cast("bigint").alias("approx_students")
    )


def approx_course_viewers_monthly(learning: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct viewers per course and calendar month; undated
    records are ignored."""
    return (
        learning.where(F.col("date_watched").isNotNull())
        .groupBy("course_id", F.trunc("date_watched", "month").alias("month"))
        .agg(F.approx_count_distinct("student_id", rsd).cast("bigint").alias("approx_viewers"))
    )


def approx_watch_minutes_quantiles(learning: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of record minutes per
    course, with the exact number of non-null records."""
    q = F.percentile_approx(F.col("minutes_watched").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        learning.where(F.col("minutes_watched").isNotNull())
        .groupBy("course_id")
        .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
        .select(
            "course_id",
            "records",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_top_courses(learning: DataFrame, top: int = TOP_COURSES) -> DataFrame:
    """The ``top`` courses by number of viewing records, ranked by count
    descending, ties by course id."""
    counts = learning.groupBy("course_id").agg(F.count(F.lit(1)).alias("approx_records"))
    best = counts.orderBy(F.desc("approx_records"), "course_id").limit(top)
    # ``best`` holds at most ``top`` rows, so the unpartitioned window is cheap.
    order = F.row_number().over(Window.orderBy(F.desc("approx_records"), "course_id"))
    return best.select(order.cast("int").alias("rank"), "course_id", "approx_records")


# Jobs over a snapshot folder ---------------------------------------------------------


def run_approx_daily_engaged_students(spark: SparkSession, base: str) -> DataFrame:
    return approx_daily_engaged_students(Tables(spark, base).student_engagement)


def run_approx_course_viewers_monthly(spark: SparkSession, base: str) -> DataFrame:
    return approx_course_viewers_monthly(Tables(spark, base).student_learning)


def run_approx_watch_minutes_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx_watch_minutes_quantiles(Tables(spark, base).student_learning)


def run_approx_top_courses(spark: SparkSession, base: str) -> DataFrame:
    return approx_top_courses(Tables(spark, base).student_learning)
