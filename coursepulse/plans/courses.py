"""Course usage: watch metrics per course and the raw rating values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions import minutes_total
from coursepulse.operators import per_member_usage
from coursepulse.sources import Tables


def course_watch_metrics(courses: DataFrame, learning: DataFrame) -> DataFrame:
    """Per watched catalog course: total minutes, minutes per distinct viewer
    and that figure as a share of the course length.

    The total is rounded for display, the share uses the unrounded per-viewer
    figure and may exceed 1; a zero or NULL length gives NULL.  The catalog
    side is small and fixed, so adaptive execution broadcasts it once it has
    measured it.
    """
    usage = per_member_usage(
        learning, "course_id", "student_id", "minutes_watched",
        total_as="__s", members_as="__n", per_member_as="__per",
    )
    joined = usage.join(courses.select("course_id", "course_title", "course_duration"), "course_id")
    return joined.select(
        "course_id",
        "course_title",
        minutes_total("__s").alias("minutes_watched"),
        F.round(F.col("__per"), 2).cast("double").alias("minutes_per_student"),
        F.round(
            F.try_divide(F.col("__per").cast("double"), F.col("course_duration").cast("double")), 2
        ).alias("completion_rate"),
    )


def course_rating_values(ratings: DataFrame) -> DataFrame:
    """Every rating value, duplicates and NULLs kept."""
    return ratings.select("course_rating")


def run_course_watch_metrics(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return course_watch_metrics(t.course_info, t.student_learning)


def run_course_rating_values(spark: SparkSession, base: str) -> DataFrame:
    return course_rating_values(Tables(spark, base).course_ratings)
