"""What buyers learned just before they paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators import add_last_event
from coursepulse.sources import Tables


def last_course_before_purchase(purchases: DataFrame, learning: DataFrame) -> DataFrame:
    """Each purchase once, with the course its buyer had watched last.

    That is the course with the most minutes on the buyer's last viewing day up to the
    day of purchase, the smaller id among equals.  Without such viewing the
    three last columns are NULL.
    """
    courses = learning.groupBy("student_id", "date_watched", "course_id").agg(
        F.sum(F.coalesce("minutes_watched", F.lit(0))).alias("minutes")
    )
    watched = F.struct("minutes", (-F.col("course_id")).alias("after"), "course_id", "date_watched")
    bought = purchases.dropDuplicates(["purchase_id"]).select("purchase_id", "student_id", "date_purchased")
    return add_last_event(bought, courses, "student_id", "date_purchased", "date_watched", watched, "last").select(
        *bought.columns,
        F.col("last.date_watched").alias("last_watched"),
        F.col("last.course_id").alias("last_course_id"),
        F.datediff("date_purchased", "last.date_watched").alias("days_before"),
    )


def run_last_course_before_purchase(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return last_course_before_purchase(t.student_purchases, t.student_learning)
