"""Whether students who start learning in their first week buy more often than comparable others."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.columns import month_start
from coursepulse.plans.quality import normalized_student_info
from coursepulse.sources import Tables

# The last registrations with 30 days left to buy in.
LAST_REGISTRATION = dt.date(2022, 9, 30)
FIRST_DAYS = 7
BUYING_DAYS = 30


def first_week_effect(
    students: DataFrame, engagement: DataFrame, purchases: DataFrame, last_registration: dt.date = LAST_REGISTRATION
) -> DataFrame:
    """``(month, students, effect, low, high)`` by registration month.

    Students count who bought nothing before their first week was over.  Those who
    engaged in it are compared with the others of the same month and country, by
    the share that bought within 30 days of registering.  ``effect`` is the mean difference,
    each group weighing as many students as it has, with its 95% interval.
    Groups in which all or none started tell nothing and are left out.
    """
    people = normalized_student_info(students).where(F.col("date_registered") <= F.lit(last_registration))
    # One row per student and kind, whatever an account did, before anything is joined.
    registered = people.select("student_id", "date_registered")
    after = F.datediff("day", "date_registered")
    engaged = (
        engagement.select("student_id", F.col("date_engaged").alias("day")).distinct().join(registered, "student_id")
        .where(after.between(0, FIRST_DAYS - 1)).select("student_id", F.lit(1).alias("started")).distinct()
    )
    bought = (
        purchases.select("student_id", F.col("date_purchased").alias("day")).distinct().join(registered, "student_id")
        .groupBy("student_id").agg(F.min(after).alias("first"), F.max(after.between(FIRST_DAYS, BUYING_DAYS).cast("int")).alias("bought"))
    )
    counted = (
        people.join(engaged, "student_id", "left").join(bought, "student_id", "left")
        .where(F.col("first").isNull() | (F.col("first") >= FIRST_DAYS))
        .groupBy(month_start("date_registered").alias("month"), "student_country")
        .agg(
            F.count(F.lit(1)).alias("n"), F.count("started").alias("n1"), F.coalesce(F.sum("bought"), F.lit(0)).alias("b"),
            F.coalesce(F.sum(F.when(F.col("started") == 1, F.col("bought"))), F.lit(0)).alias("b1"),
        )
        .where("n1 > 0 AND n1 < n")
        .selectExpr("month", "n", "n1", "n - n1 AS n0", "b1 / n1 AS p1", "(b - b1) / (n - n1) AS p0")
    )
    total = F.sum("n")
    effect = F.sum(F.expr("n * (p1 - p0)")) / total
    error = F.sqrt(F.sum(F.expr("cast(n as double) * n * (p1 * (1 - p1) / n1 + p0 * (1 - p0) / n0)"))) / total
    return counted.groupBy("month").agg(
        total.alias("students"), F.round(effect, 9).alias("effect"),
        F.round(effect - 1.96 * error, 9).alias("low"), F.round(effect + 1.96 * error, 9).alias("high"),
    )


def run_first_week_effect(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return first_week_effect(t.student_info, t.student_engagement, t.student_purchases)
