"""Engagement counts and onboarding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators import flag_membership
from coursepulse.sources import Tables


def engaged_student_count(engagement: DataFrame) -> DataFrame:
    """One row: distinct non-NULL students with any engagement row."""
    return engagement.agg(F.count_distinct("student_id").alias("student_count"))


def onboarding_status(students: DataFrame, engagement: DataFrame) -> DataFrame:
    """Every distinct student row, flagged 1 if the student ever engaged."""
    return flag_membership(
        students.distinct(), engagement, "student_id", "student_onboarded"
    ).select(*students.columns, "student_onboarded")


def run_engaged_student_count(spark: SparkSession, base: str) -> DataFrame:
    return engaged_student_count(Tables(spark, base).student_engagement)


def run_onboarding_status(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return onboarding_status(t.student_info, t.student_engagement)
