"""The streaming jobs.

Each job takes a feed and the folder of its target, works off what is new in
the feed and returns its current result, which equals the batch analysis over
everything that has arrived.  ``run_*`` streams a table of a snapshot folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.columns import MINUTES_TOTAL
from coursepulse.plans.activity import onboarding_status
from coursepulse.plans.subscriptions import certificate_paid_status, daily_watch_time, subscription_periods
from coursepulse.sources import Tables, work_dir
from coursepulse.sources.batches import latest_rows
from coursepulse.sources.settings import partitions_for, small_tasks
from coursepulse.streaming.feeds import file_feed, reduce_stream


def engagement_stream_daily(feed: DataFrame, target: str) -> DataFrame:
    """Distinct engaged students and engagement rows per day."""

    def per_student(rows: DataFrame) -> DataFrame:
        return rows.groupBy("date_engaged", "student_id").agg(F.count(F.lit(1)).alias("n"))

    students = reduce_stream(feed, per_student, target).groupBy("date_engaged", "student_id").agg(F.sum("n").alias("n"))
    return students.groupBy("date_engaged").agg(
        F.count("student_id").alias("engaged_students"), F.sum("n").alias("engagement_rows")
    )


def learning_stream_daily_paid(feed: DataFrame, purchases: DataFrame, target: str) -> DataFrame:
    """Minutes per student-day with the day's paid status, as of the last batch that touched the day."""
    periods = subscription_periods(purchases)

    # Rows are moved before they are summed up, and to more tasks the more there are, so that a task's memory stays the same.
    def per_day(rows: DataFrame) -> DataFrame:
        return daily_watch_time(rows.repartition("student_id", "date_watched"), periods)

    days = reduce_stream(feed, per_day, target)
    days = days.repartition(partitions_for(days), "student_id", "date_watched")
    return days.groupBy("student_id", "date_watched").agg(
        F.sum("minutes_watched").cast(MINUTES_TOTAL).alias("minutes_watched"), F.max_by("paid", "batch").alias("paid")
    )


def purchases_stream_periods(feed: DataFrame, target: str) -> DataFrame:
    """Subscription periods; a later row of a purchase, with its refund, replaces the earlier."""
    return latest_rows(reduce_stream(feed, subscription_periods, target), ["purchase_id"])


def certificates_stream_paid(feed: DataFrame, purchases: DataFrame, target: str) -> DataFrame:
    """Each certificate once, with whether its holder was paying on the issue day."""
    periods = subscription_periods(purchases)
    return latest_rows(
        reduce_stream(feed, lambda rows: certificate_paid_status(rows, periods), target), ["certificate_id"]
    )


def learning_stream_course_totals(feed: DataFrame, target: str) -> DataFrame:
    """Minutes, records and distinct viewers per course."""

    def per_student(rows: DataFrame) -> DataFrame:
        return rows.groupBy("course_id", "student_id").agg(F.sum("minutes_watched").alias("m"), F.count(F.lit(1)).alias("n"))

    viewers = reduce_stream(feed, per_student, target).groupBy("course_id", "student_id").agg(
        F.sum("m").alias("m"), F.sum("n").alias("n")
    )
    return viewers.groupBy("course_id").agg(
        F.sum("m").cast(MINUTES_TOTAL).alias("minutes_watched"), F.sum("n").alias("records"),
        F.count("student_id").alias("viewers"),
    )


def onboarding_stream_flags(feed: DataFrame, students: DataFrame, target: str) -> DataFrame:
    """Every registered student with 1 once any engagement has arrived; a flag never returns to 0."""
    seen = reduce_stream(feed, lambda rows: rows.select("student_id").distinct(), target)
    return onboarding_status(students, seen)


# Runs over a snapshot folder --------------------------------------------------------------


def run_engagement_stream_daily(spark: SparkSession, base: str) -> DataFrame:
    return engagement_stream_daily(file_feed(spark, base, "student_engagement"), work_dir(spark, "engagement_stream_daily"))


def run_learning_stream_daily_paid(spark: SparkSession, base: str) -> DataFrame:
    feed, tables = file_feed(spark, base, "student_learning"), Tables(spark, base)
    with small_tasks(tables.student_learning):
        return learning_stream_daily_paid(feed, tables.student_purchases, work_dir(spark, "learning_stream_daily_paid"))


def run_purchases_stream_periods(spark: SparkSession, base: str) -> DataFrame:
    return purchases_stream_periods(file_feed(spark, base, "student_purchases"), work_dir(spark, "purchases_stream_periods"))


def run_certificates_stream_paid(spark: SparkSession, base: str) -> DataFrame:
    feed, purchases = file_feed(spark, base, "student_certificates"), Tables(spark, base).student_purchases
    return certificates_stream_paid(feed, purchases, work_dir(spark, "certificates_stream_paid"))


def run_learning_stream_course_totals(spark: SparkSession, base: str) -> DataFrame:
    return learning_stream_course_totals(file_feed(spark, base, "student_learning"), work_dir(spark, "learning_stream_course_totals"))


def run_onboarding_stream_flags(spark: SparkSession, base: str) -> DataFrame:
    feed, students = file_feed(spark, base, "student_engagement"), Tables(spark, base).student_info
    return onboarding_stream_flags(feed, students, work_dir(spark, "onboarding_stream_flags"))
