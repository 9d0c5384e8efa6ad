"""Subscription periods and the paid/free status of dated activity.

A purchase's period runs from ``date_purchased`` to ``date_refunded`` when
that is set, else to the plan's natural end (1, 3 or 12 calendar months,
clamped to month end).  Activity on a day is *paid* when some period of the
student contains the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.config import PLAN_MONTHS
from coursepulse.functions import as_day
from coursepulse.operators import derive_periods, flag_in_period
from coursepulse.sources import Tables

PERIOD_COLUMNS = ["purchase_id", "student_id", "purchase_type", "date_start", "date_end"]

# Name of the temporary view that holds the periods of the last run.
PERIODS_VIEW = "subscription_periods"


def subscription_periods(purchases: DataFrame) -> DataFrame:
    """One interval per distinct purchase (repeated rows are exact copies)."""
    periods = derive_periods(
        purchases.dropDuplicates(["purchase_id"]),
        start="date_purchased",
        plan="purchase_type",
        plan_months_map=PLAN_MONTHS,
        end_override="date_refunded",
    )
    return periods.select(*PERIOD_COLUMNS)


def daily_watch_time(
    learning: DataFrame, periods: DataFrame, minutes: str = "sum"
) -> DataFrame:
    """Minutes per student and day with the day's paid flag.

    ``minutes="sum"`` totals the day's records; ``minutes="min"`` keeps the
    smallest record instead.  Records are reduced to student-days before the
    periods are joined, so purchases never multiply minutes.
    """
    agg = F.sum if minutes == "sum" else F.min
    days = learning.groupBy("student_id", "date_watched").agg(
        agg("minutes_watched").alias("minutes_watched")
    )
    return flag_in_period(days, periods, "student_id", "date_watched").select(
        "student_id", "date_watched", "minutes_watched", "paid"
    )


def daily_engagement(engagement: DataFrame, periods: DataFrame) -> DataFrame:
    """Each distinct engaged student-day with its paid flag."""
    days = engagement.select("student_id", "date_engaged").distinct()
    return flag_in_period(days, periods, "student_id", "date_engaged").select(
        "student_id", "date_engaged", "paid"
    )


def certificate_paid_status(certificates: DataFrame, periods: DataFrame) -> DataFrame:
    """Each certificate with whether its holder was paying on the issue day."""
    certs = certificates.select(
        "certificate_id", "student_id", "certificate_type", as_day("date_issued").alias("date_issued")
    ).distinct()
    return flag_in_period(certs, periods, "student_id", "date_issued").select(
        "certificate_id", "student_id", "certificate_type", "date_issued", "paid"
    )


# Jobs over a snapshot folder -------------------------------------------------


def run_subscription_periods(spark: SparkSession, base: str) -> DataFrame:
    """Periods of a snapshot, also registered as the view ``subscription_periods``."""
    periods = subscription_periods(Tables(spark, base).student_purchases)
    periods.createOrReplaceTempView(PERIODS_VIEW)
    return periods


def run_daily_watch_time(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return daily_watch_time(t.student_learning, subscription_periods(t.student_purchases))


def run_daily_watch_time_min(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return daily_watch_time(
        t.student_learning, subscription_periods(t.student_purchases), minutes="min"
    )


def run_daily_engagement(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return daily_engagement(t.student_engagement, subscription_periods(t.student_purchases))


def run_certificate_paid_status(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return certificate_paid_status(
        t.student_certificates, subscription_periods(t.student_purchases)
    )
