"""How long buyers stay subscribed, with running subscriptions taken into account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.config import DEFAULT_AS_OF
from coursepulse.functions import ratio
from coursepulse.operators import merge_intervals
from coursepulse.plans.subscriptions import subscription_periods
from coursepulse.sources import Tables

# A buyer without a period for this many days has left.
GAP_DAYS = 30


def subscriber_stays(purchases: DataFrame, as_of=DEFAULT_AS_OF, gap_days: int = GAP_DAYS) -> DataFrame:
    """``(student_id, plan, days, lost)``: each buyer's first unbroken stay.

    A stay ends with the first period that no other follows within ``gap_days``.
    It is lost once those days have passed by ``as_of``, and otherwise still open
    and measured up to ``as_of``.  Its plan is that of the buyer's first purchase.
    """
    periods = subscription_periods(purchases.where(F.col("date_purchased") <= F.lit(as_of))).where(
        F.col("date_end") >= F.col("date_start")
    )
    first = F.struct("date_start", "purchase_id")
    plans = periods.groupBy("student_id").agg(F.min_by("purchase_type", first).alias("plan"))
    # One period per starting day is enough to find the gaps, and bounds a student's rows.
    longest = periods.groupBy("student_id", "date_start").agg(F.max("date_end").alias("date_end"))
    spans = merge_intervals(longest, "student_id", "date_start", "date_end", adjacent_days=gap_days)
    stays = spans.groupBy("student_id").agg(F.min(F.struct("span_start", "span_end")).alias("stay"))
    end = F.col("stay.span_end")
    return stays.join(plans, "student_id").select(
        "student_id", "plan",
        F.datediff(F.least(end, F.lit(as_of)), "stay.span_start").alias("days"),
        (F.date_add(end, gap_days) <= F.lit(as_of)).alias("lost"),
    )


def subscriber_survival(stays: DataFrame) -> DataFrame:
    """Share of buyers still subscribed after each length of stay, per plan.

    The product-limit estimate: open stays count as at risk up to their present
    length.  The windows run over one row per plan and length in days.
    """
    lengths = stays.groupBy("plan", "days").agg(F.count(F.lit(1)).alias("stays"), F.count_if("lost").alias("lost"))
    longer = Window.partitionBy("plan").orderBy(F.desc("days"))
    shorter = Window.partitionBy("plan").orderBy("days")
    at_risk = lengths.withColumn("at_risk", F.sum("stays").over(longer)).where(F.col("lost") > 0)
    return at_risk.select(
        "plan", "days", "at_risk", "lost",
        F.product(1 - ratio("lost", "at_risk")).over(shorter).alias("survival"),
    )


def run_subscriber_survival(spark: SparkSession, base: str) -> DataFrame:
    return subscriber_survival(subscriber_stays(Tables(spark, base).student_purchases))
