"""Operational subscription reports: plans, refunds, renewals, coverage.

All build on ``subscription_periods``; purchases are deduplicated by
``purchase_id`` first (repeated purchase rows are exact copies).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.config import DEFAULT_AS_OF, DEFAULT_SPAN_START
from coursepulse.functions import MINUTES_TOTAL, month_start, ratio
from coursepulse.operators import flag_membership, merge_intervals
from coursepulse.plans.subscriptions import daily_watch_time, subscription_periods
from coursepulse.plans.models import renewal_rows
from coursepulse.sources import Tables


def purchase_refund_summary(purchases: DataFrame) -> DataFrame:
    """Refund counts, rate, same-day refunds and mean days to refund per plan."""
    p = purchases.dropDuplicates(["purchase_id"])
    refund_days = F.datediff("date_refunded", "date_purchased")
    out = p.groupBy("purchase_type").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count("date_refunded").alias("refunded"),
        F.count(F.when(F.col("date_refunded") == F.col("date_purchased"), 1)).alias("same_day_refunds"),
        F.avg(refund_days).alias("mean_days_to_refund"),
    )
    return out.select(
        "purchase_type", "purchases", "refunded",
        ratio("refunded", "purchases").alias("refund_rate"),
        "same_day_refunds", "mean_days_to_refund",
    )


def plan_mix_by_month(purchases: DataFrame) -> DataFrame:
    """Distinct purchases and buyers per calendar month and plan code."""
    p = purchases.dropDuplicates(["purchase_id"])
    return p.groupBy(month_start("date_purchased").alias("month"), "purchase_type").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("student_id").alias("buyers"),
    )


def coverage_spans(periods: DataFrame) -> DataFrame:
    """Each student's overlapping or adjacent periods merged into spans.

    Periods with a NULL end are left out, and so are periods whose end
    precedes their start (a refund dated before the purchase covers no day).
    """
    usable = periods.where(
        F.col("date_end").isNotNull() & (F.col("date_end") >= F.col("date_start"))
    )
    spans = merge_intervals(usable, "student_id", "date_start", "date_end", member="purchase_id")
    return spans.select(
        "student_id", "span_start", "span_end",
        F.col("members").alias("purchases"),
        (F.datediff("span_end", "span_start") + 1).alias("span_days"),
    )


def calendar(spark: SparkSession, start: dt.date, end: dt.date, day_as: str = "day") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias(day_as))


def daily_active_subscribers(
    periods: DataFrame, span_start=DEFAULT_SPAN_START, span_end=DEFAULT_AS_OF
) -> DataFrame:
    """Students with a running subscription, and new purchases, on each day.

    Each student's periods are merged into disjoint spans, clipped to the
    reporting span and turned into +1/-1 events; the per-day event totals
    (at most one row per calendar day) are summed cumulatively.  Work is
    linear in purchases, never purchases x days.
    """
    spark = periods.sparkSession
    spans = coverage_spans(periods).select(
        F.greatest("span_start", F.lit(span_start)).alias("s"),
        F.least("span_end", F.lit(span_end)).alias("e"),
    ).where(F.col("s") <= F.col("e"))
    events = spans.select(F.col("s").alias("day"), F.lit(1).alias("d")).unionByName(
        spans.select(F.date_add("e", 1).alias("day"), F.lit(-1).alias("d"))
    )
    deltas = events.groupBy("day").agg(F.sum("d").alias("delta"))
    new = (
        periods.where(F.col("date_start").between(F.lit(span_start), F.lit(span_end)))
        .groupBy(F.col("date_start").alias("day"))
        .agg(F.count_distinct("purchase_id").alias("new_purchases"))
    )
    days = calendar(spark, span_start, span_end).join(deltas, "day", "left").join(new, "day", "left")
    # The calendar is bounded by the reporting span, so one ordered pass over
    # it in a single task is cheap whatever the data size.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "day",
        F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("bigint").alias("active_students"),
        F.coalesce("new_purchases", F.lit(0)).cast("bigint").alias("new_purchases"),
    )


def repurchase_gaps(periods: DataFrame) -> DataFrame:
    """For each purchase after a student's first: days since the previous
    purchase's period ended (negative for overlap, NULL for a NULL end)."""
    order = Window.partitionBy("student_id").orderBy("date_start", "purchase_id")
    prev_id = F.lag("purchase_id").over(order)
    prev_end = F.lag("date_end").over(order)
    return (
        periods.select(
            "purchase_id", "student_id",
            prev_id.alias("previous_purchase_id"),
            F.datediff("date_start", prev_end).alias("gap_days"),
        )
        .where(F.col("previous_purchase_id").isNotNull())
    )


def time_to_first_purchase(students: DataFrame, purchases: DataFrame) -> DataFrame:
    """Days from registration to the first purchase per registered buyer."""
    first = purchases.groupBy("student_id").agg(F.min("date_purchased").alias("first_purchase_date"))
    people = students.select("student_id", "date_registered").dropDuplicates(["student_id"])
    return people.join(first, "student_id").select(
        "student_id", "date_registered", "first_purchase_date",
        F.datediff("first_purchase_date", "date_registered").alias("days_to_first_purchase"),
    )


def conversion_by_registration_month(
    students: DataFrame, purchases: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Share of each registration month's students who bought by ``as_of``."""
    people = students.select("student_id", "date_registered").dropDuplicates(["student_id"])
    bought = purchases.where(F.col("date_purchased") <= F.lit(as_of))
    flagged = flag_membership(people, bought, "student_id", "__converted")
    out = flagged.groupBy(month_start("date_registered").alias("month")).agg(
        F.count(F.lit(1)).alias("registered"),
        F.sum("__converted").cast("bigint").alias("converted"),
    )
    return out.withColumn("conversion_rate", ratio("converted", "registered"))


def lapsed_subscribers(periods: DataFrame, engagement: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Buyers whose last period ended before ``as_of``, with their engaged
    days after that end (up to ``as_of``)."""
    last = (
        periods.where(F.col("date_end").isNotNull())
        .groupBy("student_id")
        .agg(F.max("date_end").alias("last_end"))
    )
    days = engagement.where(F.col("student_id").isNotNull()).select("student_id", "date_engaged").distinct()
    after = (
        last.join(days, "student_id")
        .where((F.col("date_engaged") > F.col("last_end")) & (F.col("date_engaged") <= F.lit(as_of)))
        .groupBy("student_id")
        .agg(F.count(F.lit(1)).alias("engaged_days_after"))
    )
    lapsed = F.col("last_end") < F.lit(as_of)
    return last.join(after, "student_id", "left").select(
        "student_id", "last_end",
        lapsed.cast("int").alias("lapsed"),
        F.when(lapsed, F.datediff(F.lit(as_of), "last_end")).otherwise(0).alias("days_since_end"),
        F.coalesce("engaged_days_after", F.lit(0)).cast("bigint").alias("engaged_days_after"),
    )


def refund_watch_behaviour(
    purchases: DataFrame, learning: DataFrame, engagement: DataFrame
) -> DataFrame:
    """What each refunded buyer watched and how often they engaged between
    purchase and refund (both days included)."""
    refunded = purchases.dropDuplicates(["purchase_id"]).where(F.col("date_refunded").isNotNull()).select(
        "purchase_id", "student_id", "date_purchased", "date_refunded"
    )
    window = F.col("__d").between(F.col("date_purchased"), F.col("date_refunded"))
    watched = (
        learning.groupBy("student_id", F.col("date_watched").alias("__d"))
        .agg(F.sum("minutes_watched").alias("__m"))
        .join(refunded, "student_id")
        .where(window)
        .groupBy("purchase_id")
        .agg(F.sum("__m").alias("__minutes"))
    )
    engaged = (
        engagement.select("student_id", F.col("date_engaged").alias("__d"))
        .distinct()
        .join(refunded, "student_id")
        .where(window)
        .groupBy("purchase_id")
        .agg(F.count(F.lit(1)).alias("__days"))
    )
    out = refunded.join(watched, "purchase_id", "left").join(engaged, "purchase_id", "left")
    return out.select(
        "purchase_id", "student_id",
        F.datediff("date_refunded", "date_purchased").alias("refund_days"),
        F.coalesce("__minutes", F.lit(0)).cast(MINUTES_TOTAL).alias("minutes_watched"),
        F.coalesce("__days", F.lit(0)).cast("bigint").alias("engaged_days"),
    )


def paid_share_of_watch_time(daily: DataFrame) -> DataFrame:
    """Monthly minutes on paid, free and undecided student-days.

    ``daily`` is the result of ``daily_watch_time``."""
    dated = daily.where(F.col("date_watched").isNotNull())
    m = F.col("minutes_watched")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, m)), F.lit(0)).cast(MINUTES_TOTAL)

    out = dated.groupBy(month_start("date_watched").alias("month")).agg(
        total(F.col("paid") == 1).alias("paid_minutes"),
        total(F.col("paid") == 0).alias("free_minutes"),
        total(F.col("paid").isNull()).alias("unknown_minutes"),
    )
    return out.withColumn(
        "total_minutes",
        (F.col("paid_minutes") + F.col("free_minutes") + F.col("unknown_minutes")).cast(MINUTES_TOTAL),
    )


def churn_by_plan_month(purchases: DataFrame) -> DataFrame:
    """Per month of the period's end and plan: periods that ended, and those the
    student did not follow with another purchase within 30 days."""
    ended = renewal_rows(purchases).groupBy(month_start("date_end").alias("month"), "purchase_type").agg(
        F.count(F.lit(1)).alias("ended"), F.count_if(F.col("renewed") == 0).alias("not_renewed")
    )
    return ended.withColumn("churn_rate", ratio("not_renewed", "ended"))


# Jobs -------------------------------------------------------------------------------


def run_purchase_refund_summary(spark: SparkSession, base: str) -> DataFrame:
    return purchase_refund_summary(Tables(spark, base).student_purchases)


def run_plan_mix_by_month(spark: SparkSession, base: str) -> DataFrame:
    return plan_mix_by_month(Tables(spark, base).student_purchases)


def run_daily_active_subscribers(spark: SparkSession, base: str) -> DataFrame:
    return daily_active_subscribers(subscription_periods(Tables(spark, base).student_purchases))


def run_subscription_coverage_spans(spark: SparkSession, base: str) -> DataFrame:
    return coverage_spans(subscription_periods(Tables(spark, base).student_purchases))


def run_repurchase_gaps(spark: SparkSession, base: str) -> DataFrame:
    return repurchase_gaps(subscription_periods(Tables(spark, base).student_purchases))


def run_time_to_first_purchase(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return time_to_first_purchase(t.student_info, t.student_purchases)


def run_conversion_by_registration_month(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return conversion_by_registration_month(t.student_info, t.student_purchases)


def run_lapsed_subscribers(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return lapsed_subscribers(subscription_periods(t.student_purchases), t.student_engagement)


def run_refund_watch_behaviour(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return refund_watch_behaviour(t.student_purchases, t.student_learning, t.student_engagement)


def run_paid_share_of_watch_time(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return paid_share_of_watch_time(
        daily_watch_time(t.student_learning, subscription_periods(t.student_purchases))
    )


def run_churn_by_plan_month(spark: SparkSession, base: str) -> DataFrame:
    return churn_by_plan_month(Tables(spark, base).student_purchases)
