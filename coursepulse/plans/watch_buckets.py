"""Watch time before conversion and within the paid span, in labelled buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.config import DEFAULT_AS_OF
from coursepulse.operators import bucketize, conversion_window, period_envelope, sum_in_window
from coursepulse.plans.subscriptions import subscription_periods
from coursepulse.sources import Tables

# Bucket edges in minutes for watch time before the first purchase.
PRE_CONVERSION_EDGES = (
    0, 5, 10, 15, 20, 25, 30, 40, 50, 60, 70, 80, 90, 100, 110, 120,
    240, 480, 1000, 2000, 3000, 4000, 6000,
)

# Bucket edges in minutes for watch time within the paid span.
PAID_EDGES = (0, 30, 60, 120, 240, 480, 1000, 2000, 3000, 4000, 6000)


def pre_conversion_watch_buckets(
    students: DataFrame, purchases: DataFrame, learning: DataFrame, as_of=DEFAULT_AS_OF, by_day: bool = False
) -> DataFrame:
    """Per student: minutes from registration to the first purchase (or to
    ``as_of`` for students who never bought), a converted flag and a bucket.

    The first purchase ignores refunds and is not capped at ``as_of``; both
    ends of the window are included.  ``by_day`` says that ``learning`` holds
    totals per student and day.
    """
    people = students.select("student_id", "date_registered").distinct()
    windows = conversion_window(
        people, purchases, "student_id", "date_registered", "date_purchased", as_of,
        end_as="__end", converted_as="f2p",
    )
    totals = sum_in_window(
        windows, learning, "student_id", "date_watched", "minutes_watched",
        "date_registered", "__end", total_as="total_minutes_watched", by_day=by_day,
    )
    return bucketize(totals, "total_minutes_watched", PRE_CONVERSION_EDGES).select(
        "student_id", "date_registered", "f2p", "total_minutes_watched", "buckets"
    )


def paid_watch_buckets(
    students: DataFrame, periods: DataFrame, learning: DataFrame, as_of=DEFAULT_AS_OF, by_day: bool = False
) -> DataFrame:
    """Per registered buyer: minutes within the span from the first period
    start to the last end (capped at ``as_of``), its length and a bucket.

    Gaps between purchases count as paid; buyers missing from the student
    table drop out.  ``by_day`` is as above.
    """
    spans = period_envelope(
        periods, "student_id", as_of,
        start_as="__start", end_as="__end", days_as="num_paid_days",
    )
    people = students.select("student_id", "date_registered").distinct()
    windows = spans.join(people, "student_id")
    totals = sum_in_window(
        windows, learning, "student_id", "date_watched", "minutes_watched",
        "__start", "__end", total_as="total_minutes_watched", by_day=by_day,
    )
    return bucketize(totals, "total_minutes_watched", PAID_EDGES).select(
        "student_id", "date_registered", "total_minutes_watched", "num_paid_days", "buckets"
    )


def run_pre_conversion_watch_buckets(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return pre_conversion_watch_buckets(t.student_info, t.student_purchases, t.student_learning)


def run_paid_watch_buckets(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return paid_watch_buckets(
        t.student_info, subscription_periods(t.student_purchases), t.student_learning
    )
