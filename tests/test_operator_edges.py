"""Edge cases of single operators, on small made-up rows."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from coursepulse.operators import bucket_expr, flag_membership, sum_in_window
from coursepulse.plans.activity import onboarding_status
from coursepulse.plans.subscriptions import certificate_paid_status
from coursepulse.plans.watch_buckets import PRE_CONVERSION_EDGES

D = dt.date.fromisoformat


def windows(spark):
    return spark.createDataFrame(
        [(1, D("2022-01-01"), D("2022-01-31"))], "student_id bigint, w_start date, w_end date"
    )


def facts(spark, rows, minutes_type="decimal(12,3)"):
    return spark.createDataFrame(rows, f"student_id bigint, day date, minutes {minutes_type}")


def test_null_key_in_lookup_changes_no_flag(spark):
    people = spark.createDataFrame([(1,), (2,)], "student_id bigint")
    buyers = spark.createDataFrame([(1,)], "student_id bigint")
    with_null = buyers.unionByName(spark.createDataFrame([(None,)], "student_id bigint"))
    a = sorted(tuple(r) for r in flag_membership(people, buyers, "student_id", "f").collect())
    b = sorted(tuple(r) for r in flag_membership(people, with_null, "student_id", "f").collect())
    assert a == b == [(1, 1), (2, 0)]


def test_key_with_only_undated_fact_is_dropped(spark):
    got = sum_in_window(
        windows(spark), facts(spark, [(1, None, decimal.Decimal("3"))]),
        "student_id", "day", "minutes", "w_start", "w_end",
    )
    assert got.count() == 0


def test_null_minutes_in_window_give_null_total_and_zero_bucket(spark):
    got = sum_in_window(
        windows(spark), facts(spark, [(1, D("2022-01-05"), None)]),
        "student_id", "day", "minutes", "w_start", "w_end",
    ).select("total", bucket_expr(F.col("total"), PRE_CONVERSION_EDGES).alias("b")).collect()
    assert [(r.total, r.b) for r in got] == [(None, "[0]")]


def test_total_is_rounded_before_bucketing(spark):
    rows = [(1, D("2022-01-05"), decimal.Decimal("2.502")), (1, D("2022-01-06"), decimal.Decimal("2.502"))]
    got = sum_in_window(
        windows(spark), facts(spark, rows), "student_id", "day", "minutes", "w_start", "w_end"
    ).select("total", bucket_expr(F.col("total"), PRE_CONVERSION_EDGES).alias("b")).collect()
    assert [(r.total, r.b) for r in got] == [(decimal.Decimal("5.00"), "(0, 5]")]


def test_negative_total_falls_in_the_overflow_bin(spark):
    df = spark.createDataFrame([(decimal.Decimal("-1"),)], "v decimal(22,2)")
    assert df.select(bucket_expr(F.col("v"), PRE_CONVERSION_EDGES)).first()[0] == "6000+"


def test_identical_student_rows_collapse(spark):
    students = spark.createDataFrame(
        [(1, D("2022-01-01"), "DE"), (1, D("2022-01-01"), "DE")],
        "student_id bigint, date_registered date, student_country string",
    )
    engagement = spark.createDataFrame([(1, D("2022-01-02"))], "student_id bigint, date_engaged date")
    assert onboarding_status(students, engagement).count() == 1


def test_certificate_issued_late_on_the_last_paid_day_is_paid(spark):
    certs = spark.createDataFrame(
        [(1, 7, 1, 10, None, dt.datetime(2022, 2, 28, 15, 0))],
        "certificate_id bigint, student_id bigint, certificate_type int, course_id bigint, "
        "track_id bigint, date_issued timestamp_ntz",
    )
    periods = spark.createDataFrame(
        [(1, 7, 0, D("2022-01-31"), D("2022-02-28"))],
        "purchase_id bigint, student_id bigint, purchase_type int, date_start date, date_end date",
    )
    got = certificate_paid_status(certs, periods).collect()
    assert [(r.date_issued, r.paid) for r in got] == [(D("2022-02-28"), 1)]
