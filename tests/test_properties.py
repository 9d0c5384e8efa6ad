"""Properties the analyses keep on any input, and the shape of their plans."""

import decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapshots import data_dir
from coursepulse.catalog import JOBS
from coursepulse.operators import bucket_expr, bucket_labels
from coursepulse.plans.activity import onboarding_status
from coursepulse.plans.subscriptions import (
    certificate_paid_status,
    daily_engagement,
    daily_watch_time,
    subscription_periods,
)
from coursepulse.plans.tracks import track_funnel_wide, track_progress
from coursepulse.plans.watch_buckets import (
    PAID_EDGES,
    PRE_CONVERSION_EDGES,
    paid_watch_buckets,
    pre_conversion_watch_buckets,
)
from coursepulse.sources import Tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def odd(spark):
    return Tables(spark, data_dir("odd"))


def test_daily_watch_time_keeps_total_minutes(odd):
    got = daily_watch_time(odd.student_learning, subscription_periods(odd.student_purchases))
    total_out = got.agg(F.sum("minutes_watched")).first()[0]
    total_in = odd.student_learning.agg(F.sum("minutes_watched")).first()[0]
    assert total_out == total_in


def test_repeated_purchases_change_no_paid_flag(odd):
    once = subscription_periods(odd.student_purchases)
    twice = subscription_periods(odd.student_purchases.unionByName(odd.student_purchases))
    assert rows(daily_watch_time(odd.student_learning, once)) == rows(daily_watch_time(odd.student_learning, twice))
    assert rows(daily_engagement(odd.student_engagement, once)) == rows(daily_engagement(odd.student_engagement, twice))
    assert rows(certificate_paid_status(odd.student_certificates, once)) == rows(
        certificate_paid_status(odd.student_certificates, twice)
    )


def test_one_row_per_student(spark):
    t = Tables(spark, data_dir("sf0.001"))
    students = t.student_info.select("student_id").distinct().count()
    assert onboarding_status(t.student_info, t.student_engagement).count() == students
    dated = t.student_learning.where(F.col("date_watched").isNotNull())
    buckets = pre_conversion_watch_buckets(t.student_info, t.student_purchases, dated)
    assert buckets.count() == buckets.select("student_id").distinct().count() == students


def test_funnel_stages_never_exceed_enrolment(odd):
    progress = track_progress(
        odd.student_career_track_enrollments, odd.student_exams, odd.exam_info,
        odd.career_track_info, odd.student_certificates,
    )
    for count_once in (False, True):
        for r in track_funnel_wide(progress, count_once).collect():
            assert r.certificate_course_id <= r.attempted_course_exam
            for stage in ("attempted_course_exam", "certificate_course_id", "attempted_track_id", "certificate_track_id"):
                assert r[stage] <= r.enrolled_in_track_id


@pytest.mark.parametrize("edges", [PRE_CONVERSION_EDGES, PAID_EDGES])
def test_edges_fall_in_the_bin_below(spark, edges):
    labels = bucket_labels(edges)
    probes = []
    for i, edge in enumerate(edges[1:], start=1):
        probes.append((decimal.Decimal(edge), labels[i]))
        above = labels[i + 1] if i + 1 < len(labels) else labels[-1]
        probes.append((decimal.Decimal(edge) + decimal.Decimal("0.01"), above))
    probes.append((decimal.Decimal("0.01"), labels[1]))
    probes.append((decimal.Decimal(0), labels[0]))
    df = spark.createDataFrame([(v,) for v, _ in probes], "v decimal(22,2)")
    got = [r[0] for r in df.select(bucket_expr(F.col("v"), edges)).collect()]
    assert got == [label for _, label in probes]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.decimals(min_value=-100, max_value=10000, places=2, allow_nan=False), min_size=1, max_size=30))
def test_every_value_gets_exactly_its_bin(spark, values):
    labels = bucket_labels(PAID_EDGES)

    def expected(v):
        if v == 0:
            return labels[0]
        for (a, b), label in zip(zip(PAID_EDGES, PAID_EDGES[1:]), labels[1:-1]):
            if a < v <= b:
                return label
        return labels[-1]

    df = spark.createDataFrame([(v,) for v in values], "v decimal(22,2)")
    got = [r[0] for r in df.select(bucket_expr(F.col("v"), PAID_EDGES)).collect()]
    assert got == [expected(v) for v in values]


def test_repartitioning_changes_no_result(spark, odd):
    learning = odd.student_learning
    spread = learning.repartition(7, "course_id")
    periods = subscription_periods(odd.student_purchases)
    assert rows(daily_watch_time(learning, periods)) == rows(daily_watch_time(spread, periods))
    assert rows(paid_watch_buckets(odd.student_info, periods, learning)) == rows(
        paid_watch_buckets(odd.student_info, periods, spread)
    )


PLAN_CHECKED = [
    "subscription_periods", "daily_watch_time", "onboarding_status", "daily_engagement",
    "course_watch_metrics", "exam_attempts", "certificate_paid_status", "track_progress",
    "track_funnel", "pre_conversion_watch_buckets", "paid_watch_buckets",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_CHECKED)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, name):
    plan = _plan(JOBS[name](spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


@pytest.mark.parametrize("name", ["pre_conversion_watch_buckets", "paid_watch_buckets"])
def test_bucket_reports_scan_viewing_once(spark, name):
    plan = _plan(JOBS[name](spark, data_dir("sf0.001")))
    assert plan.count("student_learning.parquet") == 1, plan
