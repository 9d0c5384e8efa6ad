"""The core analyses on a small hand-worked dataset with known answers.

All rows below are made up for the test; each one exercises an edge of the
rules (month-end clamping, same-day and late refunds, unknown plans, repeated
certificates, gaps between purchases, rounding at bucket edges).
"""

import datetime as dt
import decimal

import pytest

from coursepulse.plans.activity import engaged_student_count, onboarding_status
from coursepulse.plans.courses import course_watch_metrics
from coursepulse.plans.exams import exam_attempts
from coursepulse.plans.subscriptions import (
    certificate_paid_status,
    daily_engagement,
    daily_watch_time,
    subscription_periods,
)
from coursepulse.plans.tracks import track_funnel_wide, track_progress
from coursepulse.plans.watch_buckets import paid_watch_buckets, pre_conversion_watch_buckets
from coursepulse.sources.tables import schema_of

D = dt.date.fromisoformat


def M(x):
    return decimal.Decimal(x)


INPUTS = {
    "student_info": [
        (1, D("2022-01-01"), None), (2, D("2022-01-10"), None), (3, D("2022-02-01"), None),
        (4, D("2022-03-01"), None), (5, D("2022-04-01"), None), (6, D("2022-05-01"), None),
        (7, D("2022-01-15"), None),
    ],
    "student_purchases": [
        (101, 1, 0, D("2022-01-31"), None),
        (102, 1, 0, D("2022-02-28"), None),
        (103, 1, 1, D("2022-08-31"), None),
        (104, 4, 2, D("2022-03-10"), D("2022-03-10")),
        (105, 5, 9, D("2022-04-10"), None),
        (106, 6, 2, D("2022-11-05"), None),
        (107, 7, 0, D("2022-02-01"), D("2022-03-15")),
        (108, 99, 0, D("2020-01-31"), None),
    ],
    "student_learning": [
        (1, 10, D("2022-01-30"), M("2.00")), (1, 10, D("2022-01-31"), M("3.00")),
        (1, 10, D("2022-02-28"), M("10.00")), (1, 11, D("2022-02-28"), M("20.00")),
        (1, 11, D("2022-06-01"), M("27.00")), (2, 10, D("2022-10-31"), M("5.01")),
        (2, 10, D("2022-11-01"), M("100.00")), (4, 12, D("2022-03-11"), M("7.00")),
        (5, 11, D("2022-04-09"), M("1.00")), (5, 11, D("2022-04-11"), M("6000.01")),
        (6, 10, D("2022-11-03"), M("30.00")),
    ],
    "student_engagement": [
        (1, D("2022-01-30")), (1, D("2022-03-28")), (1, D("2022-03-28")), (1, D("2022-03-29")),
        (2, D("2022-01-10")), (4, D("2022-03-10")), (5, D("2022-04-11")), (7, D("2022-03-10")),
    ],
    "course_info": [(10, "Alpha", 40.0), (11, "Beta", 600.0), (12, "Gamma", 0.0), (13, "Delta", 60.0)],
    "exam_info": [(1, 2, 10, None), (2, 2, 11, None), (3, 2, 12, None), (4, 3, None, 1), (5, 1, 10, None)],
    "student_exams": [
        (1, 1, 1, 0, D("2022-02-01")), (2, 1, 4, 1, D("2022-03-01")), (3, 2, 1, 1, D("2022-02-02")),
        (4, 3, 3, 1, D("2022-02-03")), (5, 3, 5, 1, D("2022-02-04")), (6, 4, 4, 0, D("2022-03-12")),
        (7, 4, 77, 1, D("2022-03-13")),
    ],
    "student_certificates": [
        (1, 1, 1, 10, None, dt.datetime(2022, 2, 28)), (2, 1, 2, None, 1, dt.datetime(2022, 3, 28)),
        (3, 1, 2, None, 1, dt.datetime(2022, 3, 29)), (4, 2, 1, 11, None, dt.datetime(2022, 2, 5)),
    ],
    "student_career_track_enrollments": [
        (1, 1, D("2022-01-05")), (1, 1, D("2022-01-05")), (1, 2, D("2022-01-05")),
        (2, 1, D("2022-01-12")), (3, 1, D("2022-02-02")), (4, 1, D("2022-03-02")),
    ],
    "career_track_info": [(1, 10), (1, 11), (2, 12)],
}


@pytest.fixture(scope="module")
def t(spark):
    return {name: spark.createDataFrame(rows, schema_of(name)) for name, rows in INPUTS.items()}


def norm(v):
    if v is None:
        return None
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()[:10]
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 2)
    return v


def same(df, want):
    got = sorted((tuple(norm(v) for v in r) for r in df.collect()), key=str)
    exp = sorted((tuple(norm(v) for v in r) for r in want), key=str)
    assert len(got) == len(exp), (got, exp)
    for g, e in zip(got, exp):
        assert len(g) == len(e), (g, e)
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= 0.0051, (g, e)
            else:
                assert a == b, (g, e)


def test_engaged_students(t):
    assert engaged_student_count(t["student_engagement"]).first()[0] == 5


def test_periods(t):
    same(subscription_periods(t["student_purchases"]), [
        (101, 1, 0, D("2022-01-31"), D("2022-02-28")),
        (102, 1, 0, D("2022-02-28"), D("2022-03-28")),
        (103, 1, 1, D("2022-08-31"), D("2022-11-30")),
        (104, 4, 2, D("2022-03-10"), D("2022-03-10")),
        (105, 5, 9, D("2022-04-10"), None),
        (106, 6, 2, D("2022-11-05"), D("2023-11-05")),
        (107, 7, 0, D("2022-02-01"), D("2022-03-15")),
        (108, 99, 0, D("2020-01-31"), D("2020-02-29")),
    ])


@pytest.mark.parametrize("minutes,feb28", [("sum", "30.00"), ("min", "10.00")])
def test_daily_watch_time(t, minutes, feb28):
    got = daily_watch_time(t["student_learning"], subscription_periods(t["student_purchases"]), minutes)
    same(got, [
        (1, D("2022-01-30"), M("2.00"), 0), (1, D("2022-01-31"), M("3.00"), 1),
        (1, D("2022-02-28"), M(feb28), 1), (1, D("2022-06-01"), M("27.00"), 0),
        (2, D("2022-10-31"), M("5.01"), 0), (2, D("2022-11-01"), M("100.00"), 0),
        (4, D("2022-03-11"), M("7.00"), 0), (5, D("2022-04-09"), M("1.00"), 0),
        (5, D("2022-04-11"), M("6000.01"), None), (6, D("2022-11-03"), M("30.00"), 0),
    ])


def test_onboarding(t):
    same(onboarding_status(t["student_info"], t["student_engagement"]).select(
        "student_id", "date_registered", "student_onboarded"
    ), [
        (1, D("2022-01-01"), 1), (2, D("2022-01-10"), 1), (3, D("2022-02-01"), 0), (4, D("2022-03-01"), 1),
        (5, D("2022-04-01"), 1), (6, D("2022-05-01"), 0), (7, D("2022-01-15"), 1),
    ])


def test_daily_engagement(t):
    same(daily_engagement(t["student_engagement"], subscription_periods(t["student_purchases"])), [
        (1, D("2022-01-30"), 0), (1, D("2022-03-28"), 1), (1, D("2022-03-29"), 0), (2, D("2022-01-10"), 0),
        (4, D("2022-03-10"), 1), (5, D("2022-04-11"), None), (7, D("2022-03-10"), 1),
    ])


def test_course_watch_metrics(t):
    same(course_watch_metrics(t["course_info"], t["student_learning"]), [
        (10, "Alpha", M("150.01"), 50.00, 1.25),
        (11, "Beta", M("6048.01"), 3024.01, 5.04),
        (12, "Gamma", M("7.00"), 7.00, None),
    ])


def test_exam_attempts(t):
    same(exam_attempts(t["student_exams"], t["exam_info"]), [
        (1, 1, 1, 2, 0, D("2022-02-01")), (2, 1, 4, 3, 1, D("2022-03-01")), (3, 2, 1, 2, 1, D("2022-02-02")),
        (4, 3, 3, 2, 1, D("2022-02-03")), (5, 3, 5, 1, 1, D("2022-02-04")), (6, 4, 4, 3, 0, D("2022-03-12")),
    ])


def test_certificate_paid_status(t):
    same(certificate_paid_status(t["student_certificates"], subscription_periods(t["student_purchases"])), [
        (1, 1, 1, D("2022-02-28"), 1), (2, 1, 2, D("2022-03-28"), 1),
        (3, 1, 2, D("2022-03-29"), 0), (4, 2, 1, D("2022-02-05"), 0),
    ])


@pytest.mark.parametrize("count_once,track1", [(False, (1, 5, 3, 2, 3, 2)), (True, (1, 4, 2, 1, 2, 1))])
def test_track_funnel(t, count_once, track1):
    progress = track_progress(
        t["student_career_track_enrollments"], t["student_exams"], t["exam_info"],
        t["career_track_info"], t["student_certificates"],
    )
    same(track_funnel_wide(progress, count_once), [track1, (2, 1, 0, 0, 0, 0)])


def test_pre_conversion_buckets(t):
    same(pre_conversion_watch_buckets(t["student_info"], t["student_purchases"], t["student_learning"]), [
        (1, D("2022-01-01"), 1, M("5.00"), "(0, 5]"), (2, D("2022-01-10"), 0, M("5.01"), "(5, 10]"),
        (3, D("2022-02-01"), 0, M("0.00"), "[0]"), (4, D("2022-03-01"), 1, M("0.00"), "[0]"),
        (5, D("2022-04-01"), 1, M("1.00"), "(0, 5]"), (6, D("2022-05-01"), 1, M("30.00"), "(25, 30]"),
        (7, D("2022-01-15"), 1, M("0.00"), "[0]"),
    ])


def test_paid_buckets(t):
    periods = subscription_periods(t["student_purchases"])
    same(paid_watch_buckets(t["student_info"], periods, t["student_learning"]), [
        (1, D("2022-01-01"), M("60.00"), 273, "(30, 60]"), (4, D("2022-03-01"), M("0.00"), 0, "[0]"),
        (5, D("2022-04-01"), M("6000.01"), 204, "6000+"), (6, D("2022-05-01"), M("0.00"), -5, "[0]"),
        (7, D("2022-01-15"), M("0.00"), 42, "[0]"),
    ])
