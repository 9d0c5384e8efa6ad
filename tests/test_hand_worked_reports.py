"""Reports that rest on runs of days and periods, on made-up rows with results worked out by hand."""

import datetime as dt

import pytest

from coursepulse.plans.learning_reports import engagement_streaks, weekly_retention_cohorts
from coursepulse.plans.subscription_reports import churn_by_plan_month, coverage_spans
from coursepulse.plans.subscriptions import subscription_periods
from coursepulse.plans.survival import subscriber_stays, subscriber_survival
from coursepulse.sources.tables import schema_of

D = dt.date.fromisoformat


def table(spark, name, rows):
    return spark.createDataFrame(rows, schema_of(name))


@pytest.fixture
def purchases(spark):
    return table(spark, "student_purchases", [
        (1, 1, 0, D("2022-01-31"), None),  # to February 28
        (1, 1, 0, D("2022-01-31"), None),
        (2, 1, 0, D("2022-03-01"), None),  # the day after, to April 1
        (3, 1, 1, D("2022-06-01"), None),  # after a gap, to September 1
        (4, 2, 2, D("2022-01-10"), D("2022-01-10")),
        (5, 2, 9, D("2022-02-01"), None),  # unknown plan: a purchase without a period
        (6, 3, None, D("2022-05-01"), D("2022-05-20")),
        (7, 4, 0, D("2022-09-15"), None),  # to October 15, less than 30 days before the cutoff
        (8, 5, 0, D("2022-02-01"), None),  # to March 1
    ])


@pytest.fixture
def engagement(spark):
    days = {
        1: ["2022-01-30", "2022-01-31", "2022-01-31", "2022-02-01", "2022-02-03"],
        2: ["2021-12-31", "2022-01-01", "2022-01-09"], 3: ["2022-10-31", "2022-11-01"], None: ["2022-01-05"],
    }
    return table(spark, "student_engagement", [(student, D(day)) for student, held in days.items() for day in held])


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_coverage_spans(purchases):
    assert rows(coverage_spans(subscription_periods(purchases))) == [
        (1, D("2022-01-31"), D("2022-04-01"), 2, 61), (1, D("2022-06-01"), D("2022-09-01"), 1, 93),
        (2, D("2022-01-10"), D("2022-01-10"), 1, 1), (3, D("2022-05-01"), D("2022-05-20"), 1, 20),
        (4, D("2022-09-15"), D("2022-10-15"), 1, 31), (5, D("2022-02-01"), D("2022-03-01"), 1, 29),
    ]


def test_churn_by_plan_month(purchases):
    assert rows(churn_by_plan_month(purchases)) == [
        (D("2022-01-01"), 2, 1, 0, 0.0), (D("2022-02-01"), 0, 1, 0, 0.0), (D("2022-03-01"), 0, 1, 1, 1.0),
        (D("2022-04-01"), 0, 1, 1, 1.0), (D("2022-05-01"), None, 1, 1, 1.0), (D("2022-09-01"), 1, 1, 1, 1.0),
    ]


def test_subscriber_survival(purchases):
    found = [(*row[:4], round(row[4], 9)) for row in rows(subscriber_survival(subscriber_stays(purchases)))]
    # On plan 0 three stays: 28 days, at least 30 (still open) and 60.
    assert found == [(0, 28, 3, 1, 0.666666667), (0, 60, 1, 1, 0.0), (2, 0, 1, 1, 0.0), (None, 19, 1, 1, 0.0)]


def test_engagement_streaks(engagement):
    assert rows(engagement_streaks(engagement)) == [
        (1, D("2022-01-30"), D("2022-02-01"), 3), (1, D("2022-02-03"), D("2022-02-03"), 1),
        (2, D("2021-12-31"), D("2022-01-01"), 2), (2, D("2022-01-09"), D("2022-01-09"), 1), (3, D("2022-10-31"), D("2022-11-01"), 2),
    ]


def test_weekly_retention_cohorts(spark, engagement):
    students = table(spark, "student_info", [
        (1, D("2022-01-05"), None), (2, D("2022-01-09"), None), (2, D("2022-01-09"), None), (3, D("2022-10-24"), None),
    ])
    found = rows(weekly_retention_cohorts(students, engagement))
    assert len(found) == 26 and {row[:3] for row in found} == {(D(week), n, size) for week, size in (("2022-01-03", 2), ("2022-10-24", 1)) for n in range(13)}
    # Student 1 was active 25 to 27 and 29 days after registering, student 2 on the first day, student 3 after a week.
    assert [row for row in found if row[3]] == [
        (D("2022-01-03"), 0, 2, 1, 0.5), (D("2022-01-03"), 3, 2, 1, 0.5), (D("2022-01-03"), 4, 2, 1, 0.5), (D("2022-10-24"), 1, 1, 1, 1.0),
    ]
