"""Distinct learners from stored sketches against exact counts."""

import datetime as dt
import random

from coursepulse.plans.active_learners import daily_learner_sketches, learners_between, rolling_active_learners, run_rolling_active_learners
from coursepulse.sources import Tables
from snapshots import data_dir


def exact_days(tables):
    """Students by day, from both activity tables."""
    days = {}
    for table, date in ((tables.student_learning, "date_watched"), (tables.student_engagement, "date_engaged")):
        for student, day in table.select("student_id", date).distinct().collect():
            if student is not None and day is not None:
                days.setdefault(day, set()).add(student)
    return days


def close(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def between(days, first, last):
    return len(set().union(*[students for day, students in days.items() if first <= day <= last]))


def test_rolling_windows_are_close_to_exact_counts(spark):
    base = data_dir("sf0.01")
    days = exact_days(Tables(spark, base))
    rows = run_rolling_active_learners(spark, base).collect()
    assert len(rows) == 3 * len(days)
    for day, width, estimate in rows:
        assert close(estimate, between(days, day - dt.timedelta(days=width - 1), day)), (day, width)


def test_any_range_is_answered_from_the_sketches(spark):
    tables = Tables(spark, data_dir("odd"))
    days = exact_days(tables)
    sketches = daily_learner_sketches(tables.student_learning, tables.student_engagement).cache()
    made = random.Random(1)
    for _ in range(12):
        first, last = sorted(made.choices(sorted(days), k=2))
        estimate = learners_between(sketches, first, last).first()[0]
        assert close(estimate, between(days, first, last)), (first, last)
    assert learners_between(sketches, dt.date(1990, 1, 1), dt.date(1990, 2, 1)).first()[0] == 0
    assert rolling_active_learners(sketches.where("false")).count() == 0
