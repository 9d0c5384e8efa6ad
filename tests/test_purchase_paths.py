"""Influence of courses on first purchases, against chains worked out by hand and by repeated steps."""

import datetime as dt

import numpy as np
import pytest

from coursepulse.plans.purchase_paths import _influence, course_purchase_influence


def day(n):
    return dt.date(2022, 3, 1) + dt.timedelta(days=n)


def test_a_hand_worked_chain(spark):
    # Made-up paths: 1 -> 2 -> bought, 1 -> not bought, 2 -> bought, 3 -> not bought.
    learning = [(1, 1, day(0)), (1, 1, day(0)), (1, 2, day(1)), (1, 3, day(9)), (2, 1, day(0)), (3, 2, day(4)), (4, 3, day(2)), (5, 3, None)]
    purchases = [(1, day(1)), (1, day(8)), (3, day(30)), (4, dt.date(2023, 1, 1)), (9, day(0))]
    found = course_purchase_influence(
        spark.createDataFrame(learning, "student_id bigint, course_id bigint, date_watched date"),
        spark.createDataFrame(purchases, "student_id bigint, date_purchased date"),
    )
    # Half of the walkers come to 1, half of those go on to 2, and 2 always ends in buying: p = 1/4 + 1/4.
    assert {row.course_id: (row.students, round(row.influence, 12)) for row in found.collect()} == {1: (2, 0.5), 2: (2, 1.0), 3: (1, 0.0)}


def test_removing_a_course_step_by_step():
    made = np.random.default_rng(1)
    counts = made.integers(0, 5, (7, 8)).astype(float)
    counts[0, 6:] = 0
    counts[1:, 7] += 1
    chances = counts / counts.sum(axis=1, keepdims=True)

    def buys(without=None):
        at, bought = np.eye(7)[0], 0.0
        for _ in range(2000):
            moved = at @ chances
            bought += moved[6]
            at = np.concatenate([[0], moved[:6]])
            if without is not None:
                at[without + 1] = 0
        return bought

    assert _influence(counts) == pytest.approx([1 - buys(course) / buys() for course in range(6)])


def test_nobody_bought(spark):
    learning = spark.createDataFrame([(1, 1, day(0))], "student_id bigint, course_id bigint, date_watched date")
    purchases = spark.createDataFrame([], "student_id bigint, date_purchased date")
    assert [tuple(row) for row in course_purchase_influence(learning, purchases).collect()] == [(1, 1, None)]
    assert course_purchase_influence(learning.where("false"), purchases).count() == 0
