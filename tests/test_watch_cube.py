"""Distinct viewers of every selection, against counting them one selection at a time."""

import datetime as dt
import random
from itertools import combinations

from coursepulse.plans.watch_cube import ATTRIBUTES, watch_time_cube


def cube(spark):
    """Made-up viewing of students of which some are unknown, some have no country and some buy."""
    made = random.Random(6)
    countries = {student: made.choice(["DE", "FR", None]) for student in range(12)}
    days = [None, *[dt.date(2022, 1, 1) + dt.timedelta(days=n) for n in range(0, 90, 5)]]
    viewing = [(made.randrange(15), made.randrange(4), made.choice(days), None) for _ in range(300)]
    bought = {student: dt.date(2022, 2, 10) for student in range(0, 15, 3)}
    found = watch_time_cube(
        spark.createDataFrame(viewing, "student_id bigint, course_id bigint, date_watched date, minutes_watched decimal(12,2)"),
        spark.createDataFrame([(s, days[1], c) for s, c in countries.items()], "student_id bigint, date_registered date, student_country string"),
        spark.createDataFrame(
            [(s, s, 0, day, None) for s, day in bought.items()],
            "purchase_id bigint, student_id bigint, purchase_type int, date_purchased date, date_refunded date",
        ),
    )

    def paid(student, day):
        if student not in bought:
            return 0
        return None if day is None else int(bought[student] <= day <= dt.date(2022, 3, 10))

    records = [
        {"student": s, "month": d and d.replace(day=1), "country": countries.get(s), "course_id": c, "paid": paid(s, d)} for s, c, d, _ in viewing
    ]
    return found, records


def test_viewers_of_every_selection(spark):
    found, records = cube(spark)
    expected = {}
    for size in range(5):
        for selection in combinations(ATTRIBUTES, size):
            for record in records:
                key = ("+".join(selection) or "all", *[record[name] if name in selection else None for name in ATTRIBUTES])
                expected.setdefault(key, set()).add(record["student"])
    assert {tuple(row)[:5]: row.viewers for row in found.collect()} == {key: len(students) for key, students in expected.items()}


def test_subtotals_are_not_made_from_students(spark):
    """Rows are multiplied by the 16 selections only after students have been counted."""
    plan = cube(spark)[0]._jdf.queryExecution().optimizedPlan().toString()
    expanded = next(line for line in plan.splitlines() if "Expand" in line)
    assert "student_id" not in expanded
