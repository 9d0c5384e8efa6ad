"""Resampled intervals of conversion rates against the normal approximation."""

import datetime as dt
import math
import random

from coursepulse.plans.conversion_intervals import conversion_rate_intervals


def test_intervals_are_close_to_the_analytic_ones_and_stable(spark):
    made = random.Random(4)
    months = {dt.date(2022, 1, 1): (3000, 0.2), dt.date(2022, 2, 1): (500, 0.5), dt.date(2022, 3, 1): (40, 0.0)}
    students, purchases = [], []
    for month, (size, rate) in months.items():
        for _ in range(size):
            students.append((len(students), month + dt.timedelta(days=made.randrange(28))))
            if made.random() < rate:
                purchases += [(students[-1][0], dt.date(2022, 5, 1))] * 2
    people = spark.createDataFrame(students + students[:50], "student_id bigint, date_registered date")
    bought = spark.createDataFrame([*purchases, (3530, dt.date(2023, 1, 1))], "student_id bigint, date_purchased date")
    found = {row.month: row for row in conversion_rate_intervals(people, bought).collect()}
    for month, (size, _) in months.items():
        row = found[month]
        assert row.students == size and row.rate == row.converted / size
        half = 1.96 * math.sqrt(row.rate * (1 - row.rate) / size)
        assert abs(row.low - (row.rate - half)) <= 0.3 * half and abs(row.high - (row.rate + half)) <= 0.3 * half
    again = conversion_rate_intervals(people.repartition(7), bought.repartition(3)).collect()
    assert {row.month: row for row in again} == found
