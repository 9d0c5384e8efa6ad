"""Months of the snapshot table can be replaced one at a time."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from coursepulse.plans.month_snapshots import student_month_snapshots, write_snapshots
from coursepulse.sources import Tables
from snapshots import data_dir

JUNE = (dt.date(2022, 6, 1), dt.date(2022, 6, 30))


def test_one_month_is_replaced_and_the_others_stay(spark):
    tables, path = Tables(spark, data_dir("odd")), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {(row.student_id, row.month): row for row in write_snapshots(student_month_snapshots(tables), path, 0).collect()}
    june = student_month_snapshots(tables, months=JUNE)
    assert {(row.student_id, row.month): row for row in june.collect()} == {key: row for key, row in first.items() if key[1] == JUNE[1]}
    after = write_snapshots(june.withColumn("courses", F.lit(-1).cast("bigint")), path, 1).collect()
    assert len(after) == len(first)
    assert all((row.courses == -1) == (row.month == JUNE[1]) for row in after)
    assert all(row == first[row.student_id, row.month] for row in after if row.month != JUNE[1])
