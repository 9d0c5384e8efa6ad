"""Tables built from batches: repeated and interrupted writes, updates and folding."""

import os
import tempfile

import pytest

from coursepulse.plans.merges import (
    current_totals,
    merge_student_totals,
    merge_subscription_periods,
    student_totals,
)
from coursepulse.sources.batches import fold_batches, latest_rows, publish, published, read_batches, write_batch
from coursepulse.sources.tables import schema_of


@pytest.fixture
def target():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_latest_row_wins_and_replays_change_nothing(spark, target):
    first = spark.createDataFrame([(1, "a"), (2, "a"), (None, "a")], "k long, v string")
    assert read_batches(spark, target, first.schema).count() == 0
    assert write_batch(first, target, 0)
    assert write_batch(spark.createDataFrame([(2, None), (None, "b"), (3, "b")], first.schema), target, 1)
    assert not write_batch(spark.createDataFrame([(1, "z")], first.schema), target, 1)
    want = sorted([(1, "a"), (2, None), (None, "b"), (3, "b")], key=str)
    assert rows(latest_rows(read_batches(spark, target, first.schema), ["k"])) == want
    fold_batches(spark, target, first.schema, lambda batches: latest_rows(batches, ["k"]))
    assert read_batches(spark, target, first.schema).count() == 4
    assert not write_batch(first, target, 0)
    assert write_batch(spark.createDataFrame([(1, "c")], first.schema), target, 2)
    assert (1, "c") in rows(latest_rows(read_batches(spark, target, first.schema), ["k"]))


def test_interrupted_write_is_invisible(spark, target):
    df = spark.createDataFrame([(1, "a")], "k long, v string")
    write_batch(df, target, 5)
    folder, = [path for path, _, files in os.walk(target) if "_SUCCESS" in files]
    os.rename(f"{folder}/_SUCCESS", f"{folder}/_stopped")
    assert read_batches(spark, target, df.schema).count() == 0
    assert write_batch(df, target, 5)
    assert rows(read_batches(spark, target, df.schema)) == [(1, "a", 5)]


def test_published_shows_the_last_run_alone(spark, target):
    df = spark.range(3).toDF("id")
    publish(df, target)
    assert rows(publish(df.where("id > 0"), target)) == [(1,), (2,)]
    assert published(spark, target, df.schema).count() == 2


def test_merge_updates_refunds(spark, target):
    from datetime import date

    # Made-up purchases: the second export knows a refund of purchase 1 and a new purchase 2.
    schema = schema_of("student_purchases")
    old = spark.createDataFrame([(1, 7, 0, date(2022, 1, 31), None)], schema)
    new = spark.createDataFrame([(1, 7, 0, date(2022, 1, 31), date(2022, 2, 2)), (2, 7, 1, date(2022, 3, 1), None)], schema)
    merge_subscription_periods(old, target, 1)
    for _ in range(2):
        got = merge_subscription_periods(new, target, 2)
        assert rows(got) == [(1, 7, 0, date(2022, 1, 31), date(2022, 2, 2)), (2, 7, 1, date(2022, 3, 1), date(2022, 6, 1))]


def test_totals_add_up_over_batches_and_folds(spark, target):
    from datetime import date
    from decimal import Decimal

    schema = schema_of("student_learning")
    first = spark.createDataFrame([(1, 5, date(2022, 1, 1), Decimal("1.50")), (2, 5, None, None)], schema)
    second = spark.createDataFrame([(1, 6, date(2022, 2, 1), Decimal("2.00"))], schema)
    merge_student_totals(first, target, 1)
    fold_batches(spark, target, student_totals(first).schema, current_totals)
    for _ in range(2):
        got = merge_student_totals(second, target, 2)
        assert rows(got) == [(1, Decimal("3.50"), 2, date(2022, 2, 1)), (2, None, 1, None)]
