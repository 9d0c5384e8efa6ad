"""The jobs that run one operator each, on the hand-worked tables."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from coursepulse.catalog import JOBS
from coursepulse.sources.tables import schema_of
from test_hand_worked import INPUTS

D = dt.date.fromisoformat
CUTOFF = D("2022-10-31")

EXPECTED = {
    "derive_periods": ("purchase_id, date_start, date_end", [
        (101, D("2022-01-31"), D("2022-02-28")), (102, D("2022-02-28"), D("2022-03-28")),
        (103, D("2022-08-31"), D("2022-11-30")), (104, D("2022-03-10"), D("2022-03-10")),
        (105, D("2022-04-10"), None), (106, D("2022-11-05"), D("2023-11-05")),
        (107, D("2022-02-01"), D("2022-03-15")), (108, D("2020-01-31"), D("2020-02-29")),
    ]),
    "flag_in_period": ("exam_attempt_id, paid", [(1, 1), (2, 1), (3, 0), (4, 0), (5, 0), (6, 0), (7, 0)]),
    "conversion_window": ("student_id, date_registered, window_end, converted", [
        (1, D("2022-01-01"), D("2022-01-31"), 1), (2, D("2022-01-10"), CUTOFF, 0), (3, D("2022-02-01"), CUTOFF, 0),
        (4, D("2022-03-01"), D("2022-03-10"), 1), (5, D("2022-04-01"), D("2022-04-10"), 1),
        (6, D("2022-05-01"), D("2022-11-05"), 1), (7, D("2022-01-15"), D("2022-02-01"), 1),
    ]),
    "sum_in_window": ("student_id, minutes_in_window", [
        (1, Decimal("62.00")), (2, Decimal("5.01")), (3, Decimal("0.00")), (4, Decimal("7.00")),
        (5, Decimal("6001.01")), (6, Decimal("0.00")), (7, Decimal("0.00")),
    ]),
    "bucketize": ("student_id, total_minutes, buckets", [
        (1, Decimal("62.00"), "(60, 70]"), (2, Decimal("105.01"), "(100, 110]"), (4, Decimal("7.00"), "(5, 10]"),
        (5, Decimal("6001.01"), "6000+"), (6, Decimal("30.00"), "(25, 30]"),
    ]),
    "funnel_counts": ("exam_category, attempts, examinees, passes, course_exam_attempts, final_exam_attempts", [
        (1, 1, 1, 1, 0, 0), (2, 3, 3, 2, 3, 0), (3, 2, 2, 1, 0, 2),
    ]),
    "stages_to_rows": ("exam_category, action, count", [
        (1, "attempts", 1), (1, "course exam attempts", 0), (1, "examinees", 1), (1, "final exam attempts", 0), (1, "passes", 1),
        (2, "attempts", 3), (2, "course exam attempts", 3), (2, "examinees", 3), (2, "final exam attempts", 0), (2, "passes", 2),
        (3, "attempts", 2), (3, "course exam attempts", 0), (3, "examinees", 2), (3, "final exam attempts", 2), (3, "passes", 1),
    ]),
}


@pytest.fixture(scope="module")
def base(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in INPUTS.items():
        spark.createDataFrame(rows, schema_of(name)).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", EXPECTED)
def test_operator_job(spark, base, name):
    columns, want = EXPECTED[name]
    assert sorted(tuple(r) for r in JOBS[name](spark, base).select(*columns.split(", ")).collect()) == want
