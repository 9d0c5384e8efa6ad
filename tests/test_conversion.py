"""Conversion scores: the right students and labels, and a better ranking than newest first."""

import tempfile

from compare import duck_rows
from snapshots import data_dir
from coursepulse.plans.conversion import MONTH_ENDS, conversion_prediction, conversion_rows
from coursepulse.sources import Tables

OPEN_STUDENTS = """
SELECT DISTINCT student_id, CAST(student_id IN (
    SELECT student_id FROM student_purchases WHERE date_purchased BETWEEN '2022-10-01' AND '2022-10-31') AS INTEGER)
FROM student_info WHERE date_registered <= '2022-09-30'
  AND student_id NOT IN (SELECT student_id FROM student_purchases WHERE date_purchased <= '2022-09-30')
"""


def test_scores_every_open_student(spark):
    base = data_dir("odd")
    t = Tables(spark, base)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    rows = conversion_prediction(t.student_info, t.student_purchases, t.student_learning, t.student_engagement, folder).collect()
    assert sorted((r.student_id, r.converted) for r in rows) == sorted(duck_rows(base, OPEN_STUDENTS)[1])
    assert all(0 <= r.conversion_probability <= 1 for r in rows)
    metrics = dict(spark.read.parquet(f"{folder}/metrics").collect())
    assert metrics["auc"] >= metrics["newest_first_auc"]


def test_month_ends_are_not_shuffled(spark):
    t = Tables(spark, data_dir("odd"))
    rows = conversion_rows(t.student_info, t.student_purchases, t.student_learning, t.student_engagement, MONTH_ENDS)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert shuffled and not [line for line in shuffled if "as_of#" in line]
