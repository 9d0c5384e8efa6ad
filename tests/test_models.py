"""Predictive jobs: labels against brute force, output laws and held-out quality."""

import glob
import os
import tempfile
from collections import Counter

import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from compare import duck_rows
from snapshots import data_dir
from coursepulse.plans import models
from coursepulse.sources import Tables

RENEWAL_LABELS = """
WITH p AS (
    SELECT DISTINCT ON (purchase_id) purchase_id, student_id, date_purchased,
           COALESCE(date_refunded,
                    CAST(date_purchased + CASE purchase_type WHEN 0 THEN INTERVAL 1 MONTH
                                                             WHEN 1 THEN INTERVAL 3 MONTH
                                                             WHEN 2 THEN INTERVAL 12 MONTH END AS DATE)) AS date_end
    FROM student_purchases
)
SELECT a.purchase_id, a.student_id,
       CASE WHEN EXISTS (
           SELECT 1 FROM student_purchases b
           WHERE b.student_id = a.student_id AND b.date_purchased > a.date_purchased
             AND b.date_purchased <= a.date_end + INTERVAL 30 DAY) THEN 1 ELSE 0 END AS renewed
FROM p a
WHERE a.date_end IS NOT NULL AND a.date_end <= DATE '2022-09-30'
"""


@pytest.fixture(scope="module")
def outdir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def read_metrics(spark, folder):
    return {r.metric: r.value for r in spark.read.parquet(os.path.join(folder, "metrics")).collect()}


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_renewal_labels_and_quality(spark, snapshot, outdir):
    base = data_dir(snapshot)
    t = Tables(spark, base)
    folder = os.path.join(outdir, f"renewal-{snapshot}")
    got = models.renewal_prediction(t.student_purchases, t.student_learning, t.student_engagement, folder)
    assert got.columns == ["purchase_id", "student_id", "renewed", "renewal_probability"]
    rows = got.collect()
    _, want = duck_rows(base, RENEWAL_LABELS)
    assert sorted((r.purchase_id, r.student_id, r.renewed) for r in rows) == sorted(want)
    assert all(0.0 <= r.renewal_probability <= 1.0 for r in rows)
    assert read_metrics(spark, folder)["held_out_auc"] > 0.5
    assert glob.glob(os.path.join(folder, "model", "*"))


def test_exam_pass_scores_every_known_attempt(spark, outdir):
    base = data_dir("odd")
    t = Tables(spark, base)
    folder = os.path.join(outdir, "exam")
    got = models.exam_pass_prediction(t.student_exams, t.exam_info, t.student_learning, folder)
    _, want = duck_rows(
        base,
        "SELECT DISTINCT exam_attempt_id FROM student_exams "
        "WHERE date_exam_completed IS NOT NULL AND exam_passed IN (0, 1)",
    )
    rows = got.collect()
    assert sorted(r.exam_attempt_id for r in rows) == sorted(w[0] for w in want)
    assert all(0.0 <= r.pass_probability <= 1.0 for r in rows)
    assert "held_out_auc" in read_metrics(spark, folder)


def test_exam_history_uses_only_earlier_attempts(spark):
    # Made-up attempts: one student sits exam 1 three times, passing the second.
    attempts = spark.createDataFrame(
        [(1, 7, 1, 0, "2022-01-01"), (2, 7, 1, 1, "2022-01-05"), (3, 7, 1, 1, "2022-01-09")],
        "exam_attempt_id bigint, student_id bigint, exam_id bigint, exam_passed int, date_exam_completed string",
    ).withColumn("date_exam_completed", F.to_date("date_exam_completed"))
    exams = spark.createDataFrame([(1, 2, 100)], "exam_id bigint, exam_category int, course_id bigint")
    learning = spark.createDataFrame(
        [(7, 100, "2022-01-03", 10.0), (7, 100, "2022-01-09", 99.0)],
        "student_id bigint, course_id bigint, date_watched string, minutes_watched double",
    ).withColumn("date_watched", F.to_date("date_watched"))
    got = {r.exam_attempt_id: r for r in models.exam_pass_features(attempts, exams, learning).collect()}
    assert [got[i].earlier_attempts for i in (1, 2, 3)] == [0, 1, 2]
    assert [got[i].earlier_passes_this_exam for i in (1, 2, 3)] == [0, 0, 1]
    assert [got[i].minutes_before for i in (1, 2, 3)] == [0.0, 10.0, 10.0]


def test_segments_cover_every_student(spark, outdir):
    base = data_dir("odd")
    t = Tables(spark, base)
    got = models.learner_segments(
        t.student_info, t.student_learning, t.student_engagement, t.student_exams, t.student_purchases,
        os.path.join(outdir, "segments"),
    )
    rows = got.collect()
    students = t.student_info.select("student_id").distinct().count()
    assert len(rows) == students == len({r.student_id for r in rows})
    sizes = Counter(r.segment for r in rows)
    assert set(sizes) <= set(range(models.SEGMENTS))
    assert len(sizes) > 1 and min(sizes.values()) > 1


def test_recommendations_laws(spark, outdir):
    base = data_dir("sf0.01")
    t = Tables(spark, base)
    folder = os.path.join(outdir, "reco")
    recs = models.course_recommendations(t.student_learning, t.course_info, folder)
    rows = recs.collect()
    train = t.student_learning.where(F.col("date_watched") <= F.lit(models.RECO_TRAIN_LAST))
    seen = {(r.student_id, r.course_id) for r in train.select("student_id", "course_id").distinct().collect()}
    learners = {r.student_id for r in train.select("student_id").distinct().collect()}
    catalog = {r.course_id for r in t.course_info.select("course_id").collect()}
    per_student = {}
    for r in rows:
        per_student.setdefault(r.student_id, []).append((r.rank, r.course_id))
        assert (r.student_id, r.course_id) not in seen
        assert r.course_id in catalog
    # Everyone with an unseen catalog course gets a list; a student who has
    # seen the whole catalog has nothing left to recommend.
    exhausted = {s for s in learners if all((s, c) in seen for c in catalog)}
    assert set(per_student) == learners - exhausted
    for lst in per_student.values():
        assert sorted(k for k, _ in lst) == list(range(1, len(lst) + 1))
        assert len({c for _, c in lst}) == len(lst) <= 10
    m = read_metrics(spark, folder)
    assert m["held_out_recall"] >= m["popularity_recall"]
    assert ALSModel.load(os.path.join(folder, "model")).rank == 8
    # Lists are made and stored whole, so that the work grows with students, not with candidates.
    assert spark.read.parquet(os.path.join(folder, "popularity_lists")).count() == len(learners)


def test_model_suggests_its_best_unseen_courses(spark, outdir):
    rows = [(student, course, 1.0 + (student * course) % 5) for student in range(40) for course in range(12) if (student + course * course) % 3]
    histories = spark.createDataFrame(rows, "student_id bigint, course_id bigint, strength double").groupBy("student_id").agg(
        F.collect_list(F.struct("course_id", "strength")).alias("train")
    ).unionByName(spark.sql("SELECT 99L AS student_id, CAST(array() AS array<struct<course_id: bigint, strength: double>>) AS train"))
    fitted = models._fit_als(histories, "train", os.path.join(outdir, "suggest"))
    model, users, items = fitted
    students = {r.user: r.student_id for r in users.collect()}
    courses = {r.item: r.course_id for r in items.collect()}
    seen = {(student, course) for student, course, _ in rows}
    ratings = {}
    for row in model.recommendForAllUsers(12).collect():
        student = students[row.user]
        ratings[student] = {courses[r.item]: r.rating for r in row.recommendations if (student, courses[r.item]) not in seen}
    found = {r.student_id: r.suggested for r in models._with_model_courses(fitted, histories, "train", 3).collect()}
    assert found.pop(99) == [] and set(found) == set(ratings)
    for student, suggested in found.items():
        best = sorted(ratings[student].values(), reverse=True)[:3]
        assert [ratings[student][course] for course in suggested] == pytest.approx(best, abs=1e-5)


def test_lists_follow_the_model_where_it_recalls_more(spark, outdir):
    # Made-up students of two kinds, each with 20 courses of its own.
    rows = []
    for student in range(60):
        courses = [20 * (student % 2) + (7 * place + student) % 20 for place in range(17)]
        rows += [(student, course, f"2022-{8 if i < 12 else 9 if i < 15 else 10:02d}-10", 30.0) for i, course in enumerate(courses)]
    learning = spark.createDataFrame(rows, "student_id bigint, course_id bigint, date_watched string, minutes_watched double").withColumn(
        "date_watched", F.to_date("date_watched")
    )
    folder = os.path.join(outdir, "two-kinds")
    recs = models.course_recommendations(learning, spark.range(45).withColumnRenamed("id", "course_id"), folder).collect()
    recalls = read_metrics(spark, folder)
    assert recalls["uses_als"] == 1 and recalls["held_out_recall"] == 1 > recalls["popularity_recall"]
    trained = {(student, course) for student, course, day, _ in rows if day < "2022-10"}
    assert len(recs) == len({(r.student_id, r.course_id) for r in recs} - trained) == 600
    # The five courses of the student's kind that are left come first.
    assert all(r.course_id // 20 == r.student_id % 2 for r in recs if r.rank <= 5)


def test_large_ids_get_small_numbers(spark):
    ids = spark.range(5000).select((F.col("id") * 2**40).alias("student_id"))
    numbers = [r.user for r in models._numbered(ids.unionAll(ids), "user").collect()]
    assert len(numbers) == len(set(numbers)) == 5000 and max(numbers) < 100_000
