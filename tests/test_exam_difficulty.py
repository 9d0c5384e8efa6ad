"""Exam difficulties against a plain descent over all abilities and difficulties at once."""

import tempfile

import numpy as np

from coursepulse.plans.exam_difficulty import exam_difficulty

ATTEMPTS = "exam_attempt_id long, student_id long, exam_id long, exam_passed int"


def brute_force(rows):
    students, exams = (sorted({row[i] for row in rows}) for i in (1, 2))
    s, e = (np.array([names.index(row[i]) for row in rows]) for names, i in ((students, 1), (exams, 2)))
    passed = np.array([float(row[3] == 1) for row in rows])
    ability, difficulty = np.zeros(len(students)), np.zeros(len(exams))
    for _ in range(20_000):
        gap = 1 / (1 + np.exp(difficulty[e] - ability[s])) - passed
        ability, difficulty = (
            ability - 0.02 * (ability + np.bincount(s, gap, len(students))),
            difficulty - 0.02 * (difficulty - np.bincount(e, gap, len(exams))),
        )
    return dict(zip(exams, 1 / (1 + np.exp(difficulty))))


def test_matches_a_joint_descent(spark):
    # Made-up attempts: student 0 sits exams very often, exam 3 is always passed, exam 4 never.
    rng = np.random.default_rng(1)
    rows = [(i, int(s), int(e), int(e == 3 or (e != 4 and rng.random() < 0.2 + 0.1 * (s % 5))))
            for i, (s, e) in enumerate(zip(rng.integers(0, 20, 200) * rng.integers(0, 2, 200), rng.integers(1, 7, 200)))]
    odd = [(900, 1, 1, None), (901, 1, 99, 1)]  # no outcome; an exam outside the catalog
    exams = spark.createDataFrame([(e, 2) for e in range(1, 9)], "exam_id long, exam_category int")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = exam_difficulty(spark.createDataFrame(rows + odd, ATTEMPTS), exams, folder).collect()
    want = brute_force(rows)
    assert {r.exam_id: r.attempts for r in got} == {e: sum(row[2] == e for row in rows) for e in want}
    assert all(abs(r.fair_pass_rate / want[r.exam_id] - 1) < 1e-3 for r in got)


def test_no_attempts(spark):
    exams = spark.createDataFrame([(1,)], "exam_id long")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert exam_difficulty(spark.createDataFrame([], ATTEMPTS), exams, folder).collect() == []
