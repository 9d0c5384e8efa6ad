"""Course-pair products, clusters and transition rank against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duck_rows
from snapshots import data_dir
from coursepulse.operators.cooccurrence import pair_products
from coursepulse.plans.course_graph import (
    course_co_watch_pairs,
    course_cowatch_components,
    course_transition_rank,
)
from coursepulse.sources import Tables

BRUTE_PAIRS = """
WITH watched AS (SELECT DISTINCT student_id, course_id FROM student_learning WHERE student_id IS NOT NULL)
SELECT a.course_id, b.course_id, COUNT(*)
FROM watched a JOIN watched b ON a.student_id = b.student_id AND a.course_id <= b.course_id
GROUP BY 1, 2
"""

BRUTE_FIRSTS = """
SELECT student_id, course_id, MIN(date_watched) AS first_watched
FROM student_learning
WHERE date_watched IS NOT NULL AND student_id IS NOT NULL
GROUP BY 1, 2
ORDER BY student_id, first_watched, course_id
"""


def test_pair_counts_match_self_join(spark):
    base = data_dir("odd")
    got = pair_products(Tables(spark, base).student_learning, "student_id", "course_id")
    _, want = duck_rows(base, BRUTE_PAIRS)
    assert sorted((a, b, int(d)) for a, b, d in got.collect()) == sorted(want)


def test_block_path_equals_single_matrix(spark):
    learning = Tables(spark, data_dir("sf0.001")).student_learning
    one = pair_products(learning, "student_id", "course_id", value="minutes_watched")
    blocks = pair_products(learning, "student_id", "course_id", value="minutes_watched", block=7)
    a = {(r[0], r[1]): r[2] for r in one.collect()}
    b = {(r[0], r[1]): r[2] for r in blocks.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) <= 1e-6 * max(1.0, abs(a[k])) for k in a)


def test_heavy_account_counts_once(spark):
    # Made-up viewing: student 1 repeats one course many times.
    rows = [(1, 10, None, 1.0)] * 500 + [(1, 11, None, 2.0), (2, 10, None, 1.0), (2, 11, None, None)]
    df = spark.createDataFrame(rows, "student_id bigint, course_id bigint, date_watched date, minutes_watched double")
    got = {(r.course_a, r.course_b): (r.both_students, r.lift) for r in course_co_watch_pairs(df, 1).collect()}
    assert got == {(10, 11): (2, 1.0)}


@pytest.mark.parametrize("snapshot,least", [("sf0.001", 3), ("odd", 2)])
def test_components_match_union_find(spark, snapshot, least):
    base = data_dir(snapshot)
    _, pairs = duck_rows(base, BRUTE_PAIRS)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, n in pairs:
        if a < b and n >= least:
            parent.setdefault(a, a)
            parent.setdefault(b, b)
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    want = sorted((node, min(m), len(m)) for m in members.values() for node in m)
    got = course_cowatch_components(Tables(spark, base).student_learning, least)
    assert sorted(tuple(r) for r in got.collect()) == want


@pytest.mark.parametrize("snapshot", ["sf0.001", "odd"])
def test_transition_rank_matches_power_iteration(spark, snapshot):
    base = data_dir(snapshot)
    _, firsts = duck_rows(base, BRUTE_FIRSTS)
    weights = {}
    for (s1, c1, _), (s2, c2, _) in zip(firsts, firsts[1:]):
        if s1 == s2:
            weights[(c1, c2)] = weights.get((c1, c2), 0) + 1
    nodes = sorted({c for edge in weights for c in edge})
    pos = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), w in weights.items():
        m[pos[a], pos[b]] = w
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        follow = np.zeros(n)
        has = out > 0
        follow = (r[has] / out[has]) @ m[has]
        r = (1 - 0.85) / n + 0.85 * (follow + r[~has].sum() / n)
    got = {row.course_id: (row.score, row.in_weight) for row in course_transition_rank(
        Tables(spark, base).student_learning).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(s for s, _ in got.values()) - 1.0) < 1e-9
    for c in nodes:
        assert abs(got[c][0] - r[pos[c]]) < 1e-9
        assert got[c][1] == int(m[:, pos[c]].sum())


def test_pairs_are_ordered_and_thresholded(spark):
    got = course_co_watch_pairs(Tables(spark, data_dir("sf0.001")).student_learning, 2)
    assert got.where(F.col("course_a") >= F.col("course_b")).count() == 0
    assert got.where(F.col("both_students") < 2).count() == 0
