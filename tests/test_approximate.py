"""Approximate figures stay within their error bounds of the exact ones."""

import math

import pytest

from compare import duck_rows
from snapshots import data_dir
from coursepulse.plans import approximate
from coursepulse.sources import Tables


def within(estimate, exact, rel=0.05, small=40, slack=2):
    if exact < small:
        return abs(estimate - exact) <= slack
    return abs(estimate - exact) <= rel * exact


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_daily_engaged_students(spark, snapshot):
    base = data_dir(snapshot)
    got = {r[0]: r[1] for r in approximate.approx_daily_engaged_students(
        Tables(spark, base).student_engagement).collect()}
    _, exact = duck_rows(base, "SELECT date_engaged, COUNT(DISTINCT student_id) FROM student_engagement GROUP BY 1")
    assert set(got) == {d for d, _ in exact}
    assert all(within(got[d], n) for d, n in exact)


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_course_viewers_monthly(spark, snapshot):
    base = data_dir(snapshot)
    got = {(r[0], r[1]): r[2] for r in approximate.approx_course_viewers_monthly(
        Tables(spark, base).student_learning).collect()}
    _, exact = duck_rows(
        base,
        "SELECT course_id, DATE_TRUNC('month', date_watched)::DATE, COUNT(DISTINCT student_id) "
        "FROM student_learning WHERE date_watched IS NOT NULL GROUP BY 1, 2",
    )
    assert set(got) == {(c, m) for c, m, _ in exact}
    assert all(within(got[(c, m)], n) for c, m, n in exact)


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_minutes_quantiles_rank_error(spark, snapshot):
    base = data_dir(snapshot)
    _, values = duck_rows(
        base,
        "SELECT course_id, CAST(minutes_watched AS DOUBLE) FROM student_learning "
        "WHERE minutes_watched IS NOT NULL ORDER BY 1, 2",
    )
    per_course = {}
    for c, v in values:
        per_course.setdefault(c, []).append(v)
    got = approximate.approx_watch_minutes_quantiles(Tables(spark, base).student_learning).collect()
    assert {r.course_id for r in got} == set(per_course)
    for r in got:
        vals = per_course[r.course_id]
        n = len(vals)
        assert r.records == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            want = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, (r.course_id, est)
            assert min(abs(k - want) for k in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_top_courses(spark, snapshot):
    base = data_dir(snapshot)
    got = approximate.approx_top_courses(Tables(spark, base).student_learning).collect()
    _, exact = duck_rows(base, "SELECT course_id, COUNT(*) FROM student_learning GROUP BY 1 ORDER BY 2 DESC, 1")
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    assert [(r.course_id, r.approx_records) for r in got] == [tuple(e) for e in exact[:20]]
