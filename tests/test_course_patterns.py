"""Course sets, paths and matching histories against listing all of them."""

import datetime as dt
import random
from itertools import combinations, permutations

from coursepulse.operators.frequent_paths import frequent_paths
from coursepulse.plans.course_patterns import course_learning_paths, frequent_course_sets, matching_course_histories
from coursepulse.sources import Tables
from snapshots import data_dir

SCHEMA = "student_id bigint, course_id bigint, date_watched date"


def viewing(made, students=60, courses=7):
    rows = []
    for student in range(students):
        for course in made.sample(range(courses), made.randrange(1, courses)):
            day = dt.date(2022, 1, 1) + dt.timedelta(days=made.randrange(5) + course)
            rows += [(student, course, day), (student, course, made.choice([None, day + dt.timedelta(days=3)]))]
    return rows


def test_frequent_sets_match_enumeration(spark):
    rows = viewing(random.Random(1))
    watched = {}
    for student, course, _ in rows:
        watched.setdefault(student, set()).add(course)
    expected = {}
    for size in range(3, 8):
        for courses in combinations(range(7), size):
            n = sum(set(courses) <= held for held in watched.values())
            if 20 * n >= len(watched):
                expected[courses] = (n, n / len(watched))
    found = frequent_course_sets(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(row.courses): (row.students, row.student_share) for row in found} == expected and len(found) == len(expected)


def test_learning_paths_match_enumeration(spark):
    rows = viewing(random.Random(2)) + [(99, 1, None)]
    first = {}
    for student, course, day in rows:
        if day:
            held = first.setdefault(student, {})
            held[course] = min(day, held.get(course, day))
    expected = {}
    for size in range(3, 7):
        for path in permutations(range(7), size):
            n = sum(all(c in held for c in path) and all(held[a] < held[b] for a, b in zip(path, path[1:])) for held in first.values())
            if n and 50 * n >= len(first):
                expected[path] = (n, n / len(first))
    found = course_learning_paths(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(row.path): (row.students, row.student_share) for row in found} == expected and len(found) == len(expected)


def test_matching_histories_on_a_snapshot(spark):
    learning = Tables(spark, data_dir("sf0.001")).student_learning
    courses = {}
    for student, course in learning.select("student_id", "course_id").distinct().collect():
        courses.setdefault(student, set()).add(course)

    def similarity(a, b):
        return len(courses[a] & courses[b]) / len(courses[a] | courses[b])

    by_size = sorted(courses, key=lambda student: len(courses[student]))
    best = dict.fromkeys(courses, 0.0)
    for i, a in enumerate(by_size):
        for b in by_size[i + 1 :]:
            if len(courses[b]) * 0.8 > len(courses[a]):
                break
            both = similarity(a, b)
            best[a], best[b] = max(best[a], both), max(best[b], both)
    rows = matching_course_histories(learning).collect()
    assert len({row.student_id for row in rows}) == len(rows)
    for row in rows:
        assert row.match_id != row.student_id and row.courses == len(courses[row.student_id])
        assert row.similarity == similarity(row.student_id, row.match_id) >= 0.8
    found = {row.student_id for row in rows}
    near = [student for student, s in best.items() if 0.8 <= s < 1]
    assert {student for student, s in best.items() if s == 1} <= found
    assert len(set(near) - found) <= max(2, len(near) / 10)


def test_many_similar_histories_still_find_a_partner(spark):
    made = random.Random(3)
    rows = [(student, course, None) for student in range(400) for course in set(range(40)) - set(made.sample(range(40), 3))]
    assert matching_course_histories(spark.createDataFrame(rows, SCHEMA)).count() >= 380


def test_long_histories_are_matched_without_moving_them_to_every_bucket(spark):
    made = random.Random(5)
    rows = []
    for pair in range(40):
        courses = made.sample(range(2000), made.randrange(20, 300))
        changed = len(courses) // 10
        rows += [(2 * pair, course, None) for course in courses]
        rows += [(2 * pair + 1, course, None) for course in courses[changed:] + list(range(2000, 2000 + changed // 2))]
    found = matching_course_histories(spark.createDataFrame(rows, SCHEMA))
    assert {row.student_id: row.match_id for row in found.collect()} == {student: student ^ 1 for student in range(80)}
    windows = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Window [" in line]
    assert windows and not any("items" in line for line in windows)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for find in (frequent_course_sets, course_learning_paths, matching_course_histories):
        assert find(none).count() == 0


def test_paths_are_exact_across_blocks(spark):
    rows = viewing(random.Random(4), students=300, courses=6)
    taken = spark.createDataFrame(rows, SCHEMA).where("date_watched IS NOT NULL").selectExpr(
        "student_id AS owner", "course_id AS item", "CAST(unix_date(date_watched) AS bigint) AS place"
    )
    whole = sorted(frequent_paths(taken, 8, 2).collect())
    assert len(whole) > 5 and sorted(frequent_paths(taken, 8, 2, block_rows=60).collect()) == whole
