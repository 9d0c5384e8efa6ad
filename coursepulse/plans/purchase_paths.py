"""How much each course contributes to students becoming buyers.

Students' courses on the way to their first purchase make a Markov chain that ends
in buying or not.  A course's influence is the share of purchases that would be lost
if everyone who comes to it left instead.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.config import DEFAULT_AS_OF
from coursepulse.sources import Tables
from coursepulse.sources.settings import small_tasks

# The chain is solved in memory with one row and column per course.
MAX_COURSES = 2_000


def _influence(counts: np.ndarray) -> np.ndarray:
    """Influence of each course from the numbers of moves between states.

    Rows are the start and the courses, columns the courses, then buying and leaving.
    A walker buys without coming to a course with the chance of buying at all less the chance of
    coming to the course and buying from there.
    """
    chances = counts / counts.sum(axis=1, keepdims=True)
    courses = counts.shape[0] - 1
    between = np.zeros((courses + 1, courses + 1))
    between[:, 1:] = chances[:, :courses]
    visits = np.linalg.inv(np.eye(courses + 1) - between)
    buys = visits @ chances[:, courses]
    comes = visits[0, 1:] / np.diag(visits)[1:]
    return comes * buys[1:] / buys[0] if buys[0] > 0 else np.full(courses, np.nan)


def course_purchase_influence(learning: DataFrame, purchases: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """``(course_id, students, influence)`` for every course on a student's path.

    A path holds the student's viewing days and courses up to the day of the first
    purchase, or to ``as_of`` without one.  The moves are counted on the executors;
    one number per pair of courses reaches the driver.
    """
    spark = learning.sparkSession
    bought = purchases.where(F.col("date_purchased") <= F.lit(as_of)).groupBy("student_id").agg(F.min("date_purchased").alias("bought"))
    visits = (
        learning.where(F.col("date_watched") <= F.lit(as_of)).select("student_id", "date_watched", "course_id").distinct()
        .join(bought, "student_id", "left")
        .where(F.col("bought").isNull() | (F.col("date_watched") <= F.col("bought")))
    )
    path = Window.partitionBy("student_id").orderBy("date_watched", "course_id")
    moves = visits.select(
        "student_id", "course_id", F.col("bought").isNotNull().alias("buys"), F.lead("course_id").over(path).alias("next"),
        (F.row_number().over(path) == 1).alias("first"),
    )
    rows = moves.groupBy("course_id", "next", "buys").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("first").cast("int")).alias("n_first")
    )
    students = visits.groupBy("course_id").agg(F.count_distinct("student_id").alias("students"))
    with small_tasks(learning):
        watched = {row.course_id: row.students for row in students.limit(MAX_COURSES + 1).collect()}
        if len(watched) > MAX_COURSES:
            raise ValueError(f"more than {MAX_COURSES} courses: count them by topic first")
        moved = rows.collect()
    names = sorted(watched)
    place = {name: i for i, name in enumerate(names)}
    counts = np.zeros((len(names) + 1, len(names) + 2))
    for row in moved:
        ends_in = len(names) + (0 if row.buys else 1)
        counts[place[row.course_id] + 1, ends_in if row.next is None else place[row.next]] += row.n
        counts[0, place[row.course_id]] += row.n_first
    found = _influence(counts) if names else []
    influence = [(name, watched[name], None if np.isnan(found[i]) else float(found[i])) for name, i in place.items()]
    return spark.createDataFrame(influence, "course_id bigint, students bigint, influence double")


def run_course_purchase_influence(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return course_purchase_influence(t.student_learning, t.student_purchases)
