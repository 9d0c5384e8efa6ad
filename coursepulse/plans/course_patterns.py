"""Which courses students take together, in which order, and who takes the same ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators.frequent_paths import frequent_paths
from coursepulse.operators.similar_sets import match_similar_sets
from coursepulse.sources import Tables

# Share of all students, one in so many, that makes a set or a path of courses frequent.
SETS_ONE_IN = 20
PATHS_ONE_IN = 50
SHORTEST = 3


def course_histories(learning: DataFrame) -> DataFrame:
    """``(student_id, courses)``: each student's courses, ascending."""
    return learning.groupBy("student_id").agg(F.sort_array(F.collect_set("course_id")).alias("courses"))


def frequent_course_sets(learning: DataFrame, one_in: int = SETS_ONE_IN) -> DataFrame:
    """All sets of three or more courses that at least one student in ``one_in`` watched.

    A set is the path through its courses in the order of their ids.
    """
    watched = learning.select(F.col("student_id").alias("owner"), F.col("course_id").alias("item"), F.col("course_id").alias("place"))
    return frequent_paths(watched, one_in, SHORTEST).toDF("courses", "students", "student_share")


def course_learning_paths(learning: DataFrame, one_in: int = PATHS_ONE_IN) -> DataFrame:
    """All orders in which at least one student in ``one_in`` took up three or more courses.

    A course counts on the first day it was watched.  Courses first watched on one
    day have no order.
    """
    dated = learning.where("date_watched IS NOT NULL")
    taken = dated.select(F.col("student_id").alias("owner"), F.col("course_id").alias("item"), F.unix_date("date_watched").cast("bigint").alias("place"))
    return frequent_paths(taken, one_in, SHORTEST).toDF("path", "students", "student_share")


def matching_course_histories(learning: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Students whose courses are nearly those of another student, with one such student."""
    found = match_similar_sets(course_histories(learning), "student_id", "courses", min_similarity)
    return found.select("student_id", F.size("courses").cast("bigint").alias("courses"), F.col("match").alias("match_id"), "similarity")


def run_frequent_course_sets(spark: SparkSession, base: str) -> DataFrame:
    return frequent_course_sets(Tables(spark, base).student_learning)


def run_course_learning_paths(spark: SparkSession, base: str) -> DataFrame:
    return course_learning_paths(Tables(spark, base).student_learning)


def run_matching_course_histories(spark: SparkSession, base: str) -> DataFrame:
    return matching_course_histories(Tables(spark, base).student_learning)
