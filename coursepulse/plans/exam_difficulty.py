"""How hard each exam is, allowing for how strong the students who took it are.

Every student has an ability and every exam a difficulty; an attempt is passed
with probability ``1 / (1 + exp(difficulty - ability))``.  The most likely values
under a standard normal prior on both are found in rounds.  The executors hold the
students: given the difficulties, each student's ability is solved on its own.
Only the difficulties, one number per exam of the catalog, travel between rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.sources import Tables, work_dir

# Rounds end when no difficulty moves further than this.
TOLERANCE = 1e-6


def newton_step(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Newton's step towards the minimum, at most 1 long.

    The curvature of a logistic loss changes at most e-fold over that length,
    so a step always lowers the loss and rounds cannot run away.
    """
    return np.clip(-slope / curvature, -1.0, 1.0)


def solve_abilities(
    student: np.ndarray, difficulty: np.ndarray, attempts: np.ndarray, passed: np.ndarray
) -> np.ndarray:
    """The ability of each student, numbered from 0, given the exams they took."""
    ability = np.zeros(student.max() + 1)
    passes = np.bincount(student, passed)
    while True:
        chance = 1 / (1 + np.exp(difficulty - ability[student]))
        slope = ability + np.bincount(student, attempts * chance) - passes
        step = newton_step(slope, 1 + np.bincount(student, attempts * chance * (1 - chance)))
        ability += step
        if np.abs(step).max() < TOLERANCE / 100:
            return ability


def exam_difficulty(attempts: DataFrame, exams: DataFrame, folder: str) -> DataFrame:
    """``(exam_id, attempts, fair_pass_rate)``: the chance of a student of average ability.

    Attempts with a known outcome at exams of the catalog count, retakes too.
    ``folder`` takes the counts per student and exam, which every round reads.
    """
    spark = attempts.sparkSession
    counted = attempts.where(F.col("exam_passed").isNotNull()).join(exams.select("exam_id").distinct(), "exam_id")
    pairs = counted.groupBy("student_id", "exam_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("exam_passed") == 1).alias("passed")
    )
    # A student's exams stay together, at most as many as the catalog has.
    by_student = pairs.groupBy("student_id").agg(F.collect_list(F.struct("exam_id", "attempts", "passed")).alias("taken"))
    by_student.select("taken").write.parquet(f"{folder}/students")
    students = spark.read.schema(by_student.select("taken").schema).parquet(f"{folder}/students")

    taken = students.select(F.explode("taken").alias("t")).groupBy("t.exam_id").agg(F.sum("t.attempts").alias("attempts"))
    catalog = taken.orderBy("exam_id").toPandas()
    exam_ids, difficulty = catalog["exam_id"].to_numpy(), np.zeros(len(catalog))

    def slopes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, len(exam_ids)))
        for batch in batches:
            student = np.repeat(np.arange(len(batch)), batch["exam_id"].map(len))
            if not len(student):
                continue
            exam = np.searchsorted(exam_ids, np.concatenate(batch["exam_id"].to_list()))
            tried, passed = (np.concatenate(batch[name].to_list()) for name in ("attempts", "passed"))
            ability = solve_abilities(student, difficulty[exam], tried, passed)
            chance = 1 / (1 + np.exp(difficulty[exam] - ability[student]))
            total[0] += np.bincount(exam, passed - tried * chance, len(exam_ids))
            total[1] += np.bincount(exam, tried * chance * (1 - chance), len(exam_ids))
        yield pd.DataFrame({"exam": np.arange(len(exam_ids)), "slope": total[0], "curvature": total[1]})

    columns = students.select("taken.exam_id", "taken.attempts", "taken.passed")
    while len(exam_ids):
        sums = columns.mapInPandas(slopes, "exam long, slope double, curvature double").groupBy("exam").sum("slope", "curvature")
        found = sums.toPandas().sort_values("exam")
        step = newton_step(difficulty + found["sum(slope)"].to_numpy(), 1 + found["sum(curvature)"].to_numpy())
        difficulty = difficulty + step
        if np.abs(step).max() < TOLERANCE:
            break
    catalog["fair_pass_rate"] = 1 / (1 + np.exp(difficulty))
    return spark.createDataFrame(catalog, "exam_id long, attempts long, fair_pass_rate double")


def run_exam_difficulty(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return exam_difficulty(t.student_exams, t.exam_info, work_dir(spark, "exam_difficulty"))
