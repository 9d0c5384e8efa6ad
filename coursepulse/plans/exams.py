"""Exam attempts and their exam's category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursepulse.sources import Tables


def exam_attempts(attempts: DataFrame, exams: DataFrame) -> DataFrame:
    """Attempts with their exam's category; attempts at unknown exams drop out."""
    return attempts.join(exams.select("exam_id", "exam_category"), "exam_id").select(
        "exam_attempt_id", "student_id", "exam_id", "exam_category",
        "exam_passed", "date_exam_completed",
    )


def run_exam_attempts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return exam_attempts(t.student_exams, t.exam_info)
