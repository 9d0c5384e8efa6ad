"""Career-track progress and the five-stage funnel.

The population is the distinct enrolled (student, track) pairs.  Stages:

1. enrolled;
2. attempted a course exam (category 2) for a course of the track;
3. holds a course certificate for one of those same attempted courses;
4. attempted the track's final exam (category 3);
5. holds the track's career-track certificate.

Stages 4 and 5 require only enrolment, so counts need not narrow.  Pass
status and event order are ignored.  A pair whose track certificates were
issued on several days appears once per issue day in the progress rows, and
so counts once per day in every stage of the default funnel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.config import CERT_COURSE, CERT_TRACK, EXAM_COURSE, EXAM_TRACK_FINAL
from coursepulse.functions import as_day
from coursepulse.operators import funnel_counts, milestone_flags, stages_to_rows
from coursepulse.sources import Tables

# Funnel stage labels, in order, keyed by the progress column each one counts.
STAGE_LABELS = {
    "enrolled_in_track_id": "Enrolled in a track",
    "attempted_course_exam": "Attempted a course exam",
    "certificate_course_id": "Completed a course exam",
    "attempted_track_id": "Attempted a final exam",
    "certificate_track_id": "Earned a career track certificate",
}

PROGRESS_COLUMNS = [
    "student_id",
    "enrolled_in_track_id",
    "attempted_course_exam",
    "certificate_course_id",
    "attempted_track_id",
    "certificate_track_id",
    "date_issued",
]


def enrolled_pairs(enrollments: DataFrame) -> DataFrame:
    return enrollments.select("student_id", "track_id").distinct()


def pair_milestones(
    enrollments: DataFrame,
    attempts: DataFrame,
    exams: DataFrame,
    track_courses: DataFrame,
    certificates: DataFrame,
) -> DataFrame:
    """Per enrolled (student_id, track_id): 0/1 flags ``course_attempt``,
    ``course_completed`` and ``final_attempt``, plus ``certified`` (0/1).

    Attempts are reduced to (student, course) and (student, track) sets, the
    course sets are mapped onto tracks through the small track-course bridge,
    and all milestones are folded into one grouped flag table, so enrolments
    are never multiplied by attempted courses.
    """
    bridge = track_courses.select("track_id", "course_id").distinct()
    known = attempts.select("student_id", "exam_id").join(
        exams.select("exam_id", "exam_category", F.col("course_id"), F.col("track_id")),
        "exam_id",
    )
    course_attempts = (
        known.where(F.col("exam_category") == EXAM_COURSE)
        .select("student_id", "course_id")
        .distinct()
    )
    course_certs = (
        certificates.where(F.col("certificate_type") == CERT_COURSE)
        .select("student_id", "course_id")
        .distinct()
    )
    completed = course_attempts.join(course_certs, ["student_id", "course_id"])
    final_attempts = (
        known.where(F.col("exam_category") == EXAM_TRACK_FINAL)
        .select("student_id", "track_id")
    )
    track_certs = (
        certificates.where(F.col("certificate_type") == CERT_TRACK)
        .select("student_id", "track_id")
    )
    return milestone_flags(
        enrolled_pairs(enrollments),
        ["student_id", "track_id"],
        {
            "course_attempt": course_attempts.join(bridge, "course_id"),
            "course_completed": completed.join(bridge, "course_id"),
            "final_attempt": final_attempts,
            "certified": track_certs,
        },
    )


def track_progress(
    enrollments: DataFrame,
    attempts: DataFrame,
    exams: DataFrame,
    track_courses: DataFrame,
    certificates: DataFrame,
) -> DataFrame:
    """Milestones per enrolled pair, one row per distinct issue day of the
    pair's track certificates (one row with NULL ``date_issued`` if none)."""
    flags = pair_milestones(enrollments, attempts, exams, track_courses, certificates)
    issue_days = (
        certificates.where(F.col("certificate_type") == CERT_TRACK)
        .select("student_id", "track_id", as_day("date_issued").alias("date_issued"))
        .distinct()
    )
    rows = flags.join(issue_days, ["student_id", "track_id"], "left")
    track = F.col("track_id")
    return rows.select(
        "student_id",
        track.alias("enrolled_in_track_id"),
        F.col("course_attempt").alias("attempted_course_exam"),
        F.col("course_completed").alias("certificate_course_id"),
        F.when(F.col("final_attempt") == 1, track).alias("attempted_track_id"),
        F.when(F.col("certified") == 1, track).alias("certificate_track_id"),
        "date_issued",
    )


def _stage_counts(progress: DataFrame) -> DataFrame:
    wide = funnel_counts(
        progress,
        "enrolled_in_track_id",
        {
            "__rows": F.count(F.lit(1)),
            "attempted_course_exam": F.sum("attempted_course_exam").cast("bigint"),
            "certificate_course_id": F.sum("certificate_course_id").cast("bigint"),
            "attempted_track_id": F.count("attempted_track_id"),
            "certificate_track_id": F.count("certificate_track_id"),
        },
    )
    return wide.select(
        F.col("enrolled_in_track_id").alias("track_id"),
        F.col("__rows").alias("enrolled_in_track_id"),
        "attempted_course_exam",
        "certificate_course_id",
        "attempted_track_id",
        "certificate_track_id",
    )


def track_funnel_wide(progress: DataFrame, count_once: bool = False) -> DataFrame:
    """The five stage counts per track, one row per enrolled track.

    ``count_once=True`` counts each enrolled pair once however many days its
    track certificates were issued on.
    """
    if count_once:
        progress = progress.drop("date_issued").distinct()
    return _stage_counts(progress)


def track_funnel(progress: DataFrame, count_once: bool = False) -> DataFrame:
    """The funnel as (action, track, count) rows, five per enrolled track."""
    wide = track_funnel_wide(progress, count_once)
    return stages_to_rows(wide, "track_id", STAGE_LABELS).withColumnRenamed("track_id", "track")


def _progress(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return track_progress(
        t.student_career_track_enrollments,
        t.student_exams,
        t.exam_info,
        t.career_track_info,
        t.student_certificates,
    )


def run_track_progress(spark: SparkSession, base: str) -> DataFrame:
    return _progress(spark, base)


def run_track_funnel_wide(spark: SparkSession, base: str) -> DataFrame:
    return track_funnel_wide(_progress(spark, base))


def run_track_funnel(spark: SparkSession, base: str) -> DataFrame:
    return track_funnel(_progress(spark, base))


def run_track_funnel_count_once(spark: SparkSession, base: str) -> DataFrame:
    return track_funnel(_progress(spark, base), count_once=True)
