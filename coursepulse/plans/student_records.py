"""Jobs over every table that names students: a dated timeline, and erasure."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.functions import as_day
from coursepulse.sources import Tables, result_dir
from coursepulse.sources.batches import publish
from coursepulse.sources.settings import small_tasks

# Each kind of event with the table and the date column it is read from.
EVENTS = {
    "registered": ("student_info", "date_registered"),
    "purchased": ("student_purchases", "date_purchased"),
    "refunded": ("student_purchases", "date_refunded"),
    "watched": ("student_learning", "date_watched"),
    "engaged": ("student_engagement", "date_engaged"),
    "rated": ("course_ratings", "date_rated"),
    "examined": ("student_exams", "date_exam_completed"),
    "certified": ("student_certificates", "date_issued"),
    "enrolled": ("student_career_track_enrollments", "date_enrolled"),
}
STUDENT_TABLES = list(dict.fromkeys(table for table, _ in EVENTS.values()))


def student_timeline(tables: Tables) -> DataFrame:
    """What each student did on each day, one row per kind of event.

    Exact copies of a record count once; records without a student or a date are
    left out.  ``days_since_previous`` looks back to the student's latest earlier
    day with any event.  Records are counted per day before they are ordered, so
    a student's part of the window holds at most a few rows per calendar day.
    """
    counts = []
    for event_type, (name, date) in EVENTS.items():
        dated = tables[name].where(F.col("student_id").isNotNull() & F.col(date).isNotNull()).distinct()
        counts.append(
            dated.groupBy("student_id", as_day(date).alias("event_date")).agg(F.count(F.lit(1)).alias("events")).select(
                "student_id", "event_date", F.lit(event_type).alias("event_type"), "events"
            )
        )
    by_day = Window.partitionBy("student_id").orderBy(F.unix_date("event_date"))
    earlier_days = by_day.rangeBetween(Window.unboundedPreceding, -1)
    return reduce(DataFrame.unionByName, counts).withColumn(
        "days_since_previous", F.datediff("event_date", F.max("event_date").over(earlier_days))
    )


def erase_students(tables: Tables, requests: DataFrame, out_dir: str) -> DataFrame:
    """Write every student table without the students of ``requests (student_id)``.

    Returns the rows before, removed and left per table.  All other rows stay as
    they are, repeated ones and those without a student too.  A rerun into
    ``out_dir`` replaces the cleaned tables.
    """
    listed = requests.select("student_id").distinct()
    counts = []
    for name in STUDENT_TABLES:
        others = tables[name].join(listed, "student_id", "left_anti").select(*tables[name].columns)
        cleaned = publish(others, f"{out_dir}/{name}")
        sizes = tables[name].agg(F.count(F.lit(1)).alias("rows_before")).crossJoin(
            cleaned.agg(F.count(F.lit(1)).alias("rows_left"))  # one row each
        )
        removed = (F.col("rows_before") - F.col("rows_left")).alias("rows_removed")
        counts.append(sizes.select(F.lit(name).alias("table_name"), "rows_before", removed, "rows_left"))
    return reduce(DataFrame.unionByName, counts)


def run_student_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Write the timeline table; return it."""
    tables = Tables(spark, base)
    with small_tasks(tables.student_learning):
        return publish(student_timeline(tables), result_dir(spark, "student_timeline", base))
