"""Every student at the end of every month, as known on that day: the table that prediction models train on."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.config import DEFAULT_AS_OF, PLAN_MONTHS
from coursepulse.functions.columns import MINUTES_TOTAL, as_day
from coursepulse.operators.intervals import plan_months
from coursepulse.sources import Tables, result_dir
from coursepulse.sources.batches import read_batches, write_batch
from coursepulse.sources.settings import small_tasks


def _by_month(tables: Tables, last: dt.date) -> DataFrame:
    """``(student_id, month, minutes, courses, engaged_days, exams_passed, certificates)``: what each month added."""

    def added(rows: DataFrame, day: str, name: str) -> DataFrame:
        dated = rows.where(F.col(day) <= F.lit(last)).withColumn("month", F.last_day(day))
        return dated.groupBy("student_id", "month").agg(F.count(F.lit(1)).alias(name))

    def first(rows: DataFrame, thing: str, day: str) -> DataFrame:
        return rows.groupBy("student_id", thing).agg(F.min(day).alias(day))

    minutes = tables.student_learning.where(F.col("date_watched") <= F.lit(last)).groupBy("student_id", F.last_day("date_watched").alias("month"))
    passed = tables.student_exams.where("exam_passed = 1")
    issued = tables.student_certificates.select("student_id", as_day("date_issued").alias("day"))
    parts = [
        minutes.agg(F.sum("minutes_watched").alias("minutes")),
        added(first(tables.student_learning, "course_id", "date_watched"), "date_watched", "courses"),
        added(tables.student_engagement.distinct(), "date_engaged", "engaged_days"),
        added(first(passed, "exam_id", "date_exam_completed"), "date_exam_completed", "exams_passed"),
        added(issued, "day", "certificates"),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows


def student_month_snapshots(tables: Tables, months: tuple[dt.date, dt.date] | None = None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per student and month end, from the month of registration to that of ``as_of``.

    ``months`` asks for the month ends between two days only.  Rows and refunds dated
    after a month's end change nothing in its row but ``buys_next_month``, which is NULL for the last month.
    """
    students = tables.student_info.dropDuplicates(["student_id"]).select("student_id", "date_registered")
    starts = F.sequence(F.trunc("date_registered", "month"), F.trunc(F.lit(as_of), "month"), F.expr("INTERVAL 1 MONTH"))
    spine = students.where(F.col("date_registered") <= F.lit(as_of)).select(
        "student_id", F.explode(F.transform(starts, lambda day: F.last_day(day))).alias("month"), F.lit(True).alias("listed")
    )
    changes = _by_month(tables, as_of).unionByName(spine, allowMissingColumns=True).groupBy("student_id", "month").agg(
        F.max("listed").alias("listed"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("minutes", "courses", "engaged_days", "exams_passed", "certificates")],
    )
    so_far = Window.partitionBy("student_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changes.select(
        "student_id", "month", "listed", F.col("minutes").alias("minutes_month"), F.sum("minutes").over(so_far).alias("minutes_total"),
        F.sum("courses").over(so_far).alias("courses"), "engaged_days",
        *[F.sum(name).over(so_far).alias(name) for name in ("exams_passed", "certificates")],
    ).where("listed")
    if months:
        totals = totals.where(F.col("month").between(*months))

    ends = F.add_months("date_purchased", plan_months(F.col("purchase_type"), PLAN_MONTHS))
    bought = tables.student_purchases.dropDuplicates(["purchase_id"]).groupBy(F.col("student_id").alias("_buyer")).agg(
        F.collect_list(F.struct("date_purchased", ends.alias("ends"), "date_refunded")).alias("_bought")
    )
    month, purchases = F.col("month"), F.coalesce("_bought", F.array())

    def runs(purchase):
        refunded = purchase["date_refunded"] <= month
        end = F.when(refunded, purchase["date_refunded"]).otherwise(purchase["ends"])
        # A refund still to come replaces the end later, but an unknown plan has none yet.
        return month.between(purchase["date_purchased"], end)

    next_month = F.exists(purchases, lambda p: (p["date_purchased"] > month) & (p["date_purchased"] <= F.last_day(F.date_add(month, 1))))
    return totals.join(bought, F.col("student_id") == F.col("_buyer"), "left").select(
        "student_id", "month", F.col("minutes_month").cast(MINUTES_TOTAL), F.col("minutes_total").cast(MINUTES_TOTAL), "courses",
        "engaged_days", "exams_passed", "certificates",
        F.size(F.filter(purchases, lambda p: p["date_purchased"] <= month)).cast("bigint").alias("purchases"),
        F.coalesce(F.exists(purchases, runs), F.lit(False)).cast("int").alias("subscribed"),
        F.when(month < F.last_day(F.lit(as_of)), next_month.cast("int")).alias("buys_next_month"),
    )


def latest_snapshots(batches: DataFrame) -> DataFrame:
    """Each month as the latest batch that has it tells it."""
    newest = batches.groupBy("month").agg(F.max("batch").alias("batch"))
    return batches.join(newest, ["month", "batch"]).select([name for name in batches.columns if name != "batch"])


def write_snapshots(snapshots: DataFrame, path: str, number: int) -> DataFrame:
    """Add or replace the months of ``snapshots`` as batch ``number`` and return the whole table."""
    write_batch(snapshots, path, number)
    return latest_snapshots(read_batches(snapshots.sparkSession, path, snapshots.schema))


def run_student_month_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """All months of the snapshot, written as a table; a rerun replaces them."""
    tables, path = Tables(spark, base), result_dir(spark, "student_month_snapshots", base)
    with small_tasks(tables.student_learning):
        return write_snapshots(student_month_snapshots(tables), path, time.time_ns())
