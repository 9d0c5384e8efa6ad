"""Minutes and viewers by month, country, course and paid status, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.functions.columns import MINUTES_TOTAL, month_start
from coursepulse.operators import flag_in_period
from coursepulse.plans.quality import normalized_student_info
from coursepulse.plans.subscriptions import subscription_periods
from coursepulse.sources import Tables, result_dir
from coursepulse.sources.batches import publish
from coursepulse.sources.settings import small_tasks

ATTRIBUTES = ("month", "country", "course_id", "paid")
# Orders of a student's rows, each with how many of its leading attributes are selections to count by.
SORTED_BY = {
    ("month", "course_id", "paid"): (0, 1, 2),
    ("course_id", "paid", "month"): (1, 2),
    ("paid", "month", "course_id"): (1, 2),
}


def _viewers(selection: tuple[str, ...]) -> str:
    return "_".join(["viewers", *selection])


def watch_time_cube(learning: DataFrame, students: DataFrame, purchases: DataFrame) -> DataFrame:
    """``(level, month, country, course_id, paid, minutes, viewers)`` for every selection of the four attributes.

    ``level`` names the selected ones; the others are NULL, as is an unknown value
    of a selected one.  Each student's rows are marked where a combination of values is
    new for the student.  The sum of such marks is the number of distinct viewers, so
    students are counted before any subtotal is made, and subtotals are made from one row per
    finest combination.  A student has one country, which therefore never counts a viewer twice.
    """
    days = learning.groupBy("student_id", "date_watched", "course_id").agg(F.sum("minutes_watched").alias("minutes"))
    known = normalized_student_info(students).select(F.col("student_id").alias("_student"), F.col("student_country").alias("country"))
    flagged = flag_in_period(days, subscription_periods(purchases), "student_id", "date_watched")
    rows = (
        flagged.join(known, F.col("student_id") == F.col("_student"), "left")
        .groupBy("student_id", month_start("date_watched").alias("month"), "country", "course_id", "paid")
        .agg(F.sum("minutes").alias("minutes"))
    )
    for order, lengths in SORTED_BY.items():
        for length in lengths:
            first = Window.partitionBy("student_id", *order[:length]).orderBy(*order[length:])
            rows = rows.withColumn(_viewers(order[:length]), (F.row_number().over(first) == 1).cast("int"))
    finest = ("month", "course_id", "paid")
    rows = rows.withColumn(_viewers(finest), F.lit(1))
    selections = [*[order[:length] for order, lengths in SORTED_BY.items() for length in lengths], finest]
    cells = rows.groupBy(*ATTRIBUTES).agg(
        F.sum("minutes").alias("minutes"), *[F.sum(F.when(F.col("student_id").isNotNull(), F.col(_viewers(s)))).alias(_viewers(s)) for s in selections]
    )
    names = F.array_compact(F.array(*[F.when(F.grouping(name) == 0, name) for name in ATTRIBUTES]))
    cube = cells.cube(*ATTRIBUTES).agg(
        F.sum("minutes").cast(MINUTES_TOTAL).alias("minutes"), names.alias("names"), *[F.sum(_viewers(s)).alias(_viewers(s)) for s in selections]
    )
    level = F.when(F.size("names") == 0, "all").otherwise(F.array_join("names", "+"))
    counted = F.array_join(F.array_remove("names", "country"), "+")
    viewers = F.coalesce(*[F.when(counted == "+".join(n for n in ATTRIBUTES if n in s), F.col(_viewers(s))) for s in selections], F.lit(0))
    # Without any viewing there is still the row of all records.
    return cube.select(level.alias("level"), *ATTRIBUTES, "minutes", viewers.alias("viewers"))


def run_watch_time_cube(spark: SparkSession, base: str) -> DataFrame:
    """The snapshot's cube, written as a table for dashboards."""
    t = Tables(spark, base)
    with small_tasks(t.student_learning):
        return publish(watch_time_cube(t.student_learning, t.student_info, t.student_purchases), result_dir(spark, "watch_time_cube", base))
