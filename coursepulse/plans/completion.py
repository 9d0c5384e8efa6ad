"""How far students get: where they leave courses, and how long tracks take them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.config import CERT_TRACK
from coursepulse.functions import as_day, ratio
from coursepulse.sources import Tables


def course_dropoff_points(learning: DataFrame, courses: DataFrame) -> DataFrame:
    """Per course, students by the tenth of it they had watched on their last viewing day.

    ``tenth`` is 0 for nothing, 1 to 10 for the tenths of the course's length, 11
    beyond it, and NULL where minutes or length are unknown.  Undated viewing is
    ignored.  Viewing is summed per student and course before it meets the catalog.
    """
    watched = learning.where(F.col("date_watched").isNotNull()).groupBy("student_id", "course_id").agg(
        F.sum("minutes_watched").alias("minutes")
    )
    length = F.when(~F.isnan("course_duration") & (F.col("course_duration") > 0), F.col("course_duration"))
    shares = watched.join(courses.select("course_id", length.alias("length")), "course_id").select(
        "course_id", F.round(ratio("minutes", "length"), 6).alias("share")
    )
    share = F.col("share")
    # Rounded shares are decimals, so the upper edge of a tenth belongs to it exactly.
    within = F.ceil(share.try_cast("decimal(18,6)") * 10).cast("int")
    tenth = F.when(share <= 0, 0).when(share > 1, 11).otherwise(within)
    students = shares.groupBy("course_id", tenth.alias("tenth")).agg(F.count(F.lit(1)).alias("students"))
    of_course = F.sum("students").over(Window.partitionBy("course_id"))
    return students.withColumn("student_share", ratio("students", of_course))


def track_time_to_certificate(enrolments: DataFrame, certificates: DataFrame) -> DataFrame:
    """Per track: enrolled students, those certified, and the days it took them.

    The first enrolment and the first certificate of a student and track count.
    Certificates issued before the enrolment are counted apart and have no part
    in the median and the mean.
    """
    pair = ["student_id", "track_id"]
    started = enrolments.groupBy(*pair).agg(F.min("date_enrolled").alias("start"))
    finished = certificates.where(F.col("certificate_type") == CERT_TRACK).groupBy(*pair).agg(
        F.min(as_day("date_issued")).alias("finish")
    )
    days = F.datediff("finish", "start")
    known = F.when(days >= 0, days)
    return started.join(finished, pair, "left").groupBy("track_id").agg(
        F.count(F.lit(1)).alias("enrolled"),
        F.count("finish").alias("certified"),
        F.count_if(days < 0).alias("certified_before"),
        F.median(known).alias("median_days"),
        F.avg(known).alias("mean_days"),
    )


def run_course_dropoff_points(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return course_dropoff_points(t.student_learning, t.course_info)


def run_track_time_to_certificate(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return track_time_to_certificate(t.student_career_track_enrollments, t.student_certificates)
