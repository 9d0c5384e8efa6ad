"""The eleven platform tables: declared schemas, required columns and loading.

Each table is one Parquet dataset named ``<table>.parquet`` under a snapshot
folder.  Reads go through ``spark.read.parquet`` so Catalyst prunes columns and
pushes filters into the scan; nothing here collects or caches.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of each table, as the platform exports it.
TABLES: dict[str, str] = {
    "student_info": "student_id BIGINT, date_registered DATE, student_country STRING",
    "student_purchases": (
        "purchase_id BIGINT, student_id BIGINT, purchase_type INT, "
        "date_purchased DATE, date_refunded DATE"
    ),
    "student_learning": (
        "student_id BIGINT, course_id BIGINT, date_watched DATE, "
        "minutes_watched DECIMAL(12,2)"
    ),
    "student_engagement": "student_id BIGINT, date_engaged DATE",
    "course_info": "course_id BIGINT, course_title STRING, course_duration DOUBLE",
    "course_ratings": (
        "student_id BIGINT, course_id BIGINT, course_rating INT, date_rated DATE"
    ),
    "exam_info": "exam_id BIGINT, exam_category INT, course_id BIGINT, track_id BIGINT",
    "student_exams": (
        "exam_attempt_id BIGINT, student_id BIGINT, exam_id BIGINT, "
        "exam_passed INT, date_exam_completed DATE"
    ),
    "student_certificates": (
        "certificate_id BIGINT, student_id BIGINT, certificate_type INT, "
        "course_id BIGINT, track_id BIGINT, date_issued TIMESTAMP_NTZ"
    ),
    "student_career_track_enrollments": (
        "student_id BIGINT, track_id BIGINT, date_enrolled DATE"
    ),
    "career_track_info": "track_id BIGINT, course_id BIGINT",
}

# Columns a row must fill to be usable by the analyses (see load_learning_tables).
REQUIRED: dict[str, tuple[str, ...]] = {
    "student_info": ("student_id", "date_registered"),
    "student_purchases": ("purchase_id", "student_id", "date_purchased"),
    "student_learning": ("student_id", "course_id", "date_watched", "minutes_watched"),
    "student_engagement": ("student_id", "date_engaged"),
    "course_info": ("course_id", "course_title"),
    "course_ratings": ("student_id", "course_id", "date_rated"),
    "exam_info": ("exam_id", "exam_category"),
    "student_exams": ("exam_attempt_id", "student_id", "exam_id"),
    "student_certificates": (
        "certificate_id",
        "student_id",
        "certificate_type",
        "date_issued",
    ),
    "student_career_track_enrollments": ("student_id", "track_id", "date_enrolled"),
    "career_track_info": ("track_id", "course_id"),
}


def schema_of(name: str) -> T.StructType:
    """Declared schema of one table as a StructType."""
    return T._parse_datatype_string(TABLES[name])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a snapshot folder as stored (extra columns kept)."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """The tables of one snapshot folder, read lazily by attribute name.

    ``Tables(spark, "/data/snapshot").student_learning`` is a lazy DataFrame;
    a table is only scanned when an action runs on a plan that uses it.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)


def load_tables(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)
