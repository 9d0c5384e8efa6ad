"""Data-quality reports and the typed, checked load of the raw tables.

Everything is one aggregation (or a union of per-table aggregations) over the
raw tables; fact columns are pre-aggregated before any join with a catalog,
so heavy accounts reach the join as a single row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.config import DEFAULT_AS_OF, PLAN_MONTHS
from coursepulse.functions import as_day, clean_code
from coursepulse.sources import TABLES, Tables, result_dir
from coursepulse.sources.batches import publish, published
from coursepulse.sources.tables import REQUIRED, schema_of


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# Profiles -----------------------------------------------------------------


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column.

    One aggregation per table; Spark plans the distinct counts with a single
    Expand so the table is scanned once.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in df.columns:
        aggs.append(F.count(F.col(c)).alias(f"n::{c}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"d::{c}"))
    one = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    (F.col("__rows") - F.col(f"`n::{c}`")).alias("null_count"),
                    F.col(f"`d::{c}`").alias("distinct_count"),
                )
                for c in df.columns
            ]
        )
    )
    return one.select(F.col("__rows").alias("row_count"), rows.alias("p")).select(
        F.lit(table_name).alias("table_name"),
        F.col("p.column_name").alias("column_name"),
        "row_count",
        F.col("p.null_count").alias("null_count"),
        F.col("p.distinct_count").alias("distinct_count"),
    )


def column_profile(tables: Tables) -> DataFrame:
    return _union([profile_columns(tables[name], name) for name in TABLES])


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows, repeats and first-column keys held by several rows.

    Two chained aggregations: exact rows are counted first, then regrouped by
    the first column, so no table is scanned twice.
    """
    first = df.columns[0]
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__c"))
    per_key = per_row.groupBy(first).agg(
        F.sum("__c").alias("__rows"), F.count(F.lit(1)).alias("__distinct")
    )
    out = per_key.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("__distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.when(F.col(first).isNotNull() & (F.col("__rows") > 1), 1)).alias("repeated_keys"),
    )
    return out.select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
        "repeated_keys",
    )


def repeated_row_report(tables: Tables) -> DataFrame:
    return _union([repeated_rows(tables[name], name) for name in TABLES])


# Referential checks ---------------------------------------------------------

# (referring table, column, catalog table, catalog column)
REFERENCES = [
    ("student_purchases", "student_id", "student_info", "student_id"),
    ("student_learning", "student_id", "student_info", "student_id"),
    ("student_engagement", "student_id", "student_info", "student_id"),
    ("course_ratings", "student_id", "student_info", "student_id"),
    ("student_exams", "student_id", "student_info", "student_id"),
    ("student_certificates", "student_id", "student_info", "student_id"),
    ("student_career_track_enrollments", "student_id", "student_info", "student_id"),
    ("student_learning", "course_id", "course_info", "course_id"),
    ("course_ratings", "course_id", "course_info", "course_id"),
    ("student_certificates", "course_id", "course_info", "course_id"),
    ("career_track_info", "course_id", "course_info", "course_id"),
    ("student_exams", "exam_id", "exam_info", "exam_id"),
]


def orphans(facts: DataFrame, column: str, catalog: DataFrame, key: str, reference: str) -> DataFrame:
    """Rows and distinct values of ``facts.column`` absent from ``catalog.key``.

    Values are counted per key first (partial aggregation), so the anti-join
    sees one row per distinct value.
    """
    values = (
        facts.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("__v"))
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    keys = catalog.select(F.col(key).alias("__v")).where(F.col("__v").isNotNull()).distinct()
    missing = values.join(keys, "__v", "left_anti")
    return missing.agg(
        F.coalesce(F.sum("__c"), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_keys"),
    ).select(F.lit(reference).alias("reference"), "orphan_rows", "orphan_keys")


def orphan_references(tables: Tables) -> DataFrame:
    return _union(
        [
            orphans(tables[t], c, tables[cat], k, f"{t}.{c}")
            for t, c, cat, k in REFERENCES
        ]
    )


# Cleaning ---------------------------------------------------------------------


def dedup_learning_records(learning: DataFrame) -> DataFrame:
    """Each distinct viewing record once (NULLs equal to NULLs)."""
    return learning.select(
        "student_id", "course_id", "date_watched", "minutes_watched"
    ).distinct()


# Reasons a purchase is set aside before subscription analyses.
PURCHASE_REASONS = (
    "unknown_plan",
    "refund_before_purchase",
    "unregistered_buyer",
    "before_registration",
)


def invalid_purchases(purchases: DataFrame, students: DataFrame) -> DataFrame:
    """One row per (purchase, reason) that breaks a basic rule."""
    people = students.select(
        "student_id", F.col("date_registered").alias("__reg"), F.lit(1).alias("__known")
    ).dropDuplicates(["student_id"])
    p = purchases.dropDuplicates(["purchase_id"]).join(people, "student_id", "left")
    checks = {
        "unknown_plan": F.col("purchase_type").isNull()
        | ~F.col("purchase_type").isin(*PLAN_MONTHS),
        "refund_before_purchase": F.col("date_refunded") < F.col("date_purchased"),
        "unregistered_buyer": F.col("__known").isNull(),
        "before_registration": F.col("date_purchased") < F.col("__reg"),
    }
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]),
        lambda r: r.isNotNull(),
    )
    return p.select("purchase_id", "student_id", F.explode(reasons).alias("reason"))


def activity_date_checks(
    learning: DataFrame, engagement: DataFrame, students: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Per activity table: rows after ``as_of``, before registration, undated."""
    people = students.select("student_id", F.col("date_registered").alias("__reg")).dropDuplicates(
        ["student_id"]
    )

    def checks(df: DataFrame, at: str, name: str) -> DataFrame:
        days = df.groupBy("student_id", F.col(at).alias("__d")).agg(
            F.count(F.lit(1)).alias("__c")
        )
        j = days.join(people, "student_id", "left")
        c = F.col("__c")
        return j.agg(
            F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias("total_rows"),
            F.coalesce(F.sum(F.when(F.col("__d") > F.lit(as_of), c)), F.lit(0)).cast("bigint").alias("after_cutoff_rows"),
            F.coalesce(F.sum(F.when(F.col("__d") < F.col("__reg"), c)), F.lit(0)).cast("bigint").alias("before_registration_rows"),
            F.coalesce(F.sum(F.when(F.col("__d").isNull(), c)), F.lit(0)).cast("bigint").alias("null_date_rows"),
        ).select(F.lit(name).alias("table_name"), "*")

    return checks(learning, "date_watched", "student_learning").unionByName(
        checks(engagement, "date_engaged", "student_engagement")
    )


def normalized_student_info(students: DataFrame) -> DataFrame:
    """One row per student with the country code trimmed and upper-cased."""
    return students.dropDuplicates(["student_id"]).select(
        "student_id", "date_registered", clean_code("student_country").alias("student_country")
    )


# Typed load -------------------------------------------------------------------


def check_required(df: DataFrame, name: str) -> None:
    missing = [c for c in REQUIRED[name] if c not in df.columns]
    if missing:
        raise ValueError(f"{name} lacks required columns {missing}")


def typed_rows(df: DataFrame, name: str) -> DataFrame:
    """The rows of one raw table in its declared types, each marked as clean or rejected.

    A row is rejected when a required column is NULL or a value does not
    convert; ``reject_reason`` names the columns and ``rejected_row`` keeps the
    row as it was read.  Other columns are carried through, and ``date_issued``
    becomes its day.
    """
    check_required(df, name)
    faults = [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in REQUIRED[name]]
    columns = {c: F.col(f"`{c}`") for c in df.columns}
    for field in schema_of(name):
        if field.name in columns and df.schema[field.name].dataType != field.dataType:
            columns[field.name] = F.col(field.name).try_cast(field.dataType)
            unconverted = F.col(field.name).isNotNull() & columns[field.name].isNull()
            faults.append(F.when(unconverted, F.lit(f"{field.name} is no {field.dataType.simpleString()}")))
    if "date_issued" in columns:
        columns["date_issued"] = as_day(columns["date_issued"])
    reason = F.array_join(F.array_compact(F.array(*faults)), ", ")
    rejected = reason != ""
    return df.select(
        *[column.alias(c) for c, column in columns.items()],
        F.when(rejected, reason).alias("reject_reason"),
        F.when(rejected, F.to_json(F.struct("*"))).alias("rejected_row"),
        F.when(rejected, "rejected").otherwise("clean").alias("load_status"),
    )


def load_learning_tables(tables: Tables, out_dir: str) -> DataFrame:
    """Write every table in its declared types under ``out_dir``; return rows
    read, kept and quarantined per table.

    A table is scanned once and written in two parts, ``load_status=clean`` and
    ``load_status=rejected``.  A rerun into the same folder replaces what
    :func:`clean_table` and :func:`rejected_rows` return.
    """
    counts = []
    for name in TABLES:
        written = publish(typed_rows(tables[name], name), f"{out_dir}/{name}", ["load_status"])
        kept = F.count_if(F.col("load_status") == "clean")
        counts.append(
            written.agg(F.count(F.lit(1)).alias("rows_read"), kept.alias("rows_kept")).select(
                F.lit(name).alias("table_name"),
                "rows_read",
                "rows_kept",
                (F.col("rows_read") - F.col("rows_kept")).alias("rows_quarantined"),
            )
        )
    return _union(counts)


def _loaded(tables: Tables, out_dir: str, name: str, status: str) -> DataFrame:
    rows = published(tables.spark, f"{out_dir}/{name}", typed_rows(tables[name], name).schema)
    return rows.where(F.col("load_status") == status)


def clean_table(tables: Tables, out_dir: str, name: str) -> DataFrame:
    """The clean rows of a table as last loaded into ``out_dir``."""
    return _loaded(tables, out_dir, name, "clean").drop("reject_reason", "rejected_row", "load_status")


def rejected_rows(tables: Tables, out_dir: str, name: str) -> DataFrame:
    """The rejected rows of a table as last loaded into ``out_dir``, as read, with the reason."""
    return _loaded(tables, out_dir, name, "rejected").select("reject_reason", "rejected_row")


# Jobs -------------------------------------------------------------------------------


def run_column_profile(spark: SparkSession, base: str) -> DataFrame:
    return column_profile(Tables(spark, base))


def run_repeated_row_report(spark: SparkSession, base: str) -> DataFrame:
    return repeated_row_report(Tables(spark, base))


def run_orphan_references(spark: SparkSession, base: str) -> DataFrame:
    return orphan_references(Tables(spark, base))


def run_dedup_learning_records(spark: SparkSession, base: str) -> DataFrame:
    """Write the deduplicated viewing table; return it."""
    return publish(
        dedup_learning_records(Tables(spark, base).student_learning), result_dir(spark, "dedup_learning_records", base)
    )


def run_invalid_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Write flagged purchases to a quarantine table; return it."""
    t = Tables(spark, base)
    return publish(invalid_purchases(t.student_purchases, t.student_info), result_dir(spark, "invalid_purchases", base))


def run_activity_date_checks(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return activity_date_checks(t.student_learning, t.student_engagement, t.student_info)


def run_normalized_student_info(spark: SparkSession, base: str) -> DataFrame:
    """Write the clean student table; return it."""
    return publish(
        normalized_student_info(Tables(spark, base).student_info), result_dir(spark, "normalized_student_info", base)
    )


def run_load_learning_tables(spark: SparkSession, base: str) -> DataFrame:
    return load_learning_tables(Tables(spark, base), result_dir(spark, "load_learning_tables", base))
