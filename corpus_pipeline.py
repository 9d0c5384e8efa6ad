"""From raw documents to packed training rows, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.decontamination import drop_contamination
from coursepulse.llm.language import UNDETERMINED, language_of, train
from coursepulse.llm.line_dedup import drop_boilerplate
from coursepulse.llm.packing import pack_documents
from coursepulse.llm.simhash import group_near_duplicates
from coursepulse.llm.storage import stored
from coursepulse.sources.tables import read_table


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; null texts and texts without letters go.

    Without any labelled document there is no language to learn, and all texts
    with letters stay.
    """
    model = train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_of(F.col("text"), model)["lang_pred"] != UNDETERMINED)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without their source's boilerplate lines, their length brought up to date."""
    cleaned = drop_boilerplate(docs)
    return cleaned.select(
        *[F.length("text").cast("bigint").alias(name) if name == "n_chars" else F.col(f"`{name}`") for name in docs.columns]
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Ids may repeat or be missing, so rows are told apart by id and text together;
    a document without an id stays only if its whole group has none.  The list of
    kept rows grows with the corpus, so the join always shuffles and moves each
    text once, whether or not the list would fit a broadcast.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = group_near_duplicates(rows, key="_row").select(F.col("doc_id").alias("_row"), "component_id").distinct()
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    kept = (
        groups.join(rows.select("_row", "doc_id").distinct(), "_row")
        .groupBy("component_id")
        .agg(smallest.alias("first"))
        .select("first._row")
    )
    return rows.join(stored(kept, "kept").hint("merge"), "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return drop_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token pieces of the remaining documents and their places in training rows."""
    return pack_documents(docs)


STAGES = [
    ("language ID", keep_languages),
    ("line dedup", clean_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of the snapshot in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
