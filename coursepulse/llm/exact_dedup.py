"""Exact duplicates by content-defined chunk recipes.

A text is cut into chunks at sentence and line ends, so the cuts follow its
content.  Every chunk gets an identifier that is verified against the chunk's
characters: its hash, and its rank among the different chunks with that hash.
A text is then its ordered list of identifiers, and texts are compared by these
short lists.  The characters move once, to verify the identifiers, and copies
within a task move as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.columns import lower_ascii
from coursepulse.llm.storage import stored
from coursepulse.sources.tables import read_table

# A chunk ends at the first sentence or line end after 1,000 characters, or
# after 16,000 characters if there is none.
CHUNK = r"(?s).{1000,16000}?[.!?\n]|.{1,16000}"


def chunk_recipes(texts: DataFrame, hash_bits: int = 64) -> DataFrame:
    """``texts (doc_id, text, label)`` as ``(doc_id, label, recipe)``.

    Rows with equal recipes have equal texts, and the reverse.  Rows that agree in
    all columns become one.  ``hash_bits`` shortens the chunk hash; the result
    is the same for any length.
    """
    digest = F.shiftrightunsigned(F.xxhash64("chunk"), 64 - hash_bits)
    chunks = texts.select(
        "doc_id", "label", F.posexplode_outer(F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))).alias("place", "chunk")
    ).withColumn("hash", digest)
    shared = stored(
        chunks.where("chunk IS NOT NULL").groupBy("hash").agg(F.collect_set("chunk").alias("contents"))
        .where(F.size("contents") > 1)
        .select("hash", F.posexplode(F.sort_array("contents")).alias("rank", "chunk")),
        "shared_chunk_hashes",
    )
    identifier = F.struct("hash", F.coalesce("rank", F.lit(0)).alias("rank"))
    return (
        chunks.join(shared, ["hash", "chunk"], "left")
        .groupBy("doc_id", "label")
        .agg(F.sort_array(F.collect_set(F.when(F.col("chunk").isNotNull(), F.struct("place", identifier.alias("id"))))).alias("recipe"))
        .select("doc_id", "label", F.col("recipe.id").alias("recipe"))
    )


def mark_exact_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", normalize=lower_ascii, hash_bits: int = 64
) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every document.

    Texts are equal when they are identical after ``normalize``, by default
    without regard to the case of A-Z.  Of equal texts the largest id stays.  A
    null text counts as empty.  Repeated rows count as one document.
    """
    texts = documents.select(F.col(key).alias("doc_id"), normalize(F.col(text)).alias("text"))
    texts = texts.withColumn("label", F.sha2("text", 256))
    recipes = stored(chunk_recipes(texts, hash_bits), "chunk_recipes")
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = stored(groups.where("group_size > 1"), "duplicate_groups")
    keep_id = F.coalesce("keep_id", "doc_id")
    return recipes.join(groups, "recipe", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.col("label").alias("text_sha256"),
    )


def run_mark_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return mark_exact_duplicates(read_table(spark, folder, "documents"))
