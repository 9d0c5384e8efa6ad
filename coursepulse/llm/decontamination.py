"""Benchmark passages in training documents, through a positional index.

The phrases to find are runs of words from benchmark items.  Words are counted
over all documents, and the index stores where each phrase's two rarest words
occur.  Shifted by a word's place in its phrase, its positions become possible
starts of the phrase; starts that both lists share are candidates.  The rarest
word's postings also hold the words around them, which decide whether the phrase
is there word for word, or with its words a few places off.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.llm.storage import stored
from coursepulse.sources.tables import read_table

# ASCII characters that separate words; characters beyond ASCII never do.
SEPARATORS = "".join(letter for letter in map(chr, range(128)) if not letter.isalnum())
PHRASE_WORDS = 10
# Terms looked up in one pass over the documents; they are broadcast.
BROADCAST_TERMS = 500_000


def words(text: Column) -> Column:
    """The words of ``text`` with A-Z in lower case; none for null."""
    spaced = F.translate(
        F.coalesce(text, F.lit("")), SEPARATORS + string.ascii_uppercase, " " * len(SEPARATORS) + string.ascii_lowercase
    )
    return F.array_remove(F.split(spaced, " "), "")


def phrases_of(items: DataFrame, n: int = PHRASE_WORDS) -> DataFrame:
    """``(phrase, items)``: every run of ``n`` words, and the ids of the items with it.

    An item with fewer words is one phrase; one without words has none.
    """
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (n - 1))), lambda i: F.slice("words", i, n))
    return (
        items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .select("item", F.explode(runs).alias("phrase"))
        .groupBy("phrase")
        .agg(F.collect_set("item").alias("items"))
    )


def _look_up(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """``rows`` joined to ``terms`` on ``term``, in as many passes as keep each broadcast bounded."""
    blocks = -(-terms.count() // BROADCAST_TERMS)
    if blocks <= 1:
        return rows.join(F.broadcast(terms), "term")
    block = F.pmod(F.xxhash64("term"), F.lit(blocks))
    return reduce(
        DataFrame.unionByName, [rows.join(F.broadcast(terms.where(block == i)), "term") for i in range(blocks)]
    )


def find_phrases(documents: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """``(doc_id, phrase_id, start, length, exact)`` for every place where a phrase occurs.

    ``documents`` has ``doc_id`` and ``text``; ``phrases`` has ``phrase_id`` and
    ``phrase``, an array of words.  With ``slop`` above 0, places also count
    where every word of the phrase stands at most that many words from its place
    relative to the phrase's rarest word.  ``start`` is counted back from that word
    and can then lie up to ``slop`` words before the text.
    """
    texts = documents.select("doc_id", words(F.col("text")).alias("words"))
    in_phrases = phrases.select("phrase_id", "phrase", F.posexplode("phrase").alias("place", "term"))
    terms = stored(in_phrases.select("term").distinct(), "phrase_terms")
    counts = stored(
        _look_up(texts.select(F.explode_outer("words").alias("term")), terms).groupBy("term").agg(F.count(F.lit(1)).alias("n")),
        "term_counts",
    )
    # A phrase with a word that no document has cannot occur.
    ranked = (
        in_phrases.join(counts, "term", "left")
        .groupBy("phrase_id", "phrase")
        .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "term"))).alias("terms"))
        .where(F.col("terms")[0]["n"] > 0)
    )
    rarest = F.col("terms")[0]
    second = F.col("terms")[F.when(F.size("terms") > 1, 1).otherwise(0)]
    probes = stored(ranked.select("phrase_id", "phrase", rarest.alias("rarest"), second.alias("second")), "phrase_probes")
    wanted = (
        probes.select(F.col("rarest.term").alias("term"), F.lit(True).alias("with_context"))
        .unionByName(probes.select(F.col("second.term").alias("term"), F.lit(False).alias("with_context")))
        .groupBy("term")
        .agg(F.max("with_context").alias("with_context"))
    )

    longest = phrases.agg(F.max(F.size("phrase"))).first()[0] or 0
    reach = longest - 1 + slop
    first = F.greatest(F.lit(0), F.col("position") - reach)
    context = F.struct(first.alias("at"), F.slice("words", first + 1, F.lit(2 * reach + 1)).alias("words"))
    postings = stored(
        _look_up(texts.select("doc_id", "words", F.posexplode_outer("words").alias("position", "term")), stored(wanted, "probe_terms"))
        .select("term", "doc_id", "position", F.when(F.col("with_context"), context).alias("context")),
        "postings",
    )

    def starts(probe: str) -> DataFrame:
        found = postings.join(
            probes.select("phrase_id", "phrase", F.col(f"{probe}.term").alias("term"), F.col(f"{probe}.place").alias("place")), "term"
        )
        return found.withColumn("start", F.col("position") - F.col("place"))

    others = starts("second").select(
        "doc_id", "phrase_id", F.explode(F.sequence(F.col("start") - slop, F.col("start") + slop)).alias("start")
    )
    shift = F.col("start") - F.col("context.at")

    def near(place: Column) -> Column:
        low = F.greatest(F.lit(0), shift + place - slop)
        return F.slice("context.words", low + 1, F.greatest(F.lit(0), shift + place + slop - low + 1))

    places = F.sequence(F.lit(0), F.size("phrase") - 1)
    return (
        starts("rarest")
        .where(F.col("start") >= -slop)
        .join(others, ["doc_id", "phrase_id", "start"], "left_semi")
        .where(F.forall(places, lambda place: F.array_contains(near(place), F.get("phrase", place))))
        .select(
            "doc_id", "phrase_id", "start", F.size("phrase").alias("length"),
            ((F.col("start") >= 0) & (F.slice("context.words", F.greatest(F.lit(1), shift + 1), F.size("phrase")) == F.col("phrase")))
            .alias("exact"),
        )
    )


def _row(documents: DataFrame) -> Column:
    """What a row is matched by: its id and text, as ids may be missing or repeated."""
    return F.struct(F.coalesce(documents["doc_id"].cast("bigint"), F.lit(0)).alias("id"), F.xxhash64("doc_id", "text").alias("text"))


def _matched_rows(documents: DataFrame, benchmark: DataFrame, n: int) -> DataFrame:
    """``(row, n_hit, items)`` for the rows of ``documents (row, text)`` with a benchmark passage."""
    phrases = stored(phrases_of(benchmark.select("item_id", "text"), n), "phrases")
    phrases = stored(phrases.withColumn("phrase_id", F.monotonically_increasing_id()), "numbered_phrases")
    places = find_phrases(documents.select(F.col("row").alias("doc_id"), "text"), phrases)
    matches = stored(places.select(F.col("doc_id").alias("row"), "phrase_id", "start", "length").distinct(), "matches")

    end = F.col("start") + F.col("length")
    earlier = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0)))
    hits = (
        matches.select("row", "start", "length").distinct()
        .select("row", F.greatest(F.lit(0), end - covered).alias("n"))
        .groupBy("row").agg(F.sum("n").alias("n_hit"))
    )
    items = (
        matches.select("row", "phrase_id").distinct()
        .join(phrases.select("phrase_id", F.explode("items").alias("item")), "phrase_id")
        .groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    return stored(hits.join(items, "row"), "contaminated")


def find_contamination(documents: DataFrame, benchmark: DataFrame, n: int = PHRASE_WORDS) -> DataFrame:
    """How much of every document stands in benchmark items, ``n`` words at a time.

    Returns ``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)``:
    the document's words, those inside any occurrence of an item's phrase, the
    items with phrases in it, and the checksum of their sorted ids.  Null texts
    have no words.  Repeated rows give repeated results, and rows are told apart by
    id and text, so missing and repeated ids do no harm.
    """
    documents = documents.select("doc_id", "text", _row(documents).alias("row"))
    found = _matched_rows(documents, benchmark, n)
    names = F.coalesce("items", F.array().cast("array<string>"))
    return (
        documents.select("row", "doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
        .join(found, "row", "left")
        .select(
            "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.size(names).cast("long").alias("n_items"),
            F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def drop_contamination(documents: DataFrame, benchmark: DataFrame, n: int = PHRASE_WORDS) -> DataFrame:
    """``documents`` without the rows in which any benchmark passage stands; all columns stay."""
    keyed = documents.withColumn("_row", _row(documents))
    found = _matched_rows(keyed.select(F.col("_row").alias("row"), "text"), benchmark, n)
    return keyed.join(found.select(F.col("row").alias("_row")), "_row", "left_anti").select(documents.columns)


def run_find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document of the snapshot."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
