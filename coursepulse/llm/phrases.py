"""Phrases whose words stand together more often than chance, by dynamic itemset counting.

The corpus is dealt into shards, which are scanned in turn, again and again.  Words
are counted from the first scan on.  A longer phrase joins in at the next scan once both
phrases it is made of (all but its last word, all but its first) have reached the
threshold, and is counted until it has seen every shard once.  So lengths
overlap within one cycle instead of taking a cycle each.

Counters are kept under 64-bit hashes.  Which phrases have reached the threshold is told by
a table of fixed size, where every phrase takes two slots and may share them.  A false hit
there only costs an idle counter: one last scan spells out what is left and counts it exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.llm.storage import stored
from coursepulse.sources.tables import read_table
from coursepulse.sources.workspace import work_dir

UNKNOWN = "und"
MAX_WORDS = 3
MIN_COUNT = 10
SHARDS = 2
# Slots of the table of phrases that have reached the threshold: one byte each.
SLOTS = 1 << 25
# Characters that a task reads at a time.
TASK_CHARACTERS = 5_000_000

# A-Z in lower case; marks that part pieces become full stops, which no word contains.
_LETTERS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"......... abcdefghijklmnopqrstuvwxyz")
_ODD = np.uint64(0x9E3779B97F4A7C15)
_NEVER = 255


def _read(texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, the number of each word in the order of the texts, and whether it is a word or a break."""
    joined = b" . ".join([text.encode("utf-8").translate(_LETTERS).replace(b".", b" . ") for text in texts])
    coded = pc.ascii_split_whitespace(pa.array([b". " + joined + b" ."], pa.large_string())).flatten().dictionary_encode()
    names, ids = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    return names, ids, ids != pc.index(names, ".").as_py()


def _hashes(lang: str, names: pa.Array) -> np.ndarray:
    seed = xxhash.xxh64_intdigest(lang)
    return np.fromiter((xxhash.xxh64_intdigest(name, seed) for name in names.to_pylist()), np.uint64, len(names))


def _longer(keys: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """Keys of the phrases with one word more than the ``size`` of ``keys``."""
    return keys[:-1] * _ODD + hashes[size:]


def _look_up(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What stands in the two slots of each key."""
    last = np.uint64(len(table) - 1)
    return table[keys & last], table[keys >> np.uint64(32) & last]


def _by_language(batches: Iterator[pa.RecordBatch], use: Callable[[str, list[str]], Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """What ``use`` makes of the texts of one language, read in portions of bounded length."""
    held: dict[str, list[str]] = {}
    length = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            text = text.as_py()
            held.setdefault(lang.as_py(), []).append(text)
            length += len(text)
            if length > TASK_CHARACTERS:
                for name, texts in held.items():
                    yield from use(name, texts)
                held, length = {}, 0
    for name, texts in held.items():
        yield from use(name, texts)


def _scan(shard: DataFrame, known, step: int, shards: int, max_words: int) -> DataFrame:
    """``(size, key, start, n)``: counts of the phrases that take part in this scan.

    ``known`` holds for every slot the scan at which its phrases may first be extended.
    """

    def count(lang: str, texts: list[str]) -> Iterator[pa.RecordBatch]:
        names, ids, is_word = _read(texts)
        keys = hashes = _hashes(lang, names)[ids]
        start = np.where(is_word, 0, _NEVER).astype(np.uint8)
        for size in range(1, max_words + 1):
            taking_part = (start <= step) & (start > step - shards) if step >= shards else start <= step
            found, first, n = np.unique(keys[taking_part], return_index=True, return_counts=True)
            columns = [np.full(len(found), size, np.int32), found.view(np.int64), start[taking_part][first].astype(np.int32), n]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["size", "key", "start", "n"])
            reached = np.maximum(start, np.maximum(*_look_up(known.value, keys)))
            start, keys = np.maximum(reached[:-1], reached[1:]), _longer(keys, hashes, size)

    return shard.mapInArrow(lambda batches: _by_language(batches, count), "size int, key bigint, start int, n bigint")


def _spell(documents: DataFrame, frequent, max_words: int) -> DataFrame:
    """``(lang, size, phrase, n)`` for phrases in the slots of ``frequent``; size 0 counts all words."""

    def count(lang: str, texts: list[str]) -> Iterator[pa.RecordBatch]:
        def rows(size: int, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
            columns = [pa.array([lang] * len(n), pa.string()), pa.array(np.full(len(n), size, np.int32)), phrases, pa.array(n)]
            return pa.RecordBatch.from_arrays(columns, ["lang", "size", "phrase", "n"])

        names, ids, is_word = _read(texts)
        names = names.cast(pa.string())
        keys = hashes = _hashes(lang, names)[ids]
        yield rows(0, pa.array([""]), np.array([is_word.sum()]))
        for size in range(1, max_words + 1):
            is_word = is_word & np.logical_and(*_look_up(frequent.value, keys))
            at = np.flatnonzero(is_word)
            code = ids[at]
            for i in range(1, size):
                code = np.unique(code << 32 | ids[at + i], return_inverse=True)[1]
            _, first, n = np.unique(code, return_index=True, return_counts=True)
            words = [names.take(pa.array(ids[at[first] + i])) for i in range(size)]
            yield rows(size, pc.binary_join_element_wise(*words, " "), n)
            is_word, keys = is_word[:-1] & is_word[1:], _longer(keys, hashes, size)

    return documents.mapInArrow(lambda batches: _by_language(batches, count), "lang string, size int, phrase string, n bigint")


def _slots(phrases: DataFrame, slots: int) -> np.ndarray:
    """Which slots the keys of ``phrases`` take, as flags; at most one bit per slot reaches the driver."""
    key = F.col("key")
    both = F.explode(F.array(*[half.bitwiseAND(F.lit(slots - 1)) for half in (key, F.shiftrightunsigned(key, 32))]))
    packed = (
        phrases.select(both.alias("slot"))
        .groupBy(F.shiftright("slot", 6).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
        .toArrow()
    )
    words = np.zeros(max(1, slots // 64), np.int64)
    words[packed["word"].to_numpy()] = packed["bits"].to_numpy()
    return np.unpackbits(words.view(np.uint8), bitorder="little")[:slots].astype(bool)


def count_phrases(
    documents: DataFrame, lang: str = "lang", text: str = "text",
    max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, shards: int = SHARDS, slots: int = SLOTS,
) -> DataFrame:
    """``(lang, size, phrase, n)``: every phrase of up to ``max_words`` words with at least ``min_count`` occurrences.

    Everything is counted per language, a null one as ``und``.  A-Z are
    lower-cased, and no phrase reaches across a sentence or clause mark or a line
    break.  A row of size 0 holds the number of all words of its language.
    Repeated rows count as often as they occur; null texts count as empty.
    ``slots`` is a power of two, and should be larger than the number of phrases sought.
    """
    spark = documents.sparkSession
    path = work_dir(spark, "llm/phrase_shards")
    rows = documents.select(
        F.coalesce(lang, F.lit(UNKNOWN)).alias("lang"), F.coalesce(text, F.lit("")).alias("text"),
        (F.monotonically_increasing_id() % shards).alias("shard"),
    )
    rows.write.partitionBy("shard").parquet(path)
    corpus = spark.read.schema("lang string, text string, shard bigint").parquet(path)

    known = np.full(slots, _NEVER, np.uint8)
    unfinished, finished, step, last_start = None, [], 0, 0
    while step < last_start + shards:
        shared = spark.sparkContext.broadcast(known)
        counts = _scan(corpus.where(F.col("shard") == step % shards), shared, step, shards, max_words)
        if unfinished is not None:
            counts = counts.unionByName(unfinished)
        totals = stored(counts.groupBy("size", "key", "start").agg(F.sum("n").alias("n")), "phrase_counts")
        shared.destroy()
        often = totals.where(F.col("n") >= min_count)
        has_seen_all = F.col("start") + shards - 1 <= step
        finished.append(often.where(has_seen_all))
        unfinished = totals.where(~has_seen_all)
        step += 1
        new = _slots(often.where(F.col("size") < max_words), slots) & (known == _NEVER)
        if new.any():
            known[new], last_start = step, step
    frequent = spark.sparkContext.broadcast(_slots(reduce(DataFrame.unionByName, finished), slots))
    spelled = _spell(corpus, frequent, max_words).groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return stored(spelled.where((F.col("size") == 0) | (F.col("n") >= min_count)), "frequent_phrases")


def _parts(phrase: Column, size: Column, shortest: int) -> Column:
    """All runs of at least ``shortest`` words inside a phrase, itself left out."""
    words = F.split(phrase, " ")
    lengths = F.when(size > shortest, F.sequence(F.lit(shortest), size - 1)).otherwise(F.array().cast("array<int>"))
    return F.flatten(
        F.transform(lengths, lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.array_join(F.slice(words, at, n), " ")))
    )


def find_collocations(
    counts: DataFrame, top: int = 2000, min_share: int = 50,
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases of two words and more.

    ``counts`` is what :func:`count_phrases` returns.  A phrase with ``a`` occurrences is
    cut in two parts with ``l`` and ``r``, and its score is a million times
    ``a * a / (l * r)``, rounded down, at the cut where that is least.  A phrase is left out
    if a longer one around it has at least ``min_share`` percent of its occurrences.
    """
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))
    around = (
        phrases.select("lang", F.explode(F.array_distinct(_parts(F.col("phrase"), F.col("size"), 2))).alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    kept = phrases.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < min_share * F.col("a"))
    )
    words = F.split("phrase", " ")
    cuts = kept.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut",
        F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("cut") + 1, F.col("size") - F.col("cut")), " ").alias("rest"),
    )
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.where("size > 0").select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    # Products of counts pass 64 bits, so they are taken as decimals.
    a, l, r = (f"cast({name} as decimal(14, 0))" for name in "alr")
    score = F.expr(f"({a} * {a} * cast(1000000 as decimal(7, 0))) div ({l} * {r})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("least"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.select("lang", "phrase", "a", "least.l", "least.r", "least.score")
        .withColumn("rank", F.row_number().over(order).cast("bigint"))
        .where(F.col("rank") <= top)
        .join(counts.where("size = 0").select("lang", "n"), "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def run_find_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest two- and three-word phrases of every language of the snapshot."""
    return find_collocations(count_phrases(read_table(spark, folder, "documents")))
