"""Near-duplicate documents by MinHash sketches, banding and exact comparison.

A document is the set of its word shingles.  Sketches are made by fast
similarity sketching: in each round every shingle falls into one hashed bin, a bin
keeps the least value it has seen, and rounds end once no bin is empty.  Late
rounds aim at one bin each, so every coordinate fills, and two sets agree on a
coordinate about as often as their similarity says.

Sets that agree on a whole band of coordinates are candidates.  Candidates that hang
together form a group, whose texts travel to one task once.  There shingles are
numbered from the rarest on: similar sets must share one of their rarest, so few
pairs are compared, and always on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.components import connected_components
from coursepulse.llm.storage import stored
from coursepulse.sources.tables import read_table

SHINGLE_WORDS = 4
# Least share of common shingles, in percent of all shingles of both texts.
MIN_PERCENT = 80
# Two sets at the least share miss each other in every band once in 30,000 times.
BANDS = 26
BAND_COORDINATES = 5
# Shingles that one task compares in memory at a time.
TASK_SHINGLES = 8_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.iinfo(np.uint64).max


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _ODD
    return (values ^ (values >> np.uint64(29))) * _ODD


def shingle_set(text: str | None, n: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct word shingles of a text as sorted 64-bit hashes.

    A-Z are lower-cased and ASCII white space separates words.  A text of fewer
    than ``n`` words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8").lower().split()
    n = min(n, len(words))
    if not n:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = len(words) - n + 1
    mixed = np.full(size, n, np.uint64)
    for i in range(n):
        mixed = _mix(mixed ^ hashes[i : i + size])
    return np.unique(mixed)


def sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates of a set that isn't empty."""
    bins, start = np.full(size, _EMPTY), 0
    while start < 2 * size:
        # Several rounds at once do no harm: a bin prefers the value of its first round.
        rounds = np.arange(start, min(2 * size, start + max(1, 8 * size // len(shingles))), dtype=np.uint64)[:, None]
        drawn = _mix(shingles ^ _mix(rounds + np.uint64(1)))
        hashed = (drawn >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)
        chosen = np.where(rounds < size, hashed, rounds - np.uint64(size)).astype(np.int64)
        np.minimum.at(bins, chosen.ravel(), (rounds << np.uint64(32) | drawn & np.uint64(0xFFFFFFFF)).ravel())
        if (bins != _EMPTY).all():
            break
        start += len(rounds)
    return bins


def add_bands(documents: DataFrame, n: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, text_a, text_b, shingles, n_shingles, bands)`` for every row.

    ``shingles`` stands for the whole set, and ``bands`` for its sketch.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, bands = [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), n)
                keys.append(xxhash.xxh3_128_digest(found.tobytes()))
                sizes.append(len(found))
                if len(found):
                    rows = sketch(found, BANDS * BAND_COORDINATES).reshape(BANDS, -1)
                    bands.append(np.array([xxhash.xxh64_intdigest(row.tobytes(), i) for i, row in enumerate(rows)], np.uint64).view(np.int64))
                else:
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(name) for name in ("doc_id", "text_a", "text_b")], pa.array(keys, pa.binary()),
                    pa.array(sizes, pa.int64()), pa.array(bands, pa.list_(pa.int64())),
                ],
                ["doc_id", "text_a", "text_b", "shingles", "n_shingles", "bands"],
            )

    return documents.select("doc_id", *_text_keys(), "text").mapInArrow(
        compute, "doc_id bigint, text_a bigint, text_b bigint, shingles binary, n_shingles bigint, bands array<bigint>"
    )


def _text_keys() -> list[Column]:
    """Two hashes that together stand for a text."""
    return [F.xxhash64("text").alias("text_a"), F.xxhash64(F.lit(1), "text").alias("text_b")]


def similar_links(sets: list[np.ndarray], min_percent: int = MIN_PERCENT) -> list[tuple[int, int]]:
    """Pairs of indexes that connect the same sets as all similar pairs would."""
    sizes = np.array([len(members) for members in sets])
    _, ids, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int32)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.int32)
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    ids = rank[ids]
    ids = ids[np.lexsort((ids, owner))]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    # A similar set holds at least this share of the other, so it meets its rarest ones beyond that share.
    rarest = sizes - -(-sizes * min_percent // 100) + 1
    indexed = np.arange(len(ids)) - np.repeat(starts[:-1], sizes) < np.repeat(rarest, sizes)
    by_shingle = np.argsort(ids[indexed], kind="stable")
    posted_ids, posted = ids[indexed][by_shingle], owner[indexed][by_shingle]
    at = np.searchsorted(posted_ids, np.arange(len(counts) + 1))

    links, left, mark = [], np.ones(len(sets), bool), np.zeros(len(counts), bool)
    n_left, n_indexed = len(sets), len(sets)
    for root in range(len(sets)):
        if not left[root]:
            continue
        left[root] = False
        n_left -= 1
        queue = [root]
        while queue and n_left:
            if 2 * n_left < n_indexed:  # forget the sets that are linked already
                posted_ids, posted, n_indexed = posted_ids[left[posted]], posted[left[posted]], n_left
                at = np.searchsorted(posted_ids, np.arange(len(counts) + 1))
            one = queue.pop()
            mine = ids[starts[one] : starts[one + 1]]
            first = mine[: rarest[one]]
            near = np.concatenate([posted[a:b] for a, b in zip(at[first].tolist(), at[first + 1].tolist())])
            near = np.unique(near[left[near]])
            near = near[100 * np.minimum(sizes[near], sizes[one]) >= min_percent * np.maximum(sizes[near], sizes[one])]
            mark[mine] = True
            for block in np.array_split(near, 1 + sizes[near].sum() // 1_000_000) if len(near) else ():
                lengths = sizes[block]
                ends = np.cumsum(lengths)
                held = mark[ids[np.arange(ends[-1]) + np.repeat(starts[block] - ends + lengths, lengths)]]
                shared = np.add.reduceat(held, ends - lengths, dtype=np.int64)
                found = block[(100 + min_percent) * shared >= min_percent * (lengths + sizes[one])]
                left[found] = False
                n_left -= len(found)
                queue += found.tolist()
                links += [(one, other) for other in found.tolist()]
            mark[mine] = False
    return links


def _portions(nodes: DataFrame, groups: DataFrame, task_shingles: int) -> tuple[DataFrame, DataFrame | None]:
    """``(portion, node)``: which sets are compared with each other in one task.

    A group that fits is one portion.  A larger one is divided into its bands'
    buckets, whose members agree on a band.  A bucket that is still too large is dealt in
    parts; a random quarter of a part's room goes to the same members in all parts,
    through which most texts in different parts hang together.  The members of such
    buckets, ``(bucket, node, n_shingles)``, are returned too, for :func:`_remaining`.
    """
    sized = groups.join(nodes.select("node", "n_shingles"), "node")
    total = F.sum("n_shingles").alias("total")
    large = stored(sized.groupBy("portion").agg(total).where(F.col("total") > task_shingles).select("portion"), "large_groups")
    if large.isEmpty():
        return groups, None
    members = stored(sized.join(large, "portion", "left_semi").select("node", "n_shingles"), "large_group_members")
    in_bands = members.join(nodes.select("node", "bands"), "node").select(F.explode("bands").alias("portion"), "node", "n_shingles")
    buckets = stored(in_bands.groupBy("portion").agg(total, F.count(F.lit(1)).alias("n")).where("n > 1"), "buckets")
    parts = F.when(F.col("total") > task_shingles, F.ceil(F.col("total") / (0.75 * task_shingles))).otherwise(1)
    everywhere = F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < 250_000 * task_shingles / F.col("total")
    own = F.pmod(F.xxhash64("node", "portion"), F.col("parts"))
    dealt = (
        in_bands.join(buckets, "portion")
        .withColumn("parts", parts)
        .withColumn("part", F.explode(F.when((F.col("parts") > 1) & everywhere, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(own))))
        .select(F.xxhash64("portion", "part").alias("portion"), "node")
    )
    in_parts = in_bands.join(buckets.where(F.col("total") > task_shingles).select("portion"), "portion", "left_semi")
    return groups.join(large, "portion", "left_anti").unionByName(dealt), in_parts.withColumnRenamed("portion", "bucket")


def _remaining(in_parts: DataFrame, links: DataFrame, task_shingles: int) -> DataFrame:
    """``(portion, node)``: what is left to compare in buckets that were dealt in parts.

    Members that ``links`` connect need no further comparison.  Of two that are not
    connected, one at least is outside the bucket's largest component, so
    those outside are compared with all members: each block of the ones with each block of the others.
    """
    found = in_parts.join(connected_components(links), "node", "left")
    members = stored(found.select("bucket", "node", "n_shingles", F.coalesce("component", "node").alias("component")), "bucket_members")
    sizes = members.groupBy("bucket", "component").agg(F.sum("n_shingles").alias("size"))
    buckets = sizes.groupBy("bucket").agg(
        F.max_by("component", F.struct("size", "component")).alias("largest"), F.sum("size").alias("total"), F.max("size").alias("inside")
    ).where("total > inside")

    def blocks(shingles: Column) -> Column:
        return F.ceil(shingles / (0.5 * task_shingles))

    placed = members.join(stored(buckets, "open_buckets"), "bucket").select(
        "bucket", "node", (F.col("component") != F.col("largest")).alias("outside"),
        blocks(F.col("total") - F.col("inside")).alias("rows"), blocks(F.col("total")).alias("columns"),
    )
    row, column = [F.pmod(F.xxhash64("node", F.lit(side)), F.col(side)) for side in ("rows", "columns")]
    everyone = placed.select("bucket", "node", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), column.alias("column"))
    outside = placed.where("outside").select("bucket", "node", row.alias("row"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"))
    return everyone.unionByName(outside).select(F.xxhash64("bucket", "row", "column").alias("portion"), "node").distinct()


def _compare(texts: DataFrame, n: int, min_percent: int) -> DataFrame:
    """``(u, v)``: links between the nodes of each portion of ``texts (portion, node, text)``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portion, nodes, sets = None, [], []

        def links() -> pa.RecordBatch:
            found = similar_links(sets, min_percent) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([nodes[pair[i]] for pair in found], pa.int64()) for i in (0, 1)], ["u", "v"])

        for batch in batches:
            for key, node, text in zip(*[batch.column(name) for name in ("portion", "node", "text")]):
                if key.as_py() != portion:
                    yield links()
                    portion, nodes, sets = key.as_py(), [], []
                nodes.append(node.as_py())
                sets.append(shingle_set(text.as_py(), n))
        yield links()

    return texts.repartition("portion").sortWithinPartitions("portion").mapInArrow(search, "u bigint, v bigint")


def group_similar(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT, task_shingles: int = TASK_SHINGLES,
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row.

    Texts that share at least ``min_percent`` of their shingles are linked, and
    ``component_id`` is the smallest id that a chain of links reaches.  ``kept``
    marks the rows with that id.  A text without words, null among them, is linked
    with nothing.  Repeated rows share a component.  Rows without an id are
    grouped like others; a component in which none has an id has a null
    ``component_id`` and is kept.
    """
    documents = documents.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    banded = stored(add_bands(documents, shingle_words), "banded")
    nodes = stored(
        banded.where("n_shingles > 0")
        .groupBy("shingles")
        .agg(
            F.min("doc_id").alias("least_id"), F.min(F.struct("text_a", "text_b")).alias("text_key"),
            F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct_sets",
    )
    in_bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = in_bands.groupBy("band").agg(F.min("node").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = in_bands.join(stored(shared, "shared_bands").hint("merge"), "band").select(F.col("node").alias("u"), F.col("least").alias("v"))
    found = connected_components(candidates)
    groups = stored(
        found.select("node", F.col("component").alias("portion"))
        .unionByName(found.select(F.col("component").alias("node"), F.col("component").alias("portion")).distinct()),
        "candidate_groups",
    )

    wanted = nodes.join(groups, "node", "left_semi").select("node", "text_key.*")
    texts = documents.select(*_text_keys(), "text").groupBy("text_a", "text_b").agg(F.first("text").alias("text"))
    texts = stored(texts.join(wanted.hint("merge"), ["text_a", "text_b"]).select("node", "text"), "candidate_texts")

    def compared(portions: DataFrame) -> DataFrame:
        return stored(_compare(texts.join(portions.hint("merge"), "node"), shingle_words, min_percent), "links")

    portions, in_parts = _portions(nodes, groups, task_shingles)
    links = compared(portions)
    if in_parts is not None and not in_parts.isEmpty():
        links = links.unionByName(compared(_remaining(in_parts, links, task_shingles)))

    components = connected_components(links)
    members = stored(
        nodes.join(components, "node", "left").select("shingles", "least_id", F.coalesce("component", "node").alias("component")),
        "members",
    )
    least = members.groupBy("component").agg(F.min("least_id").alias("component_id"))
    labels = stored(members.join(stored(least, "least_ids"), "component").select("shingles", "component_id"), "labels")
    component_id = F.coalesce("component_id", "doc_id")
    return banded.join(labels, "shingles", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept")
    )


def run_group_similar(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the snapshot with its group of similar texts."""
    return group_similar(read_table(spark, folder, "documents"))
