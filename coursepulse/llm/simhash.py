"""Near-duplicate documents by SimHash, searched through a Gray-order index.

Fingerprints that differ in at most ``d`` of 64 bits agree on one of ``d + 1``
blocks of bits.  The upper nodes of the index are such shared bit patterns, one
shuffle brings each node's members together, and a node with too many members
is divided by the same rule on the bits it has left.  Inside a node the members
are sorted by Gray rank, which puts those with few different bits side by side;
runs of neighbours form lower nodes with the bits they have in common.  A search
adds up its differences from a lower node's pattern and leaves out the whole
run once they exceed ``d``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.components import connected_components
from coursepulse.llm.storage import stored
from coursepulse.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# Members of an upper node that one task searches in memory.
NODE_MEMBERS = 20_000
# Members of a lower node.
RUN = 64


def fingerprint(text: str | None, n: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer; 0 without words.

    A-Z are lower-cased and ASCII white space separates words.  A text of fewer
    than ``n`` words is one shingle.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n)))) if len(words) >= n else [b" ".join(words)]
    digests = np.frombuffer(b"".join([xxhash.xxh64_digest(shingle, SEED) for shingle in shingles]), np.uint8).reshape(-1, 8)
    counts = sum(np.unpackbits(digests[i : i + 65_536], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, len(digests), 65_536))
    return int.from_bytes(np.packbits(counts * 2 > len(digests)).tobytes(), "big", signed=True)


def add_fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text", n: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)`` for every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(value.as_py(), n) for value in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    rows = documents.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(compute, "doc_id bigint, bits bigint")


def _gray_rank(bits: Column) -> Column:
    return reduce(lambda rank, n: rank.bitwiseXOR(F.shiftrightunsigned(rank, n)), (1, 2, 4, 8, 16, 32), bits)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _split(mask: int, parts: int) -> list[int]:
    """``mask`` with each of ``parts`` shares of its unset bits added."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    shares = [free[len(free) * i // parts : len(free) * (i + 1) // parts] for i in range(parts)]
    return [mask | sum(1 << bit for bit in share) for share in shares if share]


def _search_node(bits: np.ndarray, ids: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links ``(id, id)`` that connect the members of one node, in Gray order,
    exactly as all their links within ``max_bits`` would."""
    starts = np.arange(0, len(bits), RUN)
    pattern = np.bitwise_and.reduceat(bits, starts)
    common = ~(np.bitwise_or.reduceat(bits, starts) ^ pattern)
    left = np.ones(len(bits), bool)
    remaining = np.add.reduceat(left.astype(np.int64), starts)
    inside = np.arange(RUN)
    for root in range(len(bits)):
        if not left[root]:
            continue
        left[root] = False
        remaining[root // RUN] -= 1
        queue = [root]
        while queue:
            query = bits[queue.pop()]
            runs = np.flatnonzero((np.bitwise_count((pattern ^ query) & common) <= max_bits) & (remaining > 0))
            members = (runs[:, None] * RUN + inside).ravel()
            members = members[members < len(bits)]
            members = members[left[members]]
            near = members[np.bitwise_count(bits[members] ^ query) <= max_bits]
            if len(near):
                left[near] = False
                np.subtract.at(remaining, near // RUN, 1)
                queue += near.tolist()
                for member in near:
                    yield int(ids[member]), int(ids[root])


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, node_members: int = NODE_MEMBERS) -> DataFrame:
    """``(u, v)``: links between ids of ``fingerprints (bits, id)``, all bits different.

    They connect the same ids as the links between all fingerprints at most
    ``max_bits`` apart, but only as many are returned as that takes.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: np.ndarray) -> pa.RecordBatch:
            edges = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
            found = []
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(rows)]):
                if b - a > 1:
                    found += _search_node(rows[a:b, 2].view(np.uint64), rows[a:b, 3], max_bits)
            u, v = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["u", "v"])

        held = np.empty((0, 4), np.int64)
        for batch in batches:
            rows = np.stack([column.to_numpy() for column in batch.columns], axis=1)
            held = np.concatenate([held, rows])
            whole = np.flatnonzero((held[:, :2] != held[-1, :2]).any(axis=1))
            if len(whole):  # the last node may go on in the next batch
                yield links(np.asfortranarray(held[: whole[-1] + 1]))
                held = held[whole[-1] + 1 :]
        if len(held):
            yield links(np.asfortranarray(held))

    level, masks, found = fingerprints.select("bits", "id"), [0], []
    parents = None
    while True:
        children = {mask: _split(mask, max_bits + 1) for mask in masks}
        if parents is None:
            divided = F.array(*[F.lit(_signed(mask)) for mask in children[0]])
        else:
            divided = F.element_at(
                F.create_map(*[
                    value for mask, into in children.items()
                    for value in (F.lit(_signed(mask)), F.array(*[F.lit(_signed(child)) for child in into]))
                ]),
                F.col("mask"),
            )
        rows = level.withColumn("mask", F.explode(divided)).withColumn("pattern", F.col("bits").bitwiseAND(F.col("mask")))
        rows = rows.select("mask", "pattern", "bits", "id")
        parents = stored(
            rows.groupBy("mask", "pattern").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > node_members).drop("n"),
            "large_nodes",
        )
        found.append(
            rows.join(parents, ["mask", "pattern"], "left_anti")
            .repartition("mask", "pattern")
            .sortWithinPartitions("mask", "pattern", _gray_rank(F.col("bits")))
            .mapInArrow(search, "u bigint, v bigint")
        )
        if parents.isEmpty():
            return reduce(DataFrame.unionByName, found)
        level = stored(rows.join(parents, ["mask", "pattern"], "left_semi").select("bits", "id", "mask"), "divided_nodes")
        masks = sorted({child for into in children.values() for child in into})


def group_near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, node_members: int = NODE_MEMBERS,
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    Fingerprints at most ``max_bits`` apart are linked, and ``component_id`` is the
    smallest id that a chain of links reaches.  Texts without words, null among
    them, all have fingerprint zero.  Documents without an id are grouped like
    others; a group in which none has an id has a null ``component_id``.
    """
    documents = stored(add_fingerprints(documents, key, text, shingle_words), "fingerprints")
    distinct = stored(documents.groupBy("bits").agg(F.min("doc_id").alias("id")), "distinct_fingerprints")
    links = near_links(distinct.select("bits", F.col("bits").alias("id")), max_bits, node_members)
    components = connected_components(links).withColumnRenamed("node", "bits")
    members = distinct.join(components, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    members = stored(members, "group_members")
    smallest = stored(members.groupBy("component").agg(F.min("id").alias("component_id")), "smallest_ids")
    labels = stored(members.join(smallest, "component").select("bits", "component_id"), "labels")
    return documents.join(labels, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def run_group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the snapshot with its near-duplicate group."""
    return group_near_duplicates(read_table(spark, folder, "documents"))
