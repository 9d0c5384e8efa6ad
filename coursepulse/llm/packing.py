"""Packing token sequences into training rows of fixed capacity.

Each partition packs its pieces best-fit, longest first.  Rows that are nearly
full are final.  The others become items themselves and meet those of more and
more partitions in the next rounds, where the gaps of one fit the rest of
another.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.encoding import TextEncoder
from coursepulse.llm.storage import stored
from coursepulse.sources.tables import read_table

CAPACITY = 2048
_PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
_ROW = "length bigint, open boolean, pieces array<struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,offset:bigint>>"
_ROW_ARROW = pa.schema([
    ("length", pa.int64()),
    ("open", pa.bool_()),
    ("pieces", pa.list_(pa.struct([
        ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
        ("ids_crc32", pa.int64()), ("offset", pa.int64()),
    ]))),
])


def cut_documents(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of every document: ``(doc_id, piece, start, length, ids_crc32)``.

    A document is the ids of its whole text and then ``end_id``; a null text
    counts as empty.  Only a document longer than ``capacity`` has several
    pieces, all full but the last.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [text or "" for text in part.column("text").to_pylist()]
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts)):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        held = ids[at : at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(held) // 4, zlib.crc32(held)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds],
                [column.split()[0] for column in _PIECE.split(", ")],
            )

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(cut, _PIECE)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of the lengths that share a bin, by best fit from the longest on."""
    bins: list[list[int]] = []
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps = 0  # bit g is set while some bin has a gap of g
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fitting = gaps >> lengths[i]
        if fitting:
            gap = lengths[i] + (fitting & -fitting).bit_length() - 1
            chosen = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
        else:
            gap, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(i)
        gap -= lengths[i]
        by_gap[gap].append(chosen)
        gaps |= 1 << gap
    return bins


def pack(
    pieces: DataFrame, capacity: int = CAPACITY, full: float = 0.995, task_items: int = 200_000, fan_in: int = 8
) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``: the row each goes to, and where.

    ``pieces`` has the columns that :func:`cut_documents` returns.  Offsets of a
    row start at 0 and leave no gap.  A row filled to the share ``full`` is final
    at once.  A task packs about ``task_items`` items in memory; ``fan_in``
    partitions merge into one from round to round.  Rounds end when one
    partition is left or no two rows fit together any more.
    """

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = [item for batch in batches for item in batch.column("pieces").to_pylist()]
        items.sort(key=lambda item: [(piece["doc_id"] or 0, piece["piece"]) for piece in item[:1]])
        lengths = [sum(piece["length"] for piece in item) for item in items]
        rows = []
        for chosen in best_fit(lengths, capacity):
            held = [piece for i in chosen for piece in items[i]]
            at = 0
            for piece in held:
                piece["offset"] = at
                at += piece["length"]
            rows.append({"length": at, "open": at < full * capacity, "pieces": held})
        for start in range(0, len(rows), 10_000):
            yield pa.RecordBatch.from_pylist(rows[start : start + 10_000], _ROW_ARROW)

    columns = [F.col(column.split()[0]) for column in _PIECE.split(", ")]
    items = pieces.select("length", F.lit(True).alias("open"), F.array(F.struct(*columns, F.lit(0).cast("bigint").alias("offset"))).alias("pieces"))
    done = [items.where(F.col("length") >= capacity)]
    items = items.where(F.col("length") < capacity)
    n_items = items.count()
    cores = pieces.sparkSession.sparkContext.defaultParallelism
    partitions = max(1, math.ceil(n_items / task_items), min(cores, n_items // 10_000))
    while n_items:
        spread = F.xxhash64(F.col("pieces")[0]["doc_id"], F.col("pieces")[0]["piece"])
        packed = stored(items.repartition(partitions, spread).mapInArrow(repack, _ROW), "packed")
        n_open = packed.where("open").count()
        if partitions == 1 or n_open == n_items:
            done.append(packed)
            break
        done.append(packed.where("NOT open"))
        items, n_items = packed.where("open"), n_open
        partitions = max(math.ceil(n_items / task_items), partitions // fan_in, 1)
    rows = reduce(DataFrame.unionByName, done).select(F.monotonically_increasing_id().alias("sequence_id"), "pieces")
    return rows.select("sequence_id", F.inline("pieces")).select(*columns, "sequence_id", "offset")


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token pieces and their places in training rows."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(cut_documents(documents, tokenizer, end_id=0), "pieces"))


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the snapshot packed into rows of at most 2,048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
