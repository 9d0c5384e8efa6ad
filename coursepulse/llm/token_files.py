"""Token ids of documents as ORC files.

Files are written in ascending order of document id.  ORC packs the ids with
its integer run-length encoding, splits files into stripes that tasks read in
parallel, and keeps row indexes and a Bloom filter on the document id, so a
lookup by id skips almost everything.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.llm.encoding import TextEncoder
from coursepulse.llm.storage import stored
from coursepulse.sources.tables import read_table
from coursepulse.sources.workspace import work_dir


def write_token_ids(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write ``(doc_id, ids)`` for every row: the ids of its whole text, then ``end_id``.

    ``tokenizer`` is a tokenizer file that every executor can open.  A null text
    counts as empty; repeated rows are written as often as they occur.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                buffers = [ids + end for ids in encoder.encode([text or "" for text in part.column("text").to_pylist()])]
                offsets = np.cumsum([0] + [len(ids) // 4 for ids in buffers]).astype("i4")
                ids = pa.array(np.frombuffer(b"".join(buffers), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), ids)], ["doc_id", "ids"]
                )

    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    (
        rows.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, "doc_id bigint, ids array<int>")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.row.index.stride", "1000")
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, ids)`` as written; filters on ``doc_id`` are pushed into the files."""
    return spark.read.schema("doc_id bigint, ids array<int>").orc(path)


def summarize_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every written document.

    ``start`` is how many ids all documents before it have together.
    """

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            ends = lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("doc_id"), pa.array(np.diff(ends).astype("i8")), pa.array(sums, pa.int64())],
                ["file", "doc_id", "n_tokens", "ids_crc32"],
            )

    files = read_token_ids(spark, path).select(F.input_file_name().alias("file"), "doc_id", "ids")
    rows = stored(
        files.mapInArrow(checksum, "file string, doc_id bigint, n_tokens bigint, ids_crc32 bigint"), "token_checksums"
    )
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per file: ids of the files before it.
    totals = rows.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("n"))
    earlier = F.coalesce(F.sum("n").over(before.orderBy(F.col("first_id").asc_nulls_first())), F.lit(0))
    within = F.sum("n_tokens").over(
        before.partitionBy("file").orderBy(F.col("doc_id").asc_nulls_first(), "n_tokens", "ids_crc32")
    )
    return rows.join(totals.select("file", earlier.alias("earlier")), "file").select(
        "doc_id", (F.col("earlier") + F.coalesce(within, F.lit(0))).alias("start"), "n_tokens", "ids_crc32"
    )


def run_write_token_ids(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of every document as ORC and report them from the files."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = work_dir(spark, "llm/token_ids")
    write_token_ids(read_table(spark, folder, "documents"), path, tokenizer, end_id=2)
    return summarize_token_ids(spark, path)
