"""Web pages as WARC records in ZIP-packaged archives.

An archive is one ZIP file with two stored members: the WARC records, each
compressed on its own, and an index of where each record lies.  A reader finds
the members through the ZIP's directory at its end and reads any record by its
range; nothing is unpacked.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import zipfile
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.storage import stored
from coursepulse.sources.tables import read_table
from coursepulse.sources.workspace import work_dir

RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_BYTES = 32 << 20
READ_BYTES = 8 << 20

ReadAt = Callable[[int, int], bytes]


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    number = record_id[len("<urn:page:") : -1]
    return int(number) if number else None


def make_record(page_id: int | None, url: str | None, payload: bytes, date: str, refers_to: int | None) -> bytes:
    """One compressed WARC record: a response, or a revisit of ``refers_to`` without the payload."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe=";/?:@&=+$,#%[]!'()*~"),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": SAME_PAYLOAD}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value)
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 3, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    warc = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def _archive(records: list[tuple[int | None, str, bytes]]) -> bytes:
    index, at = [], 0
    for page_id, url, data in records:
        index.append(json.dumps({"page_id": page_id, "url": url, "offset": at, "length": len(data)}))
        at += len(data)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        archive.writestr(RECORDS, b"".join(data for _, _, data in records))
        archive.writestr(INDEX, "\n".join(index))
        # Spark's text writer ends each file with a line break; declaring it as
        # the archive's comment keeps the file a valid ZIP.
        archive.comment = b"\n"
    return out.getvalue()[:-1]


def write_archives(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0) -> None:
    """Write a record for every row of ``pages`` into archives under ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest ``page_id`` is stored as a response and the others as revisits
    of it.  A null html is an empty payload.  Rows that repeat the chosen page's
    id are responses too.
    """

    def package(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def take() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([_archive(held)], pa.binary())], ["archive"])

        for batch in batches:
            for page_id, url, html, keep in zip(*batch.columns):
                page_id, keep, url = page_id.as_py(), keep.as_py(), url.as_py()
                refers_to = None if keep == page_id else keep
                held.append((page_id, url, make_record(page_id, url, html.as_py(), date, refers_to)))
                size += len(held[-1][2])
                if size >= ARCHIVE_BYTES:
                    yield take()
                    held, size = [], 0
        if held:
            yield take()

    def digest(html: Column) -> Column:
        return F.sha1(html)

    rows = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("html"),
    ).withColumn("digest", digest(F.col("html")))
    keepers = (
        rows.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("keep"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    (
        rows.join(stored(keepers, "repeated_payloads"), "digest", "left")
        .select("page_id", "url", "html", F.coalesce("keep", "page_id").alias("keep"))
        .mapInArrow(package, "archive binary")
        .select(F.col("archive").cast("string"))
        .write.option("maxRecordsPerFile", 1)
        .text(path)
    )


def stored_members(read_at: ReadAt, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of every stored member of a ZIP file, from its central
    directory; ZIP64 directories and sizes are understood."""
    tail_at = max(0, size - 22 - 0xFFFF)
    tail = read_at(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, offset = struct.unpack_from("<HII", tail, end + 10)
    if count == 0xFFFF or 0xFFFFFFFF in (length, offset):
        locator = read_at(tail_at + end - 20, 20)
        if locator[:4] == b"PK\6\7":
            record = read_at(struct.unpack_from("<Q", locator, 8)[0], 56)
            count, length, offset = struct.unpack_from("<QQQ", record, 32)
    directory, at, members = read_at(offset, length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        values = list(struct.unpack_from("<II", directory, at + 20)) + [struct.unpack_from("<I", directory, at + 42)[0]]
        n_name, n_extra, n_comment = struct.unpack_from("<HHH", directory, at + 28)
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, in the order uncompressed size, size, offset, where 32 bits were too few
                wide = list(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                for i in (1, 0, 2):
                    if values[i] == 0xFFFFFFFF and wide:
                        values[i] = wide.pop(0)
            extra = extra[4 + n :]
        if method == zipfile.ZIP_STORED:
            local = read_at(values[2], 30)
            members[name] = (values[2] + 30 + sum(struct.unpack_from("<HH", local, 26)), values[0])
        at += 46 + n_name + n_extra + n_comment
    return members


def archived_records(read_at: ReadAt, size: int) -> Iterator[bytes]:
    """The compressed records of an archive in index order, neighbours read together."""
    members = stored_members(read_at, size)
    base, index = members[RECORDS][0], read_at(*members[INDEX]).decode()
    entries = [json.loads(line) for line in index.split("\n") if line]
    while entries:
        first, n = entries[0]["offset"], 1
        while n < len(entries) and entries[n]["offset"] + entries[n]["length"] - first <= READ_BYTES:
            n += 1
        data = read_at(base + first, entries[n - 1]["offset"] + entries[n - 1]["length"] - first)
        for entry in entries[:n]:
            yield data[entry["offset"] - first : entry["offset"] - first + entry["length"]]
        entries = entries[n:]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload: measured
    for responses, as recorded for revisits.  Executors open the archives
    themselves, through pyarrow's file systems.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, size in zip(batch.column("path").to_pylist(), batch.column("length").to_pylist()):
                store, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))
                with store.open_input_file(name) as file:
                    rows = []
                    for record in archived_records(lambda at, n: file.read_at(n, at), size):
                        warc, http, payload = parse_record(record)
                        first = warc["WARC-Type"] == "response"
                        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        rows.append((
                            _page_id(warc["WARC-Record-ID"]), warc.get("WARC-Target-URI"),
                            len(payload) if first else int(http["Content-Length"]),
                            digest if first else warc["WARC-Payload-Digest"].removeprefix("sha1:"),
                            warc["WARC-Type"], None if first else _page_id(warc["WARC-Refers-To"]),
                        ))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)], [x.split()[0] for x in schema]
                )

    schema = [
        "page_id bigint", "url string", "payload_bytes bigint", "payload_digest string", "record_type string",
        "refers_to bigint",
    ]
    kinds = [pa.int64() if x.endswith("bigint") else pa.string() for x in schema]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "length")
    return files.where("length > 1").mapInArrow(read, ", ".join(schema))


def run_archive_pages(spark: SparkSession, folder: str, date: str = "2022-10-31T00:00:00Z") -> DataFrame:
    """Archive every page of the snapshot and report the records read back."""
    path = work_dir(spark, "llm/archives")
    write_archives(read_table(spark, folder, "pages"), path, date)
    return read_archives(spark, path)
