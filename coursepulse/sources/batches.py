"""Tables that grow or change by batches, as plain Parquet folders.

Every batch is one ordinary write into a folder of its own.  Spark marks a
finished write with a ``_SUCCESS`` file, and readers take one finished write per
batch number.  An interrupted batch is therefore invisible, and a batch that
arrives again changes nothing.  Readers combine the batches: the latest row of
a key, or the sum of partial totals.  :func:`fold_batches` replaces many batches
by one from time to time.  Nothing is overwritten or deleted here; folders older
than the last fold or run may be removed by whoever owns the storage.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _finished(spark: SparkSession, path: str) -> dict[tuple[str, int], str]:
    """Folder of each finished write by its kind (batch, folded or run) and number."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*=*/attempt=*/_SUCCESS")
    files = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    found = {}
    for file in files or []:
        folder = file.getPath().getParent()
        kind, number = folder.getParent().getName().split("=")
        found.setdefault((kind, int(number)), folder.toString())
    return found


def _new_folder(path: str, kind: str, number: int) -> str:
    return f"{path}/{kind}={number}/attempt={uuid.uuid4().hex}"


def write_batch(df: DataFrame, path: str, number: int) -> bool:
    """Write ``df`` as batch ``number``, unless that batch is there already.

    Numbers rise from batch to batch.  Returns whether anything was written.
    """
    done = _finished(df.sparkSession, path)
    if ("batch", number) in done or any(kind == "folded" and number <= upto for kind, upto in done):
        return False
    df.withColumn("batch", F.lit(number).cast("bigint")).write.parquet(_new_folder(path, "batch", number))
    return True


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all batches, with their ``batch`` number as one more column."""
    done = _finished(spark, path)
    folded = max((number for kind, number in done if kind == "folded"), default=-1)
    parts = [
        folder for (kind, number), folder in done.items()
        if (kind == "folded" and number == folded) or (kind == "batch" and number > folded)
    ]
    schema = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def latest_rows(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of each key's rows, the one of the latest batch."""
    rest = [name for name in batches.columns if name not in (*keys, "batch")]
    newest = batches.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch").alias("row"))
    return newest.select(*keys, "row.*").select(*[name for name in batches.columns if name != "batch"])


def fold_batches(
    spark: SparkSession, path: str, schema: T.StructType, combine: Callable[[DataFrame], DataFrame]
) -> None:
    """Write ``combine`` of all batches so far as one, for later reads to start from."""
    numbers = [number for _, number in _finished(spark, path)]
    if numbers:
        rows = combine(read_batches(spark, path, schema)).withColumn("batch", F.lit(max(numbers)).cast("bigint"))
        rows.write.parquet(_new_folder(path, "folded", max(numbers)))


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the next run's result at ``path`` and return it as written.

    Readers of :func:`published` then see this run alone.
    """
    df.write.partitionBy(*partition_by).parquet(_new_folder(path, "run", time.time_ns()))
    return published(df.sparkSession, path, df.schema)


def published(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The result of the last finished run at ``path``."""
    done = _finished(spark, path)
    return spark.read.schema(schema).parquet(done[max(done)]) if done else spark.createDataFrame([], schema)
