"""Tables stored in buckets of a key, so that joins and groupings by the key need no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame


def store_in_buckets(df: DataFrame, name: str, path: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` as the table ``name`` with its files at ``path``, and return it as stored.

    Rows with equal ``key`` share one of ``buckets`` files, sorted by it.  Tables
    that are to be joined need the same number of buckets.  A bucket is read by
    one task: there should be enough of them for the largest to fit one.
    """
    rows = df.repartition(buckets, key)
    rows.write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)
