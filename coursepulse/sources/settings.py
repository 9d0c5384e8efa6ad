"""Session settings that a job needs while it runs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Rows of the largest table for each partition of a shuffle, and about what they take there.
TASK_ROWS = 500_000
TASK_BYTES = "8m"


def partitions_for(rows: DataFrame) -> int:
    """Partitions in which to shuffle ``rows``: the session's number, or more for large tables."""
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // TASK_ROWS))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Set ``values`` for the jobs started within, and restore what was set before."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def small_tasks(largest: DataFrame) -> AbstractContextManager[None]:
    """Shuffles within have more partitions for larger tables, so that a task's memory stays the same.

    ``largest`` is the largest table that the job reads.
    """
    return settings(largest.sparkSession, {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions_for(largest)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
    })
