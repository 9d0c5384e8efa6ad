"""Shuffles of large tables get more partitions, and the session's settings come back."""

import pytest
from coursepulse.sources import settings

PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_partitions_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(settings, "TASK_ROWS", 10)
    before = spark.conf.get(PARTITIONS, None)
    with pytest.raises(ValueError), settings.small_tasks(spark.range(1001)):
        assert spark.conf.get(PARTITIONS) == "101"
        raise ValueError
    assert spark.conf.get(PARTITIONS, None) == before
