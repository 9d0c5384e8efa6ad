"""As-of matching against a search through all events."""

import random

from pyspark.sql import functions as F

from coursepulse.operators import add_last_event


def test_last_events_match_a_search(spark):
    made = random.Random(3)

    def some(limit):
        return made.choice([None, *range(limit)]) if made.random() < 0.2 else made.randrange(limit)

    events = [(some(4), some(12), made.randrange(5)) for _ in range(150)]
    moments = [(i, some(5), some(14)) for i in range(80)]
    found = add_last_event(
        spark.createDataFrame(moments, "id int, key int, at int"),
        spark.createDataFrame(events, "key int, at int, value int"),
        "key", "at", "at", F.struct("at", "value"), "last",
    )
    assert found.columns == ["id", "key", "at", "last"]
    rows = {row["id"]: row for row in found.collect()}
    assert len(rows) == len(moments)
    for i, key, at in moments:
        before = [(t, value) for k, t, value in events if None not in (k, t, key, at) and k == key and t <= at]
        assert rows[i]["last"] == max(before, default=None)


def test_tables_may_be_empty(spark):
    events = spark.createDataFrame([(1, 1)], "key int, at int")
    moments = spark.createDataFrame([(1, 0)], "key int, at int")
    none = events.where("false")
    assert add_last_event(none, events, "key", "at", "at", F.col("at"), "last").count() == 0
    assert [tuple(row) for row in add_last_event(moments, none, "key", "at", "at", F.col("at"), "last").collect()] == [(1, 0, None)]
