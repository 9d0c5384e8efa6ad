"""Milestone flags, stage counts and reshaping stage columns into rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def milestone_flags(
    population: DataFrame, keys: Sequence[str], milestones: Mapping[str, DataFrame]
) -> DataFrame:
    """One 0/1 column per milestone table, matched on a composite key.

    Every milestone DataFrame holds the ``keys`` columns.  They are tagged,
    unioned and reduced with one ``groupBy(keys)`` (partial aggregation first),
    then left-joined once to ``population``: a single shuffle for any number
    of milestones.
    """
    keys = list(keys)
    names = list(milestones)
    tagged = None
    for name, m in milestones.items():
        t = m.select(*keys).withColumn("__tag", F.lit(name))
        tagged = t if tagged is None else tagged.unionByName(t)
    flags = tagged.groupBy(*keys).agg(
        *[F.max(F.when(F.col("__tag") == name, 1).otherwise(0)).alias(name) for name in names]
    )
    out = population.join(flags, keys, "left")
    for name in names:
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0)))
    return out


def funnel_counts(df: DataFrame, group: str, stages: Mapping[str, Column]) -> DataFrame:
    """Per ``group``, one count column per stage expression (one aggregation)."""
    return df.groupBy(group).agg(*[expr.alias(name) for name, expr in stages.items()])


def stages_to_rows(
    df: DataFrame,
    group: str,
    labels: Mapping[str, str],
    label_as: str = "action",
    value_as: str = "count",
) -> DataFrame:
    """Reshape stage columns into (label, group, value) rows with ``unpivot``.

    ``labels`` maps each stage column to its row label, in output order.
    """
    renamed = df.select(
        F.col(group), *[F.col(c).alias(label) for c, label in labels.items()]
    )
    long = renamed.unpivot([group], list(labels.values()), label_as, value_as)
    return long.select(label_as, group, value_as)
