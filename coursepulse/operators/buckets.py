"""Uneven right-closed bins with a zero bin and an overflow bin."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _fmt(x) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)


def bucket_labels(edges: Sequence[float]) -> list[str]:
    """All labels of a scheme, in order: '[0]', '(a, b]' ..., 'last+'."""
    labels = ["[0]"]
    labels += [f"({_fmt(a)}, {_fmt(b)}]" for a, b in zip(edges, edges[1:])]
    labels.append(f"{_fmt(edges[-1])}+")
    return labels


def bucket_expr(value: Column, edges: Sequence[float]) -> Column:
    """Label of ``value``: '[0]' for 0 or NULL, '(a, b]' when a < v <= b for
    consecutive edges, else '<last>+' (negative values included)."""
    labels = bucket_labels(edges)
    expr = F.when(value.isNull() | (value == 0), F.lit(labels[0]))
    for (a, b), label in zip(zip(edges, edges[1:]), labels[1:-1]):
        expr = expr.when((value > F.lit(a)) & (value <= F.lit(b)), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def bucketize(df: DataFrame, value: str, edges: Sequence[float], out: str = "buckets") -> DataFrame:
    """Add the bucket label of ``value`` as column ``out`` (a projection)."""
    return df.withColumn(out, bucket_expr(F.col(value), edges))
