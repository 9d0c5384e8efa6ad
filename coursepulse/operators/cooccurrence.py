"""Item-by-item dot products over groups (co-occurrence counts, cosine inputs).

For a table of ``(group, item, value)`` cells, the product of items ``a`` and
``b`` is ``sum over groups g of value(g, a) * value(g, b)``.  With value 1 it
is the number of groups holding both items (students who watched both
courses); with minutes it is the dot product of the items' minute vectors.

The naive plan joins the cell table to itself on the group and emits every
pair of items per group, which explodes for heavy groups (a shared account
with hundreds of courses emits tens of thousands of pair rows).  Here each
group's cells are first reduced to one row of arrays, bounded by the number of
distinct items.  Each task then multiplies its rows into a dense item-by-item
matrix with numpy and emits only that matrix's nonzero entries, and Spark sums
the per-task partial matrices by ``(a, b)``.  The shuffle is at most one
matrix per task instead of one row per pair per group.

The dense matrix has ``items**2`` entries, so the number of distinct items is
measured first.  Up to ``block`` items, a task keeps one matrix for its whole
partition.  Beyond that, items are split into blocks of ``block`` and each task
emits, per chunk of rows and per pair of blocks, that sub-matrix's nonzero
entries.  Memory stays bounded and the result is the same.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The per-task matrix functions below run in Python workers.  Shipping this
# module by value means executors need numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OUT = T.StructType(
    [
        T.StructField("a", T.IntegerType()),
        T.StructField("b", T.IntegerType()),
        T.StructField("dot", T.DoubleType()),
    ]
)

# Rows of the dense chunk matrix are capped so a chunk holds at most this many
# cells (8 bytes each).
_CHUNK_CELLS = 4_000_000

# The item numbering is broadcast to the joins up to this many items.
_BROADCAST_ITEMS = 1_000_000


def _chunks(frame: pd.DataFrame, width: int) -> Iterator[pd.DataFrame]:
    step = max(1, _CHUNK_CELLS // max(width, 1))
    for start in range(0, len(frame), step):
        yield frame.iloc[start : start + step]


def _dense(chunk: pd.DataFrame, width: int, offset: int = 0) -> np.ndarray:
    """The chunk's groups as a dense ``rows x width`` matrix of values, for
    item indices ``offset .. offset + width - 1``."""
    lengths = chunk["idx"].map(len).to_numpy()
    rows = np.repeat(np.arange(len(chunk)), lengths)
    cols = np.concatenate(chunk["idx"].to_list()).astype(np.int64) - offset if len(chunk) else np.array([], np.int64)
    vals = np.concatenate(chunk["val"].to_list()).astype(np.float64) if len(chunk) else np.array([])
    keep = (cols >= 0) & (cols < width)
    m = np.zeros((len(chunk), width))
    # Each (group, item) occurs once per row, so plain assignment suffices.
    m[rows[keep], cols[keep]] = vals[keep]
    return m


def _upper_entries(g: np.ndarray, row_offset: int, col_offset: int, diagonal_block: bool) -> pd.DataFrame:
    if diagonal_block:
        g = np.triu(g)
    a, b = np.nonzero(g)
    return pd.DataFrame(
        {"a": (a + row_offset).astype(np.int32), "b": (b + col_offset).astype(np.int32), "dot": g[a, b]}
    )


def _whole_partition(items: int):
    def gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        g = np.zeros((items, items))
        for batch in batches:
            for chunk in _chunks(batch, items):
                m = _dense(chunk, items)
                g += m.T @ m
        yield _upper_entries(g, 0, 0, True)

    return gram


def _per_chunk_blocks(items: int, block: int):
    starts = list(range(0, items, block))

    def gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk in _chunks(batch, items):
                dense = {s: _dense(chunk, min(block, items - s), s) for s in starts}
                for i, si in enumerate(starts):
                    for sj in starts[i:]:
                        g = dense[si].T @ dense[sj]
                        out = _upper_entries(g, si, sj, si == sj)
                        if len(out):
                            yield out

    return gram


def pair_products(
    cells: DataFrame,
    group: str,
    item: str,
    value: str | None = None,
    block: int = 2048,
) -> DataFrame:
    """``(item_a, item_b, dot)`` for every pair ``item_a <= item_b`` with a
    nonzero product, the diagonal included (``dot`` of an item with itself is
    its squared norm, or its group count with unit values).

    ``value=None`` counts each (group, item) once; otherwise values are summed
    per (group, item), nulls skipped, before the product.
    """
    per_cell = cells.where(F.col(group).isNotNull() & F.col(item).isNotNull()).groupBy(group, item)
    if value is None:
        per_cell = per_cell.agg(F.lit(1.0).alias("_v"))
    else:
        per_cell = per_cell.agg(F.coalesce(F.sum(value).cast("double"), F.lit(0.0)).alias("_v"))

    # Dense item numbering 0 .. items-1.  The item list is as long as the
    # catalog of distinct items, which is measured before any matrix is built.
    index = per_cell.select(item).distinct().withColumn(
        "_i", (F.row_number().over(Window.orderBy(item)) - 1).cast("int")
    )
    items = index.count()
    if items == 0:
        empty = cells.sparkSession.createDataFrame([], _OUT)
        return empty.select(
            F.col("a").cast(cells.schema[item].dataType).alias(f"{item}_a"),
            F.col("b").cast(cells.schema[item].dataType).alias(f"{item}_b"),
            "dot",
        )

    small = items <= _BROADCAST_ITEMS

    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    rows = (
        per_cell.join(side(index), item)
        .groupBy(group)
        .agg(F.sort_array(F.collect_list(F.struct(F.col("_i").alias("idx"), F.col("_v").alias("val")))).alias("c"))
        .select(F.col("c.idx").alias("idx"), F.col("c.val").alias("val"))
    )
    fn = _whole_partition(items) if items <= block else _per_chunk_blocks(items, block)
    partial = rows.mapInPandas(fn, _OUT)
    summed = partial.groupBy("a", "b").agg(F.sum("dot").alias("dot")).where(F.col("dot") != 0)
    ia = index.select(F.col("_i").alias("a"), F.col(item).alias(f"{item}_a"))
    ib = index.select(F.col("_i").alias("b"), F.col(item).alias(f"{item}_b"))
    return (
        summed.join(side(ia), "a")
        .join(side(ib), "b")
        .select(f"{item}_a", f"{item}_b", "dot")
    )
