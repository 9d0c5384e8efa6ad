"""Finding the orders in which many owners take up items."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows in a block of owners, which one task searches in memory.
BLOCK_ROWS = 2_000_000

FOUND = "path array<bigint>, n bigint, unseen bigint, block bigint"


def _first_places(rows: pa.Table, one_in: int = 0, margin: float = 0.0) -> tuple[list[int], np.ndarray, int]:
    """Items that enough owners took, the place each owner took them at (-1: never), and how many are enough."""
    owners = rows["owner"].combine_chunks().dictionary_encode(null_encoding="encode")
    n = len(owners.dictionary)
    least = max(1, int(np.ceil(n / one_in - margin * np.sqrt(n / one_in)))) if one_in else 1
    known = rows["item"].is_valid().to_numpy()
    items, item = np.unique(rows["item"].drop_null().to_numpy(), return_inverse=True)
    order, place = np.unique(rows["place"].filter(rows["item"].is_valid()).to_numpy(), return_inverse=True)
    often = np.flatnonzero(np.bincount(item, minlength=len(items)) >= least)
    row = np.full(len(items), -1)
    row[often] = np.arange(len(often))
    kept = row[item] >= 0
    places = np.full((len(often), n), -1, np.int16 if len(order) < 2**15 else np.int32)
    places[row[item][kept], owners.indices.to_numpy()[known][kept]] = place[kept]
    return items[often].tolist(), places, least


def _grow(path: list[int], items: list[int], places: np.ndarray, last: np.ndarray | int, least: int, found: list) -> None:
    """Add to ``found`` all longer paths that begin with ``path``, whose followers are the columns of ``places``."""
    later = places > last
    counts = np.count_nonzero(later, axis=1)
    # An item that too few take after this path is taken by too few after any longer one.
    keep = np.flatnonzero(counts >= least)
    for i in keep:
        longer, others, followers = [*path, items[i]], keep[keep != i], np.flatnonzero(later[i])
        found.append((longer, int(counts[i])))
        if len(others):
            _grow(longer, [items[j] for j in others], places[np.ix_(others, followers)], places[i, followers], least, found)


def frequent_paths(taken: DataFrame, one_in: int, shortest: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(path, n, share)``: all orders of ``shortest`` or more items that at least one owner in ``one_in`` follows.

    ``taken`` has the columns ``owner``, ``item`` and ``place``, a whole number.  An owner takes up an
    item at its first place, and follows a path that takes up each item at a later
    place than the one before.  All owners count, those without any item too.

    Owners are dealt at random into blocks, and each block is searched on its own: what is
    frequent among all is frequent in some block.  Paths that a block didn't report but
    that could still be frequent are counted there, so all numbers are exact.
    """
    blocks = max(1, -(-taken.count() // block_rows))
    block = F.pmod(F.xxhash64("owner"), F.lit(blocks)).alias("block")
    # Repeated items go before the rows are dealt, so that an owner with very many rows is no heavier than its items.
    first = taken.groupBy("owner", "item").agg(F.min("place").alias("place")).select(block, "owner", "item", "place")
    # With three times the partitions, few tasks get more than one block.
    first = first.repartition(3 * blocks, "block").groupBy("block")
    # Four standard deviations, so that a frequent path is seldom missed in a block.
    margin = 4.0 if blocks > 1 else 0.0

    def search(key: tuple, rows: pa.Table) -> pa.Table:
        items, places, least = _first_places(rows, one_in, margin)
        found = [([], places.shape[1])]
        _grow([], items, places, -1, least, found)
        return reported(key, found, least - 1)

    def recount(key: tuple, rows: pa.Table, paths: pa.Table) -> pa.Table:
        items, places, _ = _first_places(rows)
        at, found = {item: i for i, item in enumerate(items)}, []
        for path in paths["path"].to_pylist():
            follow = np.full(places.shape[1], all(item in at for item in path))
            last = -1
            for item in path if follow.any() else ():
                follow &= places[at[item]] > last
                last = places[at[item]]
            found.append((path, int(follow.sum())))
        return reported(key, found, 0)

    def reported(key: tuple, found: list, unseen: int) -> pa.Table:
        paths, counts = zip(*found)
        columns = [pa.array(paths, pa.list_(pa.int64())), *[pa.array(x, pa.int64()) for x in (counts, [unseen] * len(found), [key[0].as_py()] * len(found))]]
        return pa.table(columns, ["path", "n", "unseen", "block"])

    found = first.applyInArrow(search, FOUND).persist()
    everyone = found.where(F.size("path") == 0)
    owners, unseen = everyone.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("unseen"), F.lit(0))).first()
    long = found.where(F.size("path") >= shortest)
    sums = long.groupBy("path").agg(F.sum("n").alias("n"), F.sum("unseen").alias("seen"), F.count(F.lit(1)).alias("blocks"))
    possible = sums.where((F.col("n") + F.lit(unseen) - F.col("seen")) * one_in >= owners)
    partly = possible.where(F.col("blocks") < everyone.count()).select("path")
    if not partly.isEmpty():
        missing = partly.crossJoin(everyone.select("block")).join(long, ["path", "block"], "left_anti")
        more = first.cogroup(missing.groupBy("block")).applyInArrow(
            lambda key, rows, paths: recount(key, rows, paths) if len(paths) else reported(key, [([], 0)], 0), FOUND
        )
        possible = long.join(possible, "path", "left_semi").unionByName(more.where(F.size("path") > 0)).groupBy("path").agg(F.sum("n").alias("n"))
    return possible.where(F.col("n") * one_in >= owners).select("path", "n", (F.col("n") / F.lit(float(owners))).alias("share"))
