"""Connected components of graphs of any size and shape.

Two steps alternate until nothing changes: every node links its larger
neighbours to the smallest node it knows, then its smaller ones.  Long chains
fold in a number of rounds that grows with the logarithm of their length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.storage import stored


def _relink(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node around it.

    The smallest neighbours are stored before the join, so both of its sides are
    plain shuffles and a node with very many neighbours is split between tasks.
    """
    if larger:
        around = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        around = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = stored(around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least")), "least_neighbours")
    linked = around.join(least, "u")
    if larger:
        linked = linked.where("v > u")
        moved = linked.select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        moved = linked.select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(
            least.select("u", F.col("least").alias("v"))
        )
    return moved.where("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for nodes of ``edges (u, v)``: the smallest node each can reach.

    A component's smallest node, and nodes without edges to others, are left out.
    """
    edges = stored(edges.where("u != v").select("u", "v").distinct(), "edges")
    before = None
    while True:
        edges = stored(_relink(stored(_relink(edges, larger=True), "edges"), larger=False), "edges")
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
