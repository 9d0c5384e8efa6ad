"""Iterative graph algorithms written as DataFrame joins and aggregations.

Both algorithms loop on the driver and run one small Spark job per round;
the data stays on the executors.  Every few rounds the working table is
checkpointed to the session's checkpoint folder so the plan's lineage (and
the cost of recomputing it after a lost executor) stays bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.sources.workspace import checkpoint_root

_CHECKPOINT_EVERY = 5

# Up to this many nodes the per-node rank vector is broadcast to the edge
# join (16 bytes a node), so a round shuffles only the summed inflow.
_BROADCAST_NODES = 1_000_000


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    if round_no % _CHECKPOINT_EVERY == 0:
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node on an edge of an undirected graph;
    ``component`` is the smallest node id of the node's connected component.

    Min-label propagation: each round every node takes the smallest label among
    itself and its neighbours.  Rounds repeat until no label changes, which
    happens after at most the graph's diameter plus one rounds.
    """
    both = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(F.col("u") != F.col("v"))
    links = both.unionByName(both.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    links = _cut(links, 0)
    nodes = edges.select(F.col(src).alias("node")).unionByName(edges.select(F.col(dst).alias("node")))
    labels = _cut(nodes.distinct().withColumn("component", F.col("node")), 0)
    held = None
    round_no = 0
    while True:
        round_no += 1
        offered = (
            links.join(labels.withColumnRenamed("node", "v"), "v")
            .groupBy(F.col("u").alias("node"))
            .agg(F.min("component").alias("offer"))
        )
        updated = labels.join(offered, "node", "left").select(
            "node",
            F.least("component", F.coalesce("offer", F.col("component"))).alias("component"),
            (F.col("offer") < F.col("component")).alias("_changed"),
        )
        updated = _cut(updated, round_no) if round_no % _CHECKPOINT_EVERY == 0 else updated.persist()
        changed = updated.where(F.col("_changed")).limit(1).count()
        if held is not None:
            held.unpersist()
        held = updated
        labels = updated.drop("_changed")
        if not changed:
            return labels


def weighted_pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """``(node, score)``: the stationary vector of a random walk that with
    probability ``damping`` follows an out-edge in proportion to its weight and
    otherwise jumps to a uniformly chosen node; nodes without out-edges always
    jump.  Scores sum to 1.  Power iteration stops once the L1 change of a
    round falls below ``tolerance``.
    """
    spark = edges.sparkSession
    e = edges.groupBy(F.col(src).alias("u"), F.col(dst).alias("v")).agg(F.sum(weight).cast("double").alias("w"))
    out_w = e.groupBy("u").agg(F.sum("w").alias("out_w"))
    share = _cut(e.join(out_w, "u").select("u", "v", (F.col("w") / F.col("out_w")).alias("p")), 0)
    nodes = e.select(F.col("u").alias("node")).unionByName(e.select(F.col("v").alias("node"))).distinct()
    nodes = _cut(nodes.join(out_w.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.col("out_w").isNull().alias("dangling")
    ), 0)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node bigint, score double")
    ranks = nodes.select("node", "dangling", F.lit(1.0 / n).alias("score"))
    lost = nodes.where("dangling").count() / n

    def small(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if n <= _BROADCAST_NODES else df

    held = None
    round_no = 0
    while True:
        round_no += 1
        base = (1.0 - damping) / n + damping * lost / n
        inflow = (
            share.join(small(ranks.select(F.col("node").alias("u"), "score")), "u")
            .groupBy(F.col("v").alias("node"))
            .agg(F.sum(F.col("p") * F.col("score")).alias("inflow"))
        )
        updated = ranks.join(small(inflow), "node", "left").select(
            "node",
            "dangling",
            (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("score"),
            F.col("score").alias("_old"),
        )
        updated = _cut(updated, round_no) if round_no % _CHECKPOINT_EVERY == 0 else updated.persist()
        # One job per round: the change of this round and the mass that the
        # dangling nodes spread uniformly in the next one.
        delta, lost = updated.agg(
            F.sum(F.abs(F.col("score") - F.col("_old"))),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("score"))), F.lit(0.0)),
        ).first()
        if held is not None:
            held.unpersist()
        held = updated
        ranks = updated.drop("_old")
        if delta < tolerance:
            return ranks.select("node", "score")
