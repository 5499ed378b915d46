"""Linked-list ranking with DataFrames: the head and step of every node of many chains.

Pointer jumping: each node starts pointing at its predecessor at distance 1 (a head points at
itself at distance 0); every round replaces the pointer by the pointer's pointer and adds the
distances. After ceil(log2(longest chain)) rounds every node points at its head. Each round is
one equi-join on the node id; lineage is cut with a reliable checkpoint every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.session import checkpoint_root

MAX_ROUNDS = 64


def rank_chains(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(id)`` and ``edges(src, dst)`` (dst follows src) to ``(id, head, step)``.

    A node with several predecessors follows the one with the smallest id.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    pred = edges.groupBy(F.col("dst").alias("id")).agg(F.min("src").alias("up"))
    cur = (nodes.select("id").join(pred, "id", "left")
           .select("id", F.coalesce("up", "id").alias("anc"),
                   F.when(F.col("up").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("step"))
           .checkpoint(eager=True))
    for _ in range(MAX_ROUNDS):
        a, b = cur.alias("a"), cur.alias("b")
        nxt = (a.join(b, F.col("a.anc") == F.col("b.id"))
               .select(F.col("a.id").alias("id"), F.col("b.anc").alias("anc"),
                       (F.col("a.step") + F.col("b.step")).alias("step"),
                       (F.col("a.anc") != F.col("b.anc")).alias("moved"))
               .checkpoint(eager=True))
        cur = nxt.select("id", "anc", "step")
        if nxt.where("moved").isEmpty():
            break
    else:
        raise ValueError("the links run in a circle")
    return cur.select("id", F.col("anc").alias("head"), F.col("step").cast("int").alias("step"))
