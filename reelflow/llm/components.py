"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.storage import stored


def _step(edges: DataFrame, large: bool) -> DataFrame:
    """Points each node's larger (or smaller) neighbours at the least node around it.

    The least neighbour comes from an aggregate and a join, so a node with very many
    neighbours is never one row or one task.
    """
    near = edges.union(edges.select("b", "a")).toDF("a", "b") if large else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    joined = near.join(least, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("root").alias("b")).union(least.select("a", "root"))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (two columns of one ordered type) that is
    not the least of its component; ``root`` is that least node.

    Each round shortens every path to the root, so the number of rounds grows with the
    logarithm of the longest chain. No edges give no rows.
    """
    current = stored(edges.toDF("a", "b").where("a <> b").distinct(), "components")
    before = None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.toDF("node", "root")
        before = state
        current = stored(_step(_step(current, large=True), large=False), "components")
