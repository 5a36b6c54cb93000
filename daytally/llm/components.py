"""Connected components of a graph given as links, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.tables import broadcast_if_small
from daytally.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links``.

    Links are undirected; repeats and loops do no harm, a link with a null end
    is ignored.  Each round hangs every node's neighbours under the smallest of
    them, which takes a number of rounds that grows with the logarithm of the
    graph.  Each round is written, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    # Every link points from its larger node (hi) to its smaller one (lo).
    current = _written(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    ))
    state = _state(current)
    while True:
        both = current.union(current.select("lo", "hi")).toDF("node", "near")
        current = _written(_under_smallest(both, larger_only=True))
        current = _written(_under_smallest(current.toDF("node", "near"), larger_only=False))
        before, state = state, _state(current)
        if state == before:
            break
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        current.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    )


def _under_smallest(near: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (only those larger than it, or all and the node itself) to the smallest."""
    spark = near.sparkSession
    # Written first, so that the join below deals a node with very many neighbours over several tasks.
    smallest = near.groupBy("node").agg(F.min("near").alias("least"))
    smallest = materialize(spark, smallest.select("node", F.least("node", "least").alias("least")), "smallest")
    joined = near.join(broadcast_if_small(smallest), "node")
    if larger_only:
        return joined.where("near > node").select("near", "least").toDF("hi", "lo")
    hung = joined.select("near", "least").union(smallest.select("node", "least"))
    return hung.toDF("hi", "lo").where("hi != lo")


def _written(links: DataFrame) -> DataFrame:
    return materialize(links.sparkSession, links.distinct(), "links")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(hi, lo))")).first())
