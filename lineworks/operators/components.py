"""Connected components of a graph of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.session import checkpoint_root, shuffled


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node of each component: ``node``, ``component``.

    ``edges`` has two id columns, in any order and direction; repeated edges, loops
    and edges with a null are harmless. Nodes without an edge to another node are
    not returned. Alternates large-star and small-star steps, which link each node
    to the smallest one nearby and end after O(log^2 n) rounds whatever the shape;
    the edges never grow in number. Each round is cut off by a checkpoint.
    """
    checkpoint_root(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns[:2])
    edges = edges.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    state = _state(edges)
    while True:
        # Large star: the larger neighbours of each node move to the smallest one around it.
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        turned = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
        edges = _with_least(turned, least).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Small star: so do the smaller neighbours and the node itself.
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = _with_least(edges, least).filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = moved.unionAll(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )


def _with_least(edges: DataFrame, least: DataFrame) -> DataFrame:
    """``edges`` with the ``m`` of their node ``u``.

    The key is derived from ``u``, so that rows aggregated by ``u`` are exchanged once more, one
    a node. With a plain exchange on both sides Spark can split a hub's edges over tasks.
    """
    key = F.bitwise_not("u").alias("key")
    return edges.select(key, "u", "v").join(shuffled(least.select(key, "m")), "key").select("u", "v", "m")


def _state(edges: DataFrame) -> tuple:
    """Number and order-free checksum of the edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
