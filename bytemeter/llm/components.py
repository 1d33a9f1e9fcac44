"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytemeter.llm.storage import kept


def _with_least(edges: DataFrame) -> DataFrame:
    """Add the least ``v`` of each ``u`` as ``least``."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("least")), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its least node) for each node in ``edges`` (u, v).

    Large-star and small-star steps take turns until no edge changes; every
    step keeps the table as small as the graph and its number grows with the
    logarithm of the longest path. Nodes are numbers; rows with nulls are ignored.
    """
    loops = edges.where("u = v").select("u", "v").distinct()
    edges = kept(
        edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct()
        stars = _with_least(large)
        small = stars.where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        edges = kept(small.unionByName(stars.select("u", F.col("least").alias("v"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("u"), "v")
    return edges.unionByName(roots).unionByName(loops).groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
