"""Connected components of an undirected graph, by alternating star contractions.

Every round links each node's larger neighbours to the smallest one it knows
(large star) and then its smaller neighbours likewise (small star).  The rounds
needed grow with the logarithm of the longest path, and each shuffles the edges
with partial minima, so that a hub's neighbours never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempbands.session import durable


def _star(edges: DataFrame) -> DataFrame:
    """Link the neighbours ``b`` of every ``a`` to the least of them and ``a``."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of ``edges(a, b)``: rows ``node, component``.

    ``component`` is the smallest node reachable.  Self-links, repeated links
    and links in both directions are allowed; a link with a null end is ignored.
    No edges give no rows.
    """
    links = edges.where("a is not null and b is not null").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    links = durable(links.distinct())
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Nodes that only had larger neighbours keep their link through those.
        small = _star(large)
        links = durable(
            small.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(small.select("a", F.col("least").alias("b")))
            .where("a <> b")
            .distinct()
        )
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    alone = edges.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots).unionByName(alone)
    return found.groupBy("node").agg(F.min("component").alias("component"))
