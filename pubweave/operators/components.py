"""Connected components of a large graph.

Large-star and small-star steps alternate: each node hands its larger neighbours, then its smaller
ones, to the smallest node that it knows.  The number of rounds grows with the logarithm of the longest
chain.  Only minima are gathered per node, so a node with very many links needs no large task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubweave.runtime import checkpoint_root


def _smallest(pairs: DataFrame) -> DataFrame:
    """Pairs (a, b) with ``least``: the smallest of a and all its b.  Both sides of the join are stored."""
    least = pairs.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least")).checkpoint()
    return pairs.join(least, F.col("a") == F.col("of")).select("a", "b", F.least("a", "least").alias("least"))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node of a link, where ``component`` is its smallest reachable node.

    Links have no direction; null ends and links of a node to itself are ignored.  Any orderable type works.
    """
    checkpoint_root(links.sparkSession)
    a, b = F.col(left), F.col(right)
    edges = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    while True:
        # every node points at one smaller node, and none of those points further: all are stars
        pointing = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
        further = edges.select(F.col("b").alias("a")).distinct().join(edges.select("a").distinct(), "a", "left_semi")
        if pointing.where("n > 1").isEmpty() and further.isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
        large = _smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct().checkpoint()
        small = _smallest(large)
        edges = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            small.select("a", F.col("least").alias("b"))
        ).where("a != b").distinct().checkpoint()
