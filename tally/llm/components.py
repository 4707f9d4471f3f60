"""Connected components of a graph given as a table of links.

The links are rewired until every node points straight at the smallest node of
its component, by turns of two steps: each node's larger neighbours are linked to
its smallest neighbour, then its smaller ones are.  The number of turns grows with
the logarithm of the longest path.  Every step is a grouped minimum and a join whose
large keys Spark can split, so a node with very many links does not gather them in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.sinks.staging import saved


def _toward_minimum(links: DataFrame) -> DataFrame:
    """Add to each link the smallest of ``a`` and all its neighbours, as ``least``."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    # The minima are shuffled anew for a key that they aren't grouped by: only where both sides
    # of a join are plain shuffles does Spark split a large key.  Nor is there room to broadcast them.
    least = least.select(F.bitwise_not("a").alias("key"), F.least("a", "least").alias("least"))
    return links.join(least.hint("merge"), F.bitwise_not(links.a) == least.key).drop("key")


def _turn(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    larger = _toward_minimum(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    near = _toward_minimum(larger)
    smaller = near.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return smaller.union(near.select("a", F.col("least").alias("b"))).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether each node has one link at most to a smaller node, which itself has none."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down > 0 AND down + up > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``links`` but the smallest of each component.

    ``links`` has two columns of node ids, in any order and with repeats; a
    component is named by its smallest node.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    links = saved(links, "links")
    while not _are_stars(links):
        links = saved(_turn(links), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
