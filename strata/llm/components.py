"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import checkpointed


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Each link ``node, other`` with ``low``, the smallest of the node and all its neighbours.

    A grouped minimum joined back instead of a window: the minimum is taken before the shuffle,
    and Spark can split the join where one node has very many links. The minima are merged, not
    broadcast: a broadcast table passes through the driver, where those of all steps add up."""
    lows = links.groupBy("node").agg(F.min("other").alias("low"))
    return links.join(lows.hint("merge"), "node").withColumn("low", F.least("low", "node"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of ids, in any order).

    ``component`` is the smallest id that can be reached. Alternates two steps until nothing
    changes: link larger neighbours to the smallest one, then smaller neighbours likewise. Every
    step keeps components whole, never has more links than the one before plus one per node, and
    ends with each node linked to its component's smallest id. No links give no rows; links from
    a node to itself and repeated links change nothing.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    edges = checkpointed(edges)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        edges = _smallest_neighbour(both).where("other > node").select(
            F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        near = _smallest_neighbour(edges)
        edges = near.select(F.col("other").alias("node"), F.col("low").alias("other")).union(
            near.select("node", F.col("low").alias("other"))).where("node != other").distinct()
        edges = checkpointed(edges)
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("other").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select("node", F.col("other").alias("component")).union(roots)
