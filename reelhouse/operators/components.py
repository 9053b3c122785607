"""Connected components of a graph whose nodes are text keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.joins import join_common
from reelhouse.sources.store import TableStore


def _links(links: DataFrame) -> DataFrame:
    """Distinct (node, to) with the greater key first; a link of a node to itself says nothing."""
    return links.where("node <> to").select(F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to")).distinct()


def connected_components(links: DataFrame, store: TableStore) -> DataFrame:
    """``node`` and ``component`` (its least reachable key) for every node of ``links`` (node, to).

    Each step first moves the greater neighbours of every node, then the lesser
    ones, over to the node's least neighbour, until every component is a star.
    The number of steps grows with the logarithm of the longest chain.  Each step
    is written to ``store``, which cuts the lineage.  A node with very many
    neighbours is joined by a broadcast of its least one, so they stay spread.
    """
    stars, before = store.write_once(_links(links), "stars"), None
    while True:
        state = tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
        both = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        greater = _links(join_common(both.where("to > node"), least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")))
        least = greater.groupBy("node").agg(F.min("to").alias("least"))
        lesser = greater.join(least, "node")
        stars = store.write_once(_links(lesser.select("node", F.col("least").alias("to")).unionByName(
            lesser.select(F.col("to").alias("node"), F.col("least").alias("to")))), "stars")
    centres = stars.select("to").distinct()
    return stars.select("node", F.col("to").alias("component")).unionByName(centres.select(F.col("to").alias("node"), F.col("to").alias("component")))
