"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """Point neighbours at the smallest node next to each node: the larger ones if ``upward``, else the smaller ones."""
    around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else links
    least = around.groupBy("a").agg(F.min("b").alias("least"))
    if upward:
        moved = around.where("b > a").join(least.select("a", F.least("a", "least").alias("least")), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        rest = around.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = rest.unionByName(least.withColumnRenamed("least", "b"))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component (the smallest reachable node) of every node that has a link.

    ``links`` has the columns a and b. Links are rewired towards smaller nodes in turns, which halves the
    way to the smallest at least, until nothing changes. Nodes with many links are combined before the
    shuffle. Each turn is kept in the checkpoint folder. Links with a null or to the node itself are ignored.
    Returns node and component.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").where("b is not null")
    current, state = ordered.distinct().checkpoint(), None
    while True:
        found = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            break
        state = found
        current = _to_smallest(_to_smallest(current, upward=True), upward=False).checkpoint()
    nodes = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
