"""Connected components of a graph given as a table of links.

Links are rewired towards ever smaller nodes in turns ("large star, small star"), so a chain
of n nodes is resolved in about log n turns. Each half of a turn is an aggregate and a join on a node.
In a large graph, nodes with very many links would bring all of them to one task; there are at
most ``2 * HUB_SHARE`` of them, so they are broadcast and their links are rewired where they lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainfold.session import output_root

# A hub has more than one in so many of all links.
HUB_SHARE = 1000
# Links that any one task can take, so that a graph of no more needs no care for hubs.
TASK_LINKS = 200_000


def _with_least(links: DataFrame, total: int, task_links: int) -> DataFrame:
    """``a, b, least``: every link with the smallest ``b`` of its ``a``."""
    least = links.groupBy("a").agg(F.min("b").alias("least"), F.count(F.lit(1)).alias("n"))
    if total <= task_links:
        return links.join(least, "a")
    hubs = F.broadcast(least.where(F.col("n") * HUB_SHARE > total))
    elsewhere = links.join(hubs, "a", "left_anti").join(least, "a")
    return links.join(hubs, "a").unionByName(elsewhere)


def _pairs(*pairs: tuple[str, str]) -> Column:
    """One row for each pair of columns, as ``a`` and ``b``."""
    return F.inline(F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs]))


def _rewire(links: DataFrame, total: int, task_links: int) -> DataFrame:
    """One turn over links that point from a larger ``a`` to a smaller ``b``."""
    both = links.select(_pairs(("a", "b"), ("b", "a")))
    near = _with_least(both, total, task_links).where("b > a")
    up = near.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct().checkpoint()
    return _with_least(up, total, task_links).select(_pairs(("a", "least"), ("b", "least"))).where("a != b").distinct()


def connected_components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """``node, component`` for every node that has a link; a component is named by its smallest node.

    ``links`` has the columns ``a`` and ``b`` of any one orderable type. Direction, repeats,
    nulls and links of a node to itself change nothing. Each turn is kept in the shared
    checkpoint folder, so a lost executor costs one turn at most.
    """
    output_root(links.sparkSession)  # makes sure a checkpoint directory exists
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("_other"))
    current, state = ordered.where("_other").select("a", "b").distinct().checkpoint(), None
    while True:
        found = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            break
        state = found
        current = _rewire(current, found[0], task_links).checkpoint()
    nodes = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
