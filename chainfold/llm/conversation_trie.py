"""The trie of conversation beginnings, with totals over every subtree by centroid decomposition.

Conversations that begin with the same turns share a node for each of them. How much lies below a node is
needed for every node, and a single long conversation makes the trie as deep as it has turns. So totals aren't
passed up level by level. Each component of the forest is cut at its centroid instead: the total below the
centroid is added to all nodes on the way from there to the component's top, and what falls
apart is cut again. As every piece weighs at most half of the whole, a node is
visited about as often as the number of turns can be halved.

Large components are cut by Spark; once they are small, many are finished together in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainfold.llm.texts import share_imports
from chainfold.operators.running import with_running_totals
from chainfold.session import output_root

SUMS = ("leaves", "saved")


def _name(depth: Column, one: Column, two: Column) -> Column:
    """Name of the node that a sequence of turns leads to; both sums are over hashes that depend on the place of a turn."""
    return F.md5(F.concat_ws(",", depth, one, two))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node on the way of every conversation: conv_id, depth, node, parent, chars (of its turn) and turns (of the whole conversation).

    Turns (conv_id, turn, role, text) are taken in order of ``turn``, null first; equal numbers in a fixed order. A null role
    or text is empty. Rows without a conv_id are left out. ``conversations`` (conv_id) may name more conversations, which have no turns.

    A node is named by a sum over its turns, which is summed up across tasks, so a conversation may
    be longer than a task could hold.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    slim = turns.where("conv_id is not null").select(
        "conv_id",
        F.col("turn").isNotNull().alias("numbered"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        F.xxhash64(role, text).alias("h1"),
        F.xxhash64(F.lit(1), text, role).alias("h2"),
        F.length(text).cast("bigint").alias("chars"),
        F.lit(1).cast("bigint").alias("one"),
    )
    # Equal turns of one number are told apart by where they are stored, which changes no sum.
    slim = slim.withColumn("copy", F.monotonically_increasing_id())
    placed = with_running_totals(slim, ["conv_id"], ["numbered", "turn", "h1", "h2", "copy"], {"depth": "one"})
    terms = [F.xxhash64("depth", name).cast("decimal(20,0)").alias(f"t{name[1]}") for name in ("h1", "h2")]
    summed = with_running_totals(placed.select("conv_id", "depth", "chars", *terms), ["conv_id"], ["depth"], {"s1": "t1", "s2": "t2"})
    sizes = placed.groupBy("conv_id").agg(F.max("depth").alias("turns"))
    up = F.col("depth") - 1
    steps = summed.join(sizes, "conv_id").select(
        "conv_id",
        "depth",
        _name(F.col("depth"), F.col("s1"), F.col("s2")).alias("node"),
        F.when(up == 0, "root").otherwise(_name(up, (F.col("s1") - F.col("t1")), (F.col("s2") - F.col("t2")))).alias("parent"),
        "chars",
        "turns",
    )
    all_ids = turns.select("conv_id").unionByName(conversations.select("conv_id")) if conversations else turns.select("conv_id")
    begun = all_ids.where("conv_id is not null").distinct().join(sizes, "conv_id", "left")
    roots = begun.select(
        "conv_id",
        F.lit(0).cast("bigint").alias("depth"),
        F.lit("root").alias("node"),
        F.lit(None).cast("string").alias("parent"),
        F.lit(0).cast("bigint").alias("chars"),
        F.coalesce("turns", F.lit(0)).alias("turns"),
    )
    return steps.unionByName(roots)


def roll_up(parents: np.ndarray, weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (one column a node) over the subtree of every node, its top included.

    ``parents`` are places, or a node's own place at the top of a tree. ``weights`` holds the weight of each whole subtree,
    in which every node weighs something.
    """
    nodes, below = np.arange(len(parents)), weights.copy()
    totals, open_, up = np.zeros_like(values), np.ones(len(parents), bool), parents.copy()
    while open_.any():
        top = up.copy()
        while (top[top] != top).any():
            top = top[top]
        # Nodes with half of their component's weight or more lie on one path from its top; the last one is the centroid.
        heavy = np.flatnonzero(open_ & (2 * below >= below[top]))
        inner = np.zeros(len(parents), bool)
        inner[up[heavy[up[heavy] != heavy]]] = True
        centroids = heavy[~inner[heavy]]
        centroid_of = np.zeros(len(parents), np.int64)
        centroid_of[top[centroids]] = centroids
        centroid = centroid_of[top]
        # Cut the centroids off; each then has its own value and the sums of the pieces that hung on it.
        cut = np.zeros(len(parents), bool)
        cut[centroids] = True
        hung = open_ & ~cut & cut[up]
        up = np.where(cut | hung, nodes, up)
        piece = up.copy()
        while (piece[piece] != piece).any():
            piece = piece[piece]
        part = np.stack([np.bincount(piece, np.where(open_, row, 0), len(nodes)) for row in values]).astype(values.dtype)
        total = np.where(cut, values, 0)
        for row, sums in zip(total, part, strict=True):
            np.add.at(row, parents[hung], sums[hung])
        totals[:, heavy] += total[:, centroid[heavy]]
        rest = heavy[~cut[heavy]]
        below[rest] -= below[centroid[rest]]
        open_ &= ~cut
    return totals


FINISHED = "node string, leaves bigint, saved bigint"


def _finish(table: pa.Table) -> pa.Table:
    """Sums below all nodes of whole components."""
    names, parents, tops = (table[name].to_pylist() for name in ("node", "parent", "component"))
    place = dict(zip(names, range(len(names)), strict=True))
    up = np.array([place[name if name == top else parent] for name, parent, top in zip(names, parents, tops, strict=True)], np.int64)
    found = roll_up(up, table["below"].to_numpy(), np.stack([table[name].to_numpy() for name in SUMS]))
    return pa.table({"node": table["node"], **{name: pa.array(row, pa.int64()) for name, row in zip(SUMS, found, strict=True)}})


def _cut_large(nodes: DataFrame, paths: DataFrame, task_nodes: int) -> DataFrame:
    """Cut components at their centroids until none has more than ``task_nodes`` nodes.

    Adds ``all_leaves`` and ``all_saved``, what the cuts have added to a node so far. The component of a centroid is null, as
    nothing more is added to it. There are fewer large components than nodes divided by ``task_nodes``, so
    a row for each is broadcast.
    """
    state = nodes.select("*", *[F.lit(0).cast("bigint").alias(f"all_{name}") for name in SUMS]).checkpoint()
    while True:
        large = state.where("component is not null").groupBy("component").agg(F.max("below").alias("whole"), F.count(F.lit(1)).alias("size"))
        large = large.where(F.col("size") > task_nodes).drop("size").checkpoint()
        if large.isEmpty():
            return state
        heavy = state.join(F.broadcast(large), "component").where(F.col("below") * 2 >= F.col("whole"))
        last = F.max_by(F.struct(F.col("node").alias("centroid"), F.col("below").alias("centroid_below")), "depth")
        cuts = heavy.groupBy("component", "whole").agg(last.alias("last"), F.max("depth").alias("cut")).select("component", "whole", "cut", "last.*").checkpoint()
        # A node lies below the centroid if its conversation passes there; the next step on that way is the top of its piece.
        met = state.join(F.broadcast(cuts), "component", "left")
        steps = paths.join(F.broadcast(cuts.select((F.col("cut") + 1).alias("depth")).distinct()), "depth", "left_semi")
        steps = steps.select(F.col("conv_id").alias("_conv"), F.col("depth").alias("_depth"), F.col("node").alias("piece"), F.col("parent").alias("hung_on"))
        deeper = met.where("depth > cut").join(steps, (F.col("conv_id") == F.col("_conv")) & (F.col("_depth") == F.col("cut") + 1), "left")
        moved = deeper.withColumn("piece", F.when(F.col("hung_on") == F.col("centroid"), F.col("piece"))).select(*met.columns, "piece")
        placed = moved.unionByName(met.where("cut is null or depth <= cut").withColumn("piece", F.lit(None).cast("string"))).checkpoint()
        cut_off = (F.col("node") == F.col("centroid")) | F.col("piece").isNotNull()
        sums = placed.where(cut_off).groupBy("component").agg(*[F.sum(name).alias(f"sum_{name}") for name in SUMS])
        on_way = F.coalesce((F.col("below") * 2 >= F.col("whole")), F.lit(False))
        is_cut = F.coalesce(F.col("node") == F.col("centroid"), F.lit(False))
        state = (
            placed.join(F.broadcast(sums), "component", "left")
            .select(
                *[c for c in nodes.columns if c not in ("component", "below")],
                F.when(~is_cut, F.coalesce("piece", "component")).alias("component"),
                F.when(on_way & ~is_cut, F.col("below") - F.col("centroid_below")).otherwise(F.col("below")).alias("below"),
                *[F.when(on_way, F.col(f"all_{name}") + F.col(f"sum_{name}")).otherwise(F.col(f"all_{name}")).alias(f"all_{name}") for name in SUMS],
            )
            .checkpoint()
        )


def prefix_trie(paths: DataFrame, task_nodes: int = 20_000) -> DataFrame:
    """The trie of ``conversation_paths``, one row a node.

    Returns node, conv_id (the smallest of the conversations that begin with it), depth, parent_conv_id (that of its parent; null
    for the root), n_convs (conversations that begin with it), n_children, n_leaves (nodes without children in its subtree, itself included) and
    saved_tokens: summed over the subtree, the length of a node's last text for every conversation but one that
    begins with it, which is what sharing the beginnings saves. Without conversations there are no nodes.
    """
    output_root(paths.sparkSession)  # makes sure a checkpoint directory exists
    share_imports(paths.sparkSession)
    grouped = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.first("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"),
        F.first("chars").alias("chars"),
        # Every conversation passes so many nodes from here on.
        F.sum(F.col("turns") - F.col("depth") + 1).alias("below"),
    ).checkpoint()
    children = grouped.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = grouped.join(children, "node", "left").select(
        *grouped.columns,
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("bigint").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
        F.lit("root").alias("component"),
    )
    state = _cut_large(nodes, paths, task_nodes)
    small = state.where("component is not null").select("node", "parent", "component", "below", *SUMS)
    tasks = max(1, small.count() // task_nodes)
    sums = small.groupBy(F.pmod(F.xxhash64("component"), F.lit(tasks)).alias("task")).applyInArrow(_finish, FINISHED)
    more = sums.select("node", *[F.col(name).alias(f"more_{name}") for name in SUMS])
    above = grouped.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    leaves, saved = (F.col(f"all_{name}") + F.coalesce(f"more_{name}", F.lit(0)) for name in SUMS)
    return state.join(more, "node", "left").join(above, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", leaves.alias("n_leaves"), saved.alias("saved_tokens")
    )
