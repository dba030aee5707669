"""Exact top-k search by integer inner product, with one safe cutoff per query.

A score is the sum of two lists: the product over the first half of the components and that over
the rest. (1) Every block of vectors gathers the head of both lists for each query and scores it; the
k-th best of a block is a total that the query's k-th answer reaches. (2) The best such cutoff goes
back to all blocks: a vector that reaches it reaches half of it in one list, so only those entries
are collected. (3) Their missing halves are resolved exactly, and the best k are ranked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainfold.llm.texts import map_rows, read_table

#: DuckDB SQL for the same answer with k = 5 over a view named ``embeddings``.
TOP_SCORES_SQL = """
with whole as (
    select vec_id, list_transform(embedding, lambda x: floor(256 * x::double)::double) as v from embeddings
    where embedding is not null and len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0
), scored as (
    select q.vec_id as query_id, c.vec_id, list_inner_product(q.v, c.v)::bigint as score
    from whole q join whole c on q.vec_id % 50 = 0 and c.vec_id <> q.vec_id
)
select query_id, row_number() over (partition by query_id order by score desc, vec_id)::int as rank, vec_id, score
from scored qualify rank <= 5
"""

LEAST = -(2**62)
PACKED = pa.schema([("ids", pa.binary()), ("vectors", pa.binary()), ("width", pa.int64())])


def _longs(*names: str) -> pa.Schema:
    return pa.schema([(name, pa.int64()) for name in names])


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))


def _pack(columns: dict[str, list]) -> dict[str, list]:
    """One row that holds the vectors of a slice as a matrix of integers, as small as their range allows; short vectors end in zeros."""
    width = max([1, *map(len, columns["vector"])])
    matrix = np.zeros((len(columns["vector"]), width), np.int64)
    for row, vector in zip(matrix, columns["vector"], strict=True):
        row[: len(vector)] = vector
    kind = next(k for k in (np.int16, np.int32, np.int64) if np.iinfo(k).min <= matrix.min() and matrix.max() <= np.iinfo(k).max)
    return {"ids": [np.array(columns["vec_id"], np.int64).tobytes()], "vectors": [matrix.astype(kind).tobytes()], "width": [width]}


def _unpack(ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    known = np.frombuffer(ids, np.int64)
    return known, np.frombuffer(vectors, f"i{len(vectors) // (len(known) * width)}").astype(np.int64).reshape(-1, width)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; doubles hold them all while no sum can pass 2**53."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _lists(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Ids and vectors of a query block and a vector block, cut to equal width, and both score lists."""
    q_ids, q = _unpack(row["q_ids"], row["q_vectors"], row["q_width"])
    ids, v = _unpack(row["ids"], row["vectors"], row["width"])
    width = min(q.shape[1], v.shape[1])
    q, v = q[:, :width], v[:, :width]
    half = width // 2
    return q_ids, q, ids, v, [_products(q[:, :half], v[:, :half]), _products(q[:, half:], v[:, half:])]


def _cutoffs(row: dict, k: int) -> np.ndarray:
    """Per query, a total that k vectors of this block reach, from the k best of each list."""
    q_ids, _, ids, _, lists = _lists(row)
    once = np.unique(ids, return_index=True)[1]
    lists = [part[:, once] for part in lists]
    other = ids[once][None, :] != q_ids[:, None]
    if len(once) <= k:
        return np.full(len(q_ids), LEAST)
    heads = np.zeros_like(other)
    for part in lists:
        best = np.argpartition(np.where(other, part, LEAST), -k, axis=1)[:, -k:]
        np.put_along_axis(heads, best, True, axis=1)
    totals = np.where(heads & other, lists[0] + lists[1], LEAST)
    return np.partition(totals, -k, axis=1)[:, -k]


def _entries(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and score of the pairs that reach their query's cutoff."""
    q_ids, q, ids, v, lists = _lists(row)
    known, cutoffs = (np.frombuffer(row[name], np.int64) for name in ("cut_ids", "cutoffs"))
    cutoff = cutoffs[np.searchsorted(known, q_ids)][:, None]
    enough = -(-cutoff // 2)
    sufficient = (lists[0] >= enough) | (lists[1] >= enough)
    at, to = np.nonzero(sufficient & (ids[None, :] != q_ids[:, None]))
    scores = lists[0][at, to] + lists[1][at, to]
    keep = scores >= cutoff[at, 0]
    return q_ids[at[keep]], ids[to[keep]], scores[keep]


def top_scores(vectors: DataFrame, is_query: Column, k: int = 5, block_rows: int = 4096, query_rows: int = 1024) -> DataFrame:
    """The ``k`` highest inner products of every query with the other vectors, ties to smaller ids.

    ``vectors`` has vec_id and embedding, whose components x count as floor(256 x). Rows with a null id,
    and vectors that are null or hold a null or non-finite component, take no part. Rows with the same
    id count as one vector with the better score. An empty table gives no rows. Queries are scored in
    blocks of about ``query_rows``, each against every block of up to ``block_rows`` vectors.
    Returns query_id, rank, vec_id and score.
    """
    spark = vectors.sparkSession
    x = F.col("embedding").cast("array<double>")
    whole = vectors.where(F.col("vec_id").isNotNull() & F.forall(x, _finite)).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.transform(x, lambda c: F.floor(256 * c)).alias("vector")
    )
    queries = whole.where(is_query)
    found, asking = whole.agg(F.count("*"), F.count_if(is_query)).first()
    spread = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-found // block_rows)))
    blocks = max(1, -(-asking // query_rows))
    packed = map_rows(whole, _pack, PACKED, block_rows)

    def pack_queries(table: pa.Table) -> pa.Table:
        row = _pack(table.select(["vec_id", "vector"]).to_pydict())
        return pa.table({"block": [table["block"][0].as_py()], "q_ids": row["ids"], "q_vectors": row["vectors"], "q_width": row["width"]})

    numbered = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    asked = numbered.groupBy("block").applyInArrow(pack_queries, "block bigint, q_ids binary, q_vectors binary, q_width bigint")
    # Each query block is copied to every seat, and a vector block takes one seat, so no task gets all vectors and
    # they are shuffled once. Merge joins keep the blocks out of the driver, which collects what is broadcast.
    seats = F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("seat")
    seated = packed.select("*", F.pmod(F.hash("ids"), F.lit(spread)).alias("seat"))

    def cut(columns: dict[str, list]) -> dict[str, list]:
        row = {name: values[0] for name, values in columns.items()}
        found = _cutoffs(row, k)
        return {"block": [row["block"]] * len(found), "query_id": np.frombuffer(row["q_ids"], np.int64), "cutoff": found}

    def collect(columns: dict[str, list]) -> dict[str, list]:
        return dict(zip(("query_id", "vec_id", "score"), _entries({name: values[0] for name, values in columns.items()}), strict=True))

    met = seated.join(asked.select("*", seats).hint("merge"), "seat")
    cutoffs = map_rows(met, cut, _longs("block", "query_id", "cutoff"), 1).groupBy("block", "query_id").agg(F.max("cutoff").alias("cutoff"))

    def pack_cutoffs(table: pa.Table) -> pa.Table:
        ordered = table.sort_by("query_id")
        return pa.table({"block": [table["block"][0].as_py()]} | {name: [ordered[part].to_numpy().astype(np.int64).tobytes()] for name, part in (("cut_ids", "query_id"), ("cutoffs", "cutoff"))})

    packed_cutoffs = cutoffs.groupBy("block").applyInArrow(pack_cutoffs, "block bigint, cut_ids binary, cutoffs binary")
    bounded = asked.join(packed_cutoffs.hint("merge"), "block")
    found = map_rows(seated.join(bounded.select("*", seats).hint("merge"), "seat"), collect, _longs("query_id", "vec_id", "score"), 1)
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five highest-scoring partners of every fiftieth vector."""
    return top_scores(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
