"""The two ledger joins and the size-checked broadcast they rely on.

Both joins are inner equi-joins on exact text with bag semantics: a transaction
appears once per matching right-hand row, so a contract exported twice or an address
listed in two scam reports counts in full each time. A semi-join would undercount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainfold.functions.time import utc_month

# Largest number of rows a lookup side may have to be broadcast to every executor.
# Rows of the scam list are an address and three short labels (~150 bytes), so the
# default keeps a broadcast under ~75 MB. Override with ``chainfold.broadcast.maxRows``.
DEFAULT_BROADCAST_MAX_ROWS = 500_000


def broadcast_max_rows(df: DataFrame) -> int:
    """The session's broadcast bound in rows (``chainfold.broadcast.maxRows``)."""
    conf = df.sparkSession.conf.get("chainfold.broadcast.maxRows", None)
    return int(conf) if conf else DEFAULT_BROADCAST_MAX_ROWS


def fits_broadcast(lookup: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``lookup`` has at most ``max_rows`` rows (default ``chainfold.broadcast.maxRows``).

    The count stops at ``max_rows + 1`` rows and runs over the lookup side only.
    """
    limit = broadcast_max_rows(lookup) if max_rows is None else max_rows
    return lookup.limit(limit + 1).count() <= limit


def checked_broadcast(lookup: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(lookup)`` when it has at most ``max_rows`` rows, else ``lookup`` unchanged.

    Beyond the bound the join stays a shuffle join, where adaptive execution splits a
    hot key across tasks.
    """
    return F.broadcast(lookup) if fits_broadcast(lookup, max_rows) else lookup


def contract_copies(contracts: DataFrame) -> DataFrame:
    """Number of exported rows per contract address: ``address, copies``.

    A transaction joined to the contract list counts once per copy, so joining
    per-recipient partial sums to this table and multiplying by ``copies`` gives the
    same totals as joining every transaction row, with the hot recipients already
    collapsed map-side before any shuffle.
    """
    return contracts.where(F.col("address").isNotNull()).groupBy("address").agg(
        F.count(F.lit(1)).alias("copies")
    )


def contract_transactions(txs: DataFrame, contracts: DataFrame) -> DataFrame:
    """One row per transaction row and contract row with ``address == to_address``.

    No validity filter: amounts that did not read are null. Columns: ``hash, address,
    value, gas, gas_price, block_timestamp, month``. The join strategy is left to the
    planner; adaptive execution broadcasts a small contract list at run time and
    splits a hot recipient in a shuffle join.
    """
    c = contracts.select("address").where(F.col("address").isNotNull())
    t = txs.where(F.col("to_address").isNotNull())
    return t.join(c, t["to_address"] == c["address"], "inner").select(
        t["hash"],
        c["address"],
        t["value"],
        t["gas"],
        t["gas_price"],
        t["block_timestamp"],
        utc_month(t["block_timestamp"]).alias("month"),
    )


def scam_transactions(txs: DataFrame, scam_rows: DataFrame) -> DataFrame:
    """One row per transaction row and flattened scam row with ``address == to_address``.

    No validity filter. Columns: ``hash, address, value, block_timestamp, month, id,
    category, status``. The scam list is broadcast when its size is within bound.
    """
    s = checked_broadcast(scam_rows.select("address", "id", "category", "status"))
    t = txs.where(F.col("to_address").isNotNull())
    return t.join(s, t["to_address"] == s["address"], "inner").select(
        t["hash"],
        s["address"],
        t["value"],
        t["block_timestamp"],
        utc_month(t["block_timestamp"]).alias("month"),
        s["id"],
        s["category"],
        s["status"],
    )


def late_sum(value: Column) -> Column:
    """A sum that keeps an overflow to itself, for rows of which a later join drops most; read it with :func:`settled`."""
    return F.struct(F.try_sum(value).alias("total"), F.count(value).alias("summed"))


def settled(name: str) -> Column:
    """Total of a :func:`late_sum`, or an error where it passed the range of its type."""
    lost = F.col(name)["total"].isNull() & (F.col(name)["summed"] > 0)
    return F.when(lost, F.raise_error(F.lit(f"the sum of {name} is out of range"))).otherwise(F.col(name)["total"])


def contract_sums(
    counted: DataFrame,
    contracts: DataFrame,
    keys: list[str],
    measures: dict[str, Column],
    max_rows: int | None = None,
    per_address: bool = True,
) -> DataFrame:
    """Sums of ``measures`` over the contract join of ``counted``, per ``address`` and ``keys``
    (per ``keys`` alone when ``per_address`` is false).

    A transaction counts once per exported row of its contract, so every measure is
    summed with that copy count as weight. Two plans give the same numbers:

    - the contract list has at most ``max_rows`` rows (checked with a bounded count):
      the copy counts are broadcast and joined first, so transactions to ordinary
      accounts are dropped in the scan stage and only contract traffic is aggregated;
    - otherwise transactions are first reduced per (recipient, keys), which collapses
      a hot recipient map-side, and the partial sums are joined to the copy counts.

    ``keys`` name extra grouping columns of ``counted``; ``measures`` map output names
    to columns of ``counted`` (``F.lit(1)`` counts rows).
    """
    copies = contract_copies(contracts)
    recipients = counted.where(F.col("to_address").isNotNull())
    if fits_broadcast(contracts, max_rows):
        small = F.broadcast(copies)
        joined = recipients.join(small, recipients["to_address"] == small["address"])
        group = [small["address"], *keys] if per_address else keys
        return joined.groupBy(*group).agg(
            *[F.sum(col * F.col("copies")).alias(name) for name, col in measures.items()]
        )
    per = recipients.groupBy(F.col("to_address").alias("address"), *keys).agg(
        *[late_sum(col).alias(name) for name, col in measures.items()]
    )
    weighted = per.join(copies, "address").select(
        "address", *keys, *[(settled(name) * F.col("copies")).alias(name) for name in measures]
    )
    if per_address:
        return weighted
    return weighted.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in measures])
