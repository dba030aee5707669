"""Contract traffic: value received, gas offered and gas price of contract-bound transactions.

Plan shape (``operators.joins.contract_sums``). The contract list is reduced to a copy
count per address, and each transaction is weighted by its contract's copy count, which
gives exactly the answers of a row-level join in which a contract exported twice counts
twice. When a bounded count shows the contract list is small, the copy counts are
broadcast and joined in the scan stage, so traffic to ordinary accounts never reaches a
shuffle. Otherwise transactions are first reduced to partial sums per recipient (and
month), so the hot contract that receives a tenth of all traffic leaves one row per
task, and those sums are joined to the copy counts; both join inputs are aggregates and
no task ever holds a hot key's raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfold.functions.means import exact_mean
from chainfold.functions.time import utc_month
from chainfold.operators.guards import TX_VALUE, TX_VALUE_GAS_TIME, tx_value_gas_time_ok, tx_value_ok
from chainfold.operators.joins import contract_copies, contract_sums, contract_transactions, fits_broadcast
from chainfold.operators.running import with_running_totals
from chainfold.operators.topk import top_k
from chainfold.session import output_root
from chainfold.sources.tables import (
    load_contracts_export,
    load_transactions_export,
    read_contracts,
    read_transactions,
)

WEI = "decimal(38,0)"


def _gas_sums(txs: DataFrame, contracts: DataFrame, by_month: bool, per_address: bool) -> DataFrame:
    """Joined-row count and exact value, gas and gas price sums of the gas family, per
    address and/or month as asked, grouped straight to that key."""
    counted = txs.where(tx_value_gas_time_ok())
    keys = ["month"] if by_month else []
    if by_month:
        counted = counted.withColumn("month", utc_month("block_timestamp"))
    sums = contract_sums(
        counted,
        contracts,
        keys,
        {"n": F.lit(1).cast("bigint"), "v": F.col("value"), "g": F.col("gas"), "p": F.col("gas_price")},
        per_address=per_address,
    )
    return sums.select(
        *(["address"] if per_address else []),
        *keys,
        F.col("n").alias("rows"),
        F.col("v").cast(WEI).alias("total_value"),
        F.col("g").alias("total_gas"),
        F.col("p").cast(WEI).alias("total_gas_price"),
    )


def contract_monthly_rollup(txs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Contract traffic reduced once per contract address and UTC month.

    Counts transactions whose value, gas, gas price and time all read, once per
    contract row matching ``to_address`` exactly. Columns: ``address, month, tx_rows,
    total_value, total_gas, total_gas_price``. Summing over addresses gives the monthly
    contract answers; summing over months gives the per-contract totals.
    """
    return _gas_sums(txs, contracts, by_month=True, per_address=True).withColumnRenamed("rows", "tx_rows")


def _monthly(rollup: DataFrame) -> DataFrame:
    return rollup.groupBy("month").agg(
        F.sum("tx_rows").alias("rows"),
        F.sum("total_value").cast(WEI).alias("total_value"),
        F.sum("total_gas").alias("total_gas"),
        F.sum("total_gas_price").cast(WEI).alias("total_gas_price"),
    )


def monthly_contract_gas_price(txs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Unweighted mean gas price of contract-bound transactions per month: ``month, avg_gas_price``."""
    m = _gas_sums(txs, contracts, by_month=True, per_address=False)
    return m.select("month", exact_mean("total_gas_price", "rows").alias("avg_gas_price")).orderBy("month")


def monthly_contract_gas(txs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Total gas offered by contract-bound transactions per month: ``month, total_gas``."""
    m = _gas_sums(txs, contracts, by_month=True, per_address=False)
    return m.select("month", "total_gas").orderBy("month")


def monthly_contract_value(txs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Value sent to contracts per month, largest first then month: ``month, total_value``."""
    m = _gas_sums(txs, contracts, by_month=True, per_address=False)
    return m.select("month", "total_value").orderBy(F.col("total_value").desc(), F.col("month").asc())


def contract_gas_by_month(rollup: DataFrame) -> DataFrame:
    """All monthly contract answers from a roll-up: ``month, avg_gas_price, total_gas, total_value``."""
    m = _monthly(rollup)
    return m.select(
        "month", exact_mean("total_gas_price", "rows").alias("avg_gas_price"), "total_gas", "total_value"
    ).orderBy("month")


def _overall_gas(rollup: DataFrame) -> DataFrame:
    return rollup.agg(F.sum("tx_rows").alias("rows"), F.sum("total_gas").alias("total_gas"))


def average_contract_gas(txs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Mean gas over all contract-bound transactions (not a mean of means): ``avg_gas``.

    One row, or none when no transaction reaches a contract.
    """
    o = _gas_sums(txs, contracts, by_month=False, per_address=False)
    return o.where(F.col("rows") > 0).select(exact_mean("total_gas", "rows").alias("avg_gas"))


def average_gas_of_rollup(rollup: DataFrame) -> DataFrame:
    """Mean gas over all joined rows of a roll-up: ``avg_gas``; no row when it is empty."""
    o = _overall_gas(rollup)
    return o.where(F.col("rows") > 0).select(exact_mean("total_gas", "rows").alias("avg_gas"))


def top_with_gas_of_rollup(rollup: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` contracts of a roll-up with the most value: ``address, total_value, avg_gas``."""
    per = _per_contract(rollup)
    ranked = per.select("address", "total_value", exact_mean("total_gas", "rows").alias("avg_gas"))
    return top_k(ranked, "total_value", "address", k)


def _per_contract(rollup: DataFrame) -> DataFrame:
    return rollup.groupBy("address").agg(
        F.sum("total_value").cast(WEI).alias("total_value"),
        F.sum("total_gas").alias("total_gas"),
        F.sum("tx_rows").alias("rows"),
    )


def top_contracts_with_gas(txs: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` contracts that received the most value, each with its mean gas.

    Columns: ``address, total_value, avg_gas``; ties by address ascending.
    """
    per = _gas_sums(txs, contracts, by_month=False, per_address=True)
    ranked = per.select("address", "total_value", exact_mean("total_gas", "rows").alias("avg_gas"))
    return top_k(ranked, "total_value", "address", k)


def _shared(per_contract: DataFrame) -> DataFrame:
    """Store a per-contract aggregate once in the shared checkpoint folder.

    Used where several branches read one aggregate: each branch prunes it to other
    columns, so Catalyst could not share the exchange and would scan the transactions
    once per branch. The stored table has one row per contract that received traffic.
    """
    output_root(per_contract.sparkSession)  # makes sure a checkpoint directory exists
    return per_contract.checkpoint(eager=True)


def top_contracts_gas_vs_overall(txs: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """:func:`top_contracts_with_gas` set against the mean gas of all contract traffic.

    Columns: ``address, total_value, avg_gas, overall_avg_gas``. The per-contract
    totals are computed once; the top k and the overall mean (a one-row scalar
    subquery attached to the k rows) both read them.
    """
    per = _shared(_gas_sums(txs, contracts, by_month=False, per_address=True))
    ranked = top_k(
        per.select("address", "total_value", exact_mean("total_gas", "rows").alias("avg_gas")),
        "total_value",
        "address",
        k,
    )
    overall = per.agg(F.sum("total_gas").alias("g"), F.sum("rows").alias("n")).select(exact_mean("g", "n"))
    return ranked.withColumn("overall_avg_gas", overall.scalar()).orderBy(
        F.col("total_value").desc(), F.col("address").asc()
    )


def contract_value_totals(txs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Exact value and counted rows per contract, counting transactions whose value reads.

    Columns: ``address, total_value, tx_rows``.
    """
    sums = contract_sums(
        txs.where(tx_value_ok()), contracts, [], {"v": F.col("value"), "n": F.lit(1).cast("bigint")}
    )
    return sums.select("address", F.col("v").cast(WEI).alias("total_value"), F.col("n").alias("tx_rows"))


def top_contracts_by_value(txs: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` contracts that received the most value: ``address, total_value``.

    Only the value must read; ties by address ascending.
    """
    totals = contract_value_totals(txs, contracts).select("address", "total_value")
    return top_k(totals, "total_value", "address", k)


def _ordered_addresses(top: DataFrame) -> DataFrame:
    """The addresses of a top-k answer (at most k rows) as one ordered array."""
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("total_value")).alias("neg"), F.col("address"))))
    return top.agg(F.transform(ordered, lambda s: s["address"]).alias("addresses"))


def contract_consistency_check(txs: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """Cross-checks of the contract answers in one row.

    ``joined_rows`` and ``total_gas`` over the gas family's joined rows, ``avg_gas`` their
    ratio (null when no row joins), and ``top_lists_equal``: whether the top-k by value
    alone and the top-k of the gas family list the same addresses in the same order.
    """
    # One pass: per recipient, the value sum of rows whose value reads, and the sums of
    # rows whose value, gas, gas price and time all read.
    all_ok = tx_value_gas_time_ok()
    sums = contract_sums(
        txs.where(tx_value_ok()),
        contracts,
        [],
        {
            "v1": F.col("value"),
            "n4": F.when(all_ok, F.lit(1)).otherwise(F.lit(0)).cast("bigint"),
            "v4": F.when(all_ok, F.col("value")),
            "g4": F.when(all_ok, F.col("gas")),
        },
    )
    per = _shared(
        sums.select(
            "address",
            F.col("v1").cast(WEI).alias("value_total"),
            F.col("n4").alias("rows"),
            F.col("v4").cast(WEI).alias("gas_family_value"),
            F.col("g4").alias("total_gas"),
        )
    )
    o = per.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("joined_rows"),
        F.coalesce(F.sum("total_gas"), F.lit(0)).cast("bigint").alias("total_gas"),
    )
    by_value = _ordered_addresses(
        top_k(per.select("address", F.col("value_total").alias("total_value")), "total_value", "address", k)
    )
    with_gas = _ordered_addresses(
        top_k(
            per.where(F.col("rows") > 0).select("address", F.col("gas_family_value").alias("total_value")),
            "total_value",
            "address",
            k,
        )
    )
    empty = F.array().cast("array<string>")
    lists_equal = F.coalesce(by_value.scalar(), empty) == F.coalesce(with_gas.scalar(), empty)
    return o.select(
        "joined_rows",
        "total_gas",
        exact_mean("total_gas", "joined_rows").alias("avg_gas"),
        lists_equal.alias("top_lists_equal"),
    )


def _tables(
    spark: SparkSession, data_dir: str, fields: tuple[str, ...] = TX_VALUE_GAS_TIME
) -> tuple[DataFrame, DataFrame]:
    txs = read_transactions(load_transactions_export(spark, data_dir), fields)
    contracts = read_contracts(load_contracts_export(spark, data_dir))
    return txs, contracts


def run_contract_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract_transactions(*_tables(spark, data_dir))


def run_contract_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract_monthly_rollup(*_tables(spark, data_dir))


def run_top_contracts_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_contracts_by_value(*_tables(spark, data_dir, TX_VALUE))


def run_monthly_contract_gas_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_contract_gas_price(*_tables(spark, data_dir))


def run_monthly_contract_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_contract_gas(*_tables(spark, data_dir))


def run_monthly_contract_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_contract_value(*_tables(spark, data_dir))


def run_average_contract_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_contract_gas(*_tables(spark, data_dir))


def run_top_contracts_with_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_contracts_with_gas(*_tables(spark, data_dir))


def run_top_contracts_gas_vs_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_contracts_gas_vs_overall(*_tables(spark, data_dir))


def run_contract_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract_consistency_check(*_tables(spark, data_dir))


# Number of buckets that recipients are totalled in before single contracts are.
VALUE_BUCKETS = 65_536


def approx_top_contracts_by_value(txs: DataFrame, contracts: DataFrame, k: int = 10, max_rows: int | None = None) -> DataFrame:
    """Approximate top-k contracts by value received: ``address, total_value`` (DOUBLE).

    Same counted rows as :func:`top_contracts_by_value`. Totals are summed as doubles, whose relative error (about 1e-15
    per addition) is far below 1%. Beyond the broadcast bound of the contract list, memory must not follow the
    number of recipients either. They are first totalled in a fixed number of buckets, which bound what any
    contract there can have received. The contracts of the largest buckets give a total that k of them reach;
    then only the buckets that reach it too are totalled by contract.
    """
    counted = txs.where(tx_value_ok() & F.col("to_address").isNotNull())
    value = {"total_value": F.col("value").cast("double")}
    if fits_broadcast(contracts, max_rows):
        return top_k(contract_sums(counted, contracts, [], value, max_rows), "total_value", "address", k)

    def bucket(address: str) -> Column:
        return F.pmod(F.xxhash64(address), F.lit(VALUE_BUCKETS))

    def totals(chosen: DataFrame) -> DataFrame:
        some = F.broadcast(chosen.select("bucket"))
        traffic = counted.withColumn("bucket", bucket("to_address")).join(some, "bucket", "left_semi")
        listed = contracts.withColumn("bucket", bucket("address")).join(some, "bucket", "left_semi")
        return contract_sums(traffic, listed, [], value, max_rows)

    received = counted.groupBy(bucket("to_address").alias("bucket")).agg(F.sum(F.greatest(F.col("value").cast("double"), F.lit(0.0))).alias("received"))
    copies = contract_copies(contracts).groupBy(bucket("address").alias("bucket")).agg(F.max("copies").alias("copies"))
    most = _shared(received.join(copies, "bucket").select("bucket", (F.col("received") * F.col("copies")).alias("most")))
    largest = top_k(most, "most", "bucket", 10 * k)
    reached = top_k(totals(largest), "total_value", "address", k).agg(F.count(F.lit(1)).alias("n"), F.min("total_value").alias("least")).first()
    # Rounding may put a bound a little below the total that it bounds.
    enough = most.where(F.col("most") >= reached["least"] * (1 - 1e-9)) if reached["n"] == k and reached["least"] > 0 else most
    return top_k(totals(enough), "total_value", "address", k)


def price_counts(txs: DataFrame, contracts: DataFrame, per_address: bool) -> DataFrame:
    """Contract-bound transactions by month and gas price, once per exported row of the contract: ``month, gas_price, n``
    and with ``per_address`` the contract's ``address``. Counting first keeps a hot contract's rows out of the join."""
    counted = txs.where(tx_value_gas_time_ok()).withColumn("month", utc_month("block_timestamp"))
    return contract_sums(counted, contracts, ["month", "gas_price"], {"n": F.lit(1).cast("bigint")}, per_address=per_address)


def monthly_price_limits(counts: DataFrame, percents: dict[str, int]) -> DataFrame:
    """``month, rows`` and a column for each of ``percents``: the smallest gas price that so many % of the month's rows don't exceed.

    The limits are exact. They are read off running counts per distinct price, which go on across tasks, so no task
    sorts a month. There is one row a month, 119,988 at most.
    """
    prices = counts.groupBy("month", "gas_price").agg(F.sum("n").alias("n"))
    running = with_running_totals(prices, ["month"], ["gas_price"], {"running": "n"})
    sizes = running.groupBy("month").agg(F.max("running").alias("rows"))
    ranked = running.join(F.broadcast(sizes), "month")
    limits = [F.min(F.when(F.col("running") * 100 >= F.col("rows") * percent, F.col("gas_price"))).alias(name) for name, percent in percents.items()]
    return ranked.groupBy("month", "rows").agg(*limits)


def approx_monthly_contract_gas_price_quantiles(txs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Median and 90th percentile gas price of contract-bound transactions per month.

    Joined rows as :func:`monthly_contract_gas_price` (a contract exported twice
    counts each transaction twice). Columns: ``month, tx_rows, p50_gas_price, p90_gas_price``.
    """
    limits = monthly_price_limits(price_counts(txs, contracts, per_address=False), {"p50": 50, "p90": 90})
    prices = [F.col(name).cast("double").alias(f"{name}_gas_price") for name in ("p50", "p90")]
    return limits.select("month", F.col("rows").alias("tx_rows"), *prices).orderBy("month")


def run_approx_top_contracts_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_contracts_by_value(*_tables(spark, data_dir, TX_VALUE))


def run_approx_monthly_contract_gas_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_monthly_contract_gas_price_quantiles(*_tables(spark, data_dir))


def run_contract_value_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract_value_totals(*_tables(spark, data_dir, TX_VALUE))
