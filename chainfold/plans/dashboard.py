"""One row per month with every monthly answer side by side.

The transaction-side answers share one scan. While the contract and scam lists are short enough to
broadcast, each transaction is weighted in the scan by how often they list its recipient, and
only one row per month and task is shuffled.

With longer lists, transactions whose value
and time read are reduced once per (recipient, month), carrying both the plain sums
and the sums over rows whose gas fields also read. That reduced table is checkpointed
to the shared checkpoint folder, because the three answers built on it prune and
filter it differently and Catalyst would otherwise scan the transactions once for
each. The monthly mean value, the contract answers (joined to the contract copy
counts) and the scam value (joined to the flattened scam list) are small roll-ups of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfold.functions.means import exact_mean
from chainfold.functions.time import utc_month
from chainfold.operators.flatten import flatten_scam_reports
from chainfold.operators.guards import BLOCK_TIME_COUNT, tx_value_time_ok
from chainfold.operators.joins import contract_copies, fits_broadcast, late_sum, settled
from chainfold.plans.activity import monthly_transaction_count
from chainfold.session import output_root
from chainfold.sources.tables import (
    load_blocks_export,
    load_contracts_export,
    load_scam_reports,
    load_transactions_export,
    read_blocks,
    read_contracts,
    read_scam_reports,
    read_transactions,
)

WEI = "decimal(38,0)"


def recipient_month_sums(txs: DataFrame) -> DataFrame:
    """Per (recipient, month) sums of transactions whose value and time read.

    ``n, v``: all such rows; ``n4, v4, g4, p4``: those whose gas and gas price also read.
    """
    gas_ok = F.col("gas").isNotNull() & F.col("gas_price").isNotNull()
    return (
        txs.where(tx_value_time_ok())
        .groupBy("to_address", utc_month("block_timestamp").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            late_sum(F.col("value")).alias("v"),
            F.count_if(gas_ok).alias("n4"),
            late_sum(F.when(gas_ok, F.col("value"))).alias("v4"),
            late_sum(F.when(gas_ok, F.col("gas"))).alias("g4"),
            late_sum(F.when(gas_ok, F.col("gas_price"))).alias("p4"),
        )
    )


def _weighted_in_scan(txs: DataFrame, copies: DataFrame, listings: DataFrame) -> DataFrame:
    """All transaction answers per month, given how often each short list holds an address."""
    gas_ok = F.col("gas").isNotNull() & F.col("gas_price").isNotNull()
    copy, listing = F.when(gas_ok, F.col("copies")), F.col("listings")
    sums = (
        txs.where(tx_value_time_ok())
        .join(F.broadcast(copies.withColumnRenamed("address", "to_address")), "to_address", "left")
        .join(F.broadcast(listings.withColumnRenamed("address", "to_address")), "to_address", "left")
        .groupBy(utc_month("block_timestamp").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("value").alias("value"),
            F.sum(copy).alias("rows"),
            F.sum(F.col("gas_price") * copy).cast(WEI).alias("price"),
            F.sum(F.col("gas") * copy).alias("contract_gas"),
            F.sum(F.col("value") * copy).cast(WEI).alias("contract_value"),
            F.sum(F.col("value") * listing).cast(WEI).alias("scam_value"),
        )
    )
    return sums.select(
        "month",
        exact_mean("value", "n").alias("avg_value"),
        exact_mean("price", "rows").alias("avg_contract_gas_price"),
        "contract_gas",
        "contract_value",
        "scam_value",
    )


def _reduced_first(txs: DataFrame, copies: DataFrame, listings: DataFrame) -> DataFrame:
    """All transaction answers per month from sums per recipient, for lists of any length."""
    output_root(txs.sparkSession)  # makes sure a checkpoint directory exists
    per = recipient_month_sums(txs).checkpoint(eager=True)
    mean_value = per.groupBy("month").agg(F.sum("n").alias("rows"), F.sum(settled("v")).alias("total")).select(
        "month", exact_mean("total", "rows").alias("avg_value")
    )
    contract = (
        per.where(F.col("n4") > 0)
        .join(copies, per["to_address"] == copies["address"])
        .groupBy("month")
        .agg(
            F.sum(F.col("n4") * F.col("copies")).alias("rows"),
            F.sum(settled("p4") * F.col("copies")).cast(WEI).alias("price"),
            F.sum(settled("g4") * F.col("copies")).alias("contract_gas"),
            F.sum(settled("v4") * F.col("copies")).cast(WEI).alias("contract_value"),
        )
        .select("month", exact_mean("price", "rows").alias("avg_contract_gas_price"), "contract_gas", "contract_value")
    )
    scam = (
        per.join(listings, per["to_address"] == listings["address"])
        .groupBy("month")
        .agg(F.sum(settled("v") * F.col("listings")).cast(WEI).alias("scam_value"))
    )
    return mean_value.join(contract, "month", "left").join(scam, "month", "left")


def monthly_activity_dashboard(blocks: DataFrame, txs: DataFrame, contracts: DataFrame, reports: DataFrame) -> DataFrame:
    """Columns: ``month, transaction_count, avg_value, avg_contract_gas_price,
    contract_gas, contract_value, scam_value``; null where a month lacks that answer."""
    scam_rows = flatten_scam_reports(reports).select("address")
    short = fits_broadcast(contracts) and fits_broadcast(scam_rows)
    listings = contract_copies(scam_rows).withColumnRenamed("copies", "listings")
    answers = (_weighted_in_scan if short else _reduced_first)(txs, contract_copies(contracts), listings)
    return (
        monthly_transaction_count(blocks)
        .join(answers, "month", "full")
        .select("month", "transaction_count", "avg_value", "avg_contract_gas_price", "contract_gas", "contract_value", "scam_value")
        .orderBy("month")
    )


def run_monthly_activity_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_activity_dashboard(
        read_blocks(load_blocks_export(spark, data_dir), BLOCK_TIME_COUNT),
        read_transactions(load_transactions_export(spark, data_dir)),
        read_contracts(load_contracts_export(spark, data_dir)),
        read_scam_reports(load_scam_reports(spark, data_dir)),
    )
