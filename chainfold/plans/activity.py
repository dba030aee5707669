"""Monthly activity: transactions recorded per month and mean value per month.

Both are one scan, a map-side partial aggregate and a shuffle of at most one row per
month per task, so their cost is the scan. Months are UTC and months without rows are
absent; block 0 at time 0 gives ``1970-01`` with its zero total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfold.functions.means import exact_mean
from chainfold.functions.time import utc_month
from chainfold.operators.guards import BLOCK_TIME_COUNT, TX_VALUE_TIME, block_time_count_ok, tx_value_time_ok
from chainfold.sources.tables import (
    load_blocks_export,
    load_transactions_export,
    read_blocks,
    read_transactions,
)


def monthly_transaction_count(blocks: DataFrame) -> DataFrame:
    """Sum of the blocks' own transaction counts per UTC month, month ascending.

    A block counts when its timestamp and transaction count are plain integers;
    repeated and re-exported blocks count each time. Columns: ``month, transaction_count``.
    """
    counted = blocks.where(block_time_count_ok())
    return (
        counted.groupBy(utc_month("timestamp").alias("month"))
        .agg(F.sum("transaction_count").alias("transaction_count"))
        .orderBy("month")
    )


def monthly_value_sums(txs: DataFrame) -> DataFrame:
    """Exact value total and row count per UTC month of transactions with value and time."""
    counted = txs.where(tx_value_time_ok())
    return counted.groupBy(utc_month("block_timestamp").alias("month")).agg(
        F.sum("value").alias("total_value"), F.count(F.lit(1)).alias("rows")
    )


def monthly_average_value(txs: DataFrame) -> DataFrame:
    """Mean value in wei per UTC month, zero values and every recipient included.

    Columns: ``month, avg_value``, month ascending.
    """
    sums = monthly_value_sums(txs)
    return sums.select("month", exact_mean("total_value", "rows").alias("avg_value")).orderBy("month")


def run_monthly_transaction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_transaction_count(read_blocks(load_blocks_export(spark, data_dir), BLOCK_TIME_COUNT))


def run_monthly_average_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_average_value(read_transactions(load_transactions_export(spark, data_dir), TX_VALUE_TIME))
