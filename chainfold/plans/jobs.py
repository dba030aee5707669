"""Batch jobs that compute a family of answers and store each one.

Each job reads the exports in their declared layout, applies every answer's own
validity rule, and stores its answers as JSON Lines under ``out_dir``, replacing the
previous run's, so a rerun after a stop leaves the same stored results. Families that
share a join compute it once: the contract job stores the per-contract-and-month
roll-up as a Parquet table and derives its five answers from it; the scam job stores
the six groupings, computed in a single grouping-sets pass, and splits them. A job
returns its main answer read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfold.operators.flatten import flatten_scam_reports
from chainfold.plans.activity import monthly_average_value, monthly_transaction_count
from chainfold.plans.blocks import data_overhead, top_miners_by_size
from chainfold.plans.contracts import (
    average_gas_of_rollup,
    contract_gas_by_month,
    contract_monthly_rollup,
    top_contracts_by_value,
    top_with_gas_of_rollup,
)
from chainfold.operators.guards import BLOCK_SIZE, BLOCK_TIME_COUNT, TX_VALUE, TX_VALUE_TIME
from chainfold.plans.scams import scam_grouping_sets
from chainfold.session import output_path_for
from chainfold.sources.results import read_result, read_scams_csv, write_result, write_scams_csv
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

MONTHLY_COUNT_SCHEMA = "month string, transaction_count bigint"
MONTHLY_MEAN_SCHEMA = "month string, avg_value double"
TOP_CONTRACTS_SCHEMA = "address string, total_value decimal(38,0)"
TOP_MINERS_SCHEMA = "miner string, total_size bigint"
OVERHEAD_SCHEMA = "total_bits bigint"
WEI = "decimal(38,0)"


def _store(df: DataFrame, path: str, schema: str) -> DataFrame:
    write_result(df, path)
    return read_result(df.sparkSession, path, schema)


def time_analysis_job(blocks_export: DataFrame, txs_export: DataFrame, out_dir: str) -> DataFrame:
    """Stores the monthly transaction counts and the monthly mean values.

    Returns ``month, transaction_count, avg_value`` for every month in either answer.
    """
    counts = _store(
        monthly_transaction_count(read_blocks(blocks_export, BLOCK_TIME_COUNT)), f"{out_dir}/monthly_transaction_count", MONTHLY_COUNT_SCHEMA
    )
    means = _store(
        monthly_average_value(read_transactions(txs_export, TX_VALUE_TIME)), f"{out_dir}/monthly_average_value", MONTHLY_MEAN_SCHEMA
    )
    return counts.join(means, "month", "full").select("month", "transaction_count", "avg_value").orderBy("month")


def popular_services_job(txs_export: DataFrame, contracts_export: DataFrame, out_dir: str) -> DataFrame:
    """Stores the ten contracts that received the most value; returns them read back."""
    top = top_contracts_by_value(read_transactions(txs_export, TX_VALUE), read_contracts(contracts_export), 10)
    stored = _store(top, f"{out_dir}/top_contracts_by_value", TOP_CONTRACTS_SCHEMA)
    return stored.orderBy(F.col("total_value").desc(), F.col("address").asc())


def active_miners_job(blocks_export: DataFrame, out_dir: str) -> DataFrame:
    """Stores the ten miners with the most block bytes; returns them read back."""
    stored = _store(top_miners_by_size(read_blocks(blocks_export, BLOCK_SIZE), 10), f"{out_dir}/top_miners_by_size", TOP_MINERS_SCHEMA)
    return stored.orderBy(F.col("total_size").desc(), F.col("miner").asc())


def data_overhead_job(blocks_export: DataFrame, out_dir: str) -> DataFrame:
    """Stores the payload bits of the five hash columns over all blocks; returns it read back."""
    return _store(data_overhead(blocks_export), f"{out_dir}/data_overhead", OVERHEAD_SCHEMA)


def contract_gas_job(txs_export: DataFrame, contracts_export: DataFrame, out_dir: str) -> DataFrame:
    """Stores the monthly mean gas price, monthly gas, monthly value (largest first), the
    overall mean gas and the top ten contracts with their mean gas.

    The roll-up is stored once as a table and every answer reads it, so the join runs
    once. Returns ``month, avg_gas_price, total_gas, total_value`` ordered by month.
    """
    spark = txs_export.sparkSession
    rollup_path = f"{out_dir}/contract_monthly_rollup"
    contract_monthly_rollup(read_transactions(txs_export), read_contracts(contracts_export)).write.mode(
        "overwrite"
    ).parquet(rollup_path)
    rollup = spark.read.parquet(rollup_path)
    monthly = contract_gas_by_month(rollup)
    write_result(monthly.select("month", "avg_gas_price").orderBy("month"), f"{out_dir}/monthly_contract_gas_price")
    write_result(monthly.select("month", "total_gas").orderBy("month"), f"{out_dir}/monthly_contract_gas")
    write_result(
        monthly.select("month", "total_value").orderBy(F.col("total_value").desc(), F.col("month").asc()),
        f"{out_dir}/monthly_contract_value",
    )
    write_result(average_gas_of_rollup(rollup), f"{out_dir}/average_contract_gas")
    write_result(top_with_gas_of_rollup(rollup, 10), f"{out_dir}/top_contracts_with_gas")
    price = read_result(spark, f"{out_dir}/monthly_contract_gas_price", "month string, avg_gas_price double")
    gas = read_result(spark, f"{out_dir}/monthly_contract_gas", "month string, total_gas bigint")
    value = read_result(spark, f"{out_dir}/monthly_contract_value", f"month string, total_value {WEI}")
    return price.join(gas, "month").join(value, "month").orderBy("month")


# Stored scam answers: result name, grouping it comes from, its columns, its order
# as (column, descending) pairs.
SCAM_ANSWERS = (
    ("scam_value_by_category", "category", ("category",), (("total_value", True), ("category", False))),
    ("scam_value_by_category_month", "category,month", ("category", "month"), ()),
    ("scam_value_by_category_status", "category,status", ("category", "status"), ()),
    ("monthly_scam_value", "month", ("month",), (("month", False),)),
    ("scam_value_by_category_status_month", "category,status,month", ("category", "status", "month"), ()),
)


def popular_scams_job(txs_export: DataFrame, reports: DataFrame, out_dir: str) -> DataFrame:
    """Stores scam value by category (largest first), by category and month, by category
    and status, by month (in order), by category, status and month, and the report with
    the largest value.

    All six come from one grouping-sets pass stored as a table. Returns ``category,
    status, month, total_value``.
    """
    spark = txs_export.sparkSession
    sets_path = f"{out_dir}/scam_grouping_sets"
    scam_grouping_sets(read_transactions(txs_export, TX_VALUE_TIME), read_scam_reports(reports)).write.mode("overwrite").parquet(
        sets_path
    )
    sets = spark.read.parquet(sets_path)
    for name, grouping, cols, order in SCAM_ANSWERS:
        answer = sets.where(F.col("grouping") == grouping).select(*cols, "total_value")
        if order:
            answer = answer.orderBy(*[F.col(c).desc() if down else F.col(c).asc() for c, down in order])
        write_result(answer, f"{out_dir}/{name}")
    top = sets.where(F.col("grouping") == "id").select("id", "total_value")
    write_result(top.orderBy(F.col("total_value").desc(), F.col("id").asc()).limit(1), f"{out_dir}/top_scams_by_value")
    return read_result(
        spark,
        f"{out_dir}/scam_value_by_category_status_month",
        f"category string, status string, month string, total_value {WEI}",
    )


def scam_report_conversion_job(reports: DataFrame, out_dir: str) -> DataFrame:
    """Writes the flat scam list (one line per listed address) as CSV with header
    ``Address,Id,Cat,Status``; returns it read back as ``address, id, category, status``."""
    path = f"{out_dir}/scams_csv"
    write_scams_csv(flatten_scam_reports(read_scam_reports(reports)), path)
    return read_scams_csv(reports.sparkSession, path).toDF("address", "id", "category", "status")


def store_and_reload(answer: DataFrame, path: str, schema: str) -> DataFrame:
    """Stores an answer as JSON Lines, replacing the previous one, and loads it back typed."""
    return _store(answer, path, schema)


def _results(spark: SparkSession, data_dir: str) -> str:
    return output_path_for(spark, data_dir, "results")


def run_time_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_analysis_job(
        load_blocks_export(spark, data_dir), load_transactions_export(spark, data_dir), _results(spark, data_dir)
    )


def run_popular_services_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return popular_services_job(
        load_transactions_export(spark, data_dir), load_contracts_export(spark, data_dir), _results(spark, data_dir)
    )


def run_active_miners_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_miners_job(load_blocks_export(spark, data_dir), _results(spark, data_dir))


def run_data_overhead_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_overhead_job(load_blocks_export(spark, data_dir), _results(spark, data_dir))


def run_contract_gas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract_gas_job(
        load_transactions_export(spark, data_dir), load_contracts_export(spark, data_dir), _results(spark, data_dir)
    )


def run_popular_scams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return popular_scams_job(
        load_transactions_export(spark, data_dir), load_scam_reports(spark, data_dir), _results(spark, data_dir)
    )


def run_scam_report_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scam_report_conversion_job(load_scam_reports(spark, data_dir), _results(spark, data_dir))


def run_write_scams_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the flat scam list as CSV and reads it back with its header names."""
    path = output_path_for(spark, data_dir, "scams_csv")
    write_scams_csv(flatten_scam_reports(read_scam_reports(load_scam_reports(spark, data_dir))), path)
    return read_scams_csv(spark, path)


def run_store_and_reload_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the top ten contracts by value and loads them back typed."""
    top = top_contracts_by_value(
        read_transactions(load_transactions_export(spark, data_dir), TX_VALUE),
        read_contracts(load_contracts_export(spark, data_dir)),
    )
    path = output_path_for(spark, data_dir, "stored", "top_contracts_by_value")
    return store_and_reload(top, path, TOP_CONTRACTS_SCHEMA).orderBy(
        F.col("total_value").desc(), F.col("address").asc()
    )


def run_contract_monthly_rollup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the contract roll-up as a table for reuse and returns the stored table."""
    path = output_path_for(spark, data_dir, "tables", "contract_monthly_rollup")
    contract_monthly_rollup(
        read_transactions(load_transactions_export(spark, data_dir)),
        read_contracts(load_contracts_export(spark, data_dir)),
    ).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
