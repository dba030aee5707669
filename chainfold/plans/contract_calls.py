"""How contracts are called: overpriced transactions, the functions called, and the code behind the addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfold.functions.means import exact_mean
from chainfold.operators.guards import TX_VALUE_GAS_TIME, tx_value_gas_time_ok
from chainfold.operators.joins import contract_copies, contract_sums, late_sum, settled
from chainfold.operators.merge import latest_by_key
from chainfold.plans.contracts import monthly_price_limits, price_counts
from chainfold.plans.jobs import store_and_reload
from chainfold.session import output_path_for, output_root
from chainfold.sources.results import write_result
from chainfold.sources.tables import load_contracts_export, load_transactions_export, read_transactions

METHODS_SCHEMA = "selector string, calls bigint, contracts bigint, declared_calls bigint, total_gas bigint, avg_gas double"
FAMILIES_SCHEMA = (
    "first_address string, contracts bigint, called_contracts bigint, calls bigint, callers bigint, total_value decimal(38,0)"
)

# A function selector: 0x and eight hex digits.
SELECTOR_LENGTH = 10


def ascii_lower(text: Column) -> Column:
    """The text with A-Z made lower case, and no other letter."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def contract_gas_price_outliers(txs_export: DataFrame, contracts_export: DataFrame, percent: int = 99) -> DataFrame:
    """Contract-bound transactions priced above the ``percent``-th percentile of their month, per contract and month.

    A transaction counts once per exported row of its contract, and a month's percentile covers all of them.
    Columns: ``address, month, p99_gas_price, outlier_rows``.
    """
    output_root(txs_export.sparkSession)  # makes sure a checkpoint directory exists
    priced = price_counts(read_transactions(txs_export, TX_VALUE_GAS_TIME), contracts_export.select("address"), per_address=True).checkpoint()
    limits = monthly_price_limits(priced, {"p99_gas_price": percent})
    above = priced.join(F.broadcast(limits), "month").where(F.col("gas_price") > F.col("p99_gas_price"))
    return above.groupBy("address", "month", "p99_gas_price").agg(F.sum("n").alias("outlier_rows"))


def declared_functions(contracts_export: DataFrame) -> DataFrame:
    """Index of the functions that contracts declare: ``address, selector, declaring`` (exported rows that do), ``copies`` (all its exported rows)."""
    listed = contracts_export.select("address", F.explode(F.array_distinct(F.transform("function_sighashes", ascii_lower))).alias("selector"))
    index = listed.where(F.col("selector") != "").groupBy("address", "selector").agg(F.count(F.lit(1)).alias("declaring"))
    return index.join(contract_copies(contracts_export), "address")


def contract_method_gas(txs_export: DataFrame, contracts_export: DataFrame) -> DataFrame:
    """Calls and offered gas per contract function, and how many of the calls the contract declares.

    ``selector`` is the start of the call data, or empty where there is none, as in plain transfers. A
    transaction counts once per exported row of its contract. Traffic is reduced per contract and
    function before it meets the index of declared functions. Columns: ``selector, calls, contracts,
    declared_calls, total_gas, avg_gas``.
    """
    start = F.when(F.length("input") >= SELECTOR_LENGTH, ascii_lower(F.substring("input", 1, SELECTOR_LENGTH))).otherwise("")
    typed = read_transactions(txs_export.withColumn("selector", F.coalesce(start, F.lit(""))), TX_VALUE_GAS_TIME, also=("selector",))
    sums = contract_sums(
        typed.where(tx_value_gas_time_ok()), contracts_export.select("address"), ["selector"], {"calls": F.lit(1).cast("bigint"), "gas": F.col("gas")}
    )
    met = sums.join(declared_functions(contracts_export), ["address", "selector"], "left")
    # ``calls`` holds every exported row of the contract, of which ``declaring`` ones list the function.
    declared = F.expr("calls div copies * declaring")
    return (
        met.groupBy("selector")
        .agg(
            F.sum("calls").alias("calls"),
            F.count(F.lit(1)).alias("contracts"),
            F.coalesce(F.sum(declared), F.lit(0)).alias("declared_calls"),
            F.sum("gas").alias("total_gas"),
        )
        .withColumn("avg_gas", exact_mean("total_gas", "calls"))
    )


def code_families(contracts_export: DataFrame) -> DataFrame:
    """The family of every contract with known code: ``address, first_address``.

    Contracts with equal code, letter case of A-Z aside, are a family, named by its earliest contract.
    Code is compared through its SHA-256, so long code isn't shuffled.
    """
    coded = contracts_export.where("address is not null and bytecode is not null")
    code = F.sha2(ascii_lower(F.col("bytecode")), 256).alias("code")
    contracts = coded.select("address", "block_number", code).distinct()
    first = contracts.groupBy("code").agg(F.min(F.struct("block_number", "address"))["address"].alias("first_address"))
    return contracts.join(first, "code").select("address", "first_address")


def contract_code_families(txs_export: DataFrame, families: DataFrame) -> DataFrame:
    """Contracts and traffic of every family of equal code.

    Of a transaction exported more than once the latest landing counts; its value counts where it reads. Calls
    are reduced per contract and caller before they meet the families. Columns: ``first_address,
    contracts, called_contracts, calls, callers, total_value``.
    """
    typed = read_transactions(txs_export, ("value",), also=("from_address",))
    latest = latest_by_key(typed.select("hash", "loaded_at", "from_address", "to_address", "value"), "hash")
    calls = latest.where("to_address is not null").groupBy(F.col("to_address").alias("address"), "from_address").agg(
        F.count(F.lit(1)).alias("calls"), late_sum(F.col("value")).alias("value")
    )
    met = families.join(calls, "address", "left").withColumn("value", settled("value"))
    # A caller of several contracts of a family counts once.
    return met.groupBy("first_address").agg(
        F.count_distinct("address").alias("contracts"),
        F.count_distinct(F.when(F.col("calls").isNotNull(), F.col("address"))).alias("called_contracts"),
        F.coalesce(F.sum("calls"), F.lit(0)).alias("calls"),
        F.count_distinct("from_address").alias("callers"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(38,0)").alias("total_value"),
    )


def contract_method_gas_job(txs_export: DataFrame, contracts_export: DataFrame, out_dir: str) -> DataFrame:
    """Stores calls and gas per contract function; returns them read back."""
    return store_and_reload(contract_method_gas(txs_export, contracts_export), f"{out_dir}/contract_method_gas", METHODS_SCHEMA)


def contract_code_families_job(txs_export: DataFrame, contracts_export: DataFrame, out_dir: str) -> DataFrame:
    """Stores the family of every contract and each family's totals; returns the totals read back."""
    output_root(txs_export.sparkSession)  # makes sure a checkpoint directory exists
    families = code_families(contracts_export).checkpoint()
    write_result(families, f"{out_dir}/contract_families")
    return store_and_reload(contract_code_families(txs_export, families), f"{out_dir}/contract_code_families", FAMILIES_SCHEMA)


def _exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_transactions_export(spark, data_dir), load_contracts_export(spark, data_dir)


def run_contract_gas_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract_gas_price_outliers(*_exports(spark, data_dir))


def run_contract_method_gas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract_method_gas_job(*_exports(spark, data_dir), output_path_for(spark, data_dir, "results"))


def run_contract_code_families_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract_code_families_job(*_exports(spark, data_dir), output_path_for(spark, data_dir, "results"))
