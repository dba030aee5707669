"""Data-quality answers: how many rows each validity rule keeps, and addresses that
exact matching splits because they are written in more than one letter case."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfold.operators.guards import RULES, all_present
from chainfold.sources.tables import (
    load_blocks_export,
    load_contracts_export,
    load_scam_reports,
    load_transactions_export,
    read_blocks,
    read_contracts,
    read_scam_reports,
    read_transactions,
    transaction_numbers_as_written,
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c):
    """Lower-case ASCII letters only; every other character is kept."""
    return F.translate(c, _UPPER, _LOWER)


def _rule_counts(typed: DataFrame, table: str) -> DataFrame:
    rules = [(name, fields) for name, t, fields in RULES if t == table]
    counts = typed.agg(
        F.count(F.lit(1)).alias("rows_in"),
        *[F.count_if(all_present(*fields)).alias(name) for name, fields in rules],
    )
    return counts.unpivot(["rows_in"], [name for name, _ in rules], "rule", "rows_kept").select(
        "rule",
        F.lit(table).alias("table_name"),
        "rows_in",
        "rows_kept",
        (F.col("rows_in") - F.col("rows_kept")).alias("rows_dropped"),
    )


def guard_rejection_counts(blocks: DataFrame, txs: DataFrame) -> DataFrame:
    """Rows in, kept and dropped by each answer family's validity rule.

    One scan per table evaluates all of its rules. Columns: ``rule, table_name,
    rows_in, rows_kept, rows_dropped``.
    """
    return _rule_counts(blocks, "chain_blocks").unionByName(_rule_counts(txs, "chain_txs"))


def case_variant_addresses(txs: DataFrame, contracts: DataFrame, reports: DataFrame) -> DataFrame:
    """Addresses written in more than one letter case across recipients, contracts and reports.

    Columns: ``address`` (the lower-case form), ``spellings`` (distinct spellings seen) and
    ``tx_rows`` (transaction rows sent to any spelling). Every input is first reduced
    to one row per spelling, so the hot recipient costs one row per task.
    """
    def usable(c):
        return c.isNotNull() & (c != "")

    recipients = (
        txs.where(usable(F.col("to_address")))
        .groupBy(F.col("to_address").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("tx_rows"))
    )
    listed = contracts.select(F.col("address").alias("spelling")).unionByName(
        reports.select(F.explode("addresses").alias("spelling"))
    ).where(usable(F.col("spelling"))).select("spelling", F.lit(0).cast("bigint").alias("tx_rows"))
    spellings = recipients.unionByName(listed).groupBy("spelling").agg(F.sum("tx_rows").alias("tx_rows"))
    groups = spellings.groupBy(ascii_lower(F.col("spelling")).alias("address")).agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("tx_rows").cast("bigint").alias("tx_rows")
    )
    return groups.where(F.col("spellings") >= 2)


def run_guard_rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return guard_rejection_counts(
        read_blocks(load_blocks_export(spark, data_dir)),
        transaction_numbers_as_written(load_transactions_export(spark, data_dir)),
    )


def run_case_variant_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_variant_addresses(
        read_transactions(load_transactions_export(spark, data_dir), ()),
        read_contracts(load_contracts_export(spark, data_dir)),
        read_scam_reports(load_scam_reports(spark, data_dir)),
    )
