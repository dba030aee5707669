"""Whether the exported ledger is whole: every block's transactions, and every block's place in the chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfold.functions.parsing import parse_integer
from chainfold.operators.merge import latest_by_key
from chainfold.operators.running import with_running_totals
from chainfold.plans.jobs import store_and_reload
from chainfold.session import output_path_for, output_root
from chainfold.sources.results import write_result
from chainfold.sources.tables import load_blocks_export, load_transactions_export

RUNS_SCHEMA = "first_number bigint, last_number bigint, blocks bigint, missing_before bigint"


def ledger_reconciliation(blocks_export: DataFrame, txs_export: DataFrame) -> DataFrame:
    """The exported transactions of every block against the count that the block itself states.

    Of each block number and each transaction hash the latest landing counts. A number found on one
    side only is kept, so a block without its transactions shows as well as transactions
    without their block. Transactions are counted per number and block hash before the two
    sides meet. Columns: ``number, expected_txs, exported_txs, other_hash_txs, reconciled``.
    """
    blocks = latest_by_key(
        blocks_export.select("number", "loaded_at", F.col("hash").alias("own_hash"), parse_integer("transaction_count").alias("expected_txs")), "number"
    ).drop("loaded_at")
    latest = latest_by_key(txs_export.select("hash", "loaded_at", "block_number", "block_hash"), "hash")
    counts = latest.groupBy("block_number", "block_hash").agg(F.count(F.lit(1)).alias("txs"))
    met = blocks.join(counts, F.col("number") == F.col("block_number"), "full")
    other = F.when(F.col("block_hash") != F.col("own_hash"), F.col("txs"))
    sums = met.groupBy(F.coalesce("number", "block_number").alias("number")).agg(
        F.first("expected_txs").alias("expected_txs"),
        F.coalesce(F.sum("txs"), F.lit(0)).alias("exported_txs"),
        F.coalesce(F.sum(other), F.lit(0)).alias("other_hash_txs"),
    )
    agree = (F.col("expected_txs") == F.col("exported_txs")) & (F.col("other_hash_txs") == 0)
    return sums.withColumn("reconciled", F.coalesce(agree, F.lit(False)))


def chain_runs(blocks_export: DataFrame) -> DataFrame:
    """Unbroken runs of blocks, each the child of the one before it.

    Of each block number the latest landing counts. A run ends where the next number is missing or names
    another parent. Runs have as many ends as starts, in the same order, so the n-th of both are
    paired; the order is numbered across tasks and no task sees all blocks. Columns: ``first_number,
    last_number, blocks, missing_before`` (null for the lowest run).
    """
    blocks = latest_by_key(blocks_export.select("number", "loaded_at", "hash", "parent_hash"), "number")
    before = blocks.select((F.col("number") + 1).alias("next"), F.col("hash").alias("expected_parent"))
    met = blocks.select("number", "parent_hash").join(before, F.col("number") == F.col("next"), "full")
    # A start has no fitting block before it; so has the end of the run before, seen from the number after it.
    broken = met.where(~F.coalesce(F.col("parent_hash") == F.col("expected_parent"), F.lit(False)))
    edges = broken.select(
        F.inline(
            F.array(
                F.struct(F.lit("start").alias("kind"), F.col("number").alias("at")),
                F.struct(F.lit("end").alias("kind"), (F.col("next") - 1).alias("at")),
            )
        )
    ).where(F.col("at").isNotNull())
    ranked = with_running_totals(edges.withColumn("one", F.lit(1).cast("bigint")), ["kind"], ["at"], {"place": "one"})
    starts = ranked.where("kind = 'start'").select("place", F.col("at").alias("first_number"))
    ends = ranked.where("kind = 'end'").select("place", F.col("at").alias("last_number"))
    earlier = ends.select((F.col("place") + 1).alias("place"), F.col("last_number").alias("previous"))
    return starts.join(ends, "place").join(earlier, "place", "left").select(
        "first_number",
        "last_number",
        (F.col("last_number") - F.col("first_number") + 1).alias("blocks"),
        (F.col("first_number") - F.col("previous") - 1).alias("missing_before"),
    )


def ledger_reconciliation_job(blocks_export: DataFrame, txs_export: DataFrame, out_dir: str) -> DataFrame:
    """Stores the blocks that do not reconcile; returns all."""
    output_root(txs_export.sparkSession)  # makes sure a checkpoint directory exists
    compared = ledger_reconciliation(blocks_export, txs_export).checkpoint()
    write_result(compared.where(~F.col("reconciled")), f"{out_dir}/unreconciled_blocks")
    return compared


def chain_continuity_job(blocks_export: DataFrame, out_dir: str) -> DataFrame:
    """Stores the unbroken runs of blocks; returns them read back, lowest first."""
    return store_and_reload(chain_runs(blocks_export), f"{out_dir}/chain_runs", RUNS_SCHEMA).orderBy("first_number")


def run_ledger_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_reconciliation_job(
        load_blocks_export(spark, data_dir), load_transactions_export(spark, data_dir), output_path_for(spark, data_dir, "results")
    )


def run_chain_continuity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain_continuity_job(load_blocks_export(spark, data_dir), output_path_for(spark, data_dir, "results"))
