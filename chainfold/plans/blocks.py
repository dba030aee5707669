"""Block answers: the largest miners by bytes and the storage cost of the hash columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfold.functions.hexbits import HASH_COLUMNS, hex_bits, payload_bits
from chainfold.functions.time import has_month, utc_month
from chainfold.operators.guards import BLOCK_SIZE, block_size_ok
from chainfold.operators.topk import top_k
from chainfold.sources.tables import load_blocks_export, read_blocks


def top_miners_by_size(blocks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` miners whose blocks add up to the most bytes, ties by miner ascending.

    A block counts when its size reads; the miner is grouped exactly as written, so
    case matters and empty text is an ordinary miner. Columns: ``miner, total_size``.
    About 40 pools mine everything, so the partial aggregate leaves a handful of rows
    per task whatever the table size.
    """
    sized = blocks.where(block_size_ok())
    totals = sized.groupBy("miner").agg(F.sum("size").alias("total_size"))
    return top_k(totals, "total_size", "miner", k)


def block_payload_bits(blocks: DataFrame) -> DataFrame:
    """Per block row, the payload bits its five hash columns hold: ``number, loaded_at, bits``.

    A full block gives 3072 bits; nothing is filtered.
    """
    return blocks.select("number", "loaded_at", payload_bits(HASH_COLUMNS).alias("bits"))


def data_overhead(blocks: DataFrame) -> DataFrame:
    """Total payload bits of the five hash columns over every block row: ``total_bits``.

    One row, or no row when there are no blocks.
    """
    agg = blocks.agg(
        F.sum(payload_bits(HASH_COLUMNS)).alias("total_bits"), F.count(F.lit(1)).alias("rows")
    )
    return agg.where(F.col("rows") > 0).select("total_bits")


def data_overhead_by_column(blocks: DataFrame) -> DataFrame:
    """Payload bits of each hash column over every block row: ``column_name, bits``.

    One scan computes the five sums; the five-row result is then unpivoted. With no
    blocks every column has 0 bits.
    """
    sums = blocks.agg(*[F.coalesce(F.sum(hex_bits(c)), F.lit(0)).cast("bigint").alias(c) for c in HASH_COLUMNS])
    return sums.unpivot([], list(HASH_COLUMNS), "column_name", "bits")


def run_top_miners_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_miners_by_size(read_blocks(load_blocks_export(spark, data_dir), BLOCK_SIZE))


def run_data_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_overhead(load_blocks_export(spark, data_dir))


def run_data_overhead_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_overhead_by_column(load_blocks_export(spark, data_dir))


def run_block_payload_bits(spark: SparkSession, data_dir: str) -> DataFrame:
    return block_payload_bits(load_blocks_export(spark, data_dir))


def miner_monthly_size_share(blocks: DataFrame) -> DataFrame:
    """Each miner's bytes per UTC month and its share of that month's bytes.

    A block counts when its size reads and its timestamp is a plain integer. Columns:
    ``month, miner, total_size, size_share`` (share as a double in [0, 1]). The month
    totals are a second small aggregate joined back on month, so no task ever holds a
    month's blocks.
    """
    counted = blocks.where(block_size_ok() & has_month("timestamp"))
    per = counted.groupBy(utc_month("timestamp").alias("month"), "miner").agg(F.sum("size").alias("total_size"))
    months = per.groupBy("month").agg(F.sum("total_size").alias("month_size"))
    return (
        per.join(months, "month")
        .select(
            "month",
            "miner",
            "total_size",
            F.when(F.col("month_size") != 0, F.col("total_size") / F.col("month_size")).alias("size_share"),
        )
        .orderBy("month", F.col("total_size").desc(), "miner")
    )


def run_miner_monthly_size_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return miner_monthly_size_share(read_blocks(load_blocks_export(spark, data_dir), ("size", "timestamp")))
