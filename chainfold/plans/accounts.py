"""What accounts did: the value each received and sent, and how long senders stay.

Both read the sender of a transaction as well as its recipient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainfold.functions.time import utc_month
from chainfold.operators.merge import latest_by_key
from chainfold.plans.jobs import store_and_reload
from chainfold.session import output_path_for
from chainfold.sources.tables import load_transactions_export, read_transactions

FLOWS_SCHEMA = (
    "address string, received decimal(38,0), sent decimal(38,0), net_value decimal(38,0), in_txs bigint, out_txs bigint"
)
RETENTION_SCHEMA = "cohort_month string, month string, senders bigint, retention double"


def latest_values(txs_export: DataFrame) -> DataFrame:
    """The latest landing of every transaction hash, if its value reads: ``hash, from_address, to_address, value``."""
    typed = read_transactions(txs_export, ("value",), also=("from_address",))
    latest = latest_by_key(typed.select("hash", "loaded_at", "from_address", "to_address", "value"), "hash")
    return latest.where(F.col("value").isNotNull()).drop("loaded_at")


def _entry(address: str, received: Column, sent: Column, incoming: int) -> Column:
    return F.struct(
        F.col(address).alias("address"),
        received.cast("decimal(38,0)").alias("received"),
        sent.cast("decimal(38,0)").alias("sent"),
        F.lit(incoming).cast("bigint").alias("in_txs"),
        F.lit(1 - incoming).cast("bigint").alias("out_txs"),
    )


def account_flows(txs_export: DataFrame) -> DataFrame:
    """Value and number of transactions that every account received and sent.

    Of a hash exported more than once only the latest landing counts. Each transaction makes
    two entries, one for its recipient and one for its sender; a null address has none. The
    entries are summed within every task first, so an exchange wallet that takes part in a third of
    all transactions leaves one row per task. Columns: ``address, received, sent, net_value,
    in_txs, out_txs``.
    """
    nothing, value = F.lit(0), F.col("value")
    both = F.array(_entry("to_address", value, nothing, 1), _entry("from_address", nothing, value, 0))
    entries = latest_values(txs_export).select(F.inline(both)).where(F.col("address").isNotNull())
    sums = entries.groupBy("address").agg(*[F.sum(c).alias(c) for c in ("received", "sent", "in_txs", "out_txs")])
    net = (F.col("received") - F.col("sent")).cast("decimal(38,0)")
    return sums.select("address", *[F.col(c).cast("decimal(38,0)").alias(c) for c in ("received", "sent")], net.alias("net_value"), "in_txs", "out_txs")


# Months of one stretch of a sender's activity, five years, as the bits of one BIGINT.
STRETCH = 60


def sender_months(txs_export: DataFrame) -> DataFrame:
    """The months in which each sender was active: ``from_address, stretch, months``.

    Bit i of ``months`` stands for month ``stretch * 60 + i``, counted from January of year 0.
    Such sets merge by OR in any order, so most senders are one fixed-size row from the scan on.
    """
    typed = read_transactions(txs_export, ("block_timestamp",), also=("from_address",))
    month = utc_month("block_timestamp")
    number = F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1
    active = typed.where(F.col("from_address").isNotNull() & month.isNotNull()).select("from_address", number.alias("number"))
    bit = F.expr(f"shiftleft(1L, number % {STRETCH})")
    return active.groupBy("from_address", F.floor(F.col("number") / STRETCH).cast("int").alias("stretch")).agg(F.bit_or(bit).alias("months"))


def sender_retention(txs_export: DataFrame) -> DataFrame:
    """How many of the senders that first appeared in a month send in each later month.

    Counts transactions with a sender and a readable time; repeated rows change nothing. Columns:
    ``cohort_month, month, senders, retention`` (the share of the cohort), ordered by month.
    """
    per = sender_months(txs_export).groupBy("from_address").agg(F.collect_list(F.struct("stretch", "months")).alias("stretches"))
    numbers = F.expr(
        f"flatten(transform(stretches, s -> transform(filter(sequence(0, {STRETCH - 1}), i -> (shiftright(s.months, i) & 1L) = 1L), i -> s.stretch * {STRETCH} + i)))"
    )
    months = per.select(numbers.alias("numbers")).select(F.array_min("numbers").alias("first"), F.explode("numbers").alias("number"))
    counts = months.groupBy("first", "number").agg(F.count(F.lit(1)).alias("senders"))
    # One row per pair of months from here on.
    whole = F.max(F.when(F.col("number") == F.col("first"), F.col("senders"))).over(Window.partitionBy("first"))

    def text(number: str) -> Column:
        return F.format_string("%04d-%02d", F.floor(F.col(number) / 12).cast("int"), F.col(number) % 12 + 1)

    return counts.select(
        text("first").alias("cohort_month"), text("number").alias("month"), "senders", (F.col("senders") / whole).alias("retention")
    ).orderBy("cohort_month", "month")


def account_flows_job(txs_export: DataFrame, out_dir: str) -> DataFrame:
    """Stores the flows of every account; returns them read back."""
    return store_and_reload(account_flows(txs_export), f"{out_dir}/account_flows", FLOWS_SCHEMA)


def sender_retention_job(txs_export: DataFrame, out_dir: str) -> DataFrame:
    """Stores the retention of every month's new senders; returns it read back, in month order."""
    stored = store_and_reload(sender_retention(txs_export), f"{out_dir}/sender_retention", RETENTION_SCHEMA)
    return stored.orderBy("cohort_month", "month")


def run_account_flows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_flows_job(load_transactions_export(spark, data_dir), output_path_for(spark, data_dir, "results"))


def run_sender_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sender_retention_job(load_transactions_export(spark, data_dir), output_path_for(spark, data_dir, "results"))
