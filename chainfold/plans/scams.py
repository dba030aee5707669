"""Value sent to reported scam addresses, by category, status, month and report.

Plan shape. The scam list is flattened to one row per listed address and, when its
size is within the broadcast bound, shipped to every task; transactions are then
filtered, tagged and partially aggregated in the scan stage, and only one row per
group per task is shuffled. Beyond the bound the join is a shuffle join in which
adaptive execution splits a hot address. An address in two reports counts in full for
both, and a transaction repeated in the export counts each time.

``status`` is a report's one current status, so the status answers are not a history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfold.operators.flatten import flatten_scam_reports
from chainfold.operators.guards import TX_VALUE_TIME, tx_value_time_ok
from chainfold.functions.time import utc_month
from chainfold.operators.joins import fits_broadcast, late_sum, scam_transactions, settled
from chainfold.operators.topk import top_k
from chainfold.sources.tables import (
    load_scam_reports,
    load_transactions_export,
    read_scam_reports,
    read_transactions,
)

WEI = "decimal(38,0)"

# The six groupings of scam value, named by their key columns.
GROUPINGS = (
    ("category",),
    ("category", "month"),
    ("category", "status", "month"),
    ("category", "status"),
    ("id",),
    ("month",),
)
GROUPING_NAMES = tuple(",".join(g) for g in GROUPINGS)


def scam_value_rows(txs: DataFrame, reports: DataFrame) -> DataFrame:
    """Joined rows of the scam answers, ready to be summed: ``value, month, id,
    category, status`` for transactions whose value and time read, once per flattened
    report row listing their recipient.

    A scam list within the broadcast bound is joined to each transaction in the scan
    stage. A larger one is joined to transactions first reduced to one value sum per
    (recipient, month), so a hot scam address collapses map-side and the shuffle carries
    partial sums; every answer built on these rows sums values or reads months, which
    both shapes give exactly.
    """
    counted = txs.where(tx_value_time_ok())
    scam_rows = flatten_scam_reports(reports).select("address", "id", "category", "status")
    if fits_broadcast(scam_rows):
        return scam_transactions(counted, scam_rows).select("value", "month", "id", "category", "status")
    per = (
        counted.where(F.col("to_address").isNotNull())
        .groupBy("to_address", utc_month("block_timestamp").alias("month"))
        .agg(late_sum(F.col("value")).alias("value"))
    )
    return per.join(scam_rows, per["to_address"] == scam_rows["address"]).select(
        settled("value").alias("value"), "month", "id", "category", "status"
    )


def _sum_by(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("value").cast(WEI).alias("total_value"))


def scam_value_by_category(txs: DataFrame, reports: DataFrame) -> DataFrame:
    """Total value per category, largest first then category: ``category, total_value``."""
    return _sum_by(scam_value_rows(txs, reports), "category").orderBy(
        F.col("total_value").desc(), F.col("category").asc()
    )


def scam_value_by_category_month(txs: DataFrame, reports: DataFrame) -> DataFrame:
    """Value per category and month: ``category, month, total_value``."""
    return _sum_by(scam_value_rows(txs, reports), "category", "month")


def scam_value_by_category_status_month(txs: DataFrame, reports: DataFrame) -> DataFrame:
    """Value per category, status and month: ``category, status, month, total_value``."""
    return _sum_by(scam_value_rows(txs, reports), "category", "status", "month")


def scam_value_by_category_status(txs: DataFrame, reports: DataFrame) -> DataFrame:
    """Value per category and status: ``category, status, total_value``.

    A transaction with an unreadable time is dropped although no month is output.
    """
    return _sum_by(scam_value_rows(txs, reports), "category", "status")


def top_scams_by_value(txs: DataFrame, reports: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` reports whose addresses together received the most: ``id, total_value``.

    Ties by id ascending as text.
    """
    return top_k(_sum_by(scam_value_rows(txs, reports), "id"), "total_value", "id", k)


def monthly_scam_value(txs: DataFrame, reports: DataFrame) -> DataFrame:
    """Value sent to scam addresses per month, month ascending: ``month, total_value``."""
    return _sum_by(scam_value_rows(txs, reports), "month").orderBy("month")


def scam_category_timeline(txs: DataFrame, reports: DataFrame) -> DataFrame:
    """Value per category and month in date order, one series per category.

    Columns: ``month, category, total_value``, ordered by month then category.
    """
    return (
        scam_value_by_category_month(txs, reports)
        .select("month", "category", "total_value")
        .orderBy("month", "category")
    )


def scam_status_timeline(txs: DataFrame, reports: DataFrame, status: str = "Active") -> DataFrame:
    """Value per category and month for reports with exactly ``status``, in date order.

    Columns: ``status, month, category, total_value``. The status filter is applied to
    the report side before the join.
    """
    only = read_scam_reports(reports).where(F.coalesce(F.col("status"), F.lit("")) == F.lit(status))
    rows = scam_value_rows(txs, only)
    return (
        _sum_by(rows, "status", "month", "category")
        .select("status", "month", "category", "total_value")
        .orderBy("month", "category")
    )


def scam_status_breakdown(txs: DataFrame, reports: DataFrame) -> DataFrame:
    """Value per status and category, ordered by status then category, for a grouped chart."""
    return (
        scam_value_by_category_status(txs, reports)
        .select("status", "category", "total_value")
        .orderBy("status", "category")
    )


def scam_grouping_sets(txs: DataFrame, reports: DataFrame) -> DataFrame:
    """All six scam groupings from one pass over the joined rows.

    ``grouping`` names the key columns of a row; the other key columns are null, so
    null means "all" while empty text is a real group. Columns: ``grouping, category,
    status, month, id, total_value``.
    """
    return _grouping_sets(scam_value_rows(txs, reports), with_grand_total=False)


def _grouping_sets(rows: DataFrame, with_grand_total: bool) -> DataFrame:
    keys = ("category", "status", "month", "id")
    sets = [list(g) for g in GROUPINGS] + ([[]] if with_grand_total else [])
    name = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in keys])
    return rows.groupingSets(sets, *keys).agg(
        name.alias("grouping"), F.sum("value").cast(WEI).alias("total_value")
    ).select("grouping", *keys, "total_value")


def scam_rollup_totals_check(txs: DataFrame, reports: DataFrame) -> DataFrame:
    """For each of the six groupings: its group count, the sum of its group totals, and
    whether that sum equals the exact total of all joined rows.

    Columns: ``grouping, groups, total_value, consistent``. Every grouping has a row,
    also when nothing joins (0 groups, total 0, consistent).
    """
    spark = txs.sparkSession
    # One pass computes the six groupings and, as the empty grouping (named ''), the
    # exact total of all joined rows that each grouping is checked against.
    sets = _grouping_sets(scam_value_rows(txs, reports), with_grand_total=True)
    per = sets.groupBy("grouping").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("total_value").cast(WEI).alias("total_value")
    )
    zero = F.lit(0).cast(WEI)
    names = spark.createDataFrame([(n,) for n in GROUPING_NAMES], "grouping string")
    grand = per.where(F.col("grouping") == "").select(F.col("total_value").alias("overall"))
    checked = names.join(F.broadcast(per.where(F.col("grouping") != "")), "grouping", "left")
    total = F.coalesce(F.col("total_value"), zero)
    return checked.select(
        "grouping",
        F.coalesce(F.col("groups"), F.lit(0)).cast("bigint").alias("groups"),
        total.alias("total_value"),
        (total == F.coalesce(grand.scalar(), zero)).alias("consistent"),
    )


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    txs = read_transactions(load_transactions_export(spark, data_dir), TX_VALUE_TIME)
    reports = read_scam_reports(load_scam_reports(spark, data_dir))
    return txs, reports


def run_scam_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    txs, reports = _tables(spark, data_dir)
    return scam_transactions(txs, flatten_scam_reports(reports))


def run_scam_value_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return scam_value_by_category(*_tables(spark, data_dir))


def run_scam_value_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return scam_value_by_category_month(*_tables(spark, data_dir))


def run_scam_value_by_category_status_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return scam_value_by_category_status_month(*_tables(spark, data_dir))


def run_scam_value_by_category_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return scam_value_by_category_status(*_tables(spark, data_dir))


def run_top_scams_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_scams_by_value(*_tables(spark, data_dir))


def run_monthly_scam_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_scam_value(*_tables(spark, data_dir))


def run_scam_category_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return scam_category_timeline(*_tables(spark, data_dir))


def run_scam_status_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return scam_status_timeline(*_tables(spark, data_dir))


def run_scam_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return scam_status_breakdown(*_tables(spark, data_dir))


def run_scam_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return scam_grouping_sets(*_tables(spark, data_dir))


def run_scam_rollup_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return scam_rollup_totals_check(*_tables(spark, data_dir))


def run_flatten_scam_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_scam_reports(read_scam_reports(load_scam_reports(spark, data_dir)))


def run_read_scam_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_scam_reports(load_scam_reports(spark, data_dir))


def scam_first_last_seen(txs: DataFrame, reports: DataFrame) -> DataFrame:
    """For each scam report, the first and last UTC month its addresses received value,
    and its total: ``id, first_month, last_month, months_active, total_value``.

    Joined rows as the other scam answers; reports whose addresses received nothing
    are absent.
    """
    rows = scam_value_rows(txs, reports)
    return rows.groupBy("id").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count_distinct("month").alias("months_active"),
        F.sum("value").cast(WEI).alias("total_value"),
    )


def run_scam_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return scam_first_last_seen(*_tables(spark, data_dir))
