"""Hot keys: a third of all transactions go to one contract and a third to one scam
address; one block number and one miner hold a third of all block rows.

The answers stay exact, and the transaction side is reduced map-side before any
shuffle, so the hot key never reaches one task as raw rows. All rows are made up.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from chainfold.plans import blocks, contracts, scams
from chainfold.sources.layouts import CONTRACTS_EXPORT, SCAM_REPORTS, TRANSACTIONS_EXPORT
from chainfold.sources.tables import read_contracts, read_scam_reports, read_transactions
from tests.fixtures import T1, export_frame, tx

ROWS = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    ids = spark.range(ROWS).repartition(12)
    to = (
        F.when(F.col("id") % 3 == 0, F.lit("0xhot"))
        .when(F.col("id") % 3 == 1, F.lit("0xscam"))
        .otherwise(F.concat(F.lit("0xc"), (F.col("id") % 50).cast("string")))
    )
    raw = ids.select(
        F.concat(F.lit("0x"), F.col("id").cast("string")).alias("hash"),
        F.lit(1).cast("bigint").alias("block_number"),
        F.col("id").alias("transaction_index"),
        to.alias("to_address"),
        F.col("id").cast("string").alias("value"),
        F.lit("21000").alias("gas"),
        F.lit("10").alias("gas_price"),
        (F.lit(T1) + F.col("id")).cast("string").alias("block_timestamp"),
        F.lit(None).cast("timestamp").alias("loaded_at"),
    )
    listed = [dict(address="0xhot"), dict(address="0xhot")] + [dict(address=f"0xc{i}") for i in range(50)]
    reports = [
        dict(id="1", category="Phishing", status="Active", addresses=["0xscam", "0xscam"]),
        dict(id="2", category="Scamming", status="Offline", addresses=["0xscam"]),
    ]
    return (
        read_transactions(raw),
        read_contracts(export_frame(spark, CONTRACTS_EXPORT, listed)),
        read_scam_reports(export_frame(spark, SCAM_REPORTS, reports)),
    )


def _sum_ids(pred) -> int:
    return sum(i for i in range(ROWS) if pred(i))


def test_hot_contract_totals_are_exact(skewed):
    txs, c, _ = skewed
    top = {r.address: r.total_value for r in contracts.top_contracts_by_value(txs, c, k=3).collect()}
    assert top["0xhot"] == Decimal(2 * _sum_ids(lambda i: i % 3 == 0))
    rollup = contracts.contract_monthly_rollup(txs, c).where("address = '0xhot'").agg(F.sum("tx_rows")).collect()[0][0]
    assert rollup == 2 * len(range(0, ROWS, 3))


def test_hot_scam_address_counts_once_per_listing(skewed):
    txs, _, r = skewed
    got = {(x.category, x.status): x.total_value for x in scams.scam_value_by_category_status(txs, r).collect()}
    scam_total = _sum_ids(lambda i: i % 3 == 1)
    assert got == {("Phishing", "Active"): Decimal(2 * scam_total), ("Scamming", "Offline"): Decimal(scam_total)}


def test_transactions_are_reduced_before_the_first_shuffle(skewed):
    txs, c, r = skewed
    for df in (contracts.monthly_contract_gas(txs, c), scams.monthly_scam_value(txs, r)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        below_first_exchange = plan.split("Exchange")[-1]
        assert "HashAggregate" in below_first_exchange or "BroadcastHashJoin" in plan
        assert "partial_sum" in plan


@pytest.mark.parametrize("max_rows", ["1", "500000"])
def test_sums_out_of_range_matter_only_for_listed_recipients(spark, max_rows):
    huge, wei = str(9 * 10**18), "9" * 38
    rows = [tx("0xplain", wei, huge, "1", str(T1), f"0x{i}") for i in range(2)] + [tx("0xc", "5", "7", "1", str(T1), "0x9")]
    txs = read_transactions(export_frame(spark, TRANSACTIONS_EXPORT, rows))
    listed = read_contracts(export_frame(spark, CONTRACTS_EXPORT, [dict(address=a) for a in ("0xc", "0xd")]))
    reports = [dict(id="1", category="Phishing", status="Active", addresses=["0xc", "0xd"])]
    spark.conf.set("chainfold.broadcast.maxRows", max_rows)
    try:
        assert [r[1] for r in contracts.monthly_contract_gas(txs, listed).collect()] == [7]
        assert [int(r[1]) for r in scams.scam_value_by_category(txs, read_scam_reports(export_frame(spark, SCAM_REPORTS, reports))).collect()] == [5]
    finally:
        spark.conf.unset("chainfold.broadcast.maxRows")
