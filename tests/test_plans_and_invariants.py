"""Plan shape, cross-answer laws, partition independence and the approximate answers."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainfold.plans import activity, blocks, contracts, dashboard, quality, scams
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


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return dict(
        blocks=read_blocks(load_blocks_export(spark, sf001)),
        raw_blocks=load_blocks_export(spark, sf001),
        txs=read_transactions(load_transactions_export(spark, sf001)),
        raw_txs=load_transactions_export(spark, sf001),
        contracts=read_contracts(load_contracts_export(spark, sf001)),
        reports=read_scam_reports(load_scam_reports(spark, sf001)),
    )


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_any_plan(tables):
    t, c, r, b = tables["txs"], tables["contracts"], tables["reports"], tables["blocks"]
    for df in (
        contracts.top_contracts_by_value(t, c),
        contracts.contract_consistency_check(t, c),
        scams.scam_grouping_sets(t, r),
        dashboard.monthly_activity_dashboard(b, t, c, r),
        quality.case_variant_addresses(t, c, r),
    ):
        p = plan(df)
        assert "PythonUDF" not in p and "EvalPython" not in p


def test_top_k_is_take_ordered(tables):
    p = plan(contracts.top_contracts_by_value(tables["txs"], tables["contracts"]))
    assert "TakeOrderedAndProject" in p
    assert "Sort " not in p.split("TakeOrderedAndProject", 1)[1].split("\n", 1)[0]


def test_scan_prunes_columns_and_pushes_filters(tables):
    df = contracts.top_contracts_by_value(tables["txs"], tables["contracts"])
    scans = [line for line in plan(df).splitlines() if "FileScan parquet" in line and "to_address" in line]
    assert scans, plan(df)
    scan = scans[0]
    assert "IsNotNull(to_address)" in scan
    read_schema = scan.split("ReadSchema: ", 1)[1]
    assert "input" not in read_schema and "from_address" not in read_schema


def test_contract_join_reduces_before_joining(spark, tables):
    spark.conf.set("chainfold.broadcast.maxRows", "1")
    try:
        p = plan(contracts.contract_monthly_rollup(tables["txs"], tables["contracts"]))
    finally:
        spark.conf.unset("chainfold.broadcast.maxRows")
    # beyond the broadcast bound the transactions reach the join through an aggregate
    join_line = next(line for line in p.splitlines() if "Join" in line)
    below_join = p.split(join_line, 1)[1]
    assert "HashAggregate" in below_join


def test_scam_rollups_and_gas_laws(tables):
    t, c, r = tables["txs"], tables["contracts"], tables["reports"]
    check = scams.scam_rollup_totals_check(t, r).collect()
    assert len(check) == 6 and all(row.consistent for row in check)
    assert len({row.total_value for row in check}) == 1
    total_gas = sum(row.total_gas for row in contracts.monthly_contract_gas(t, c).collect())
    joined = contracts.contract_consistency_check(t, c).collect()[0]
    avg = contracts.average_contract_gas(t, c).collect()[0].avg_gas
    assert joined.total_gas == total_gas
    assert avg * joined.joined_rows == pytest.approx(total_gas)
    rollup = contracts.contract_monthly_rollup(t, c)
    assert rollup.agg(F.sum("tx_rows")).collect()[0][0] == joined.joined_rows


def test_row_level_join_agrees_with_reduced_join(tables):
    t, c = tables["txs"], tables["contracts"]
    rows = contracts.contract_transactions(t, c).where(
        "value IS NOT NULL AND gas IS NOT NULL AND gas_price IS NOT NULL AND block_timestamp IS NOT NULL"
    )
    direct = rows.groupBy("address", "month").agg(
        F.count(F.lit(1)).alias("tx_rows"), F.sum("value").alias("total_value"), F.sum("gas").alias("total_gas")
    )
    reduced = contracts.contract_monthly_rollup(t, c).select("address", "month", "tx_rows", "total_value", "total_gas")
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, reduced.collect()))


def test_answers_do_not_depend_on_partitioning(spark, tables):
    t, c, r = tables["txs"], tables["contracts"], tables["reports"]
    base = sorted(map(tuple, scams.scam_value_by_category_status_month(t, r).collect()))
    top = [tuple(x) for x in contracts.top_contracts_with_gas(t, c).collect()]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        t3 = t.repartition(5)
        assert sorted(map(tuple, scams.scam_value_by_category_status_month(t3, r).collect())) == base
        assert [tuple(x) for x in contracts.top_contracts_with_gas(t3, c).collect()] == top
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_broadcast_fallback_gives_the_same_answer(spark, tables):
    t, r = tables["txs"], tables["reports"]
    answers = (
        scams.scam_value_by_category_month,
        scams.scam_grouping_sets,
        scams.scam_first_last_seen,
        scams.top_scams_by_value,
        scams.scam_rollup_totals_check,
    )
    want = [sorted(map(tuple, f(t, r).collect())) for f in answers]
    spark.conf.set("chainfold.broadcast.maxRows", "1")
    try:
        df = scams.scam_value_by_category_month(t, r)
        p = plan(df)
        join_line = next(line for line in p.splitlines() if "Join" in line)
        # beyond the bound, transactions reach the join already reduced per recipient
        assert "HashAggregate" in p.split(join_line, 1)[1]
        assert [sorted(map(tuple, f(t, r).collect())) for f in answers] == want
    finally:
        spark.conf.unset("chainfold.broadcast.maxRows")


def test_approx_top_contracts_within_one_percent(tables):
    t, c = tables["txs"], tables["contracts"]
    exact = {r.address: r.total_value for r in contracts.contract_value_totals(t, c).collect()}
    ranked = sorted(exact.values(), reverse=True)
    t10 = ranked[min(9, len(ranked) - 1)]
    got = contracts.approx_top_contracts_by_value(t, c).collect()
    assert len(got) <= 10
    assert [r.total_value for r in got] == sorted((r.total_value for r in got), reverse=True)
    for r in got:
        assert abs(r.total_value - float(exact[r.address])) <= 0.01 * float(exact[r.address])
        assert exact[r.address] >= Decimal(0.99) * t10
    names = {r.address for r in got}
    assert all(a in names for a, v in exact.items() if v >= Decimal(1.01) * t10)


def test_approx_quantiles_within_one_percent_rank(tables):
    t, c = tables["txs"], tables["contracts"]
    rows = contracts.contract_transactions(t, c).where(
        "value IS NOT NULL AND gas IS NOT NULL AND gas_price IS NOT NULL AND block_timestamp IS NOT NULL"
    )
    by_month: dict[str, list[float]] = {}
    for r in rows.select("month", "gas_price").collect():
        by_month.setdefault(r.month, []).append(float(r.gas_price))
    got = {r.month: r for r in contracts.approx_monthly_contract_gas_price_quantiles(t, c).collect()}
    assert set(got) == set(by_month)
    for month, prices in by_month.items():
        prices.sort()
        n = len(prices)
        assert got[month].tx_rows == n
        for q, value in ((0.5, got[month].p50_gas_price), (0.9, got[month].p90_gas_price)):
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1), (month, q)


def test_guard_counts_add_up(tables):
    got = {r.rule: r for r in quality.guard_rejection_counts(tables["blocks"], tables["txs"]).collect()}
    assert set(got) == {"block_time_count", "block_size", "tx_value", "tx_value_time", "tx_value_gas_time"}
    for r in got.values():
        assert r.rows_kept + r.rows_dropped == r.rows_in
    assert got["tx_value"].rows_kept >= got["tx_value_time"].rows_kept >= got["tx_value_gas_time"].rows_kept


def test_block_bits_sum_to_overhead(tables):
    per_row = blocks.block_payload_bits(tables["raw_blocks"]).agg(F.sum("bits")).collect()[0][0]
    assert per_row == blocks.data_overhead(tables["raw_blocks"]).collect()[0].total_bits


def test_dashboard_agrees_with_each_answer(tables):
    b, t, c, r = tables["blocks"], tables["txs"], tables["contracts"], tables["reports"]
    dash = {x.month: x for x in dashboard.monthly_activity_dashboard(b, t, c, r).collect()}
    for m, v in activity.monthly_transaction_count(b).collect():
        assert dash[m].transaction_count == v
    for m, v in scams.monthly_scam_value(t, r).collect():
        assert dash[m].scam_value == v
    for m, v in contracts.monthly_contract_gas(t, c).collect():
        assert dash[m].contract_gas == v


def test_both_contract_plans_give_the_same_answers(spark, tables):
    t, c = tables["txs"], tables["contracts"]
    small = contracts.contract_monthly_rollup(t, c)
    assert "BroadcastHashJoin" in plan(small)
    want = sorted(map(tuple, small.collect()))
    top = [tuple(x) for x in contracts.top_contracts_by_value(t, c).collect()]
    spark.conf.set("chainfold.broadcast.maxRows", "1")
    try:
        large = contracts.contract_monthly_rollup(t, c)
        assert sorted(map(tuple, large.collect())) == want
        assert [tuple(x) for x in contracts.top_contracts_by_value(t, c).collect()] == top
        check = contracts.contract_consistency_check(t, c).collect()[0]
        assert check.joined_rows == sum(r[2] for r in want)
    finally:
        spark.conf.unset("chainfold.broadcast.maxRows")
