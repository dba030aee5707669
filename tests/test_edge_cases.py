"""Hand-worked answers on a tiny ledger that holds one of each awkward row."""

from __future__ import annotations

from decimal import Decimal

import pytest

from chainfold.plans import activity, blocks, contracts, scams
from chainfold.sources.tables import read_blocks, read_contracts, read_scam_reports, read_transactions
from tests.fixtures import (
    W,
    edge_blocks,
    edge_contracts,
    edge_reports,
    edge_transactions,
)


@pytest.fixture(scope="module")
def ledger(spark):
    return dict(
        blocks=read_blocks(edge_blocks(spark)),
        raw_blocks=edge_blocks(spark),
        txs=read_transactions(edge_transactions(spark)),
        contracts=read_contracts(edge_contracts(spark)),
        reports=read_scam_reports(edge_reports(spark)),
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_transaction_count(ledger):
    assert rows(activity.monthly_transaction_count(ledger["blocks"])) == [("1970-01", 0), ("2015-07", 2), ("2015-08", 7)]


def test_monthly_average_value(ledger):
    got = rows(activity.monthly_average_value(ledger["txs"]))
    assert [m for m, _ in got] == ["2015-07", "2015-08", "2015-09"]
    assert got[0][1] == pytest.approx(1e19) and got[1][1] == pytest.approx(1e19) and got[2][1] == 11.0


def test_top_contracts_by_value(ledger):
    got = rows(contracts.top_contracts_by_value(ledger["txs"], ledger["contracts"]))
    assert got == [("0xa", Decimal(3 * W + 13)), ("0xb", Decimal(32))]


def test_top_miners_by_size_ties_by_miner(ledger):
    assert rows(blocks.top_miners_by_size(ledger["blocks"])) == [("0x1", 1200), ("0x2", 1200), ("0x3", 100)]


def test_data_overhead(ledger):
    assert rows(blocks.data_overhead(ledger["raw_blocks"])) == [(11260,)]
    by_col = dict(rows(blocks.data_overhead_by_column(ledger["raw_blocks"])))
    assert sum(by_col.values()) == 11260 and by_col["logs_bloom"] == 3 * 2048 - 4


def test_contract_gas_answers(ledger):
    t, c = ledger["txs"], ledger["contracts"]
    assert rows(contracts.monthly_contract_gas_price(t, c)) == [("2015-07", 50.0), ("2015-08", 30.0)]
    assert rows(contracts.monthly_contract_gas(t, c)) == [("2015-07", 21000), ("2015-08", 123000)]
    assert rows(contracts.monthly_contract_value(t, c)) == [("2015-08", Decimal(2 * W + 10)), ("2015-07", Decimal(W))]
    assert rows(contracts.average_contract_gas(t, c)) == [(36000.0,)]
    assert rows(contracts.top_contracts_with_gas(t, c)) == [("0xa", Decimal(3 * W), 42000.0), ("0xb", Decimal(10), 30000.0)]
    assert rows(contracts.top_contracts_gas_vs_overall(t, c)) == [
        ("0xa", Decimal(3 * W), 42000.0, 36000.0),
        ("0xb", Decimal(10), 30000.0, 36000.0),
    ]


def test_scam_answers(ledger):
    t, r = ledger["txs"], ledger["reports"]
    assert rows(scams.scam_value_by_category(t, r)) == [("Phishing", Decimal(3 * W + 23)), ("Scamming", Decimal(3 * W))]
    assert sorted(rows(scams.scam_value_by_category_month(t, r))) == [
        ("Phishing", "2015-07", Decimal(W)),
        ("Phishing", "2015-08", Decimal(2 * W + 5)),
        ("Phishing", "2015-09", Decimal(18)),
        ("Scamming", "2015-07", Decimal(W)),
        ("Scamming", "2015-08", Decimal(2 * W)),
    ]
    assert sorted(rows(scams.scam_value_by_category_status_month(t, r))) == [
        ("Phishing", "Inactive", "2015-08", Decimal(5)),
        ("Phishing", "Inactive", "2015-09", Decimal(11)),
        ("Phishing", "Offline", "2015-07", Decimal(W)),
        ("Phishing", "Offline", "2015-08", Decimal(2 * W)),
        ("Phishing", "Offline", "2015-09", Decimal(7)),
        ("Scamming", "Active", "2015-07", Decimal(W)),
        ("Scamming", "Active", "2015-08", Decimal(2 * W)),
    ]
    assert sorted(rows(scams.scam_value_by_category_status(t, r))) == [
        ("Phishing", "Inactive", Decimal(16)),
        ("Phishing", "Offline", Decimal(3 * W + 7)),
        ("Scamming", "Active", Decimal(3 * W)),
    ]
    assert rows(scams.top_scams_by_value(t, r)) == [("1", Decimal(3 * W + 7))]
    assert rows(scams.monthly_scam_value(t, r)) == [
        ("2015-07", Decimal(2 * W)),
        ("2015-08", Decimal(4 * W + 5)),
        ("2015-09", Decimal(18)),
    ]


def test_scam_views(ledger):
    t, r = ledger["txs"], ledger["reports"]
    assert rows(scams.scam_status_timeline(t, r)) == [
        ("Active", "2015-07", "Scamming", Decimal(W)),
        ("Active", "2015-08", "Scamming", Decimal(2 * W)),
    ]
    assert rows(scams.scam_status_timeline(t, r, "Inactive")) == [
        ("Inactive", "2015-08", "Phishing", Decimal(5)),
        ("Inactive", "2015-09", "Phishing", Decimal(11)),
    ]
    assert [(s, c) for s, c, _ in rows(scams.scam_status_breakdown(t, r))] == [
        ("Active", "Scamming"),
        ("Inactive", "Phishing"),
        ("Offline", "Phishing"),
    ]
    timeline = rows(scams.scam_category_timeline(t, r))
    assert [(m, c) for m, c, _ in timeline] == sorted((m, c) for m, c, _ in timeline)


def test_scam_rollups_share_one_total(ledger):
    t, r = ledger["txs"], ledger["reports"]
    check = rows(scams.scam_rollup_totals_check(t, r))
    assert len(check) == 6
    assert all(total == Decimal(6 * W + 23) and ok for _, _, total, ok in check)
    sets = scams.scam_grouping_sets(t, r)
    assert sets.where("grouping = 'id'").count() == 3


def test_contract_consistency(ledger):
    got = rows(contracts.contract_consistency_check(ledger["txs"], ledger["contracts"]))
    assert got == [(4, 144000, 36000.0, True)]


def test_no_rows_give_no_global_row(spark, ledger):
    empty_txs = ledger["txs"].limit(0)
    assert contracts.average_contract_gas(empty_txs, ledger["contracts"]).count() == 0
    assert blocks.data_overhead(ledger["raw_blocks"].limit(0)).count() == 0
    check = rows(scams.scam_rollup_totals_check(empty_txs, ledger["reports"]))
    assert sorted(check) == sorted((g, 0, Decimal(0), True) for g in scams.GROUPING_NAMES)
    zero = dict(rows(blocks.data_overhead_by_column(ledger["raw_blocks"].limit(0))))
    assert set(zero.values()) == {0} and len(zero) == 5
