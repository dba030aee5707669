"""Jobs over accounts, the chain, campaigns and contract calls, on small ledgers made up here."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chainfold.operators.components import connected_components
from chainfold.operators.running import with_running_totals
from chainfold.plans import accounts, campaigns, chain, contract_calls, contracts, dashboard, scams
from chainfold.sources.layouts import BLOCKS_EXPORT, CONTRACTS_EXPORT, SCAM_REPORTS, TRANSACTIONS_EXPORT
from chainfold.sources.results import read_result, write_result
from chainfold.sources.tables import load_contracts_export, load_transactions_export, read_contracts, read_transactions
from tests.fixtures import LANDED, T0, T1, T2, block, export_frame, tx

LATER = LANDED + dt.timedelta(days=1)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def smallest_reachable(links):
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in sorted(near):
        if start not in found:
            front = [start]
            while front:
                node = front.pop()
                if node not in found:
                    found[node] = start
                    front += near[node]
    return found


@pytest.mark.parametrize("task_links", [0, 1000])
def test_components_of_chains_stars_and_random_graphs(spark, task_links):
    dice = random.Random(7)
    chain_ = [(f"c{i:03}", f"c{i + 1:03}") for i in range(60)]
    dice.shuffle(chain_)
    star = [("hub", f"leaf{i}") for i in range(50)] + [("hub", "leaf1")]
    mixed = [(f"n{dice.randrange(40):02}", f"n{dice.randrange(40):02}") for _ in range(25)]
    links = chain_ + star + [x for x in mixed if x[0] != x[1]]
    table = spark.createDataFrame(links + [("x", "x"), ("y", None), (None, None)], "a string, b string")
    assert rows(connected_components(table, task_links), "node", "component") == sorted(smallest_reachable(links).items())


def test_no_links_have_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_running_totals_go_on_across_tasks(spark):
    dice = random.Random(3)
    data = [(dice.choice(["a", "b", None]), i, dice.randrange(5)) for i in range(500)]
    table = spark.createDataFrame(data, "kind string, at int, n int").repartition(5)
    want, so_far = [], Counter()
    for kind, at, n in data:
        so_far[kind] += n
        want.append((kind, at, so_far[kind]))
    assert rows(with_running_totals(table, ["kind"], ["at"], {"running": "n"}), "kind", "at", "running") == sorted(want, key=repr)
    assert rows(with_running_totals(table, [], ["at"], {"running": "n"}), "running")[-1][0] <= 4 * 500


def test_a_stopped_write_leaves_the_previous_answer(spark, tmp_path):
    path = str(tmp_path / "answer")
    for size in (3, 4, 5):
        write_result(spark.range(size), path)
        assert read_result(spark, path, "id bigint").count() == size
    broken = spark.range(0, 100, 1, 4).select(F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write_result(broken, path)
    assert rows(read_result(spark, path, "id bigint"), "id") == [(i,) for i in range(5)]
    write_result(spark.range(2), path)
    assert read_result(spark, path, "id bigint").count() == 2


def test_account_flows(spark):
    transfers = export_frame(
        spark,
        TRANSACTIONS_EXPORT,
        [
            tx("b", "10", "1", "1", "1", "h1", from_address="a"),
            tx("b", "10", "1", "1", "1", "h1", from_address="a"),  # exported twice
            tx("b", "99", "1", "1", "1", "h2", from_address="a"),
            tx("c", "7", "1", "1", "1", "h2", from_address="a", loaded_at=LATER),  # replaces the row before
            tx("a", "5", "x", "", "", "h3", from_address="a"),  # to itself; other fields don't matter
            tx(None, "3", "1", "1", "1", "h4", from_address="a"),  # creates a contract
            tx("b", "1", "1", "1", "1", "h5", from_address=None),
            tx("b", "unreadable", "1", "1", "1", "h6", from_address="a"),
            tx("", "2", "1", "1", "1", "h7", from_address="d"),
        ],
    )
    got = rows(accounts.account_flows(transfers), "address", "received", "sent", "net_value", "in_txs", "out_txs")
    assert got == [("", 2, 0, 2, 1, 0), ("a", 5, 25, -20, 1, 4), ("b", 11, 0, 11, 2, 0), ("c", 7, 0, 7, 1, 0), ("d", 0, 2, -2, 0, 1)]


def test_sender_retention(spark):
    sends = [("a", T0), ("a", T1), ("a", T1 + 5), ("b", T0), ("b", T2), ("c", T1), ("", T1), (None, T1), ("d", "x"), ("e", -62135596800), ("e", 253402300799)]
    table = export_frame(spark, TRANSACTIONS_EXPORT, [tx("z", "1", "1", "1", str(t), f"h{i}", from_address=who) for i, (who, t) in enumerate(sends)] * 2)
    got = [tuple(r) for r in accounts.sender_retention(table).collect()]
    assert got == [
        ("0001-01", "0001-01", 1, 1.0),
        ("0001-01", "9999-12", 1, 1.0),
        ("2015-07", "2015-07", 2, 1.0),
        ("2015-07", "2015-08", 1, 0.5),
        ("2015-07", "2015-09", 1, 0.5),
        ("2015-08", "2015-08", 2, 1.0),
    ]


def test_ledger_reconciliation(spark):
    blocks = export_frame(
        spark,
        BLOCKS_EXPORT,
        [
            block(1, "m", "1", "1", "2", hash="b1"),  # whole
            block(2, "m", "1", "1", "2", hash="b2"),  # one transaction missing
            block(3, "m", "1", "1", "0", hash="b3"),  # one too many
            block(4, "m", "1", "1", "1", hash="b4"),
            block(4, "m", "1", "1", "1", hash="b4-new", loaded_at=LATER),  # its transaction is of the older version
            block(5, "m", "1", "1", "1.0", hash="b5"),  # unreadable count
            block(6, "m", "1", "1", "0", hash="b6"),  # empty
        ],
    )
    places = [(1, "b1"), (1, None), (2, "b2"), (3, "b3"), (4, "b4"), (9, "b9")]
    sends = [tx("z", "1", "1", "1", "1", f"h{i}", block_number=n, block_hash=h) for i, (n, h) in enumerate(places)]
    found = chain.ledger_reconciliation(blocks, export_frame(spark, TRANSACTIONS_EXPORT, sends * 2))
    assert rows(found, "number", "expected_txs", "exported_txs", "other_hash_txs", "reconciled") == [
        (1, 2, 2, 0, True),
        (2, 2, 1, 0, False),
        (3, 0, 1, 0, False),
        (4, 1, 1, 1, False),
        (5, None, 0, 0, False),
        (6, 0, 0, 0, True),
        (9, None, 1, 0, False),
    ]


def test_chain_runs(spark):
    parents = {3: None, 4: "b3", 5: "b4", 8: "b7", 9: "other", 10: "b9"}
    blocks = [block(n, "m", "1", "1", "1", hash=f"b{n}", parent_hash=parent) for n, parent in parents.items()]
    found = chain.chain_runs(export_frame(spark, BLOCKS_EXPORT, blocks * 2))
    assert rows(found, "first_number", "last_number", "blocks", "missing_before") == [(3, 5, 3, None), (8, 8, 1, 2), (9, 10, 2, 0)]


def test_campaigns_join_long_chains_and_count_payments_once(spark):
    reports = [dict(id=str(100 + i), addresses=[f"a{i}", f"a{i + 1}", f"a{i}"]) for i in range(30)]
    reports += [dict(id="7", addresses=None), dict(id="8", addresses=[None]), dict(id="9", addresses=["A5"])]
    sends = [tx(f"a{i}", "2", "1", "1", "1", f"h{i}", from_address=f"s{i % 3}") for i in range(31)] * 2
    sends += [tx("A5", "1", "1", "1", "", "no-time"), tx("a1", "1", "1", "1", "1", "moved"), tx("z", "1", "1", "1", "1", "moved", loaded_at=LATER)]
    members = campaigns.campaign_members(export_frame(spark, SCAM_REPORTS, reports))
    found = campaigns.campaign_totals(export_frame(spark, TRANSACTIONS_EXPORT, sends), members)
    assert rows(found, "campaign_id", "reports", "addresses", "payments", "payers", "total_value") == [
        ("100", 30, 31, 31, 3, 62),
        ("7", 1, 0, 0, 0, 0),
        ("8", 1, 0, 0, 0, 0),
        ("9", 1, 1, 0, 0, 0),
    ]


@pytest.mark.parametrize("max_rows", ["1", "500000"])
def test_gas_price_outliers_equal_a_plain_count(spark, max_rows):
    dice = random.Random(5)
    listed = ["a", "b", "b", "c"]  # b is exported twice
    priced = [(dice.choice("abcd"), dice.choice([1, 2, 2, 3, 50 + i])) for i in range(900)]
    spark.conf.set("chainfold.broadcast.maxRows", max_rows)
    try:
        found = contract_calls.contract_gas_price_outliers(
            export_frame(spark, TRANSACTIONS_EXPORT, [tx(to, "1", "1", str(price), str(T1), f"h{i}") for i, (to, price) in enumerate(priced)]),
            export_frame(spark, CONTRACTS_EXPORT, [dict(address=a) for a in listed]),
        )
        got = rows(found, "address", "month", "p99_gas_price", "outlier_rows")
    finally:
        spark.conf.unset("chainfold.broadcast.maxRows")
    joined = sorted((price, a) for to, price in priced for a in listed if a == to)
    limit = joined[-(-99 * len(joined) // 100) - 1][0]
    above = Counter(a for price, a in joined if price > limit)
    assert above and got == sorted(((a, "2015-08", limit, n) for a, n in above.items()), key=repr)


def test_method_gas_adds_up_to_the_monthly_gas(spark, odd):
    txs, listed = load_transactions_export(spark, odd), load_contracts_export(spark, odd)
    found = contract_calls.contract_method_gas(txs, listed)
    monthly = contracts.monthly_contract_gas(read_transactions(txs), read_contracts(listed))
    assert found.agg(F.sum("total_gas")).first() == monthly.agg(F.sum("total_gas")).first()


def test_declared_calls_weigh_every_exported_row_of_a_contract(spark):
    listed = [dict(address="a", function_sighashes=["0xAAAAAAAA", "0xaaaaaaaa", ""]), dict(address="b", function_sighashes=None)]
    calls = [("a", "0xaaaaaaaa00"), ("a", "0xAAAAAAAA"), ("a", "0x"), ("a", None), ("b", "0xaaaaaaaa")]
    found = contract_calls.contract_method_gas(
        export_frame(spark, TRANSACTIONS_EXPORT, [tx(to, "1", "10", "1", "1", f"h{i}", input=data) for i, (to, data) in enumerate(calls)]),
        export_frame(spark, CONTRACTS_EXPORT, [listed[0], *listed]),
    )
    assert rows(found, "selector", "calls", "contracts", "declared_calls", "total_gas", "avg_gas") == [("", 4, 1, 0, 40, 10.0), ("0xaaaaaaaa", 5, 2, 4, 50, 10.0)]


def test_code_families(spark):
    listed = [("b", "0xAB", 5), ("a", "0xab", 5), ("c", "0xab", 4), ("d", "0xcd", 1), ("e", None, 1)]
    rows_ = [dict(address=a, bytecode=code, block_number=n) for a, code, n in listed] * 2
    sends = [("a", "s", "1"), ("a", "s", "2"), ("b", "s", "x"), ("b", None, "4"), ("e", "s", "8"), ("x", "s", "16")]
    families = contract_calls.code_families(export_frame(spark, CONTRACTS_EXPORT, rows_))
    found = contract_calls.contract_code_families(
        export_frame(spark, TRANSACTIONS_EXPORT, [tx(to, v, "1", "1", "1", f"h{i}", from_address=who) for i, (to, who, v) in enumerate(sends)] * 2), families
    )
    assert rows(found, "first_address", "contracts", "called_contracts", "calls", "callers", "total_value") == [("c", 3, 2, 4, 1, 7), ("d", 1, 0, 0, 0, 0)]


def test_top_contracts_through_buckets_equal_the_exact_ones(spark):
    dice = random.Random(11)
    sends = [(f"c{dice.randrange(400)}", dice.randrange(1, 10**6) ** 2 * dice.choice([1, 1, -1])) for _ in range(3000)]
    listed = [dict(address=f"c{i}") for i in range(0, 400, 2)] + [dict(address="c0"), dict(address="c4")]
    txs = read_transactions(export_frame(spark, TRANSACTIONS_EXPORT, [tx(to, str(v), "1", "1", "1", f"h{i}") for i, (to, v) in enumerate(sends)]))
    contracts_ = export_frame(spark, CONTRACTS_EXPORT, listed).select("address")
    exact = [(r.address, float(r.total_value)) for r in contracts.top_contracts_by_value(txs, contracts_).collect()]
    found = [tuple(r) for r in contracts.approx_top_contracts_by_value(txs, contracts_, max_rows=1).collect()]
    assert [a for a, _ in found] == [a for a, _ in exact]
    assert [v for _, v in found] == pytest.approx([v for _, v in exact])


@pytest.mark.parametrize("max_rows", ["1", "500000"])
def test_dashboard_is_the_same_with_long_and_short_lists(spark, odd, max_rows):
    spark.conf.set("chainfold.broadcast.maxRows", max_rows)
    try:
        found = dashboard.run_monthly_activity_dashboard(spark, odd)
        value = rows(scams.run_monthly_scam_value(spark, odd), "month", "total_value")
        assert rows(found.where("scam_value is not null"), "month", "scam_value") == value
        gas = rows(contracts.run_monthly_contract_gas(spark, odd), "month", "total_gas")
        assert rows(found.where("contract_gas is not null"), "month", "contract_gas") == gas
    finally:
        spark.conf.unset("chainfold.broadcast.maxRows")
