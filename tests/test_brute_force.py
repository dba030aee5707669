"""Random small ledgers, with messy fields, checked against a plain-Python brute force.

The brute force follows the written rules directly: it parses with ``decimal`` (round
half up), joins by scanning every pair and sums exactly. All data is made up.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_FLOOR, ROUND_HALF_UP, Decimal, InvalidOperation, localcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chainfold.plans import contracts, scams
from chainfold.sources.layouts import CONTRACTS_EXPORT, SCAM_REPORTS, TRANSACTIONS_EXPORT
from chainfold.sources.tables import read_contracts, read_scam_reports, read_transactions
from tests.fixtures import export_frame

NUMBER = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*")
FIRST, LAST = -62135596800, 253402300799


def _decimal(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    with localcontext() as ctx:
        ctx.prec = 200
        try:
            return Decimal(text.strip())
        except InvalidOperation:
            return None


def wei(text):
    d = _decimal(text)
    if d is None:
        return None
    with localcontext() as ctx:
        ctx.prec = 200
        w = d.quantize(Decimal(1), rounding=ROUND_HALF_UP)
    return w if abs(w) < Decimal(10) ** 38 else None


def whole(text):
    w = wei(text)
    return int(w) if w is not None and -(2**63) <= w < 2**63 else None


def seconds(text):
    d = _decimal(text)
    if d is None:
        return None
    with localcontext() as ctx:
        ctx.prec = 200
        s = int(d.quantize(Decimal(1), rounding=ROUND_FLOOR))
    return s if FIRST <= s <= LAST else None


def month(s):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)).strftime("%Y-%m")


ADDRESSES = ["0xa", "0xA", "0xb", "0xc", "", None]
AMOUNTS = st.one_of(
    st.integers(min_value=0, max_value=10**26).map(str),
    st.sampled_from(["", "2.5e+3", "1.5", "x", " 7 ", "nan", "1e40"]),
    st.none(),
)
TIMES = st.one_of(
    st.integers(min_value=1438387000, max_value=1548979200).map(str),
    st.sampled_from(["", "1438387199.9", "0", "abc"]),
    st.none(),
)
TX = st.tuples(st.sampled_from(ADDRESSES), AMOUNTS, AMOUNTS, AMOUNTS, TIMES)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    txs=st.lists(TX, max_size=25),
    listed=st.lists(st.sampled_from(["0xa", "0xA", "0xb", "0xc", ""]), max_size=6),
    reports=st.lists(
        st.tuples(
            st.sampled_from(["Phishing", "phishing", "Scamming ", None]),
            st.sampled_from(["Active", "Offline", None]),
            st.one_of(st.none(), st.lists(st.sampled_from(["0xa", "0xb", "0xB", "0xc"]), max_size=3)),
        ),
        max_size=4,
    ),
)
def test_contract_and_scam_answers_match_brute_force(spark, txs, listed, reports):
    tx_rows = [
        dict(hash=f"0x{i}", block_number=1, transaction_index=i, to_address=to, value=v, gas=g, gas_price=p, block_timestamp=t)
        for i, (to, v, g, p, t) in enumerate(txs)
    ]
    report_rows = [dict(id=str(i), category=c, status=s, addresses=a) for i, (c, s, a) in enumerate(reports)]
    t_df = read_transactions(export_frame(spark, TRANSACTIONS_EXPORT, tx_rows))
    c_df = read_contracts(export_frame(spark, CONTRACTS_EXPORT, [dict(address=a) for a in listed]))
    r_df = read_scam_reports(export_frame(spark, SCAM_REPORTS, report_rows))

    # Contract value ranking: only the value must read; once per matching contract row.
    totals = defaultdict(Decimal)
    gas_month = defaultdict(int)
    for r in tx_rows:
        for a in listed:
            if r["to_address"] is not None and r["to_address"] == a:
                v = wei(r["value"])
                if v is not None:
                    totals[a] += v
                g, p, s = whole(r["gas"]), wei(r["gas_price"]), seconds(r["block_timestamp"])
                if v is not None and g is not None and p is not None and s is not None:
                    gas_month[month(s)] += g
    want_top = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got_top = [(r.address, r.total_value) for r in contracts.top_contracts_by_value(t_df, c_df).collect()]
    assert got_top == want_top
    got_gas = {r.month: r.total_gas for r in contracts.monthly_contract_gas(t_df, c_df).collect()}
    assert got_gas == dict(gas_month)

    # Scam value by category, status and month: once per listed address occurrence.
    scam_rows = [
        (a, rep["category"] or "", rep["status"] or "") for rep in report_rows for a in (rep["addresses"] or [])
    ]
    by_key = defaultdict(Decimal)
    for r in tx_rows:
        v, s = wei(r["value"]), seconds(r["block_timestamp"])
        if v is None or s is None:
            continue
        for a, c, st_ in scam_rows:
            if r["to_address"] is not None and r["to_address"] == a:
                by_key[(c, st_, month(s))] += v
    got = {(r.category, r.status, r.month): r.total_value for r in scams.scam_value_by_category_status_month(t_df, r_df).collect()}
    assert got == dict(by_key)
