"""Export text lines, the scam document, the flat scam list and stored answers."""

from __future__ import annotations

import json
from decimal import Decimal

from chainfold.operators.flatten import flatten_scam_reports
from chainfold.plans import activity, contracts, scams
from chainfold.sources.export_text import (
    keep_exact_arity,
    load_blocks_text,
    load_contracts_text,
    load_scam_list_text,
    load_transactions_text,
)
from chainfold.sources.layouts import SCAM_REPORTS, TRANSACTIONS_EXPORT
from chainfold.sources.results import read_result, read_scams_csv, write_result, write_scams_csv
from chainfold.sources.tables import load_scam_document, read_blocks, read_contracts, read_transactions
from tests.fixtures import FULL_BLOOM, HASH, T0, T1, T2, W, export_frame


def _block_line(miner, size, ts, count, bloom=FULL_BLOOM):
    f = ["1", HASH, HASH, "0x0", HASH, bloom, HASH, HASH, HASH, miner, "1", "1", size, "0x", "1", "1", ts, count, ""]
    return ",".join(f)


def _tx_line(to, value, gas, price, ts):
    f = ["0xh", "1", HASH, "1", "0", "0xf", to, value, gas, price, "0x", ts, "", "", ""]
    return ",".join(f)


def test_export_text_readers(spark, tmp_path):
    blocks = tmp_path / "blocks.csv"
    header = ",".join(["number", "hash"] + ["x"] * 17)
    blocks.write_text(
        "\n".join(
            [
                header,
                _block_line("0x1", "500", "0", "0"),
                _block_line("0x1", "700", str(T0), "2"),
                _block_line("0x2", "1200", str(T1), "3", bloom=""),
                ",".join(["1"] * 18),  # one field short
            ]
        )
        + "\n"
    )
    txs = tmp_path / "transactions.csv"
    txs.write_text(
        "\n".join(
            [
                _tx_line("0xa", str(W), "21000", "50", str(T0)),
                _tx_line("0xb", "5", "30000", "10", str(T1)),
                ",".join(["1"] * 14),
                ",".join(["1"] * 16),
            ]
        )
        + "\n"
    )
    contracts_csv = tmp_path / "contracts.csv"
    contracts_csv.write_text('address,bytecode,function_sighashes,is_erc20,is_erc721,block_number\n0xa,0x,,false,false,1\n0xb,0x,,false,false,1\n0xb,0x,,false,false,1\n0xc,0x,"p,q",false,false,1\n')
    b = read_blocks(load_blocks_text(spark, str(blocks)))
    assert b.count() == 3
    assert [tuple(r) for r in activity.monthly_transaction_count(b).collect()] == [
        ("1970-01", 0), ("2015-07", 2), ("2015-08", 3)
    ]
    t = read_transactions(load_transactions_text(spark, str(txs), drop_header=False))
    c = read_contracts(load_contracts_text(spark, str(contracts_csv)))
    assert sorted(r[0] for r in c.collect()) == ["0xa", "0xb", "0xb"]
    top = [tuple(r) for r in contracts.top_contracts_by_value(t, c).collect()]
    assert top == [("0xa", Decimal(W)), ("0xb", Decimal(10))]


def test_keep_exact_arity(spark):
    lines = spark.createDataFrame(
        [("chain_contracts", "a,b,c,d,e,f"), ("chain_contracts", 'a,b,"c,d",e,f,g'), ("chain_txs", ",,,,,,,,,,,,,,")],
        "table_name string, line string",
    )
    kept = keep_exact_arity(lines).collect()
    assert [(r.table_name, len(r.fields)) for r in kept] == [("chain_contracts", 6), ("chain_txs", 15)]


def test_scam_document_and_flat_list(spark, tmp_path):
    # Made-up scam reports for the test.
    doc = {
        "result": {
            "a": {"id": "1", "category": "Phishing", "status": "Offline", "addresses": ["0xa", "0xa", "0xc"]},
            "b": {"id": "2", "category": None, "status": "Active", "addresses": []},
            "c": {"id": "3", "category": "Fake, ICO", "status": 'Say "hi"', "addresses": ["0xd"]},
            "d": {"id": "4", "category": "Scamming ", "status": None},
        }
    }
    path = tmp_path / "scams.json"
    path.write_text(json.dumps(doc, indent=2))
    reports = load_scam_document(spark, str(path))
    flat = flatten_scam_reports(reports)
    want = sorted([("0xa", "1", "Phishing", "Offline")] * 2 + [("0xc", "1", "Phishing", "Offline"), ("0xd", "3", "Fake, ICO", 'Say "hi"')])
    assert sorted(tuple(r) for r in flat.collect()) == want
    out = str(tmp_path / "scams_csv")
    write_scams_csv(flat, out)
    write_scams_csv(flat, out)
    back = read_scams_csv(spark, out)
    assert back.columns == ["Address", "Id", "Cat", "Status"]
    assert sorted(tuple(r) for r in back.collect()) == want
    assert all(line.count(",") >= 3 for f in (tmp_path / "scams_csv").glob("part-*") for line in f.read_text().splitlines()[:1])
    # A naive comma split drops the line whose category holds a comma.
    naive = load_scam_list_text(spark, out)
    assert sorted(r.address for r in naive.collect()) == ["0xa", "0xa", "0xc"]


def test_empty_and_padded_labels_survive_the_csv(spark, tmp_path):
    reports = export_frame(
        spark,
        SCAM_REPORTS,
        [
            dict(id="9", category=None, status="", addresses=["0xe"]),
            dict(id="10", category="Scamming ", status=" Active", addresses=[" 0xf"]),
        ],
    )
    out = str(tmp_path / "csv")
    write_scams_csv(flatten_scam_reports(reports), out)
    assert sorted(tuple(r) for r in read_scams_csv(spark, out).collect()) == [
        (" 0xf", "10", "Scamming ", " Active"),
        ("0xe", "9", "", ""),
    ]


def test_stored_answer_keeps_every_digit(spark, tmp_path):
    big = Decimal("84155000000000000000000001")  # 26 digits
    df = spark.createDataFrame([("0xa", big), ("0xb", Decimal(1))], "address string, total_value decimal(38,0)")
    path = str(tmp_path / "answer")
    write_result(df, path)
    write_result(df, path)
    back = read_result(spark, path, "address string, total_value decimal(38,0)")
    assert sorted(tuple(r) for r in back.collect()) == [("0xa", big), ("0xb", Decimal(1))]


def test_status_filter_is_exact(spark):
    reports = export_frame(
        spark,
        SCAM_REPORTS,
        [dict(id="1", category="Phishing", status="Active ", addresses=["0xa"]), dict(id="2", category="Phishing", status="Active", addresses=["0xa"])],
    )
    txs = read_transactions(
        export_frame(
            spark,
            TRANSACTIONS_EXPORT,
            [dict(hash="0x1", to_address="0xa", value="5", block_timestamp=str(T2), block_number=1, transaction_index=0)],
        )
    )
    got = [tuple(r) for r in scams.scam_status_timeline(txs, reports).collect()]
    assert got == [("Active", "2015-09", "Phishing", Decimal(5))]
