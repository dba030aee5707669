"""The command line runs each job over Parquet tables or the exporter's text files."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from chainfold.cli import JOBS, main
from chainfold.sources.results import read_result
from tests.fixtures import HASH, T0, T1, W


@pytest.mark.parametrize("job", sorted(JOBS))
def test_every_job_runs_on_tables(spark, sf0001, tmp_path, job):
    out = main([job, "--input", sf0001, "--output", str(tmp_path / job)], spark=spark)
    assert any((tmp_path / job).iterdir()), out


def test_contract_gas_job_on_text_exports(spark, tmp_path):
    # Made-up export files in the exporter's comma-separated layout.
    src = tmp_path / "exports"
    src.mkdir()
    tx = ["0xh1", "1", HASH, "1", "0", "0xf", "0xa", str(W), "21000", "50", "0x", str(T0), "", "", ""]
    tx2 = ["0xh2", "1", HASH, "1", "1", "0xf", "0xa", "2e+19", "63000", "70", "0x", str(T1), "", "", ""]
    (src / "transactions.csv").write_text("\n".join(",".join(r) for r in (tx, tx2)) + "\n")
    (src / "contracts.csv").write_text("address,bytecode,function_sighashes,is_erc20,is_erc721,block_number\n0xa,0x,,false,false,1\n")
    (src / "scams.json").write_text(json.dumps({"result": {"r": {"id": "1", "category": "Phishing", "status": "Active", "addresses": ["0xa"]}}}))
    out = main(["contract_gas", "--input", str(src), "--output", str(tmp_path / "out"), "--format", "text"], spark=spark)
    top = read_result(spark, f"{out}/top_contracts_with_gas", "address string, total_value decimal(38,0), avg_gas double")
    assert [tuple(r) for r in top.collect()] == [("0xa", Decimal(3 * W), 42000.0)]
    out = main(["popular_scams", "--input", str(src), "--output", str(tmp_path / "scams"), "--format", "text"], spark=spark)
    by_month = read_result(spark, f"{out}/monthly_scam_value", "month string, total_value decimal(38,0)")
    assert sorted(tuple(r) for r in by_month.collect()) == [("2015-07", Decimal(W)), ("2015-08", Decimal(2 * W))]
