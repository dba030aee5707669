"""Jobs store every answer of their family, equal to the lazy answers, and a rerun
leaves exactly the same stored results."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chainfold.plans import activity, blocks, contracts, jobs, scams
from chainfold.sources.results import read_result, read_scams_csv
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


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def exports_(spark, odd):
    return dict(
        blocks=load_blocks_export(spark, odd),
        txs=load_transactions_export(spark, odd),
        contracts=load_contracts_export(spark, odd),
        reports=load_scam_reports(spark, odd),
    )


def test_time_analysis_job(spark, exports_, tmp_path):
    out = str(tmp_path)
    first = _bag(jobs.time_analysis_job(exports_["blocks"], exports_["txs"], out))
    again = _bag(jobs.time_analysis_job(exports_["blocks"], exports_["txs"], out))
    assert first == again
    counts = read_result(spark, f"{out}/monthly_transaction_count", jobs.MONTHLY_COUNT_SCHEMA)
    assert _bag(counts) == _bag(activity.monthly_transaction_count(read_blocks(exports_["blocks"])))
    months = [r[0] for r in jobs.time_analysis_job(exports_["blocks"], exports_["txs"], out).collect()]
    assert months == sorted(months)


def test_contract_gas_job_stores_five_answers(spark, exports_, tmp_path):
    out = str(tmp_path)
    monthly = jobs.contract_gas_job(exports_["txs"], exports_["contracts"], out)
    txs, c = read_transactions(exports_["txs"]), read_contracts(exports_["contracts"])
    assert _bag(monthly.select("month", "total_gas")) == _bag(contracts.monthly_contract_gas(txs, c))
    for name in ("monthly_contract_gas_price", "monthly_contract_gas", "monthly_contract_value", "average_contract_gas", "top_contracts_with_gas"):
        assert (Path(out) / name / "odd" / "_SUCCESS").exists(), name
    top = read_result(spark, f"{out}/top_contracts_with_gas", "address string, total_value decimal(38,0), avg_gas double")
    assert _bag(top) == _bag(contracts.top_contracts_with_gas(txs, c))
    jobs.contract_gas_job(exports_["txs"], exports_["contracts"], out)
    assert read_result(spark, f"{out}/average_contract_gas", "avg_gas double").count() == 1


def test_popular_scams_job_stores_every_grouping(spark, exports_, tmp_path):
    out = str(tmp_path)
    main = jobs.popular_scams_job(exports_["txs"], exports_["reports"], out)
    txs, r = read_transactions(exports_["txs"]), read_scam_reports(exports_["reports"])
    assert _bag(main) == _bag(scams.scam_value_by_category_status_month(txs, r))
    by_cat = read_result(spark, f"{out}/scam_value_by_category", "category string, total_value decimal(38,0)")
    assert _bag(by_cat) == _bag(scams.scam_value_by_category(txs, r))
    top = read_result(spark, f"{out}/top_scams_by_value", "id string, total_value decimal(38,0)")
    assert _bag(top) == _bag(scams.top_scams_by_value(txs, r))
    monthly = read_result(spark, f"{out}/monthly_scam_value", "month string, total_value decimal(38,0)")
    assert _bag(monthly) == _bag(scams.monthly_scam_value(txs, r))


def test_small_jobs_and_conversion(spark, exports_, tmp_path):
    out = str(tmp_path)
    txs, c = read_transactions(exports_["txs"]), read_contracts(exports_["contracts"])
    assert _bag(jobs.popular_services_job(exports_["txs"], exports_["contracts"], out)) == _bag(
        contracts.top_contracts_by_value(txs, c)
    )
    assert _bag(jobs.active_miners_job(exports_["blocks"], out)) == _bag(
        blocks.top_miners_by_size(read_blocks(exports_["blocks"]))
    )
    assert _bag(jobs.data_overhead_job(exports_["blocks"], out)) == _bag(blocks.data_overhead(exports_["blocks"]))
    first = jobs.scam_report_conversion_job(exports_["reports"], out).count()
    jobs.scam_report_conversion_job(exports_["reports"], out)
    back = read_scams_csv(spark, f"{out}/scams_csv")
    assert back.count() == first == read_scam_reports(exports_["reports"]).select(F.explode("addresses")).count()
