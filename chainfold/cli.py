"""Run a job from the command line or ``spark-submit``.

    python -m chainfold contract_gas --input s3a://bucket/ledger --output s3a://bucket/answers
    spark-submit --py-files chainfold.zip chainfold/__main__.py popular_scams --input ... --output ...

``--input`` holds the export tables: Parquet folders named ``chain_blocks.parquet``,
``chain_txs.parquet``, ``chain_contracts.parquet`` and ``scam_reports.parquet`` (the
default), or with ``--format text`` the exporter's ``blocks.csv``, ``transactions.csv``
and ``contracts.csv`` with a ``scams.json`` report document. Text exports give only the
addresses of contracts, so ``contract_method_gas`` and ``contract_code_families`` need Parquet. Each job stores its answers
under ``--output``, replacing the previous run's.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chainfold.plans import accounts, campaigns, chain, contract_calls, jobs
from chainfold.sources.export_text import load_blocks_text, load_contracts_text, load_transactions_text
from chainfold.sources.tables import (
    load_blocks_export,
    load_contracts_export,
    load_scam_document,
    load_scam_reports,
    load_transactions_export,
)


class Exports:
    """The export tables of one input folder, in either stored form."""

    def __init__(self, spark: SparkSession, root: str, text: bool):
        self.spark, self.root, self.text = spark, root.rstrip("/"), text

    def blocks(self) -> DataFrame:
        if self.text:
            return load_blocks_text(self.spark, f"{self.root}/blocks.csv")
        return load_blocks_export(self.spark, self.root)

    def transactions(self) -> DataFrame:
        if self.text:
            return load_transactions_text(self.spark, f"{self.root}/transactions.csv")
        return load_transactions_export(self.spark, self.root)

    def contracts(self) -> DataFrame:
        if self.text:
            return load_contracts_text(self.spark, f"{self.root}/contracts.csv")
        return load_contracts_export(self.spark, self.root)

    def reports(self) -> DataFrame:
        if self.text:
            return load_scam_document(self.spark, f"{self.root}/scams.json")
        return load_scam_reports(self.spark, self.root)


# Job name -> what it runs, given the input tables and the output folder.
JOBS: dict[str, Callable[[Exports, str], DataFrame]] = {
    "time_analysis": lambda e, out: jobs.time_analysis_job(e.blocks(), e.transactions(), out),
    "popular_services": lambda e, out: jobs.popular_services_job(e.transactions(), e.contracts(), out),
    "active_miners": lambda e, out: jobs.active_miners_job(e.blocks(), out),
    "data_overhead": lambda e, out: jobs.data_overhead_job(e.blocks(), out),
    "contract_gas": lambda e, out: jobs.contract_gas_job(e.transactions(), e.contracts(), out),
    "popular_scams": lambda e, out: jobs.popular_scams_job(e.transactions(), e.reports(), out),
    "scam_campaigns": lambda e, out: campaigns.scam_campaigns_job(e.transactions(), e.reports(), out),
    "account_flows": lambda e, out: accounts.account_flows_job(e.transactions(), out),
    "sender_retention": lambda e, out: accounts.sender_retention_job(e.transactions(), out),
    "ledger_reconciliation": lambda e, out: chain.ledger_reconciliation_job(e.blocks(), e.transactions(), out),
    "chain_continuity": lambda e, out: chain.chain_continuity_job(e.blocks(), out),
    "contract_method_gas": lambda e, out: contract_calls.contract_method_gas_job(e.transactions(), e.contracts(), out),
    "contract_code_families": lambda e, out: contract_calls.contract_code_families_job(e.transactions(), e.contracts(), out),
    "scam_report_conversion": lambda e, out: jobs.scam_report_conversion_job(e.reports(), out),
}


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> str:
    """Run one job; returns the output folder. ``spark`` defaults to the active session."""
    parser = argparse.ArgumentParser(prog="chainfold", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="folder holding the export tables")
    parser.add_argument("--output", required=True, help="folder the job stores its answers in")
    parser.add_argument("--format", choices=("parquet", "text"), default="parquet")
    args = parser.parse_args(argv)
    session = spark or SparkSession.builder.appName(f"chainfold-{args.job}").getOrCreate()
    out = args.output.rstrip("/")
    JOBS[args.job](Exports(session, args.input, args.format == "text"), out)
    return out
