"""Sources and sinks: declared export layouts, typed readers, raw export lines, stored answers."""

from chainfold.sources.results import read_result, read_scams_csv, write_result, write_scams_csv
from chainfold.sources.tables import (
    load_blocks_export,
    load_contracts_export,
    load_scam_document,
    load_scam_reports,
    load_transactions_export,
    read_blocks,
    read_contracts,
    read_scam_reports,
    read_transactions,
    table_path,
)

__all__ = [
    "load_blocks_export",
    "load_contracts_export",
    "load_scam_document",
    "load_scam_reports",
    "load_transactions_export",
    "read_result",
    "read_scam_reports",
    "read_scams_csv",
    "table_path",
    "write_result",
    "write_scams_csv",
]
