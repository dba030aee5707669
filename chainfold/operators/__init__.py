"""Relational building blocks: validity rules, the two ledger joins, flattening, top-k, latest-row merges."""

from chainfold.operators.flatten import flatten_scam_reports
from chainfold.operators.joins import (
    checked_broadcast,
    contract_copies,
    contract_transactions,
    scam_transactions,
)
from chainfold.operators.topk import top_k

__all__ = [
    "checked_broadcast",
    "contract_copies",
    "contract_transactions",
    "flatten_scam_reports",
    "scam_transactions",
    "top_k",
]
