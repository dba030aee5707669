"""Declared layouts of the ledger exports.

Each export table keeps the exporter's fields in file order, as text unless the
exporter wrote a typed value, plus ``loaded_at``, the time the row landed. Reading
with these schemas means no inference pass over the data and lets Parquet prune every
column a query does not touch.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


# Block export: the 19 exported fields in file order, then the landing time.
BLOCK_FIELDS = (
    "number", "hash", "parent_hash", "nonce", "sha3_uncles", "logs_bloom",
    "transactions_root", "state_root", "receipts_root", "miner", "difficulty",
    "total_difficulty", "size", "extra_data", "gas_limit", "gas_used", "timestamp",
    "transaction_count", "base_fee_per_gas",
)
BLOCKS_EXPORT = StructType(
    [StructField("number", LongType())]
    + _text(*BLOCK_FIELDS[1:])
    + [StructField("loaded_at", TimestampType())]
)

# Transaction export: the 15 exported fields in file order, then the landing time.
TRANSACTION_FIELDS = (
    "hash", "nonce", "block_hash", "block_number", "transaction_index", "from_address",
    "to_address", "value", "gas", "gas_price", "input", "block_timestamp",
    "max_fee_per_gas", "max_priority_fee_per_gas", "transaction_type",
)
TRANSACTIONS_EXPORT = StructType(
    _text("hash")
    + [StructField("nonce", LongType())]
    + _text("block_hash")
    + [StructField("block_number", LongType()), StructField("transaction_index", LongType())]
    + _text(*TRANSACTION_FIELDS[5:])
    + [StructField("loaded_at", TimestampType())]
)

# Contract export: the 6 exported fields in file order.
CONTRACT_FIELDS = ("address", "bytecode", "function_sighashes", "is_erc20", "is_erc721", "block_number")
CONTRACTS_EXPORT = StructType(
    _text("address", "bytecode")
    + [
        StructField("function_sighashes", ArrayType(StringType())),
        StructField("is_erc20", BooleanType()),
        StructField("is_erc721", BooleanType()),
        StructField("block_number", LongType()),
    ]
)

# Scam report document: one row per report.
SCAM_REPORTS = StructType(
    _text("id", "name", "url", "coin", "category", "subcategory", "description")
    + [StructField("addresses", ArrayType(StringType()))]
    + _text("reporter", "status")
)

# The flat scam list: one row per listed address, with the header the list is written with.
SCAM_LIST = StructType(_text("address", "id", "category", "status"))
SCAM_LIST_HEADER = ("Address", "Id", "Cat", "Status")
SCAM_LIST_FILE = StructType(_text(*SCAM_LIST_HEADER))
