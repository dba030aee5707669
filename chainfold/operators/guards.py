"""Validity rules of the answer families.

Each family has its own idea of a usable row, so one shared "clean" table would change
the answers: a transaction with unreadable gas still counts towards the value of a
contract but not towards its gas answers. The rules are predicates over the typed
readers' columns (null means the field did not read).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainfold.functions.time import has_month


def all_present(*names: str) -> Column:
    """True when every named column is non-null."""
    return reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names])


# Blocks counted by the monthly transaction count: integer timestamp and transaction count.
BLOCK_TIME_COUNT = ("timestamp", "transaction_count")
# Blocks counted by miner size: a readable size.
BLOCK_SIZE = ("size",)
# Transactions counted by the contract value ranking: a readable value.
TX_VALUE = ("value",)
# Transactions counted by the monthly mean value and the scam answers: value and time.
TX_VALUE_TIME = ("value", "block_timestamp")
# Transactions counted by the contract gas answers: value, gas, gas price and time.
TX_VALUE_GAS_TIME = ("value", "gas", "gas_price", "block_timestamp")

# Rule name, table it applies to, fields that must read.
RULES = (
    ("block_time_count", "chain_blocks", BLOCK_TIME_COUNT),
    ("block_size", "chain_blocks", BLOCK_SIZE),
    ("tx_value", "chain_txs", TX_VALUE),
    ("tx_value_time", "chain_txs", TX_VALUE_TIME),
    ("tx_value_gas_time", "chain_txs", TX_VALUE_GAS_TIME),
)


def block_time_count_ok() -> Column:
    return all_present(*BLOCK_TIME_COUNT) & has_month("timestamp")


def block_size_ok() -> Column:
    return all_present(*BLOCK_SIZE)


def tx_value_ok() -> Column:
    return all_present(*TX_VALUE)


def tx_value_time_ok() -> Column:
    return all_present(*TX_VALUE_TIME)


def tx_value_gas_time_ok() -> Column:
    return all_present(*TX_VALUE_GAS_TIME)
