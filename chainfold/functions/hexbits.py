"""Storage cost of hex-encoded hash fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five block columns that hold hashes or the bloom filter rather than facts about
# the block; dropping them is what the overhead analyses measure.
HASH_COLUMNS = ("logs_bloom", "sha3_uncles", "transactions_root", "state_root", "receipts_root")


def hex_bits(c: Column | str) -> Column:
    """Payload bits of a ``0x``-prefixed hex string: 4 per digit after the prefix.

    Null or empty text holds nothing. The prefix is not checked, so a one-character
    value such as ``'0'`` gives -4, exactly as a length-based count does.
    """
    c = F.col(c) if isinstance(c, str) else c
    n = F.length(c)
    return F.when(c.isNull() | (n == 0), F.lit(0).cast("bigint")).otherwise(((n - 2) * 4).cast("bigint"))


def payload_bits(columns: tuple[str, ...] = HASH_COLUMNS) -> Column:
    """Sum of :func:`hex_bits` over several columns of one row."""
    total = hex_bits(columns[0])
    for c in columns[1:]:
        total = total + hex_bits(c)
    return total
