"""Scalar column expressions: text parsing, UTC months, hex payload bits, exact means."""

from chainfold.functions.hexbits import HASH_COLUMNS, hex_bits, payload_bits
from chainfold.functions.means import exact_mean
from chainfold.functions.parsing import (
    is_decimal_text,
    is_integer_text,
    parse_integer,
    parse_seconds,
    parse_wei,
    parse_whole,
)
from chainfold.functions.time import utc_month

__all__ = [
    "HASH_COLUMNS",
    "exact_mean",
    "hex_bits",
    "is_decimal_text",
    "is_integer_text",
    "parse_integer",
    "parse_seconds",
    "parse_wei",
    "parse_whole",
    "payload_bits",
    "utc_month",
]
