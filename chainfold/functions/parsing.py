"""Column expressions that turn the ledger export's text fields into numbers.

The export keeps every field as the exporter wrote it. Amounts are integer wei but
sometimes appear in exponent form (``2.8574e+22``), times are epoch seconds that are
sometimes written with a fraction (``1539348460.0``), and any field may be empty.
Every expression here is a built-in Spark expression, so it runs inside whole-stage
code generation, and none of them raises on bad input: a field that does not read
becomes null and each analysis decides which nulls drop a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number in ASCII: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent, surrounded by optional whitespace.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# An integer in ASCII: optional sign and digits only, surrounded by optional whitespace.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"

# Seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z, the range a UTC month
# with a four-digit year can describe.
FIRST_SECOND = -62135596800
LAST_SECOND = 253402300799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a decimal number; null for null input."""
    return _col(c).rlike(DECIMAL_TEXT)


def is_integer_text(c: Column | str) -> Column:
    """True when the text is a plain integer; null for null input."""
    return _col(c).rlike(INTEGER_TEXT)


def parse_wei(c: Column | str) -> Column:
    """Amount in wei as DECIMAL(38,0), rounded half up; null if unreadable or over 38 digits."""
    return read_decimal(c, "decimal(38,0)")


def parse_whole(c: Column | str) -> Column:
    """Whole number as BIGINT, rounded half up; null if unreadable or outside BIGINT."""
    return parse_wei(c).try_cast("bigint")


def parse_integer(c: Column | str) -> Column:
    """BIGINT when the text is a plain integer that fits, else null (``'12.0'`` gives null)."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("bigint"))


# Decimal types the text is first read into: whole wei, and seconds with 24 fraction
# digits so that flooring happens before any rounding.
WEI_TYPE = "decimal(38,0)"
SECONDS_TYPE = "decimal(38,24)"


def read_decimal(c: Column | str, dtype: str) -> Column:
    """The text as ``dtype`` when it is a decimal number that fits, else null."""
    c = _col(c)
    return F.when(is_decimal_text(c), c.try_cast(dtype))


def whole_of(exact: Column) -> Column:
    """A DECIMAL(38,0) as BIGINT, null when it does not fit."""
    return exact.try_cast("bigint")


def seconds_of(exact: Column) -> Column:
    """A DECIMAL(38,24) time floored to whole seconds, null outside years 1 to 9999."""
    seconds = F.floor(exact).try_cast("bigint")
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds)


def parse_seconds(c: Column | str) -> Column:
    """Epoch seconds floored to a whole second; null if unreadable or outside years 1 to 9999.

    ``'1539348460.9999999'`` gives 1539348460: the fraction is kept until the floor.
    """
    return seconds_of(read_decimal(c, SECONDS_TYPE))
