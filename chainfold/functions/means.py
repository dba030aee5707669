"""Means over exact sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(total: Column | str, rows: Column | str) -> Column:
    """``total / rows`` as a double, where ``total`` is an exact decimal sum.

    The decimal goes to double through its text so the one rounding step is the
    correctly rounded parse; null when ``rows`` is zero or null.
    """
    t = F.col(total) if isinstance(total, str) else total
    n = F.col(rows) if isinstance(rows, str) else rows
    return F.when(n > 0, t.cast("string").cast("double") / n)
