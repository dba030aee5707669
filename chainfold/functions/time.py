"""Calendar helpers that ignore the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# First second of year 1 and of year 10000, between which a month has four digits of year.
FIRST_SECOND, END_SECOND = -62_135_596_800, 253_402_300_800


def has_month(seconds: Column | str) -> Column:
    """Whether epoch seconds lie in the years 1 to 9999; false for null."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.coalesce((s >= FIRST_SECOND) & (s < END_SECOND), F.lit(False))


def utc_month(seconds: Column | str) -> Column:
    """UTC calendar month ``'YYYY-MM'`` of epoch seconds; null for null and outside the years 1 to 9999.

    Goes through the day number rather than a timestamp, so ``spark.sql.session.timeZone``
    cannot move a row into a neighbouring month.
    """
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    day = F.when(has_month(s), F.floor(s / SECONDS_PER_DAY)).cast("int")
    return F.substring(F.date_from_unix_date(day).cast("string"), 1, 7)
