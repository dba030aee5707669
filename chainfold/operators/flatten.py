"""Scam report flattening: one row per listed address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_scam_reports(reports: DataFrame) -> DataFrame:
    """One row per element of each report's ``addresses``.

    A null or empty list yields no row, an address listed twice yields two rows and an
    address in two reports yields one row for each. The address is kept as written;
    null id, category or status become empty text so that they still group and join.
    """
    return reports.select(
        F.explode("addresses").alias("address"),
        F.coalesce(F.col("id"), F.lit("")).alias("id"),
        F.coalesce(F.col("category"), F.lit("")).alias("category"),
        F.coalesce(F.col("status"), F.lit("")).alias("status"),
    )
