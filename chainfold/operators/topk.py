"""Repeatable top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties broken by ``key`` ascending.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each partition keeps a
    k-row heap and only those heaps are merged, so no full sort or shuffle of the input.
    """
    return df.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(k)
