"""A Parquet table keyed by one column, in which the latest landing of a key wins.

A merge appends its rows and touches no others, so its cost follows the new rows, and a merge that
stops half-way can lose nothing: run again with the same rows it leaves the same table. Readers take
the latest row per key. ``compact_keyed`` writes such a table anew where many merges have piled up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainfold.operators.merge import latest_by_key


def upsert_latest(updates: DataFrame, path: str, key: str, order: str = "loaded_at") -> None:
    """Merge ``updates`` into the table at ``path``: newer landings replace older ones per key."""
    latest_by_key(updates, key, order).write.mode("append").parquet(path)


def read_keyed(spark: SparkSession, path: str, key: str, order: str = "loaded_at") -> DataFrame:
    """The merged table: one row per key."""
    return latest_by_key(spark.read.parquet(path), key, order)


def compact_keyed(spark: SparkSession, path: str, target: str, key: str, order: str = "loaded_at") -> None:
    """Write the merged table to the new folder ``target``; the table at ``path`` stays as it is."""
    read_keyed(spark, path, key, order).write.mode("error").parquet(target)
