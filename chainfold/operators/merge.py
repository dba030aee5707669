"""Latest-row-per-key merges and row fingerprints for export tables.

Exports land more than once: exact repeats, and re-exports of the same block or
transaction with a later ``loaded_at``. Keeping the latest landing per key is an
aggregate (``max_by``) with a map-side partial phase, so a key landing millions of
times is reduced inside each task before anything is shuffled. Merging is
idempotent and order-free: merging the same rows again, in any order or batch
split, leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(rows: DataFrame, key: str, order: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``, null being the least (rows equal in both are identical)."""
    others = [c for c in rows.columns if c != key]
    latest = F.max_by(F.struct(*others), F.struct(order))
    return rows.groupBy(key).agg(latest.alias("_row")).select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def row_fingerprint(columns: list[str]) -> Column:
    """SHA-256 of a row's values, null-aware and unambiguous.

    Rows are rendered as JSON of a fixed-order struct (a null field is omitted, so it
    differs from any text), so two rows share a fingerprint only if every column is
    equal with null equal to null, up to SHA-256 collisions. Comparing fingerprints
    instead of whole rows keeps wide rows out of the shuffle.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256)
