"""Ledger exports as raw comma-separated text lines.

The exporter's CSV files are read as plain lines and split on every comma, ignoring
quotes: a line whose pieces do not number exactly the file's field count is dropped
(a quoted comma therefore drops its line). This is deliberately not ``spark.read.csv``,
which honours quotes, turns empty fields into nulls and, with column pruning, lets
malformed lines through. Lines keep their text; the ``load_*_text`` readers map the
pieces by position onto the declared export layouts so the typed readers apply
unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfold.sources.layouts import (
    BLOCK_FIELDS,
    BLOCKS_EXPORT,
    CONTRACT_FIELDS,
    SCAM_LIST,
    TRANSACTION_FIELDS,
    TRANSACTIONS_EXPORT,
)


def split_export_lines(lines: DataFrame, field_count: int, line_column: str = "value") -> DataFrame:
    """Split each line on every comma and keep lines of exactly ``field_count`` pieces.

    Output: ``line`` (the text) and ``fields`` (its pieces, trailing empty pieces kept).
    """
    fields = F.split(F.col(line_column), ",", -1)
    return (
        lines.select(F.col(line_column).alias("line"), fields.alias("fields"))
        .where(F.size("fields") == field_count)
    )


def _positional(fields: DataFrame, names: tuple[str, ...], schema, drop_header: bool) -> DataFrame:
    typed = {f.name: f.dataType for f in schema.fields}
    cols = []
    for i, name in enumerate(names):
        piece = F.get(F.col("fields"), i)
        dtype = typed.get(name)
        if dtype is not None and dtype.simpleString() != "string":
            piece = piece.try_cast(dtype)
        cols.append(piece.alias(name))
    out = fields
    if drop_header:
        out = out.where(F.get(F.col("fields"), 0) != F.lit(names[0]))
    return out.select(*cols)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines of one or more export files, in a column named ``value``."""
    return spark.read.text(path)


def load_blocks_text(spark: SparkSession, path: str, drop_header: bool = True) -> DataFrame:
    """Block export lines (19 fields) in the block export layout; ``loaded_at`` is null."""
    f = split_export_lines(read_lines(spark, path), len(BLOCK_FIELDS))
    df = _positional(f, BLOCK_FIELDS, BLOCKS_EXPORT, drop_header)
    return df.withColumn("loaded_at", F.lit(None).cast("timestamp"))


def load_transactions_text(spark: SparkSession, path: str, drop_header: bool = True) -> DataFrame:
    """Transaction export lines (15 fields) in the transaction export layout; ``loaded_at`` is null."""
    f = split_export_lines(read_lines(spark, path), len(TRANSACTION_FIELDS))
    df = _positional(f, TRANSACTION_FIELDS, TRANSACTIONS_EXPORT, drop_header)
    return df.withColumn("loaded_at", F.lit(None).cast("timestamp"))


def load_contracts_text(spark: SparkSession, path: str, drop_header: bool = True) -> DataFrame:
    """Contract export lines (6 fields); only ``address`` is mapped, the rest stay unread."""
    f = split_export_lines(read_lines(spark, path), len(CONTRACT_FIELDS))
    if drop_header:
        f = f.where(F.get(F.col("fields"), 0) != F.lit(CONTRACT_FIELDS[0]))
    return f.select(F.get(F.col("fields"), 0).alias("address"))


def load_scam_list_text(spark: SparkSession, path: str, drop_header: bool = True) -> DataFrame:
    """Flat scam list lines (4 fields: address, id, category, status) split like the exports."""
    f = split_export_lines(read_lines(spark, path), 4)
    if drop_header:
        f = f.where(F.get(F.col("fields"), 0) != F.lit("Address"))
    return f.select(*[F.get(F.col("fields"), i).alias(n) for i, n in enumerate(SCAM_LIST.fieldNames())])


# Field count of each export file, by table name.
EXPORT_FIELD_COUNTS = {
    "chain_blocks": len(BLOCK_FIELDS),
    "chain_txs": len(TRANSACTION_FIELDS),
    "chain_contracts": len(CONTRACT_FIELDS),
}


def keep_exact_arity(lines: DataFrame, field_counts: dict[str, int] | None = None) -> DataFrame:
    """Lines of several export files (``table_name, line``) that split into exactly their
    file's field count; columns ``table_name, line, fields``.

    The expected count is a literal map lookup inside the same projection, so lines of
    all files are checked in one pass without a join.
    """
    counts = EXPORT_FIELD_COUNTS if field_counts is None else field_counts
    expected = F.create_map(*[F.lit(x) for kv in counts.items() for x in kv])[F.col("table_name")]
    fields = F.split(F.col("line"), ",", -1)
    return lines.select("table_name", "line", fields.alias("fields")).where(F.size("fields") == expected)
