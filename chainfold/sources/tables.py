"""Readers for the ledger exports.

Two steps: ``load_*`` scans an export with its declared layout (no inference), and
``read_*`` types the fields the analyses use. Typing never drops a row; a field that
does not read becomes null and each analysis applies its own validity rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfold.functions.parsing import (
    SECONDS_TYPE,
    WEI_TYPE,
    is_decimal_text,
    parse_integer,
    parse_whole,
    read_decimal,
    seconds_of,
    whole_of,
)
from chainfold.sources.layouts import (
    BLOCKS_EXPORT,
    CONTRACTS_EXPORT,
    SCAM_REPORTS,
    TRANSACTIONS_EXPORT,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

BLOCKS_TABLE = "chain_blocks"
TRANSACTIONS_TABLE = "chain_txs"
CONTRACTS_TABLE = "chain_contracts"
SCAM_REPORTS_TABLE = "scam_reports"


def table_path(data_dir: str, table: str) -> str:
    """Location of one export table stored as Parquet under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def load_blocks_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The block export under ``data_dir`` in its declared layout (all fields as exported)."""
    return spark.read.schema(BLOCKS_EXPORT).parquet(table_path(data_dir, BLOCKS_TABLE))


def load_transactions_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction export under ``data_dir`` in its declared layout."""
    return spark.read.schema(TRANSACTIONS_EXPORT).parquet(table_path(data_dir, TRANSACTIONS_TABLE))


def load_contracts_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contract export under ``data_dir`` in its declared layout."""
    return spark.read.schema(CONTRACTS_EXPORT).parquet(table_path(data_dir, CONTRACTS_TABLE))


def load_scam_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scam report table under ``data_dir``, one row per report, declared layout."""
    return spark.read.schema(SCAM_REPORTS).parquet(table_path(data_dir, SCAM_REPORTS_TABLE))


BLOCK_NUMBERS = ("size", "timestamp", "transaction_count")
BLOCK_TEXT = (
    "number", "hash", "miner", "sha3_uncles", "logs_bloom", "transactions_root", "state_root",
    "receipts_root", "loaded_at",
)
TRANSACTION_NUMBERS = ("value", "gas", "gas_price", "block_timestamp")
TRANSACTION_TEXT = ("hash", "block_number", "transaction_index", "to_address", "loaded_at")


def _parse_once(export: DataFrame, keep: tuple[str, ...], parsed: dict[str, object]) -> DataFrame:
    """``keep`` columns plus each ``parsed`` expression, each evaluated once per row.

    The parsed values pass through a one-element ``inline``: Catalyst does not copy a
    generator's expressions into later filters, so a field read by several validity
    tests and projections is still parsed only once. Filters on the kept columns still
    reach the scan.
    """
    kept = [c for c in keep if c in export.columns]
    if not parsed:
        return export.select(*kept)
    struct = F.struct(*[expr.alias(name) for name, expr in parsed.items()])
    return export.select(*kept, F.inline(F.array(struct)))


def read_blocks(export: DataFrame, fields: tuple[str, ...] = BLOCK_NUMBERS) -> DataFrame:
    """Typed blocks, one row per exported row.

    Hash columns and ``miner`` stay text exactly as written (empty stays empty).
    ``timestamp`` and ``transaction_count`` must be plain integers; ``size`` may carry a
    fraction or exponent and is rounded half up. ``fields`` names the numeric fields to
    type; an answer asks only for those it uses, so the scan reads no other.
    """
    readers = {
        "size": read_decimal("size", WEI_TYPE),
        "timestamp": parse_integer("timestamp"),
        "transaction_count": parse_integer("transaction_count"),
    }
    decimals = _parse_once(export, BLOCK_TEXT, {f: readers[f] for f in fields})
    finish = {"size": whole_of(F.col("size")), "timestamp": F.col("timestamp"), "transaction_count": F.col("transaction_count")}
    keep = [c for c in BLOCK_TEXT if c in export.columns]
    return decimals.select(*keep, *[finish[f].alias(f) for f in fields])


def read_transactions(export: DataFrame, fields: tuple[str, ...] = TRANSACTION_NUMBERS, also: tuple[str, ...] = ()) -> DataFrame:
    """Typed transactions, one row per exported row, amounts exact in wei.

    ``value`` and ``gas_price`` are DECIMAL(38,0) rounded half up; ``gas`` must fit
    BIGINT; ``block_timestamp`` is floored to a second and kept only in years 1 to 9999.
    ``fields`` names the numeric fields to type; an answer asks only for those it uses.
    ``also`` names further columns to keep as they are.
    """
    types = {"value": WEI_TYPE, "gas": WEI_TYPE, "gas_price": WEI_TYPE, "block_timestamp": SECONDS_TYPE}
    decimals = _parse_once(export, TRANSACTION_TEXT + also, {f: read_decimal(f, types[f]) for f in fields})
    finish = {
        "value": F.col("value"),
        "gas": whole_of(F.col("gas")),
        "gas_price": F.col("gas_price"),
        "block_timestamp": seconds_of(F.col("block_timestamp")),
    }
    keep = [c for c in TRANSACTION_TEXT + also if c in export.columns]
    return decimals.select(*keep, *[finish[f].alias(f) for f in fields])


def transaction_numbers_as_written(export: DataFrame) -> DataFrame:
    """``hash, loaded_at`` and the numeric fields as text, null where they are no number.

    For reports on what the export holds: a time past year 9999 or an amount of 40 digits is a number, though no
    analysis can use it. ``gas`` must fit BIGINT.
    """
    numbers = [F.when(is_decimal_text(f), F.col(f)).alias(f) for f in ("value", "gas_price", "block_timestamp")]
    return export.select("hash", "loaded_at", *numbers, F.when(parse_whole("gas").isNotNull(), F.col("gas")).alias("gas"))


def read_contracts(export: DataFrame) -> DataFrame:
    """Contract addresses, one per exported row and never deduplicated.

    A contract exported twice joins twice, which is how the contract answers count it.
    """
    return export.select("address")


def read_scam_reports(reports: DataFrame) -> DataFrame:
    """Scam reports: id, category, status and the listed addresses, all as written."""
    return reports.select("id", "category", "status", "addresses")


# The scam list as a JSON document: {"result": {<key>: {id, category, status, addresses, ...}}}.
SCAM_DOCUMENT = StructType(
    [
        StructField(
            "result",
            MapType(
                StringType(),
                StructType(
                    [
                        StructField("id", StringType()),
                        StructField("name", StringType()),
                        StructField("url", StringType()),
                        StructField("coin", StringType()),
                        StructField("category", StringType()),
                        StructField("subcategory", StringType()),
                        StructField("description", StringType()),
                        StructField("addresses", ArrayType(StringType())),
                        StructField("reporter", StringType()),
                        StructField("status", StringType()),
                    ]
                ),
            ),
        )
    ]
)


def load_scam_document(spark: SparkSession, path: str) -> DataFrame:
    """Scam reports from the JSON document form, one row per report.

    The map key only indexes the reports and is not kept. A multi-line JSON file is
    read by a single task, so the parallelism of this scan is the number of files.
    """
    doc = spark.read.schema(SCAM_DOCUMENT).json(path, multiLine=True)
    return doc.select(F.explode(F.map_values("result")).alias("r")).select("r.*")
