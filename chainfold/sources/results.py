"""Stored answers and the flat scam list.

Answers are written by the executors as JSON Lines, never collected to the driver.
A path has room for two versions of its answer and a short log of version numbers. A new
version is written where the current one isn't and then entered in the log, so readers
find a whole answer at any time: a job that stops half-way leaves the previous one in
place, and a rerun replaces what it left. One job at a time may write to a path. Reading
an answer back takes a declared schema, which keeps every digit of a DECIMAL(38,0) total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainfold.operators.joins import fits_broadcast
from chainfold.sources.files import path_exists
from chainfold.sources.layouts import SCAM_LIST_FILE, SCAM_LIST_HEADER

# Read back as null only by a field that is this exact text, which the list never holds,
# so empty fields come back as empty text.
_NO_NULL = "\u0000"


def _current_version(spark: SparkSession, path: str) -> int:
    """Number of the answer that readers of ``path`` get; 0 before the first."""
    log = f"{path}/versions"
    if not path_exists(spark, log):
        return 0
    return spark.read.schema("version bigint").json(log).agg(F.max("version")).first()[0] or 0


def _version_path(path: str, version: int) -> str:
    return f"{path}/{'odd' if version % 2 else 'even'}"


def write_result(df: DataFrame, path: str) -> None:
    """Store an answer as JSON Lines at ``path``; once it is whole, it replaces the previous answer."""
    spark = df.sparkSession
    version = _current_version(spark, path) + 1
    df.write.mode("overwrite").json(_version_path(path, version))
    spark.range(1).select(F.lit(version).alias("version")).write.mode("append").json(f"{path}/versions")


def read_result(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Load a stored answer with its declared column types."""
    return spark.read.schema(schema).json(_version_path(path, _current_version(spark, path)))


def write_scams_csv(scams: DataFrame, path: str) -> None:
    """Write the flat scam list as CSV under ``path``, replacing what was there.

    Columns ``Address,Id,Cat,Status`` and no row index. The list is one file with one header line. Beyond the
    broadcast bound it is written in parallel, as several complete CSV files with that header. A field containing a comma, quote or line break is quoted, a quote inside
    it doubled; empty text is written as ``""`` so that it reads back as text, not null.
    Leading and trailing spaces are kept (``'Scamming '`` is its own category).
    """
    rows = scams.select("address", "id", "category", "status")
    (
        (rows.repartition(1) if fits_broadcast(rows) else rows)
        .toDF(*SCAM_LIST_HEADER)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_scams_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a flat scam list written by :func:`write_scams_csv`: ``Address, Id, Cat, Status``.

    Quoting is honoured and empty fields come back as empty text.
    """
    return (
        spark.read.schema(SCAM_LIST_FILE)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("nullValue", _NO_NULL)
        .option("emptyValue", "")
        .csv(path)
    )
