"""Helpers the corpus operators share: Arrow mapping, table reading and labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema


PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or one like it that no column of ``df`` has."""
    while name.lower() in map(str.lower, df.columns):
        name = "_" + name
    return name


def split_words(text: str | None) -> list[bytes]:
    """Words ``[^\\x20\\x09-\\x0D]+`` of a text in UTF-8; ``bytes.split`` breaks on just those characters."""
    return text.encode().split() if text else []


#: What the worker keeps from one task to the next: one object, so the caches of earlier operators don't pile up.
_RESIDENT: dict[object, object] = {}


def resident[T](key: object, make: Callable[[], T]) -> T:
    """The object under ``key`` that this worker keeps, made anew if it has kept another since."""
    if key not in _RESIDENT:
        _RESIDENT.clear()
        _RESIDENT[key] = make()
    return _RESIDENT[key]


BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def share_imports(spark: SparkSession) -> None:
    """Let workers on this machine import the package from where the driver did.

    Whole texts are large rows, so a batch gets 2,000 of them, unless the session asks for fewer.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", PACKAGE_ROOT)
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= 2000:
        spark.conf.set(BATCH_SETTING, "2000")


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: pa.Schema) -> DataFrame:
    """Apply ``run`` to the record batches of every partition."""
    share_imports(df.sparkSession)
    return df.mapInArrow(run, from_arrow_schema(schema))


def map_rows(df: DataFrame, rows: Callable[[dict[str, list]], dict[str, list]], schema: pa.Schema, size: int = 256) -> DataFrame:
    """Apply ``rows`` (columns in, columns out, as lists) to ``df`` in slices of at most ``size`` rows.

    Python objects exist for one slice at a time, so memory follows the slice and not the Arrow batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                yield pa.RecordBatch.from_pydict(rows(batch.slice(at, size).to_pydict()), schema=schema)

    return map_batches(df, run, schema)


def text_results(spark: SparkSession, rows: Callable[[list[str | None]], dict[str, list]], schema: pa.Schema, size: int = 256) -> Column:
    """Struct column of what ``rows`` finds in the column ``text``; a table keeps its other columns beside it."""

    def run(texts: pa.Array) -> pa.Array:
        parts = [pa.RecordBatch.from_pydict(rows(texts.slice(at, size).to_pylist()), schema=schema).to_struct_array() for at in range(0, len(texts), size)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(list(schema)))

    share_imports(spark)
    return F.arrow_udf(run, from_arrow_schema(schema))(F.col("text").cast("string"))


def fold(doc_id: Column, parts: int) -> Column:
    """Fixed fold of a document: the CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def chosen_by_hash(rows: DataFrame, key: str, size: int, *ties: str) -> DataFrame:
    """The ``size`` rows whose ``key`` has the smallest hashes, ties in the order of ``ties``.

    Of a large table only rows with a small hash, about twice as many as wanted, are ordered; so what
    reaches the task that picks the last ones doesn't grow with the table.
    """
    found, wanted = rows.count(), 2 * size + 100
    if found > wanted:
        rows = rows.where(F.xxhash64(key) < int(wanted / found * 2**64) - 2**63)
    return rows.orderBy(F.xxhash64(key), key, *ties).limit(size)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """Text and label of at most ``size`` labelled documents, chosen by a hash of the id.

    Rows without an id or a label take no part. The chosen labels are at most ``size`` small
    rows, so they are broadcast to the scan of the documents.
    """
    labelled = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).alias("label"))
    chosen = chosen_by_hash(labelled.where("labelled_id is not null and label is not null"), "labelled_id", size, "label")
    docs = documents.select("doc_id", "text")
    return docs.join(F.broadcast(chosen), docs.doc_id == chosen.labelled_id).select("doc_id", "text", "label")
