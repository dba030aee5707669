"""Keyed merges and streams: any batch split, order or replay gives the batch answer."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from chainfold.plans import activity, contracts
from chainfold.sources.keyed_table import compact_keyed, read_keyed, upsert_latest
from chainfold.sources.layouts import BLOCKS_EXPORT, TRANSACTIONS_EXPORT
from chainfold.sources.tables import  read_blocks
from tests.fixtures import block, export_frame


def _landed(day: int) -> dt.datetime:
    return dt.datetime(2019, 1, 1) + dt.timedelta(days=day)


def test_upsert_keeps_short_keys_null_landings_and_empty_batches(spark, tmp_path):
    path = str(tmp_path / "short")
    rows = spark.createDataFrame([("0x", "a", None), ("1", "b", None)], "hash string, value string, loaded_at timestamp")
    upsert_latest(rows.limit(0), path, "hash")
    assert read_keyed(spark, path, "hash").count() == 0
    for key in ("0x", "1"):
        upsert_latest(rows.where(F.col("hash") == key), path, "hash")
    compact_keyed(spark, path, str(tmp_path / "compact"), "hash")
    for folder in (path, str(tmp_path / "compact")):
        assert sorted(map(tuple, read_keyed(spark, folder, "hash").collect())) == [("0x", "a", None), ("1", "b", None)]


def test_times_past_year_9999_have_no_month(spark):
    rows = [block(1, "0xa", "1", str(t), "5") for t in (1438387200, 1438387200000, 99999999999999999)]
    typed = read_blocks(export_frame(spark, BLOCKS_EXPORT, rows))
    assert [tuple(r) for r in activity.monthly_transaction_count(typed).collect()] == [("2015-08", 5)]


def _land(spark, data_dir, table, folder, slices):
    rows = spark.read.parquet(f"{data_dir}/{table}.parquet")
    t = F.col("loaded_at").cast("double")
    bounds = rows.select(t.alias("t")).approxQuantile("t", [i / slices for i in range(1, slices)], 0.001)
    tag = sum((F.when(t >= b, 1).otherwise(0) for b in bounds), F.lit(0))
    tagged = rows.withColumn("_slice", tag)
    for i in range(slices):
        tagged.where(F.col("_slice") == i).drop("_slice").write.parquet(f"{folder}/slice-{i:04d}")


def _same(a, b):
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


@pytest.fixture(scope="module")
def landed_txs(spark, sf001, tmp_path_factory):
    root = tmp_path_factory.mktemp("landing")
    _land(spark, sf001, "chain_txs", str(root / "txs"), 4)
    _land(spark, sf001, "chain_blocks", str(root / "blocks"), 4)
    return root


def test_stream_layouts_are_declared(spark):
    assert [f.name for f in TRANSACTIONS_EXPORT.fields][-1] == "loaded_at"
    assert [f.name for f in BLOCKS_EXPORT.fields][-1] == "loaded_at"
