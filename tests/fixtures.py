"""Small export tables built in the tests, with hand-worked answers.

All values are made up for the tests. Times: T0 is the last second of July 2015, T1
the first second of August 2015, T2 the first second of September 2015; W is 10**19 wei.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from chainfold.sources.layouts import BLOCKS_EXPORT, CONTRACTS_EXPORT, SCAM_REPORTS, TRANSACTIONS_EXPORT

T0 = 1438387199
T1 = 1438387200
T2 = 1441065600
W = 10**19

FULL_BLOOM = "0x" + "0" * 512
HASH = "0x" + "ab" * 32
LANDED = dt.datetime(2019, 2, 1, 0, 0, 0)


def _rows(schema, rows: list[dict]) -> list[tuple]:
    return [tuple(r.get(f.name) for f in schema.fields) for r in rows]


def export_frame(spark: SparkSession, schema, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_rows(schema, rows), schema)


def block(number, miner, size, timestamp, count, bloom=FULL_BLOOM, loaded_at=LANDED, **more) -> dict:
    row = dict(
        number=number, hash=HASH, miner=miner, size=size, timestamp=timestamp, transaction_count=count,
        logs_bloom=bloom, sha3_uncles=HASH, transactions_root=HASH, state_root=HASH, receipts_root=HASH,
        loaded_at=loaded_at,
    )
    row.update(more)
    return row


def tx(to, value, gas, gas_price, ts, hash_=None, loaded_at=LANDED, index=0, **more) -> dict:
    row = dict(
        hash=hash_ or f"0x{abs(hash((to, value, gas, gas_price, ts))):064x}"[:66],
        block_number=1, transaction_index=index, to_address=to, value=value, gas=gas,
        gas_price=gas_price, block_timestamp=ts, loaded_at=loaded_at,
    )
    row.update(more)
    return row


def edge_blocks(spark: SparkSession) -> DataFrame:
    return export_frame(
        spark,
        BLOCKS_EXPORT,
        [
            block(0, "0x1", "500", "0", "0"),  # epoch zero
            block(1, "0x1", "700", str(T0), "2"),  # last second of a month
            block(2, "0x2", "1200", str(T1), "3", bloom=""),  # ties with 0x1; empty hex
            block(3, "0x3", "x", str(T1), "4"),  # dropped by the size rule only
            block(4, "0x3", "100", "1438387200.0", "5", bloom="0"),  # dropped by the time rule only; -4 bits
        ],
    )


def edge_transactions(spark: SparkSession) -> DataFrame:
    return export_frame(
        spark,
        TRANSACTIONS_EXPORT,
        [
            tx("0xa", str(W), "21000", "50", str(T0)),  # exceeds BIGINT
            tx("0xa", "2e+19", "63000", "70", str(T1)),  # exponent form
            tx("0xb", "5", "30000", "10", str(T1)),  # its contract is listed twice
            tx("0xc", "7", "21000", "10", str(T2)),  # not a listed contract
            tx("", "9", "90000", "10", str(T2)),  # empty recipient
            tx("0xb", "11", "x", "10", str(T2)),  # gas unreadable
            tx("0xa", "13", "21000", "10", ""),  # time unreadable
            tx("0xA", "17", "21000", "10", str(T2)),  # case differs from 0xa
        ],
    )


def edge_contracts(spark: SparkSession) -> DataFrame:
    return export_frame(spark, CONTRACTS_EXPORT, [dict(address="0xa"), dict(address="0xb"), dict(address="0xb")])


def edge_reports(spark: SparkSession) -> DataFrame:
    return export_frame(
        spark,
        SCAM_REPORTS,
        [
            dict(id="1", category="Phishing", status="Offline", addresses=["0xa", "0xc"]),
            dict(id="2", category="Scamming", status="Active", addresses=["0xa"]),
            dict(id="3", category="Fake ICO", status="Suspended", addresses=None),
            dict(id="4", category="Phishing", status="Inactive", addresses=["0xb"]),
        ],
    )
