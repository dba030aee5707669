"""Scam campaigns: reports that share addresses, and what each campaign received.

An address that several reports list is paid once, so totals by report count its payments
several times. Joined into campaigns, each payment belongs to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainfold.operators.components import connected_components
from chainfold.operators.guards import tx_value_time_ok
from chainfold.operators.joins import checked_broadcast
from chainfold.operators.merge import latest_by_key
from chainfold.plans.jobs import store_and_reload
from chainfold.session import output_path_for, output_root
from chainfold.sources.tables import load_scam_reports, load_transactions_export, read_transactions

CAMPAIGNS_SCHEMA = "campaign_id string, reports bigint, addresses bigint, payments bigint, payers bigint, total_value decimal(38,0)"
MEMBERS_SCHEMA = "id string, campaign_id string"


def campaign_members(reports: DataFrame) -> DataFrame:
    """The campaign of every report and every listed address: ``kind`` ('report' or 'address'), ``member, campaign_id``.

    Reports are linked if both list an address, and a campaign is all that such links reach, named by its
    smallest report id. Reports and addresses are the nodes of one graph, so an address
    that many reports list is a node with many links and its reports are never paired.
    """
    report = F.concat(F.lit("0"), "id")  # sorts before every address
    listed = reports.select(report.alias("a"), F.explode("addresses").alias("address")).where(F.col("address").isNotNull())
    found = connected_components(listed.select("a", F.concat(F.lit("1"), "address").alias("b")))
    alone = reports.select(report.alias("node")).join(found.select("node"), "node", "left_anti")
    members = found.unionByName(alone.withColumn("component", F.col("node")))
    return members.select(
        F.when(F.col("node").startswith("0"), "report").otherwise("address").alias("kind"),
        F.expr("substring(node, 2)").alias("member"),
        F.expr("substring(component, 2)").alias("campaign_id"),
    )


def latest_payments_to(txs_export: DataFrame, addresses: DataFrame) -> DataFrame:
    """Latest landings of the transactions that pay one of ``addresses`` (distinct, column ``member``), with its other columns.

    Only transactions of which some landing pays such an address are compared by landing time, so ordinary
    traffic isn't shuffled while the lists are short enough to broadcast.
    """
    paid = F.col("to_address") == F.col("member")
    listed = checked_broadcast(addresses)
    typed = read_transactions(txs_export, ("value", "block_timestamp"), also=("from_address",))
    typed = typed.select("hash", "loaded_at", "from_address", "to_address", "value", "block_timestamp")
    candidates = txs_export.select("hash", "to_address").join(listed, paid, "left_semi").select("hash").distinct().checkpoint()
    latest = latest_by_key(typed.join(checked_broadcast(candidates), "hash", "left_semi"), "hash")
    return latest.where(tx_value_time_ok()).join(listed, paid)


def campaign_totals(txs_export: DataFrame, members: DataFrame) -> DataFrame:
    """Reports, addresses, payments, payers and value of every campaign of ``members``.

    A payment is the latest landing of a transaction to one of the campaign's addresses whose value and time read.
    """
    sizes = members.groupBy("campaign_id").agg(
        F.count_if(F.col("kind") == "report").alias("reports"), F.count_if(F.col("kind") == "address").alias("addresses")
    )
    payments = latest_payments_to(txs_export, members.where(F.col("kind") == "address").select("member", "campaign_id"))
    totals = payments.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("from_address").alias("payers"), F.sum("value").alias("total_value")
    )
    none = {"payments": 0, "payers": 0}
    total = F.coalesce("total_value", F.lit(0)).cast("decimal(38,0)").alias("total_value")
    return sizes.join(totals, "campaign_id", "left").fillna(none).select("campaign_id", "reports", "addresses", "payments", "payers", total)


def scam_campaigns_job(txs_export: DataFrame, reports: DataFrame, out_dir: str) -> DataFrame:
    """Stores which campaign each report belongs to, and each campaign's totals; returns the totals read back."""
    output_root(txs_export.sparkSession)  # makes sure a checkpoint directory exists
    members = campaign_members(reports).checkpoint()
    store_and_reload(members.where("kind = 'report'").select(F.col("member").alias("id"), "campaign_id"), f"{out_dir}/scam_campaign_reports", MEMBERS_SCHEMA)
    return store_and_reload(campaign_totals(txs_export, members), f"{out_dir}/scam_campaigns", CAMPAIGNS_SCHEMA)


def run_scam_campaigns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scam_campaigns_job(load_transactions_export(spark, data_dir), load_scam_reports(spark, data_dir), output_path_for(spark, data_dir, "results"))
