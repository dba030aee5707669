"""Running totals over an order that no single task could sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainfold.session import output_root


def with_running_totals(rows: DataFrame, group: list[str], order: list[str], totals: dict[str, str]) -> DataFrame:
    """``rows`` with running sums over the rows of the same ``group``, up to and including each.

    ``totals`` names the column that each new column sums. ``order`` must tell the rows of a group apart.
    The rows are dealt out by ranges of (group, order), so a group fills as many tasks as it needs. Each task sums its
    own range; the sums of the ranges before it, one row for each task and group it holds, are added.
    With no ``group``, all rows are one.
    """
    output_root(rows.sparkSession)  # makes sure a checkpoint directory exists
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.repartitionByRange(parts, *group, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(*group, "_part").agg(*[F.sum(column).alias(name) for name, column in totals.items()])
    offsets = ranges.select(*group, "_part", *[F.sum(name).over(earlier).alias(name) for name in totals]).alias("o")
    so_far = Window.partitionBy(*group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.select("*", *[F.sum(column).over(so_far).alias(f"_{name}") for name, column in totals.items()]).alias("r")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"o.{c}")) for c in (*group, "_part")]
    return summed.join(offsets, same).select(
        *[F.col(f"r.{c}") for c in rows.columns], *[(F.col(f"r._{name}") + F.coalesce(f"o.{name}", F.lit(0))).alias(name) for name in totals]
    )
