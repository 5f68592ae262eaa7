"""Contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.session import materialize


def assign_shards(docs: DataFrame, shards: int, size_col: str, order_by: list[str]) -> DataFrame:
    """``docs`` with the ``shard`` (from 0) and the ``slot`` (from 0, without gaps) of every row.

    Rows stand in the order of ``order_by``.  Each range partition adds up its own sizes and
    rows, the totals of the partitions before it are added, and the running total is cut at equal
    targets.  So a shard is a contiguous range, and its size is within one row of the target.

    Sizes must not be null; ``order_by`` may hold nulls, which come first, and ties are
    broken by the size.  ``docs`` is written to the shared scratch folder, so select only the
    columns that are needed.  An empty table gives an empty result.
    """
    order = [*order_by, size_col]
    placed = materialize(
        materialize(docs, "rows").repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each partition
    totals = placed.groupBy("_part").agg(F.sum(size_col).alias("size"), F.count("*").alias("n")).select(
        "_part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("_bytes"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_rows"))
    total = placed.agg(F.sum(size_col)).first()[0] or 1
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("_bytes") + F.sum(size_col).over(within) - F.expr(f"`{size_col}` / 2")
    rows = placed.join(totals, "_part").select(
        *docs.columns, F.least(F.lit(shards - 1), F.floor(middle * shards / total)).cast("int").alias("shard"),
        (F.col("_rows") + F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1).alias("_row"))
    rows = materialize(rows, "sharded")
    first = rows.groupBy("shard").agg(F.min("_row").alias("_first"))
    return rows.join(first, "shard").select(*docs.columns, "shard", (F.col("_row") - F.col("_first")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes rows with their ``shard`` and ``slot`` as one folder for each shard, in the order of the slots."""
    ranged = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ranged.write.partitionBy("shard").parquet(path)
