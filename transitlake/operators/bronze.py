"""Bronze-table conventions: declared schemas, ingestion stamps and writes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.sources.tables import is_directory


def stamp_ingestion(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Add ``ingestion_time``: one value for the whole write (pinned when ``at`` is given)."""
    value: Column = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn("ingestion_time", value)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types; absent columns become NULL."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def write_append(df: DataFrame, path: str, partition_by: Iterable[str] = (), files: int | None = None,
                 skip_empty: bool = True) -> bool:
    """Append ``df`` as Parquet; returns False when an empty batch was skipped.

    ``files`` fixes the number of output files per write with a round-robin
    repartition (never ``coalesce``, which would pull the upstream work into
    that many tasks).  Without it, a partitioned table's rows are brought together by partition and dealt by their bytes:
    a large partition gets several files of about ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` each, and a small one
    a single file, unless it shares a shuffle partition with a large one.  Call on a persisted frame when ``skip_empty`` is set.
    """
    if skip_empty and df.isEmpty():
        return False
    if files:
        df = df.repartition(files)
    partition_by = list(partition_by)
    if partition_by and not files:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def batch_folder(spark, path: str, batch_id: int) -> str:
    """Folder of one micro-batch below ``path``; inside a stream its name holds the query's id too."""
    # a stream started with a new checkpoint counts its batches from 0 again, under a new id
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{path}/batch={query}-{batch_id}" if query else f"{path}/batch={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Iterable[str] = (),
                skip_empty: bool = True) -> bool:
    """Write one micro-batch to ``path/batch=<id>``, replacing an earlier attempt.

    Replaying a batch id after a failure rewrites the same folder, which makes
    a ``foreachBatch`` sink idempotent.  Inside a stream the folder also names the
    query, so another stream never replaces its batches.
    """
    spark = df.sparkSession
    # the first batch is written even if empty, so that readers find the table and its columns
    if skip_empty and df.isEmpty() and is_directory(spark, path):
        return False
    writer = df.write.mode("overwrite")
    partition_by = list(partition_by)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_folder(spark, path, batch_id))
    return True


def read_partitioned(spark, path: str, partition_cols: Iterable[str]) -> DataFrame:
    """Read a partitioned bronze table with its partition keys kept as text.

    Partition discovery would turn ``partition_date=20250101`` into an
    integer and drop leading zeros of ids, so the discovered schema is read
    once and re-applied with the keys as strings; ``mergeSchema`` picks up
    columns added by later snapshots.
    """
    keys = set(partition_cols)
    found = spark.read.option("mergeSchema", "true").parquet(path).schema
    schema = T.StructType([
        T.StructField(f.name, T.StringType(), True) if f.name in keys else f for f in found.fields
    ])
    return spark.read.schema(schema).option("mergeSchema", "true").parquet(path)


def batch_counts(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Records per write key (for example per payload, or per date partition)."""
    return df.groupBy(*keys).agg(F.count("*").alias("records"))


def union_snapshots(frames: Iterable[DataFrame]) -> DataFrame:
    """UNION ALL by column name across snapshots; columns a frame lacks are NULL."""
    frames = list(frames)
    if not frames:
        raise ValueError("no frames to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
