"""Session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for.  ``maxBytesPerBatch`` bounds the Arrow
# batches that carry multi-megabyte feed payloads into the decoder.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut lineage there, and staged and streaming jobs keep
    their intermediate tables and checkpoints there.  The setting is read
    from the session.  When it is unset and the session runs in local mode,
    all executors share one machine's disk, so a fresh folder on it is
    taken; on a cluster an unset setting is an error, since a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="transitlake-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below :func:`shared_dir` for one run of job ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str, partition_by=()):
    """Write ``df`` as Parquet below :func:`shared_dir` and read it back.

    Used where one intermediate result feeds several branches of a plan: the
    branches then scan the written table (with column pruning) instead of
    recomputing it, and the plan gets a boundary the optimizer does not
    inline expressions across.  The folder is scratch space of this run: the
    file system removes it when the application ends.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.partitionBy(*partition_by).parquet(path)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    written = spark.read.schema(df.schema).parquet(path)
    return written.select(*df.columns) if partition_by else written
