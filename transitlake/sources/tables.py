"""Reading the landed tables of the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas of the landed inputs; streaming reads need them.
FEED_SNAPSHOTS = T.StructType([
    T.StructField("payload_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

FILE_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

WEATHER_RESPONSES = T.StructType([
    T.StructField("response_id", T.StringType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

WEATHER_STATIONS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation", T.DoubleType()),
    T.StructField("first_date", T.DateType()),
    T.StructField("last_date", T.DateType()),
    T.StructField("data_coverage", T.DoubleType()),
])

FETCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("due_at", T.TimestampType()),
])

FETCH_REPLIES = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("wait_ms", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

SCHEMAS = {
    "feed_snapshots": FEED_SNAPSHOTS,
    "gtfs_file_lines": FILE_LINES,
    "weather_file_lines": FILE_LINES,
    "weather_responses": WEATHER_RESPONSES,
    "weather_stations": WEATHER_STATIONS,
    "fetch_requests": FETCH_REQUESTS,
    "fetch_replies": FETCH_REPLIES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Landed tables parsed row by row before any shuffle.  Payload tables are not
# listed: their deduplication by id already spreads them by hash.
SPREAD = {"gtfs_file_lines", "weather_file_lines"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table of ``data_dir`` (``<data_dir>/<name>.parquet``).

    A scan of a line table that yields fewer partitions than the cluster
    has cores (a table landed as one small file) is spread round-robin over
    all cores, so parsing does not run in a single task.  Filters and column
    pruning still reach the scan; large tables already split into many
    partitions and are left as they are.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    if name in SPREAD:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a stream of newly arriving Parquet files.

    ``path`` is the table's folder; a table stored as one file is streamed
    from its parent folder, restricted to that file name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not is_directory(spark, path):
        parent, _, file_name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(parent)
    return reader.parquet(path)
