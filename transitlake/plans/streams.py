"""Streaming queries run to completion over the landed payload table.

Each query starts its stream with an ``availableNow`` trigger over
``feed_snapshots``, waits for it, and returns the table the stream wrote.
Checkpoints and outputs go to a fresh folder below the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators import realtime as rt
from transitlake.operators import schedule as sch
from transitlake.session import run_dir
from transitlake.sources import http
from transitlake.sources.tables import read_table, stream_table, table_path
from transitlake.streaming import feeds


def _stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return stream_table(spark, table_path(data_dir, "feed_snapshots"), "feed_snapshots", max_files)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _ingest(spark: SparkSession, data_dir: str, feed: str, columns: list[str]) -> DataFrame:
    base = run_dir(spark, f"stream_{feed}")
    _run(feeds.stream_feed(_stream(spark, data_dir), feed, f"{base}/out", f"{base}/checkpoint", available_now=True))
    return feeds.read_batches(spark, f"{base}/out/{feed}").select(*columns)


def stream_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "trip_updates", rt.TRIP_UPDATE_COLUMNS)


def stream_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "stream_vehicle_positions")
    _run(feeds.stream_feed(_stream(spark, data_dir), "vehicle_positions", f"{base}/out", f"{base}/checkpoint",
                           available_now=True))
    rows = feeds.read_batches(spark, f"{base}/out/vehicle_positions")
    # bronze keeps the eight vehicle fields as text; typed values are read back from it
    return rows.select(
        "payload_id", "fetched_at", "entity_index", "entity_id", "vehicle_id", "trip_id", "route_id",
        *[F.col(c).try_cast("double").alias(c) for c in ("latitude", "longitude", "bearing", "speed")],
        F.col("timestamp").try_cast("bigint").alias("timestamp"),
    )


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "alerts", rt.ALERT_COLUMNS)


def poll_realtime_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every due feed request, answered from the recorded replies, with the bronze rows that it added."""
    base = run_dir(spark, "poll_feeds")
    requests = stream_table(spark, table_path(data_dir, "fetch_requests"), "fetch_requests")
    replies = read_table(spark, data_dir, "fetch_replies")
    _run(feeds.poll_feeds(requests, lambda due: http.replay(due, replies), f"{base}/out", f"{base}/checkpoint",
                          available_now=True))
    return feeds.read_polls(spark, f"{base}/out")


def stream_feed_health_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "stream_feed_health")
    _run(feeds.stream_feed_health(_stream(spark, data_dir), f"{base}/out", f"{base}/checkpoint", available_now=True))
    return feeds.read_feed_health(spark, f"{base}/out")


def stream_route_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "stream_route_delays")
    lines = sch.stage(read_table(spark, data_dir, "gtfs_file_lines"), ("stop_times", "trips"))
    _run(feeds.stream_route_delays(_stream(spark, data_dir), lines, f"{base}/out", f"{base}/checkpoint",
                                   available_now=True))
    return feeds.read_route_delays(spark, f"{base}/out").unionByName(feeds.read_open_route_delays(spark, f"{base}/checkpoint"))


def stream_vehicle_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "stream_vehicle_state")
    _run(feeds.stream_vehicle_state(_stream(spark, data_dir), f"{base}/checkpoint", available_now=True))
    return feeds.read_vehicle_state(spark, f"{base}/checkpoint")


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "stream_vehicle_track")
    _run(feeds.stream_vehicle_track(_stream(spark, data_dir), f"{base}/out", f"{base}/checkpoint", available_now=True))
    return feeds.read_vehicle_sessions(spark, f"{base}/out")


def stream_alert_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "stream_alert_first_seen")
    _run(feeds.stream_alert_first_seen(_stream(spark, data_dir), f"{base}/checkpoint", available_now=True))
    return feeds.read_alert_first_seen(spark, f"{base}/checkpoint")
