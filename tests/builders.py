"""Small builders of landed input rows for tests.

Every payload, schedule line and weather body built here is made up for the
tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from transitlake.sources.gtfs_realtime import feed_message_class
from transitlake.sources.tables import FEED_SNAPSHOTS, FILE_LINES, WEATHER_RESPONSES

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 9, 12, 0, 0, tzinfo=UTC)


def feed_message(**header):
    """A FeedMessage with a valid header; add entities with ``msg.entity.add()``."""
    msg = feed_message_class()()
    msg.header.gtfs_realtime_version = header.get("version", "2.0")
    if header.get("timestamp") is not None:
        msg.header.timestamp = header["timestamp"]
    return msg


def payload_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Payload-table rows; missing fields get defaults."""
    out = []
    for i, r in enumerate(rows):
        fetched = r.get("fetched_at", T0 + dt.timedelta(minutes=i))
        out.append((
            r.get("payload_id", f"p{i:03d}"), r.get("source", "OP000"), r.get("feed", "trip_updates"),
            r.get("url", "https://feeds.example.invalid/x.pb"), fetched, r.get("landed_at", fetched + dt.timedelta(seconds=2)),
            r.get("status", 200), r.get("content"), r.get("error"),
        ))
    return spark.createDataFrame(out, FEED_SNAPSHOTS)


def file_lines(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, FILE_LINES)


def weather_responses(spark: SparkSession, rows: list[dict]) -> DataFrame:
    out = []
    for i, r in enumerate(rows):
        out.append((
            r.get("response_id", f"r{i:03d}"), r.get("station_id", "GHCND:TEST0001"), r.get("day", dt.date(2025, 1, 1)),
            r.get("fetched_at", T0 + dt.timedelta(hours=i)), r.get("status", 200), r.get("body"), r.get("error"),
        ))
    return spark.createDataFrame(out, WEATHER_RESPONSES)
