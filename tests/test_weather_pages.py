"""Paged weather requests, and bronze tables whose headers clash, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import re

from pyspark.sql import functions as F

from transitlake.plans import bronze
from transitlake.sources import http

DAY = dt.date(2025, 1, 1)


def body(first, n):
    rows = [{"station": "S", "datatype": f"T{i}", "value": i, "date": "2025-01-01T00:00:00"} for i in range(first, first + n)]
    return json.dumps({"results": rows} if rows else {}).encode()


def paged(sizes):
    """A transport whose stations hold as many records as ``sizes`` says; None stands for a failing page."""
    def transport(url, headers, timeout):
        station = re.search("stations=([A-Za-z]+)", url)[1]
        offset = int((re.search("[?&]offset=([0-9]+)$", url) or [0, 1])[1])
        size = sizes[station][(offset - 1) // 1000]
        return (404, b"") if size is None else (200, size if isinstance(size, bytes) else body(offset, size))
    return transport


def test_requests_are_followed_to_their_last_page(spark, tmp_path):
    sizes = {
        "long": [1000, 1000, 500], "short": [3], "exact": [1000, 0], "none": [0], "fails": [1000, None], "lost": [None],
        "cut": [1000, b'{"results": ['], "latin": [b'{"results": [], "name": "\xe9"}'], "faulty": [body(1, 1000).replace(b'"value": 7,', b""), 1],
    }
    periods = spark.createDataFrame([(f"r#{s}", s, "https://w.example.invalid/data", DAY, DAY) for s in sizes], "request_id string, station_id string, url string, start_date date, end_date date")
    transport = paged(sizes)
    got = bronze.load_weather_archive(
        http.period_requests(periods), lambda due: http.fetch(due, transport=transport, retries=0), str(tmp_path))
    rows = {r["asked"][2:]: (r["n"], r["complete"]) for r in got.groupBy("asked").agg(
        F.count_distinct("page_offset", "element_index").alias("n"), F.min("complete").alias("complete")).collect()}
    assert rows == {"long": (2500, True), "short": (3, True), "exact": (1000, True), "fails": (1000, False), "cut": (1000, False), "faulty": (1000, True)}
    incomplete = spark.read.parquet(str(tmp_path / "incomplete"))
    assert sorted(r["station_id"] for r in incomplete.collect()) == ["cut", "fails", "latin", "lost"]
    assert spark.read.parquet(str(tmp_path / "noaa_daily_weather")).count() == sum(n for n, _ in rows.values())


def test_a_request_that_never_ends_is_incomplete(spark, tmp_path):
    periods = spark.createDataFrame([("r", "S", "https://w.example.invalid/data", DAY, DAY)], "request_id string, station_id string, url string, start_date date, end_date date")
    landed = bronze.land_pages(http.period_requests(periods), lambda due: http.fetch(due, transport=paged({"S": [1000] * 9}), retries=0), str(tmp_path / "r"), most_pages=3)
    assert [(r["page_offset"], r["complete"]) for r in landed.orderBy("page_offset").collect()] == [(1, False), (1001, False), (2001, False)]


def test_header_columns_with_taken_names_are_kept(spark, tmp_path):
    weather = [("weather/2020-a.csv", ["STATION,DATE,partition_year", "s1,2020-01-01,x"]), ("weather/2021-b.csv", ["Station,DATE", "s2,2021-01-01"])]
    schedule = [("gtfs/A/GTFS20250101/stops.txt", ["stop_id,source,partition_date", "1,survey,today"])]
    lines = spark.createDataFrame([(p, i, line) for p, rows in weather + schedule for i, line in enumerate(rows, 1)], "file_path string, line_number int, line string")
    bronze.ingest_weather_history(lines, str(tmp_path / "weather"))
    got = spark.read.option("mergeSchema", "true").parquet(str(tmp_path / "weather"))
    assert {tuple(r[c] for c in ("STATION", "Station_2", "partition_year_2")) for r in got.collect()} == {("s1", None, "x"), (None, "s2", None)}
    bronze.ingest_schedule(lines, str(tmp_path / "gtfs"))
    (stop,) = spark.read.parquet(str(tmp_path / "gtfs/stops")).collect()
    assert (stop["source"], stop["source_2"], stop["partition_date_2"]) == ("A", "survey", "today")
