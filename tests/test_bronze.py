"""Bronze jobs write what their queries return, and reruns behave as documented."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from tests.builders import T0, file_lines, weather_responses
from tests.test_schedule import FILES
from transitlake.operators import weather as wx
from transitlake.operators.bronze import read_partitioned, write_append
from transitlake.plans import bronze


def test_schedule_tables_align_by_name(spark):
    out = tempfile.mkdtemp(prefix="bronze-gtfs-")
    report = bronze.ingest_schedule(file_lines(spark, FILES), out)
    assert set(report) == {"agency", "stops", "routes", "trips", "stop_times", "calendar", "calendar_dates"}
    stops = read_partitioned(spark, f"{out}/stops", ["source", "partition_date"])
    rows = {(r["partition_date"], r["stop_id"]): r for r in stops.collect()}
    assert rows[("20250105", "002")]["stop_name"] == "New Stop"
    first = rows[("20250101", "001")]
    assert first["stop_code"] is None and first["stop_name"] == "Main St, North"
    assert stops.select("source").distinct().first()[0] == "OPX"


def test_daily_weather_job_and_idempotent_upsert(spark):
    body = json.dumps({"results": [
        {"date": "2025-01-01T00:00:00", "datatype": "PRCP", "station": "S", "value": 0.5},
        {"date": "2025-01-02T00:00:00", "datatype": "PRCP", "station": "S", "value": "x"},
    ]})
    later = json.dumps({"results": [{"date": "2025-01-01T00:00:00", "datatype": "PRCP", "station": "S", "value": 0.7}]})
    resp = weather_responses(spark, [
        {"response_id": "r1", "body": body, "fetched_at": T0},
        {"response_id": "r2", "body": later, "fetched_at": T0 + dt.timedelta(days=1)},
    ])
    out = tempfile.mkdtemp(prefix="bronze-wx-")
    report = bronze.ingest_daily_weather(resp, out, at=dt.datetime(2025, 1, 3))
    assert report == {"rows": 2, "rejects": 1}
    stored = spark.read.parquet(f"{out}/noaa_daily_weather")
    assert {str(r["date"]) for r in stored.collect()} == {"2025-01-01"}
    table = f"{out}/current"
    bronze.upsert_daily_weather(spark, resp, table)
    once = sorted(tuple(r) for r in spark.read.parquet(table).select("station", "datatype", "value", "fetch_count").collect())
    bronze.upsert_daily_weather(spark, resp, table)  # a rerun of the same responses
    twice = sorted(tuple(r) for r in spark.read.parquet(table).select("station", "datatype", "value", "fetch_count").collect())
    assert once == twice == [("S", "PRCP", 0.7, 2)]
    direct = wx.current_values(wx.daily_observations(resp)).select("value", "fetch_count").first()
    assert (direct["value"], direct["fetch_count"]) == (0.7, 2)


def test_feed_job_skips_empty_batches(spark, sf_small):
    out = tempfile.mkdtemp(prefix="bronze-feed-")
    snaps = spark.read.parquet(f"{sf_small}/feed_snapshots.parquet").where(F.lit(False))
    report = bronze.ingest_feed(snaps, "trip_updates", out)
    assert report["rows"] == 0
    assert not os.path.exists(f"{out}/trip_updates")


def test_union_snapshots_and_batch_counts(spark):
    from transitlake.operators.bronze import batch_counts, union_snapshots

    a = spark.createDataFrame([("1", "x")], "stop_id string, stop_name string")
    b = spark.createDataFrame([("x2", "2")], "stop_code string, stop_id string")
    u = union_snapshots([a, b])
    assert sorted(tuple(r) for r in u.select("stop_id", "stop_name", "stop_code").collect()) == [
        ("1", "x", None), ("2", None, "x2")]
    assert batch_counts(u, []).first()["records"] == 2


def test_partitions_get_files_by_their_bytes(spark, tmp_path):
    # 40 input tasks hold rows of every partition; the first one holds most bytes
    rows = spark.range(0, 40_000, 1, 40).select(
        F.when(F.col("id") % 100 < 90, 0).otherwise(F.col("id") % 10).alias("part"), F.sha2(F.col("id").cast("string"), 512).alias("text"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "1m")
        write_append(rows, str(tmp_path / "t"), partition_by=["part"])
    finally:
        spark.conf.set(size, before)
    files = {folder.name: len(list(folder.glob("*.parquet"))) for folder in (tmp_path / "t").glob("part=*")}
    assert spark.read.parquet(str(tmp_path / "t")).count() == 40_000
    large = files.pop("part=0")
    # a small partition is cut only if it shares a shuffle partition with the large one
    assert 2 <= large <= 12 and set(files.values()) <= {1, large} and list(files.values()).count(1) >= 5
