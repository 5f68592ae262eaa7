"""Inputs that once lost rows, stopped a job or gave a wrong answer."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.builders import feed_message, file_lines, payload_rows
from transitlake.functions.text import number
from transitlake.operators import analytics, nearest, sequence
from transitlake.operators import realtime as rt
from transitlake.operators import schedule as sch
from transitlake.plans import bronze
from transitlake.sources.tables import FEED_SNAPSHOTS
from transitlake.streaming import feeds


def test_numbers_beyond_a_column_reject_only_their_payload(spark):
    messages = [feed_message(timestamp=t) for t in (1, 1 << 63)]
    messages.append(feed_message(timestamp=2))
    entity = messages[2].entity.add()
    entity.id = "e"
    entity.vehicle.timestamp = (1 << 64) - 1
    decoded = rt.decoded_payloads(payload_rows(spark, [{"content": m.SerializeToString()} for m in messages]), kinds=())
    errors = {r["payload_id"]: r["error"] for r in decoded.collect()}
    assert errors["p000"] is None and "out of range" in errors["p001"] and "out of range" in errors["p002"]


def test_copies_are_dropped_without_shuffling_other_contents(spark):
    rows = [{"payload_id": f"p{i % 7}", "content": feed_message(timestamp=i % 7).SerializeToString()} for i in range(9)]
    unique = rt.unique_payloads(payload_rows(spark, rows))
    assert sorted(r["payload_id"] for r in unique.collect()) == [f"p{i}" for i in range(7)]


def test_suffixed_and_hexadecimal_texts_are_not_numbers(spark):
    texts = ["5", " -1.5e2 ", ".5", "7.", "5d", "5f", "0x1p3", "NaN", "Infinity", "1e999", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(number(F.col("t"))).collect()]
    assert got == [5.0, -150.0, 0.5, 7.0, *[None] * 8]


@pytest.mark.parametrize("late", [3.0, 900.25])
def test_days_after_equal_days_are_no_anomaly_without_deviation(spark, late):
    days = [dt.date(2025, 3, d) for d in range(1, 9)]
    rows = [("s", "flat", d, late if d.day == 4 else 123.456789) for d in days]
    rows += [("s", "varied", d, late * 1000 if d.day == 4 else 100.0 + d.day) for d in days]
    found = analytics.route_day_delay_anomalies(spark.createDataFrame(rows, "source string, route_id string, service_date date, mean_delay_secs double"))
    row = found.collect()
    assert [(r["route_id"], r["service_date"].day) for r in row] == [("varied", 4)]
    others = [100.0 + d.day for d in days if d.day != 4]
    mean = sum(others) / 7
    assert math.isclose(row[0]["baseline_mean"], mean)
    assert math.isclose(row[0]["baseline_std"], math.sqrt(sum((x - mean) ** 2 for x in others) / 6))


def test_ranges_of_probes_with_null_ids_are_counted(spark):
    events = spark.createDataFrame([("s", t) for t in (5, 10, 20)], "source string, t long")
    probes = spark.createDataFrame([("s", None, 0, 12), ("s", "r", 9, 30)], "source string, route string, lo long, hi long")
    got = {r["route"]: r["count"] for r in sequence.count_in_ranges(events, ["source"], "t", probes, ["source", "route", "lo", "hi"], "lo", "hi").collect()}
    assert got == {None: 2, "r": 2}


def test_a_single_far_target_is_found_with_small_cells(spark):
    points = spark.createDataFrame([("a", -80.0, 170.0)], "stop string, lat double, lon double")
    targets = spark.createDataFrame([("t", 75.0, -20.0)], "station string, lat double, lon double")
    assert [r["station"] for r in nearest.nearest(points, ["stop"], targets, "station", cell_deg=0.1).collect()] == ["t"]


def test_headers_that_differ_in_case_keep_their_columns(spark, tmp_path):
    lines = file_lines(spark, {
        "gtfs/A/GTFS20250101/stops.txt": ["stop_id,stop_name", "1,x"], "gtfs/A/GTFS20250201/stops.txt": ["Stop_ID,stop_name", "2,y"]})
    bronze.ingest_schedule(lines, str(tmp_path))
    rows = spark.read.parquet(f"{tmp_path}/stops").orderBy("stop_name").collect()
    assert sorted(v for r in rows for k, v in r.asDict().items() if k.lower().startswith("stop_id") and v) == ["1", "2"]


def test_repeated_trip_lines_do_not_repeat_departures(spark):
    lines = file_lines(spark, {
        "gtfs/A/GTFS20250301/trips.txt": ["route_id,service_id,trip_id,direction_id", "r,s,t,0", "r,s,t,0"],
        "gtfs/A/GTFS20250301/calendar.txt": ["service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date", "s,1,1,1,1,1,1,1,20250301,20250331"],
        "gtfs/A/GTFS20250301/stop_times.txt": ["trip_id,arrival_time,departure_time,stop_id,stop_sequence", "t,08:00:00,08:00:00,a,1", "t,08:10:00,08:10:00,b,2"]})
    day = "2025-03-05"
    assert [r["departures"] for r in sch.stop_departures_per_day(lines, day, day).collect()] == [1]


def test_a_new_checkpoint_keeps_earlier_batches_and_no_match_gives_an_empty_table(spark, tmp_path):
    message = feed_message(timestamp=1)
    for i, folder in enumerate(("one", "two")):
        entity = message.entity.add()
        entity.id, entity.vehicle.vehicle.id = f"e{i}", f"v{i}"
        rows = payload_rows(spark, [{"payload_id": folder, "feed": "vehicle_positions", "content": message.SerializeToString()}])
        rows.coalesce(1).write.parquet(f"{tmp_path}/{folder}")
        stream = spark.readStream.schema(FEED_SNAPSHOTS).parquet(f"{tmp_path}/{folder}")
        for feed in ("vehicle_positions", "alerts"):
            feeds.stream_feed(stream, feed, f"{tmp_path}/out", f"{tmp_path}/checkpoint-{folder}-{feed}", available_now=True).awaitTermination()
    assert feeds.read_batches(spark, f"{tmp_path}/out/vehicle_positions").count() == 3
    assert feeds.read_batches(spark, f"{tmp_path}/out/alerts").count() == 0
