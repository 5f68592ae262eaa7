"""Feed-level queries over a small landed payload table built by the test."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import types as T

from tests.builders import T0, feed_message, file_lines, payload_rows
from transitlake.plans import analytics, realtime
from transitlake.session import materialize


def trip_feed(ts, cancelled=False, route="R1", updates=2):
    msg = feed_message(timestamp=ts)
    tu = msg.entity.add(id="e1").trip_update
    tu.trip.trip_id, tu.trip.route_id, tu.trip.start_date = "T1", route, "20250309"
    if cancelled:
        tu.trip.schedule_relationship = 3
    for i in range(updates):
        tu.stop_time_update.add(stop_sequence=i + 1)
    return msg.SerializeToString()


def alert_feed(header):
    msg = feed_message(timestamp=int(T0.timestamp()))
    al = msg.entity.add(id="A1").alert
    al.header_text.translation.add(text=header)
    al.informed_entity.add(route_id="R2")
    al.informed_entity.add(route_id="R1")
    al.informed_entity.add(stop_id="S")
    return msg.SerializeToString()


@pytest.fixture(scope="module")
def landed(spark):
    epoch = int(T0.timestamp())
    same = trip_feed(epoch - 10)
    rows = [
        {"payload_id": "a", "fetched_at": T0, "content": same},
        {"payload_id": "b", "fetched_at": T0 + dt.timedelta(minutes=1), "content": same},  # unchanged
        {"payload_id": "c", "fetched_at": T0 + dt.timedelta(minutes=2), "content": trip_feed(epoch - 600, cancelled=True, updates=0)},
        {"payload_id": "d", "fetched_at": T0 + dt.timedelta(minutes=3), "content": bytes.fromhex("0a7f")},  # truncated, made up
        {"payload_id": "e", "fetched_at": T0 + dt.timedelta(minutes=4), "status": 503, "content": b"busy"},
        {"payload_id": "f", "fetched_at": T0 + dt.timedelta(minutes=5), "status": None, "content": None, "error": "timeout"},
        {"payload_id": "g", "fetched_at": T0 + dt.timedelta(minutes=6), "content": same,
         "landed_at": T0 + dt.timedelta(hours=3)},
        {"payload_id": "h", "feed": "alerts", "fetched_at": T0, "content": alert_feed("first")},
        {"payload_id": "i", "feed": "alerts", "fetched_at": T0 + dt.timedelta(hours=1), "content": alert_feed("second")},
    ]
    folder = tempfile.mkdtemp(prefix="landed-feeds-")
    df = payload_rows(spark, rows + [dict(rows[0])])  # payload a landed twice
    df.write.parquet(f"{folder}/feed_snapshots.parquet")
    return folder


def test_availability(spark, landed):
    rows = {(r["feed"], r["hour"]): r for r in realtime.feed_availability(spark, landed).collect()}
    tu = rows[("trip_updates", T0.replace(tzinfo=None))]
    assert (tu["fetches"], tu["ok"], tu["undecodable"], tu["http_error"], tu["no_response"], tu["late_landed"]) == (7, 4, 1, 1, 1, 1)
    assert tu["availability"] == pytest.approx(4 / 7)


def test_batch_counts(spark, landed):
    rows = {r["payload_id"]: r for r in realtime.feed_batch_counts(spark, landed).collect()}
    assert set(rows) == {"a", "b", "c", "g", "h", "i"}
    assert (rows["a"]["trip_updates"], rows["a"]["stop_time_updates"], rows["a"]["alert_rows"]) == (1, 2, 0)
    assert (rows["c"]["entities"], rows["c"]["stop_time_updates"]) == (1, 0)
    assert (rows["h"]["alerts"], rows["h"]["alert_rows"]) == (1, 3)


def test_freshness(spark, landed):
    rows = {r["feed"]: r for r in realtime.feed_freshness(spark, landed).collect()}
    tu = rows["trip_updates"]
    assert tu["payloads"] == 4 and tu["stale_payloads"] == 2 and tu["max_lag_secs"] == 720  # c and g lag over 120 s
    assert tu["unchanged_payloads"] == 1  # b repeats a; g follows c, which differs


def test_cancellations_and_alert_history(spark, landed):
    got = [tuple(r) for r in analytics.trip_cancellations(spark, landed).collect()]
    assert got == [("OP000", "R1", "20250309", 1)]
    (hist,) = analytics.alert_history(spark, landed).collect()
    assert hist["snapshots"] == 2 and hist["header"] == "second" and hist["routes"] == ["R1", "R2"]
    assert hist["first_seen"] == T0.replace(tzinfo=None)


def test_ghost_trips_are_found_without_keeping_whole_payloads(spark, tmp_path, monkeypatch):
    once = trip_feed(int(T0.timestamp()))
    payload_rows(spark, [
        {"fetched_at": T0, "content": once}, {"fetched_at": T0, "content": once},  # two polls at one time
        {"fetched_at": T0, "content": feed_message().SerializeToString()},  # no trip in it
        {"fetched_at": T0, "content": once, "feed": "alerts"},
    ]).write.parquet(f"{tmp_path}/feed_snapshots.parquet")
    at = "gtfs/OP000/GTFS20250301"
    file_lines(spark, {
        f"{at}/calendar.txt": ["service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date",
                               "S,0,0,0,0,0,0,1,20250309,20250309"],
        f"{at}/trips.txt": ["route_id,service_id,trip_id", "R1,S,T1", "R1,S,T2", "R1,S,T3"],
        f"{at}/stop_times.txt": ["trip_id,arrival_time,departure_time,stop_id,stop_sequence"] + [
            f"{trip},{time},{time},A,{i}" for trip, times in (("T1", ("06:30:00", "08:00:00")), ("T2", ("06:30:00", "08:00:00")),
                                                              ("T3", ("09:00:00", "10:00:00"))) for i, time in enumerate(times)],
    }).write.parquet(f"{tmp_path}/gtfs_file_lines.parquet")
    written = []
    monkeypatch.setattr(analytics, "materialize", lambda df, *a, **b: written.append(df.schema) or materialize(df, *a, **b))
    got = analytics.ghost_trips(spark, str(tmp_path)).collect()
    assert [(r["trip_id"], r["polls"]) for r in got] == [("T2", 2)]
    assert written and not any(isinstance(f.dataType, T.ArrayType) for schema in written for f in schema)
