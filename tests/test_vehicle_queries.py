"""Vehicle queries over made-up positions, and the streamed state equal to the batch one."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tests.builders import T0, feed_message, payload_rows
from transitlake.operators import analytics as an
from transitlake.operators import realtime as rt
from transitlake.sources.tables import FEED_SNAPSHOTS
from transitlake.streaming import feeds

EPOCH = int(T0.timestamp())


def vp(points):
    """A vehicle feed: points are (vehicle, report offset secs, lat, lon)."""
    msg = feed_message()
    for i, (vid, off, lat, lon) in enumerate(points):
        v = msg.entity.add(id=f"e{i}").vehicle
        v.vehicle.id = vid
        v.timestamp = EPOCH + off
        v.position.latitude, v.position.longitude = lat, lon
    return msg.SerializeToString()


ROWS = [
    {"payload_id": "p1", "fetched_at": T0, "content": vp([("A", 0, 45.0, -93.0), ("B", 0, 0.0, 0.0)])},
    {"payload_id": "p2", "fetched_at": T0 + dt.timedelta(minutes=1), "content": vp([("A", 60, 45.001, -93.0)])},
    # lands last but reports an older time than p2
    {"payload_id": "p3", "fetched_at": T0 + dt.timedelta(minutes=2), "content": vp([("A", 30, 45.5, -93.0)]),
     "landed_at": T0 + dt.timedelta(hours=5)},
    # a repeat of p2's point, and a far jump, and a report after a 30 minute silence
    {"payload_id": "p4", "fetched_at": T0 + dt.timedelta(minutes=3), "content": vp([("A", 60, 45.001, -93.0)])},
    {"payload_id": "p5", "fetched_at": T0 + dt.timedelta(minutes=40), "content": vp([("A", 2460, 45.002, -93.0)])},
]


@pytest.fixture(scope="module")
def vehicles(spark):
    snaps = payload_rows(spark, [dict(r, feed="vehicle_positions") for r in ROWS])
    decoded = rt.decoded_payloads(snaps, "vehicle_positions", kinds=("vehicle",))
    return rt.vehicle_rows(rt.feed_entities(decoded), keep=["source"]).cache()


def test_latest_position_uses_report_time(spark, vehicles):
    rows = {r["vehicle_id"]: r for r in an.vehicle_latest_position(vehicles).collect()}
    assert set(rows) == {"A"}  # B only reported (0, 0)
    assert rows["A"]["report_time"] == dt.datetime.fromtimestamp(EPOCH + 2460, dt.timezone.utc).replace(tzinfo=None)


def test_track_jumps_and_sessions(spark, vehicles):
    track = an.vehicle_position_track(vehicles)
    pts = {(r["vehicle_id"], r["ts"]) for r in track.collect()}
    assert len(pts) == 5  # A at 0, 30, 60, 2460 and B at 0; the repeat of 60 collapses
    out = {(r["vehicle_id"], r["reason"]) for r in an.gps_jump_outliers(track).collect()}
    assert out == {("B", "null_island"), ("A", "jump")}  # 0.5 degrees in 30 s, then back
    sessions = sorted((r["vehicle_id"], r["points"]) for r in an.vehicle_sessions(track).collect())
    assert sessions == [("A", 1), ("A", 3), ("B", 1)]


def test_streamed_state_equals_batch(spark, vehicles):
    folder = tempfile.mkdtemp(prefix="landing-vp-")
    for i, r in enumerate(ROWS):
        payload_rows(spark, [dict(r, feed="vehicle_positions")]).write.parquet(f"{folder}/part{i}")
    stream = spark.readStream.schema(FEED_SNAPSHOTS).option("maxFilesPerTrigger", "1").option(
        "recursiveFileLookup", "true").parquet(folder)
    base = tempfile.mkdtemp(prefix="vp-state-")
    q = feeds.stream_vehicle_state(stream, f"{base}/ckpt", available_now=True)
    q.awaitTermination()
    streamed = sorted(tuple(r) for r in feeds.read_vehicle_state(spark, f"{base}/ckpt").collect())
    batch = sorted(tuple(r) for r in an.vehicle_latest_position(vehicles).collect())
    assert streamed == batch
