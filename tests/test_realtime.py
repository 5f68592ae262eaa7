"""Feed decoding and the per-feed flattening rules."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from tests.builders import T0, feed_message, payload_rows
from transitlake.operators import realtime as rt
from transitlake.sources.gtfs_realtime import payload_chunks

# A FeedMessage written out by hand in wire format: header version "2.0",
# timestamp 1000, one entity "e1" with a vehicle at (44.9778, -93.265),
# report time 1700000000 and vehicle id "v1".
LITERAL_VEHICLE_FEED = bytes.fromhex(
    "0a080a03322e3018e807"
    "121e0a026531"
    "2218120a0d44e9334215ae87bac2"
    "2880e2cfaa06"
    "42040a027631"
)


def decode(spark, rows, feed=None, kinds=("trip_update", "vehicle", "alert")):
    return rt.decoded_payloads(payload_rows(spark, rows), feed, kinds=kinds)


def test_literal_bytes_decode(spark):
    d = decode(spark, [{"feed": "vehicle_positions", "content": LITERAL_VEHICLE_FEED}])
    row = d.select("error", "header_version", "header_timestamp").first()
    assert row["error"] is None and row["header_version"] == "2.0" and row["header_timestamp"] == 1000
    v = rt.vehicle_rows(rt.feed_entities(d)).first()
    assert v["entity_id"] == "e1" and v["vehicle_id"] == "v1" and v["timestamp"] == 1700000000
    assert v["latitude"] == 44.97779846191406 and v["longitude"] == -93.26499938964844
    assert v["trip_id"] is None and v["route_id"] is None and v["bearing"] is None and v["speed"] is None


def test_rejects_cost_only_their_payload(spark):
    good = feed_message().SerializeToString()
    no_id = feed_message()
    no_id.entity.add().vehicle.timestamp = 5  # entity id is required
    bad_text = feed_message()
    e = bad_text.entity.add(id="x")
    e.alert.header_text.translation.add(text="ok")
    raw_bad_text = bad_text.SerializeToString().replace(b"ok", b"\xff\xfe")
    # deliberately corrupted payloads, made up for the test
    rows = [
        {"payload_id": "good", "content": good},
        {"payload_id": "truncated", "content": bytes.fromhex("0a7f7878")},
        {"payload_id": "empty", "content": b""},
        {"payload_id": "null", "content": None},
        {"payload_id": "no_entity_id", "content": no_id.SerializePartialToString()},
        {"payload_id": "bad_utf8", "content": raw_bad_text},
        {"payload_id": "not200", "status": 404, "content": b"Not Found"},
    ]
    d = decode(spark, rows)
    rejects = {r["payload_id"]: r for r in rt.payload_rejects(d).collect()}
    assert set(rejects) == {"truncated", "empty", "null", "no_entity_id", "bad_utf8"}
    assert rejects["null"]["content_length"] == 0 and rejects["truncated"]["content_length"] == 4
    assert [r["payload_id"] for r in rt.valid_payloads(d).collect()] == ["good"]


def test_trip_update_defaults_and_explode(spark):
    msg = feed_message(timestamp=100)
    e1 = msg.entity.add(id="t1")
    tu = e1.trip_update
    tu.trip.trip_id = "T1"
    tu.trip.start_date = "20250309"
    tu.vehicle.id = "bus-1"
    for seq in (1, 2, 3):
        s = tu.stop_time_update.add(stop_sequence=seq, stop_id=f"S{seq}")
        s.arrival.time = 1000 + seq
    tu.stop_time_update[1].ClearField("stop_sequence")
    tu.stop_time_update[2].arrival.ClearField("time")
    tu.stop_time_update[2].arrival.delay = 30  # delay-only event
    e2 = msg.entity.add(id="t2")
    e2.trip_update.trip.SetInParent()  # empty descriptor, no stop updates
    e3 = msg.entity.add(id="t3")
    e3.trip_update.trip.SetInParent()
    e3.trip_update.stop_time_update.add(stop_sequence=0)
    msg.entity.add(id="v").vehicle.timestamp = 5  # other kind, ignored
    d = decode(spark, [{"content": msg.SerializeToString()}], "trip_updates", ("trip_update",))
    rows = rt.trip_update_rows(rt.feed_entities(d)).orderBy("entity_index", "update_index").collect()
    assert [(r["entity_index"], r["update_index"]) for r in rows] == [(0, 0), (0, 1), (0, 2), (2, 0)]
    first = rows[0]
    assert (first["trip_id"], first["route_id"], first["start_time"], first["start_date"]) == ("T1", "", "", "20250309")
    assert first["schedule_relationship"] == 0 and first["vehicle_id"] == "bus-1" and first["arrival_time"] == 1001
    assert rows[1]["stop_sequence"] is None
    assert rows[2]["arrival_time"] is None and rows[2]["departure_time"] is None
    assert rows[3]["trip_id"] == "" and rows[3]["stop_sequence"] == 0 and rows[3]["vehicle_id"] is None


def test_vehicle_presence(spark):
    msg = feed_message()
    a = msg.entity.add(id="a").vehicle
    a.vehicle.id = "1"
    a.position.latitude, a.position.longitude = 0.0, 0.0
    a.position.speed = 0.0
    b = msg.entity.add(id="b").vehicle
    b.vehicle.id = "2"
    b.trip.route_id = "R"
    d = decode(spark, [{"feed": "vehicle_positions", "content": msg.SerializeToString()}], "vehicle_positions", ("vehicle",))
    rows = {r["entity_id"]: r for r in rt.vehicle_rows(rt.feed_entities(d)).collect()}
    assert rows["a"]["latitude"] == 0.0 and rows["a"]["speed"] == 0.0 and rows["a"]["bearing"] is None
    assert rows["b"]["latitude"] is None and rows["b"]["route_id"] == "R" and rows["b"]["trip_id"] is None


# (case, periods, expected start, expected end) judged at as_of = 1000; None
# in a period means unset.
PERIOD_CASES = [
    ("inside", [(900, 1100)], 900, 1100),
    ("open end", [(900, None)], 900, 0),
    ("open start", [(None, 1100)], 0, 1100),
    ("both open", [(None, None)], 0, 0),
    ("both bounds inclusive", [(1000, 1000)], 1000, 1000),
    ("expired", [(100, 999)], None, None),
    ("future", [(1001, None)], None, None),
    ("no periods", [], None, None),
    ("latest active wins", [(800, 1200), (950, 1050), (1001, 2000)], 950, 1050),
    ("tie keeps the first", [(900, 1100), (900, 1500)], 900, 1100),
]


def test_alert_periods_texts_and_entities(spark):
    msg = feed_message()
    for i, (_, periods, _, _) in enumerate(PERIOD_CASES):
        al = msg.entity.add(id=f"a{i}").alert
        al.SetInParent()
        for start, end in periods:
            p = al.active_period.add()
            if start is not None:
                p.start = start
            if end is not None:
                p.end = end
    extra = msg.entity.add(id="texts").alert
    extra.header_text.translation.add(text="Desvío", language="es")
    extra.header_text.translation.add(text="Detour", language="en")
    extra.informed_entity.add(route_id="5")
    extra.informed_entity.add(route_id="5")
    extra.informed_entity.add().trip.trip_id = "T9"  # selector naming only a trip
    d = decode(spark, [{"feed": "alerts", "content": msg.SerializeToString()}], "alerts", ("alert",))
    ents = rt.feed_entities(d)
    rows = rt.alert_rows(ents, as_of=F.lit(1000).cast("bigint")).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["entity_id"], []).append(r)
    for i, (case, _, start, end) in enumerate(PERIOD_CASES):
        (r,) = by_id[f"a{i}"]
        assert (r["start"], r["end"]) == (start, end), case
        assert r["selector_index"] is None and r["route_id"] is None and r["header"] is None
        assert r["cause"] is None and r["severity"] is None
    texts = sorted(by_id["texts"], key=lambda r: r["selector_index"])
    assert [r["header"] for r in texts] == ["Desvío"] * 3
    assert [(r["agency_id"], r["route_id"], r["stop_id"]) for r in texts] == [("", "5", ""), ("", "5", ""), ("", "", "")]


def test_alerts_judged_at_fetch_time(spark):
    msg = feed_message()
    p = msg.entity.add(id="a").alert.active_period.add()
    p.start = int(T0.timestamp()) + 30
    content = msg.SerializeToString()
    rows = [
        {"payload_id": "early", "feed": "alerts", "content": content, "fetched_at": T0},
        {"payload_id": "later", "feed": "alerts", "content": content, "fetched_at": T0 + dt.timedelta(seconds=30, milliseconds=900)},
    ]
    d = decode(spark, rows, "alerts", ("alert",))
    got = {r["payload_id"]: r["start"] for r in rt.alert_rows(rt.feed_entities(d)).collect()}
    assert got == {"early": None, "later": int(T0.timestamp()) + 30}


def test_repeated_payload_counts_once(spark):
    msg = feed_message()
    tu = msg.entity.add(id="t").trip_update
    tu.trip.trip_id = "T"
    tu.stop_time_update.add(stop_sequence=1)
    row = {"payload_id": "same", "content": msg.SerializeToString()}
    d = decode(spark, [row, dict(row)], "trip_updates", ("trip_update",))
    assert rt.trip_update_rows(rt.feed_entities(d)).count() == 1


def test_entities_of_kind(spark):
    msg = feed_message()
    msg.entity.add(id="t").trip_update.trip.trip_id = "T"
    msg.entity.add(id="v").vehicle.timestamp = 1
    d = decode(spark, [{"content": msg.SerializeToString()}], kinds=())
    ents = rt.feed_entities(d)
    assert [r["entity"]["id"] for r in rt.entities_of(ents, "vehicle").collect()] == ["v"]
    assert [r["entity"]["id"] for r in rt.entities_of(ents, "trip_update").collect()] == ["t"]


def test_large_payloads_are_decoded_a_few_at_a_time():
    sizes = [600_000, 600_000, 10, None, 2_000_000, 5]
    batch = pa.RecordBatch.from_pydict({"content": pa.array([None if n is None else bytes(n) for n in sizes], pa.binary())})
    assert [part.num_rows for part in payload_chunks(batch, "content", 256, 1 << 20)] == [2, 3, 1]
    assert [part.num_rows for part in payload_chunks(batch, "content", 2, 1 << 30)] == [2, 2, 2]


def test_entities_of_long_payloads_keep_their_order(spark):
    long = feed_message()
    for i in range(1000):
        long.entity.add(id=str(i)).vehicle.timestamp = i
    # made up for the test: one payload without entities and one that is no feed message
    rows = [{"payload_id": "none", "content": feed_message().SerializeToString()}, {"payload_id": "long", "content": long.SerializeToString()},
            {"payload_id": "bad", "content": b"Not Found"}, {"payload_id": "again", "content": long.SerializeToString()}]
    got = {r["payload_id"]: r["entities"] for r in decode(spark, rows).coalesce(1).collect()}
    assert got["none"] == [] and got["bad"] is None
    assert [e["vehicle"]["timestamp"] for e in got["long"]] == [int(e["id"]) for e in got["again"]] == list(range(1000))
