"""Polling feeds and backfilling weather from request tables, with replies made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from tests.builders import T0, feed_message
from transitlake.plans import bronze
from transitlake.sources import http
from transitlake.sources.tables import FETCH_REPLIES, FETCH_REQUESTS
from transitlake.streaming import feeds

DAY = dt.date(2025, 3, 8)


def requests(spark, rows):
    return spark.createDataFrame(
        [(i, source, feed, "https://feeds.example.invalid/x", day, T0) for i, source, feed, day in rows], FETCH_REQUESTS)


def replies(spark, rows):
    return spark.createDataFrame([(i, n, wait, status, body, None) for i, n, wait, status, body in rows], FETCH_REPLIES)


def positions(n):
    msg = feed_message()
    for i in range(n):
        msg.entity.add(id=f"e{i}").vehicle.vehicle.id = f"V{i}"
    return msg.SerializeToString()


def test_replay_lands_the_first_settled_attempt(spark):
    reqs = requests(spark, [(i, "A", "alerts", None) for i in ("retried", "gone", "slow", "down", "silent")])
    recorded = replies(spark, [
        ("retried", 1, 100, 503, b"busy"), ("retried", 2, 200, 200, b"good"), ("retried", 3, 100, 200, b"never asked"),
        ("retried", 2, 200, 200, b"good"),  # recorded twice
        ("gone", 1, 100, 404, b""), ("gone", 2, 100, 200, b"never asked"),
        ("slow", 1, 20000, 200, b"late"), ("slow", 2, 100, 429, b"wait"), ("slow", 3, 9000, 200, b"in time"),
        ("down", 1, 1, None, None), ("down", 2, 1, 503, b"a"), ("down", 3, 1, 500, b"b"), ("down", 4, 1, 200, b"never asked"),
    ])
    got = {r["payload_id"]: (r["status"], r["content"] and bytes(r["content"]))
           for r in http.replay(reqs, recorded, timeout=10).collect()}
    assert got == {"retried": (200, b"good"), "gone": (404, b""), "slow": (200, b"in time"), "down": (500, b"b"),
                   "silent": (None, None)}


def test_polling_stores_each_request_once_over_a_restart(spark):
    base = tempfile.mkdtemp(prefix="polls-")
    recorded = replies(spark, [
        ("v1", 1, 5, 200, positions(2)), ("v2", 1, 5, 200, positions(2)), ("v3", 1, 5, 200, positions(0)),
        ("bad", 1, 5, 200, bytes.fromhex("0a7f")), ("lost", 1, 5, 404, b""), ("w", 1, 5, 200, b"{}"),
    ])
    asked = []

    def send(due):
        asked.extend(r["request_id"] for r in due.collect())
        return http.replay(due, recorded)

    for ids in (["v1", "bad", "w"], ["v2", "v3", "lost"]):
        requests(spark, [(i, "A", "daily_weather" if i == "w" else "vehicle_positions", None) for i in ids]).write.mode(
            "append").parquet(f"{base}/requests")
        stream = spark.readStream.schema(FETCH_REQUESTS).parquet(f"{base}/requests")
        feeds.poll_feeds(stream, send, f"{base}/out", f"{base}/checkpoint", available_now=True).awaitTermination()
    got = {r["payload_id"]: (r["outcome"], r["bronze_rows"]) for r in feeds.read_polls(spark, f"{base}/out").collect()}
    assert got == {"v1": ("stored", 2), "v2": ("stored", 2), "v3": ("stored", 0), "bad": ("rejected", 0), "lost": ("failed", 0)}
    assert sorted(asked) == ["bad", "lost", "v1", "v2", "v3"]


def test_rounds_ask_every_address(spark):
    base = tempfile.mkdtemp(prefix="rounds-")
    rounds = http.request_rounds(spark, [("A", "alerts", "https://a.example.invalid"), ("B", "alerts", "https://b.example.invalid")])
    seen = []
    query = feeds.start(rounds, lambda batch, n: seen.append(batch.collect()), f"{base}/checkpoint", every="1 second")
    try:
        while len(seen) < 2:
            query.awaitTermination(1)
    finally:
        query.stop()
    assert [sorted(r["source"] for r in batch) for batch in seen[:2]] == [["A", "B"]] * 2
    assert len({r["request_id"] for batch in seen[:2] for r in batch}) == 4


def test_backfill_requests_only_days_not_loaded(spark):
    out = tempfile.mkdtemp(prefix="backfill-")
    body = b'{"results": [{"station": "S1", "datatype": "TMAX", "value": 40, "date": "2025-03-08T00:00:00"}]}'
    reqs = requests(spark, [("a", "S1", "daily_weather", DAY), ("b", "S1", "daily_weather", DAY),
                            ("c", "S2", "daily_weather", DAY), ("d", "S3", "daily_weather", DAY)])
    recorded = replies(spark, [("a", 1, 5, 200, body), ("b", 1, 5, 200, body), ("c", 1, 5, 404, b""), ("d", 1, 5, 200, b"{cut")])
    wanted = spark.createDataFrame([("S1", DAY), ("S2", DAY), ("S3", DAY), ("S4", DAY)], "station_id string, day date")
    asked = []

    def send(due):
        asked.append(sorted(r["request_id"] for r in due.collect()))
        return http.replay(due, recorded)

    first = bronze.backfill_daily_weather(wanted, reqs, send, out)
    assert [(r["response_id"], r["station"], r["value"], r["date"]) for r in first.collect()] == [("a", "S1", 40.0, DAY)]
    assert bronze.backfill_daily_weather(wanted, reqs, send, out).count() == 0
    assert asked == [["a", "c", "d"], ["c", "d"]]
