"""The departure board, on a made-up timetable and made-up live payloads."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.builders import UTC, feed_message, file_lines, payload_rows
from transitlake.operators import board
from transitlake.operators import realtime as rt
from transitlake.operators import schedule as sch

NOON = dt.datetime(2025, 3, 11, 17, 0, tzinfo=UTC)  # 12:00 in the region
AS_OF = int(NOON.timestamp())


def update(message, trip, sequence=None, relationship=None, **times):
    entity = message.entity.add()
    entity.id = f"{trip}-{len(message.entity)}"
    entity.trip_update.trip.trip_id, entity.trip_update.trip.start_date = trip, times.pop("day", "20250311")
    if relationship is not None:
        entity.trip_update.trip.schedule_relationship = relationship
    if sequence is not None:
        stop = entity.trip_update.stop_time_update.add()
        stop.stop_sequence = sequence
        for event, time in times.items():
            getattr(stop, event).time = time


@pytest.fixture(scope="module")
def lines(spark):
    folder = "gtfs/OP000/GTFS20250301"
    times = {"late": "11:50:00", "soon": "12:30:00", "gone": "11:59:59", "edge": "13:00:00", "off": "12:10:00", "night": "36:05:00", "early": "13:20:00"}
    return file_lines(spark, {
        # one trip is listed under two routes
        f"{folder}/trips.txt": ["route_id,service_id,trip_id", *[f"R2,D,{t}" for t in times], "R1,D,soon"],
        f"{folder}/calendar_dates.txt": ["service_id,date,exception_type", "D,20250311,1", "D,20250310,1"],
        f"{folder}/stop_times.txt": ["trip_id,arrival_time,departure_time,stop_id,stop_sequence", *[
            row for trip, leaves in times.items() for row in (f"{trip},{leaves},{leaves},A,1", f"{trip},37:00:00,37:00:00,B,2")]],
    })


def test_board_takes_live_times_and_marks_cancelled_trips(spark, lines):
    message = feed_message()
    update(message, "late", 1, departure=AS_OF + 60, arrival=AS_OF - 60)
    update(message, "late", 1, departure=AS_OF + 999)  # a later update of the same stop doesn't count
    update(message, "early", 1, arrival=AS_OF + 3000)
    update(message, "off", relationship=3)
    update(message, "soon", 1, departure=AS_OF + 5, day="20250312")  # another day's run
    older = feed_message()
    update(older, "gone", 1, departure=AS_OF + 10)
    minutes = dt.timedelta(minutes=1)
    payloads = payload_rows(spark, [
        {"content": older.SerializeToString(), "fetched_at": NOON - 40 * minutes},
        {"content": message.SerializeToString(), "fetched_at": NOON - 30 * minutes},  # beyond the span that is read first
        {"content": b"\xff\xff", "fetched_at": NOON - minutes}, {"content": older.SerializeToString(), "fetched_at": NOON + minutes},
    ])
    latest = rt.latest_valid_payloads(payloads, "trip_updates", AS_OF)
    assert [r["payload_id"] for r in latest.collect()] == ["p001"]
    got = {(r["trip_id"], r["service_date"].day): r for r in board.next_departures(lines, latest, AS_OF).collect()}
    after = {key: int(r["expected_time"].timestamp()) - AS_OF for key, r in got.items()}
    assert after == {("late", 11): 60, ("soon", 11): 1800, ("edge", 11): 3600, ("off", 11): 600, ("early", 11): 3000, ("night", 10): 300}
    assert {key for key, r in got.items() if r["cancelled"]} == {("off", 11)}
    assert got["soon", 11]["route_id"] == "R1" and got["soon", 11]["live_time"] is None and got["soon", 11]["stop_id"] == "A"


def test_board_without_live_data(spark, lines):
    latest = rt.latest_valid_payloads(payload_rows(spark, [{"content": b"", "fetched_at": NOON, "status": 500}]), "trip_updates", AS_OF)
    assert board.next_departures(lines, latest, AS_OF, 0).count() == 0
    assert board.next_departures(lines, latest, AS_OF).count() == 4


def test_a_trip_of_two_routes_departs_once(lines):
    counts = {(r["stop_id"], r["service_date"].day): r["departures"] for r in sch.stop_departures_per_day(lines, "2025-03-10", "2025-03-11").collect()}
    assert counts == {("A", 10): 7, ("A", 11): 7}
