"""The departure board: what leaves each stop soon, by timetable and live times."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.timefn import LOCAL_TZ, format_yyyymmdd, service_day_start_epoch
from transitlake.operators import realtime as rt
from transitlake.operators import schedule as sch
from transitlake.operators.schedule import ScheduleInput


def board_days(as_of: int) -> tuple[dt.date, dt.date]:
    """The service days whose trips may still run at ``as_of``: the local day and the one before."""
    today = dt.datetime.fromtimestamp(as_of, ZoneInfo(LOCAL_TZ)).date()
    return today - dt.timedelta(days=1), today


def next_departures(lines: ScheduleInput, latest: DataFrame, as_of: int, window_secs: int = 3600) -> DataFrame:
    """Scheduled departures expected from ``as_of`` (epoch seconds) to ``window_secs`` later, both included.

    ``latest`` holds each source's latest decoded trip updates.  A live departure time, or else a live arrival time,
    replaces the scheduled one.  Cancelled trips stay on the board and are marked.
    """
    entities = rt.feed_entities(latest)
    run = ["source", "trip_id", "start_date"]
    live = rt.trip_update_rows(entities, keep=["payload_id", "fetched_at", "source"]).groupBy(*run, "stop_sequence").agg(
        F.min_by(F.coalesce("departure_time", "arrival_time"), F.struct("entity_index", "update_index")).alias("live"))
    cancelled = rt.trip_update_entities(entities).where(F.col("schedule_relationship") == 3).select(*run).distinct()
    due = sch.trip_departures(lines, *board_days(as_of)).withColumns({
        "start_date": format_yyyymmdd(F.col("service_date")),
        "scheduled": service_day_start_epoch(F.col("service_date")) + F.col("departure_secs"),
    })
    board = due.join(live, [*run, "stop_sequence"], "left").join(cancelled.withColumn("cancelled", F.lit(True)), run, "left")
    expected = F.coalesce("live", "scheduled")
    return board.where(expected.between(as_of, as_of + window_secs)).select(
        "stop_id", "source", "route_id", "trip_id", "service_date", "stop_sequence",
        F.timestamp_seconds("scheduled").alias("scheduled_time"), F.timestamp_seconds("live").alias("live_time"),
        F.timestamp_seconds(expected).alias("expected_time"), F.coalesce("cancelled", F.lit(False)).alias("cancelled"),
    )
