"""Analytics queries combining realtime feeds, schedules and weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions.text import number
from transitlake.functions.timefn import parse_yyyymmdd
from transitlake.operators import analytics as an
from transitlake.operators import board
from transitlake.operators import journeys as jn
from transitlake.operators import predictions as pr
from transitlake.operators import realtime as rt
from transitlake.operators import schedule as sch
from transitlake.operators import weather as wx
from transitlake.operators.model import delay_features, train_and_score
from transitlake.operators.nearest import nearest
from transitlake.plans.schedule import FROM_DATE, RUNNING, TO_DATE, staged_schedule
from transitlake.session import materialize, shared_dir
from transitlake.sources.tables import read_table


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_snapshots")


def _lines_of_runs(spark: SparkSession, data_dir: str, runs: DataFrame, tables=("stop_times", "trips")) -> sch.StagedSchedule:
    """The schedule tables that predictions are matched with, parsed once, of the snapshots in force on the days of ``runs``."""
    dates = runs.select("source", parse_yyyymmdd(F.col("start_date")).alias("service_date")).dropna()
    return sch.stage(read_table(spark, data_dir, "gtfs_file_lines"), tables, lambda files: an.snapshot_for_dates(files, dates))


def trip_update_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze trip-update rows with the payload's source."""
    decoded = rt.decoded_payloads(_snapshots(spark, data_dir), "trip_updates", kinds=("trip_update",))
    return rt.trip_update_rows(rt.feed_entities(decoded), keep=["payload_id", "fetched_at", "source"])


def trip_update_entities(spark: SparkSession, data_dir: str, keep=("payload_id", "source", "fetched_at")) -> DataFrame:
    """Every trip_update entity of any valid payload, stop updates or not."""
    decoded = rt.decoded_payloads(_snapshots(spark, data_dir), kinds=("trip_update",))
    return materialize(rt.trip_update_entities(rt.feed_entities(decoded), keep).drop("stop_time_update"), "trip-entities")


def vehicle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = rt.decoded_payloads(_snapshots(spark, data_dir), "vehicle_positions", kinds=("vehicle",))
    return rt.vehicle_rows(rt.feed_entities(decoded), keep=["source"])


def alert_projection(spark: SparkSession, data_dir: str, feed: str | None = None) -> DataFrame:
    decoded = rt.decoded_payloads(_snapshots(spark, data_dir), feed, kinds=("alert",))
    return rt.project_alerts(rt.feed_entities(decoded), keep=["source"])


def latest_stop_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.latest_stop_predictions(trip_update_rows(spark, data_dir))


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest predictions, written once: they feed both the fact side and the snapshot lookup."""
    return materialize(latest_stop_predictions(spark, data_dir), "latest-predictions")


def arrival_delays_with_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = _latest(spark, data_dir)
    return an.arrival_delays(latest, _lines_of_runs(spark, data_dir, latest))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_delays_with_direction(spark, data_dir).drop("direction_id", "partition_date")


def stop_prediction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.prediction_changes(trip_update_rows(spark, data_dir))


def eta_accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = rt.decoded_payloads(_snapshots(spark, data_dir), "vehicle_positions", kinds=("vehicle",))
    return pr.eta_accuracy(trip_update_rows(spark, data_dir), pr.observed_arrivals(rt.feed_entities(decoded)))


def stop_headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = _latest(spark, data_dir)
    return pr.headway_regularity(latest, _lines_of_runs(spark, data_dir, latest, ("trips",)))


def trip_delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = _latest(spark, data_dir)
    lines = _lines_of_runs(spark, data_dir, latest)
    delays = materialize(an.arrival_delays(latest, lines), "arrival-delays")
    return pr.delay_propagation(delays, lines)


def stop_event_facts(spark: SparkSession, data_dir: str, from_date="2025-03-08", to_date="2025-03-10") -> DataFrame:
    """The stop event fact table, written partitioned by service date."""
    facts = pr.stop_event_facts(
        staged_schedule(spark, data_dir, (*RUNNING, "stops", "routes"), from_date, to_date), _latest(spark, data_dir), trip_update_entities(spark, data_dir),
        an.regional_weather(daily_weather_wide(spark, data_dir)), from_date, to_date,
    )
    return materialize(facts, "stop-event-facts", partition_by=["service_date"])


def earliest_arrivals(spark: SparkSession, data_dir: str, origin: str = "51000", service_date="2025-03-10",
                      depart_secs: int = 28800, change_secs: int = 180) -> DataFrame:
    shared_dir(spark)
    return jn.earliest_arrivals(staged_schedule(spark, data_dir, RUNNING, service_date, service_date), origin, service_date, depart_secs, change_secs)


def next_departures(spark: SparkSession, data_dir: str, as_of: int = 1741615200, window_secs: int = 3600) -> DataFrame:
    """Departure board of every stop at ``as_of`` (epoch seconds; by default 2025-03-10 14:00 UTC)."""
    latest = rt.latest_valid_payloads(_snapshots(spark, data_dir), "trip_updates", as_of, kinds=("trip_update",))
    lines = staged_schedule(spark, data_dir, RUNNING, *board.board_days(as_of))
    return board.next_departures(lines, latest, as_of, window_secs)


def on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.on_time_performance(arrival_delays(spark, data_dir))


def trip_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.trip_cancellations(trip_update_entities(spark, data_dir))


def unmatched_realtime_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.unmatched_realtime_trips(trip_update_entities(spark, data_dir), read_table(spark, data_dir, "gtfs_file_lines"))


def vehicle_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.vehicle_latest_position(vehicle_rows(spark, data_dir))


def vehicle_position_track(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.vehicle_position_track(vehicle_rows(spark, data_dir))


def fleet_in_service_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.fleet_in_service_hourly(vehicle_position_track(spark, data_dir))


def gps_jump_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.gps_jump_outliers(vehicle_position_track(spark, data_dir))


def vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.vehicle_sessions(vehicle_position_track(spark, data_dir))


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.alert_history(alert_projection(spark, data_dir))


def alert_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.first_seen_alerts(alert_projection(spark, data_dir))


def route_alert_days(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = rt.decoded_payloads(_snapshots(spark, data_dir), "alerts", kinds=("alert",))
    return an.route_alert_days(rt.alert_rows(rt.feed_entities(decoded), keep=["source"]))


def stop_segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.stop_segment_travel_times(latest_stop_predictions(spark, data_dir))


def stop_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.stop_dwell_times(latest_stop_predictions(spark, data_dir))


def bunching_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.bunching_events(arrival_delays_with_direction(spark, data_dir))


def trip_runtime_vs_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.trip_runtime_vs_schedule(arrival_delays(spark, data_dir))


def top_delayed_stops(spark: SparkSession, data_dir: str, k: int = 10, min_events: int = 20) -> DataFrame:
    return an.top_delayed_stops(arrival_delays(spark, data_dir), k, min_events)


def route_day_delay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.route_day_delay_anomalies(on_time_performance(spark, data_dir))


def approx_distinct_vehicles_per_route_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.approx_distinct_vehicles(vehicle_rows(spark, data_dir))


def approx_delay_quantiles_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.approx_delay_quantiles(arrival_delays(spark, data_dir))


def daily_weather_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = wx.daily_observations(read_table(spark, data_dir, "weather_responses"))
    return wx.wide_daily(wx.current_values(obs))


def delay_by_weather_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.delay_by_weather_day(on_time_performance(spark, data_dir), daily_weather_wide(spark, data_dir))


def weather_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.weather_delay_regression(delay_by_weather_day(spark, data_dir))



def ghost_trips(spark: SparkSession, data_dir: str, from_date=FROM_DATE, to_date=TO_DATE) -> DataFrame:
    entities = trip_update_entities(spark, data_dir, keep=("payload_id", "source", "feed", "fetched_at"))
    polls = entities.where(F.col("feed") == "trip_updates").select("payload_id", "source", "fetched_at").distinct()
    return an.ghost_trips(staged_schedule(spark, data_dir, RUNNING, from_date, to_date), entities, polls, from_date, to_date)


def alert_affected_departures(spark: SparkSession, data_dir: str, from_date=FROM_DATE, to_date=TO_DATE) -> DataFrame:
    projected = materialize(alert_projection(spark, data_dir).where(F.col("entity_id").isNotNull()), "alerts")
    latest = projected.groupBy("source", "entity_id").agg(
        F.max_by("payload_id", F.struct("fetched_at", "payload_id")).alias("payload_id")
    )
    decoded = rt.decoded_payloads(_snapshots(spark, data_dir), "alerts", kinds=("alert",))
    rows = rt.alert_rows(rt.feed_entities(decoded), keep=["source"])
    return an.alert_affected_departures(rows, latest, staged_schedule(spark, data_dir, RUNNING, from_date, to_date), from_date, to_date)


def _latest_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """``source, stop_id, line_number, lat, lon`` of the stops of each source's latest snapshot that have a position."""
    lines = read_table(spark, data_dir, "gtfs_file_lines")
    recs = sch.schedule_records(sch.of_snapshots(lines, sch.latest_snapshots(lines)), ("stops",))
    text = sch.columns(recs, ["stop_id", "stop_lat", "stop_lon"], keep=["source", "line_number"])
    return text.select(
        "source", "stop_id", "line_number",
        number(F.col("stop_lat")).alias("lat"), number(F.col("stop_lon")).alias("lon"),
    ).where(F.col("stop_id").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())


def walking_transfers(spark: SparkSession, data_dir: str, max_m: float = 400) -> DataFrame:
    """Stops of any operators close enough to walk between; stops that share an id are one."""
    stops = materialize(_latest_stops(spark, data_dir), "latest-stops").where(
        F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180) & ~((F.col("lat") == 0) & (F.col("lon") == 0))
    )
    placed = stops.groupBy("stop_id").agg(F.min_by(F.struct("lat", "lon"), F.struct("source", "line_number")).alias("p"))
    return jn.walking_transfers(placed.select("stop_id", "p.lat", "p.lon"), max_m)


def nearest_weather_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest weather station of every stop of each source's latest snapshot."""
    first = _latest_stops(spark, data_dir).groupBy("source", "stop_id").agg(F.min_by(F.struct("lat", "lon"), "line_number").alias("p")).select(
        "source", "stop_id", "p.lat", "p.lon"
    )
    stations = read_table(spark, data_dir, "weather_stations").select(
        "station_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )
    shared_dir(spark)
    return nearest(first, ["source", "stop_id"], stations, "station_id")


def arrival_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay model trained on earlier service dates and scored on all, the latest date as live."""
    delays = arrival_delays(spark, data_dir)
    days = an.regional_weather(daily_weather_wide(spark, data_dir)).select("service_date", "region_prcp", "region_snow")
    obs = materialize(delay_features(delays, days), "delay-observations")
    return train_and_score(obs)
