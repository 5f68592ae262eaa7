"""Analytics that join realtime observations to the schedule in force.

"Latest" picks are aggregates (``max_by`` over a struct of ordering keys), so
they combine map-side and a hot key never has to be sorted in one task.
Windows are only used over naturally bounded groups: the stops of one trip
run, the departures of one route at one stop on one day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.geo import haversine_m
from transitlake.functions.timefn import (
    local_date,
    local_hour_of_epoch,
    parse_yyyymmdd,
    service_day_start_epoch,
    utc_hour,
)
from transitlake.operators import schedule as sch
from transitlake.operators.schedule import ScheduleInput
from transitlake.operators.sequence import count_in_ranges, with_previous

RUN = ["source", "trip_id", "start_date"]


# ---------------------------------------------------------------------------
# Predictions and delays
# ---------------------------------------------------------------------------

def latest_stop_predictions(tu_rows: DataFrame) -> DataFrame:
    """Latest prediction per trip run and stop sequence over all snapshots.

    ``tu_rows`` are trip-update rows with ``source``.  Ties on fetch time go
    to the greatest payload_id, then the first entity and update.
    """
    rows = tu_rows.where((F.col("trip_id") != "") & F.col("stop_sequence").isNotNull())
    order = F.struct("fetched_at", "payload_id", (-F.col("entity_index")).alias("e"), (-F.col("update_index")).alias("u"))
    picked = F.struct("stop_id", "arrival_time", "departure_time", "schedule_relationship", "route_id", "fetched_at")
    return rows.groupBy(*RUN, "stop_sequence").agg(
        F.max_by(picked, order).alias("p"), F.count_distinct("payload_id").alias("observations")
    ).select(*RUN, "stop_sequence", "p.*", "observations")


def snapshot_spans(lines: ScheduleInput) -> DataFrame:
    """Each dated snapshot with ``snap_date``, and ``next_date`` when the source's next one replaces it."""
    snaps = sch.snapshots(lines).withColumn("snap_date", parse_yyyymmdd(F.col("partition_date"))).where(
        F.col("snap_date").isNotNull()
    )
    w = Window.partitionBy("source").orderBy("snap_date", "partition_date")
    return snaps.withColumn("next_date", F.lead("snap_date").over(w))


def snapshot_for_dates(lines: ScheduleInput, dates: DataFrame) -> DataFrame:
    """Snapshot in force for each ``(source, service_date)`` of ``dates``.

    Both sides are small (snapshots, and distinct source-days), so the range
    condition is evaluated on them before the result is equi-joined to facts.
    """
    spans = snapshot_spans(lines)
    d = dates.select("source", "service_date").distinct()
    cond = (
        (d["source"] == spans["source"]) & (spans["snap_date"] <= d["service_date"])
        & (spans["next_date"].isNull() | (d["service_date"] < spans["next_date"]))
    )
    return d.join(spans, cond).select(d["source"], d["service_date"], spans["partition_date"])


def schedule_trip_routes(lines: ScheduleInput) -> DataFrame:
    """Route and direction of each trip of each snapshot (least if repeated)."""
    return sch.trips(lines).groupBy(*sch.SNAPSHOT, "trip_id").agg(
        F.min(F.struct("route_id", "direction_id")).alias("r")
    ).select(*sch.SNAPSHOT, "trip_id", F.col("r.route_id").alias("route_id"), F.col("r.direction_id").alias("direction_id"))


def match_schedule(rows: DataFrame, lines: ScheduleInput) -> DataFrame:
    """Join realtime stop rows to the stop times of the snapshot in force.

    ``rows`` need ``source, trip_id, start_date, stop_sequence, arrival_time,
    departure_time``.  Adds ``service_date, partition_date, stop_id`` (of the
    schedule), ``route_id``, ``direction_id``, ``scheduled_epoch`` and
    ``predicted_epoch``; unmatched rows are dropped.
    """
    dated = rows.withColumn("service_date", parse_yyyymmdd(F.col("start_date"))).where(F.col("service_date").isNotNull())
    in_force = snapshot_for_dates(lines, dated)
    matched = (
        dated.join(in_force, ["source", "service_date"])
        .join(_scheduled_stops(lines), [*sch.SNAPSHOT, "trip_id", "stop_sequence"])
        .join(schedule_trip_routes(lines).withColumnRenamed("route_id", "sched_route_id"), [*sch.SNAPSHOT, "trip_id"], "left")
    )
    return _with_epochs(matched)


def _scheduled_stops(lines: ScheduleInput) -> DataFrame:
    return sch.typed_stop_times(lines).where(F.col("stop_sequence").isNotNull()).select(
        *sch.SNAPSHOT, "trip_id", F.col("stop_sequence").cast("bigint").alias("stop_sequence"),
        F.col("stop_id").alias("sched_stop_id"), "arrival_secs", "departure_secs",
    )


def _with_epochs(matched: DataFrame) -> DataFrame:
    secs = F.coalesce("arrival_secs", "departure_secs")
    return matched.withColumn(
        "scheduled_epoch", service_day_start_epoch(F.col("service_date")) + secs
    ).withColumn("predicted_epoch", F.coalesce("arrival_time", "departure_time"))


def timetable(lines: ScheduleInput) -> DataFrame:
    """Every snapshot's scheduled stops with their route and the dates between which the snapshot is in force."""
    return (
        _scheduled_stops(lines).join(snapshot_spans(lines), sch.SNAPSHOT)
        .join(schedule_trip_routes(lines).withColumnRenamed("route_id", "sched_route_id"), [*sch.SNAPSHOT, "trip_id"], "left")
    )


def match_timetable(rows: DataFrame, timetable: DataFrame) -> DataFrame:
    """:func:`match_schedule` in a single pass over ``rows``, which may therefore be a stream."""
    dated = rows.withColumn("service_date", parse_yyyymmdd(F.col("start_date"))).alias("r")
    t = timetable.alias("t")
    same = [F.col(f"r.{c}") == F.col(f"t.{c}") for c in ("source", "trip_id", "stop_sequence")]
    in_force = (F.col("snap_date") <= F.col("service_date")) & (F.col("next_date").isNull() | (F.col("service_date") < F.col("next_date")))
    matched = dated.join(t, [*same, in_force])
    return _with_epochs(matched.select("r.*", "t.partition_date", "sched_stop_id", "sched_route_id", "direction_id", "arrival_secs", "departure_secs"))


def arrival_delays(latest: DataFrame, lines: ScheduleInput) -> DataFrame:
    """Delay of each trip run at each stop against the snapshot in force."""
    m = match_schedule(latest, lines).where(F.col("scheduled_epoch").isNotNull() & F.col("predicted_epoch").isNotNull())
    return m.select(
        "source", F.col("sched_route_id").alias("route_id"), "trip_id", "service_date", "stop_sequence",
        F.col("sched_stop_id").alias("stop_id"),
        F.timestamp_seconds("scheduled_epoch").alias("scheduled_time"),
        F.timestamp_seconds("predicted_epoch").alias("predicted_time"),
        (F.col("predicted_epoch") - F.col("scheduled_epoch")).alias("delay_secs"),
        "direction_id", "partition_date",
    )


def on_time_performance(delays: DataFrame) -> DataFrame:
    d = F.col("delay_secs")
    return delays.groupBy("source", "route_id", "service_date").agg(
        F.count("*").alias("events"),
        F.count_if((d >= -60) & (d <= 300)).alias("on_time"),
        F.count_if(d < -60).alias("early"),
        F.count_if(d > 300).alias("late"),
        F.avg(d).alias("mean_delay_secs"),
        F.max(d).alias("max_delay_secs"),
    ).withColumn("on_time_share", F.col("on_time") / F.col("events")).select(
        "source", "route_id", "service_date", "events", "on_time", "early", "late", "on_time_share",
        "mean_delay_secs", "max_delay_secs",
    )


def trip_cancellations(tu_entities: DataFrame) -> DataFrame:
    """Distinct cancelled trips per source, route and start date."""
    runs = tu_entities.where(F.col("trip_id") != "")
    cancelled = runs.where(F.col("schedule_relationship") == 3).select(*RUN).distinct()
    routes = runs.select(*RUN, "route_id").distinct().join(cancelled, RUN, "left_semi")
    return routes.groupBy("source", "route_id", "start_date").agg(F.count_distinct("trip_id").alias("cancelled_trips"))


def unmatched_realtime_trips(tu_entities: DataFrame, lines: ScheduleInput) -> DataFrame:
    """Trip runs whose trip id is not in the schedule snapshot in force."""
    runs = (
        tu_entities.where(F.col("trip_id") != "")
        .withColumn("service_date", parse_yyyymmdd(F.col("start_date")))
        .where(F.col("service_date").isNotNull())
        .groupBy(*RUN, "service_date")
        .agg(F.max("schedule_relationship").alias("max_schedule_relationship"),
             F.count_distinct("payload_id").alias("payloads"))
    )
    in_force = snapshot_for_dates(lines, runs)
    known = sch.trips(lines).select(*sch.SNAPSHOT, "trip_id").distinct().join(in_force, sch.SNAPSHOT).select(
        "source", "service_date", "trip_id"
    )
    return runs.join(known, ["source", "service_date", "trip_id"], "left_anti").select(
        *RUN, "max_schedule_relationship", "payloads"
    )


def stop_segment_travel_times(latest: DataFrame) -> DataFrame:
    """Predicted travel time between consecutive stops per segment and local hour."""
    w = Window.partitionBy(*RUN).orderBy("stop_sequence")
    seg = (
        latest.withColumn("to_stop_id", F.lead("stop_id").over(w))
        .withColumn("next_arrival", F.lead("arrival_time").over(w))
        .where(F.col("departure_time").isNotNull() & F.col("next_arrival").isNotNull()
               & F.col("stop_id").isNotNull() & F.col("to_stop_id").isNotNull())
        .select("source", F.col("stop_id").alias("from_stop_id"), "to_stop_id",
                local_hour_of_epoch(F.col("departure_time")).alias("hour"),
                (F.col("next_arrival") - F.col("departure_time")).alias("travel_secs"))
    )
    return seg.groupBy("source", "from_stop_id", "to_stop_id", "hour").agg(
        F.count("*").alias("segments"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY travel_secs)").alias("median_secs"),
        F.min("travel_secs").alias("min_secs"),
        F.max("travel_secs").alias("max_secs"),
    ).withColumn("median_secs", F.col("median_secs").cast("bigint"))


def stop_dwell_times(latest: DataFrame) -> DataFrame:
    rows = latest.where(F.col("arrival_time").isNotNull() & F.col("departure_time").isNotNull() & F.col("stop_id").isNotNull())
    dwell = F.col("departure_time") - F.col("arrival_time")
    return rows.groupBy("source", "stop_id", local_hour_of_epoch(F.col("arrival_time")).alias("hour")).agg(
        F.count("*").alias("events"), F.avg(dwell).alias("mean_dwell_secs"), F.max(dwell).alias("max_dwell_secs"),
        F.count_if(dwell < 0).alias("negative_dwells"),
    )


def bunching_events(delays: DataFrame) -> DataFrame:
    """Vehicles predicted under two minutes apart where the schedule spaces them five or more."""
    w = Window.partitionBy("source", "route_id", "direction_id", "stop_id", "service_date").orderBy("predicted_time", "trip_id")
    p, s = F.unix_seconds("predicted_time"), F.unix_seconds("scheduled_time")
    return (
        delays.withColumn("previous_trip_id", F.lag("trip_id").over(w))
        .withColumn("gap_secs", p - F.lag(p).over(w))
        .withColumn("scheduled_gap_secs", s - F.lag(s).over(w))
        .where((F.col("gap_secs") < 120) & (F.col("scheduled_gap_secs") >= 300))
        .select("source", "route_id", "direction_id", "stop_id", "service_date", "trip_id", "previous_trip_id",
                "gap_secs", "scheduled_gap_secs")
    )


def trip_runtime_vs_schedule(delays: DataFrame) -> DataFrame:
    p, s = F.unix_seconds("predicted_time"), F.unix_seconds("scheduled_time")
    return delays.groupBy("source", "trip_id", "service_date").agg(
        F.min("route_id").alias("route_id"), F.count("*").alias("stops"),
        (F.max(p) - F.min(p)).alias("predicted_runtime_secs"),
        (F.max(s) - F.min(s)).alias("scheduled_runtime_secs"),
    ).where(F.col("stops") >= 2).withColumn(
        "excess_secs", F.col("predicted_runtime_secs") - F.col("scheduled_runtime_secs")
    )


def top_delayed_stops(delays: DataFrame, k: int = 10, min_events: int = 20) -> DataFrame:
    per_stop = delays.groupBy("source", "stop_id").agg(
        F.count("*").alias("events"), F.avg("delay_secs").alias("mean_delay_secs")
    ).where(F.col("events") >= min_events)
    w = Window.partitionBy("source").orderBy(F.col("mean_delay_secs").desc(), F.col("stop_id").asc())
    return per_stop.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "source", "rank", "stop_id", "events", "mean_delay_secs"
    )


def route_day_delay_anomalies(otp: DataFrame) -> DataFrame:
    """Route-days more than two standard deviations from the route's other days.

    The moments of the days before and of the days after are merged, so a route whose
    other days are all equal has a deviation of exactly 0 and is never flagged.
    """
    x = F.col("mean_delay_secs")
    days = Window.partitionBy("source", "route_id").orderBy("service_date")
    sides = {"a": days.rowsBetween(Window.unboundedPreceding, -1), "b": days.rowsBetween(1, Window.unboundedFollowing)}
    j = otp
    for side, rows in sides.items():
        j = j.withColumns({
            f"n_{side}": F.count(x).over(rows), f"mean_{side}": F.coalesce(F.avg(x).over(rows), F.lit(0.0)),
            f"var_{side}": F.coalesce(F.var_pop(x).over(rows), F.lit(0.0)),
        })
    n_a, n_b, m = F.col("n_a"), F.col("n_b"), F.col("n_a") + F.col("n_b")
    j = j.where(m >= 2)
    mean_o = (n_a * F.col("mean_a") + n_b * F.col("mean_b")) / m
    apart = F.col("mean_a") - F.col("mean_b")
    var_o = (n_a * F.col("var_a") + n_b * F.col("var_b") + apart * apart * n_a * n_b / m) / (m - 1)
    out = j.select(
        "source", "route_id", "service_date", "mean_delay_secs",
        mean_o.alias("baseline_mean"), F.sqrt(F.greatest(var_o, F.lit(0.0))).alias("baseline_std"),
    ).withColumn("z", (F.col("mean_delay_secs") - F.col("baseline_mean")) / F.col("baseline_std"))
    return out.where((F.col("baseline_std") > 1e-9) & (F.abs("z") > 2))


# ---------------------------------------------------------------------------
# Vehicles
# ---------------------------------------------------------------------------

def vehicle_latest_position(vehicles: DataFrame) -> DataFrame:
    """Latest position of each vehicle by its own report time (NULL times lowest)."""
    rows = vehicles.where(
        F.col("vehicle_id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    )
    order = F.struct("timestamp", "fetched_at", "payload_id", (-F.col("entity_index")).alias("e"))
    picked = F.struct("trip_id", "route_id", "latitude", "longitude", "bearing", "speed", "timestamp", "fetched_at")
    return rows.groupBy("source", "vehicle_id").agg(F.max_by(picked, order).alias("p")).select(
        "source", "vehicle_id", "p.trip_id", "p.route_id", "p.latitude", "p.longitude", "p.bearing", "p.speed",
        F.timestamp_seconds("p.timestamp").alias("report_time"), "p.fetched_at",
    )


def vehicle_position_track(vehicles: DataFrame) -> DataFrame:
    """One point per vehicle and report time, from its first observation."""
    rows = vehicles.where(
        F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull()
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    order = F.struct("fetched_at", "payload_id", "entity_index")
    picked = F.struct("trip_id", "route_id", "latitude", "longitude", "bearing", "speed")
    return rows.groupBy("source", "vehicle_id", F.timestamp_seconds("timestamp").alias("ts")).agg(
        F.min_by(picked, order).alias("p")
    ).select("source", "vehicle_id", "ts", "p.*")


def fleet_in_service_hourly(track: DataFrame) -> DataFrame:
    return track.groupBy("source", utc_hour(F.col("ts")).alias("hour")).agg(
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count_distinct(F.when(F.col("trip_id").isNotNull(), F.col("vehicle_id"))).alias("vehicles_on_trip"),
        F.count("*").alias("points"),
    )


def gps_jump_outliers(track: DataFrame, max_speed: float = 50.0) -> DataFrame:
    """Points at (0, 0) and points implying more than ``max_speed`` m/s from the previous one."""
    null_island = (F.col("latitude") == 0) & (F.col("longitude") == 0)
    islands = track.where(null_island).select(
        "source", "vehicle_id", "ts", "latitude", "longitude",
        F.lit(None).cast("double").alias("implied_speed"), F.lit("null_island").alias("reason"),
    )
    points = track.where(~null_island).select("source", "vehicle_id", "ts", "latitude", "longitude")
    seq = with_previous(points, ["source", "vehicle_id"], ["ts"], ["ts", "latitude", "longitude"],
                        bucket=F.floor(F.unix_seconds("ts") / 86400))
    speed = haversine_m(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude")) / (
        F.unix_seconds("ts") - F.unix_seconds("prev_ts")
    )
    jumps = seq.where(F.col("prev_ts").isNotNull()).withColumn("implied_speed", speed).where(
        F.col("implied_speed") > max_speed
    ).select("source", "vehicle_id", "ts", "latitude", "longitude", "implied_speed", F.lit("jump").alias("reason"))
    return islands.unionByName(jumps)


def vehicle_sessions(track: DataFrame, gap_secs: int = 1200) -> DataFrame:
    """Service sessions: runs of reports with no silence longer than ``gap_secs``."""
    pts = track.select("source", "vehicle_id", "ts", "trip_id")
    seq = with_previous(pts, ["source", "vehicle_id"], ["ts"], ["ts"], bucket=F.floor(F.unix_seconds("ts") / 86400))
    starts = seq.withColumn(
        "is_start", F.col("prev_ts").isNull() | (F.unix_seconds("ts") - F.unix_seconds("prev_ts") > gap_secs)
    )
    # session start = the latest start at or before each point; found per day
    # bucket and carried across buckets like the previous point
    marked = starts.withColumn("start_ts", F.when(F.col("is_start"), F.col("ts")))
    w = Window.partitionBy("source", "vehicle_id", F.floor(F.unix_seconds("ts") / 86400)).orderBy("ts").rowsBetween(
        Window.unboundedPreceding, 0
    )
    marked = marked.withColumn("bucket", F.floor(F.unix_seconds("ts") / 86400)).withColumn(
        "start_in_bucket", F.max("start_ts").over(w)
    )
    bucket_last = marked.groupBy("source", "vehicle_id", "bucket").agg(F.max("start_ts").alias("last_start"))
    carry_w = Window.partitionBy("source", "vehicle_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = bucket_last.withColumn("carried", F.max("last_start").over(carry_w)).select(
        "source", "vehicle_id", "bucket", "carried"
    )
    sessions = marked.join(carry, ["source", "vehicle_id", "bucket"]).withColumn(
        "session_start", F.coalesce("start_in_bucket", "carried")
    )
    return sessions.groupBy("source", "vehicle_id", "session_start").agg(
        F.max("ts").alias("session_end"), F.count("*").alias("points"), F.count_distinct("trip_id").alias("trips")
    )


def approx_distinct_vehicles(vehicles: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = vehicles.where(F.col("vehicle_id").isNotNull() & F.col("route_id").isNotNull())
    return rows.groupBy("source", "route_id", local_date(F.col("fetched_at")).alias("day")).agg(
        F.approx_count_distinct("vehicle_id", rsd).alias("vehicles")
    )


def approx_delay_quantiles(delays: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("delay_secs", [0.5, 0.9, 0.99], accuracy)
    return delays.groupBy("source", "route_id").agg(F.count("*").alias("events"), q.alias("q")).select(
        "source", "route_id", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


# ---------------------------------------------------------------------------
# Alerts
# ---------------------------------------------------------------------------

def alert_history(alerts: DataFrame) -> DataFrame:
    """Per alert: first and last publication, snapshots, latest texts and named routes.

    ``alerts`` are projected alerts (before the informed-entity explode) with
    ``source``.
    """
    rows = alerts.where(F.col("entity_id").isNotNull())
    order = F.struct("fetched_at", "payload_id", (-F.col("entity_index")).alias("e"))
    latest = F.struct("header", "description", "severity", "cause", "effect")
    routes = F.filter(F.transform("informed_entity", lambda s: F.coalesce(s["route_id"], F.lit(""))), lambda r: r != "")
    return rows.groupBy("source", "entity_id").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.count_distinct("payload_id").alias("snapshots"),
        F.max_by(latest, order).alias("l"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(routes)))).alias("routes"),
    ).select("source", "entity_id", "first_seen", "last_seen", "snapshots", "l.*", "routes")


def route_alert_days(alert_rows: DataFrame) -> DataFrame:
    rows = alert_rows.where(F.col("route_id").isNotNull() & (F.col("route_id") != "") & F.col("start").isNotNull())
    return rows.groupBy("source", "route_id", local_date(F.col("fetched_at")).alias("day")).agg(
        F.count_distinct("entity_id").alias("alerts"), F.count_distinct("payload_id").alias("payloads")
    )


def first_seen_alerts(alerts: DataFrame) -> DataFrame:
    """Each alert's first publication: earliest fetch, least payload_id on ties."""
    rows = alerts.where(F.col("entity_id").isNotNull())
    order = F.struct("fetched_at", "payload_id", "entity_index")
    return rows.groupBy("source", "entity_id").agg(
        F.min_by(F.struct("fetched_at", "payload_id", "header", "severity"), order).alias("f")
    ).select("source", "entity_id", F.col("f.fetched_at").alias("first_seen"), "f.payload_id", "f.header", "f.severity")


def daily_punctuality(otp: DataFrame) -> DataFrame:
    return otp.groupBy("source", "service_date").agg(
        F.sum("events").alias("events"), F.sum("on_time").alias("on_time"),
        (F.sum(F.col("mean_delay_secs") * F.col("events")) / F.sum("events")).alias("mean_delay_secs"),
    ).withColumn("on_time_share", F.col("on_time") / F.col("events")).drop("on_time")


def regional_weather(wide: DataFrame) -> DataFrame:
    return wide.groupBy(F.col("date").alias("service_date")).agg(
        F.avg("prcp").alias("region_prcp"), F.avg("snow").alias("region_snow"), F.avg("tmax").alias("region_tmax")
    )


def delay_by_weather_day(otp: DataFrame, wide: DataFrame) -> DataFrame:
    return daily_punctuality(otp).join(regional_weather(wide), "service_date", "left").select(
        "source", "service_date", "events", "on_time_share", "mean_delay_secs", "region_prcp", "region_snow", "region_tmax"
    )


def weather_delay_regression(days: DataFrame) -> DataFrame:
    """Per-source least squares of daily mean delay on precipitation and snowfall.

    Solved from centred second moments (numerically stable built-in
    aggregates) with the 2x2 normal equations of the slopes.
    """
    rows = days.where(F.col("mean_delay_secs").isNotNull() & F.col("region_prcp").isNotNull() & F.col("region_snow").isNotNull())
    y, a, b = F.col("mean_delay_secs"), F.col("region_prcp"), F.col("region_snow")
    m = rows.groupBy("source").agg(
        F.count("*").alias("days"),
        F.avg(y).alias("my"), F.avg(a).alias("ma"), F.avg(b).alias("mb"),
        F.var_pop(a).alias("saa"), F.var_pop(b).alias("sbb"), F.covar_pop(a, b).alias("sab"),
        F.covar_pop(a, y).alias("say"), F.covar_pop(b, y).alias("sby"), F.var_pop(y).alias("syy"),
    )
    det = F.col("saa") * F.col("sbb") - F.col("sab") * F.col("sab")
    scale = F.col("saa") * F.col("sbb")
    ok = (F.col("days") >= 4) & (F.col("saa") > 0) & (F.col("sbb") > 0) & (det > F.lit(1e-10) * scale)
    pa = (F.col("sbb") * F.col("say") - F.col("sab") * F.col("sby")) / det
    pb = (F.col("saa") * F.col("sby") - F.col("sab") * F.col("say")) / det
    out = m.select(
        "source", "days",
        F.when(ok, F.col("my") - pa * F.col("ma") - pb * F.col("mb")).alias("intercept"),
        F.when(ok, pa).alias("prcp_coef"), F.when(ok, pb).alias("snow_coef"),
        F.when(ok & (F.col("syy") > 0), 1 - (F.col("syy") - pa * F.col("say") - pb * F.col("sby")) / F.col("syy")).alias("r2"),
    )
    return out


# ---------------------------------------------------------------------------
# Schedule against realtime coverage
# ---------------------------------------------------------------------------

def ghost_trips(lines: ScheduleInput, tu_entities: DataFrame, polls: DataFrame, from_date, to_date) -> DataFrame:
    """Running trips never reported in realtime although polled during their window.

    ``polls`` hold ``source, fetched_at`` of valid trip-update payloads with
    at least one trip_update entity.  Polls inside each trip's window are
    counted with an ordered running count, not by pairing polls with trips.
    """
    run = sch.running_trips(lines, from_date, to_date)
    spans = sch.trip_spans(lines).select(*sch.SNAPSHOT, "trip_id", "first_secs", "last_secs").where(
        F.col("first_secs").isNotNull()
    )
    start = service_day_start_epoch(F.col("service_date"))
    trips = run.join(spans, [*sch.SNAPSHOT, "trip_id"]).select(
        "source", "route_id", "trip_id", "service_date",
        (start + F.col("first_secs")).alias("lo"), (start + F.col("last_secs")).alias("hi"),
    ).distinct()
    reported = tu_entities.where(F.col("trip_id") != "").select(
        "source", "trip_id", F.col("start_date")
    ).distinct()
    unreported = trips.withColumn("start_date", F.date_format("service_date", "yyyyMMdd")).join(
        reported, ["source", "trip_id", "start_date"], "left_anti"
    ).drop("start_date")
    events = polls.select("source", F.unix_seconds("fetched_at").alias("t"))
    counted = count_in_ranges(events, ["source"], "t", unreported, ["source", "route_id", "trip_id", "service_date"], "lo", "hi")
    return counted.where(F.col("count") > 0).select(
        "source", "route_id", "trip_id", "service_date",
        F.timestamp_seconds("lo").alias("window_start"), F.timestamp_seconds("hi").alias("window_end"),
        F.col("count").alias("polls"),
    )


def alert_affected_departures(alert_rows: DataFrame, latest_payloads: DataFrame, lines: ScheduleInput,
                              from_date, to_date) -> DataFrame:
    """Scheduled departures under an alert in force, per alert and service date.

    ``alert_rows`` are bronze alert rows with ``source``; ``latest_payloads``
    name each alert's latest payload (``source, entity_id, payload_id``).
    Stop selectors join departures on the stop, route-only selectors on the
    route, so no departure is paired with an unrelated alert.
    """
    rows = alert_rows.join(latest_payloads, ["source", "entity_id", "payload_id"], "left_semi").where(
        F.col("start").isNotNull()
    ).select("source", "entity_id", "start", "end", "route_id", "stop_id")
    deps = sch.departures(lines, from_date, to_date).select(
        "source", "service_date", "trip_id", "stop_id", F.col("route_id").alias("dep_route"),
        (service_day_start_epoch(F.col("service_date")) + F.col("departure_secs")).alias("epoch"),
    ).where(F.col("epoch").isNotNull())
    by_stop = rows.where(F.col("stop_id").isNotNull() & (F.col("stop_id") != "")).join(deps, ["source", "stop_id"]).where(
        (F.col("route_id") == "") | (F.col("route_id") == F.col("dep_route"))
    )
    by_route = rows.where((F.col("stop_id") == "") & (F.col("route_id") != "")).drop("stop_id").join(
        deps, (rows["source"] == deps["source"]) & (F.col("route_id") == F.col("dep_route"))
    ).select(rows["source"], "entity_id", "start", "end", "route_id", "service_date", "trip_id", deps["stop_id"],
             "dep_route", "epoch")
    cols = ["source", "entity_id", "start", "end", "service_date", "trip_id", "stop_id", "dep_route", "epoch"]
    hits = by_stop.select(*cols).unionByName(by_route.select(*cols)).where(
        (F.col("start") <= F.col("epoch")) & ((F.col("end") == 0) | (F.col("epoch") <= F.col("end")))
    ).select("source", "entity_id", "service_date", "trip_id", "stop_id", "dep_route").distinct()
    return hits.groupBy("source", "entity_id", "service_date").agg(
        F.count("*").alias("departures"),
        F.count_distinct("stop_id").alias("stops"),
        F.count_distinct("dep_route").alias("routes"),
    )
