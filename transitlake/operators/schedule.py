"""Schedule (GTFS) operators over landed file lines.

Inputs are the lines of ``gtfs/<source>/GTFS<yyyyMMdd>/<table>.txt`` files.
Every snapshot is a full copy of one operator's schedule, so most operators
are keyed by ``(source, partition_date)`` and joins between tables always
stay inside one snapshot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.csvline import raw_field_at
from transitlake.functions.timefn import parse_yyyymmdd
from transitlake.functions.csvline import csv_record
from transitlake.session import materialize
from transitlake.functions.text import number
from transitlake.sources.file_lines import GTFS_TABLES, csv_records, gtfs_files

SNAPSHOT = ["source", "partition_date"]

WEEKDAY_COLUMNS = ["sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday"]


class StagedSchedule:
    """Parsed records of some schedule tables, written once to the shared
    checkpoint folder, and the list of all landed table files.

    Queries that read several schedule tables parse the raw lines once
    through :func:`stage` and hand this object to the operators below, which
    accept it wherever they accept raw lines.
    """

    def __init__(self, records: DataFrame, files: DataFrame, tables: tuple[str, ...]):
        self.records = records
        self.files = files
        self.tables = tables


ScheduleInput = DataFrame | StagedSchedule


def stage(lines: DataFrame, tables=GTFS_TABLES, used: Callable[[StagedSchedule], DataFrame] | None = None) -> StagedSchedule:
    """Parse the chosen schedule tables of ``lines`` once and write the result.

    ``used`` names the snapshots that the query reads, given the list of all landed files; the files of others
    are not parsed.  The records are stored without their name-to-field map, which is rebuilt
    from ``header`` and ``fields`` by the few readers that need it.
    """
    tables = tuple(tables)
    # the listing only needs file paths, which the scan prunes to
    listing = materialize(gtfs_files(lines).select("file_path", *SNAPSHOT, "table_name").distinct(), "schedule-files")
    if used is not None:
        lines = of_snapshots(lines, used(StagedSchedule(listing, listing, ())))
    chosen = gtfs_files(lines).where(F.col("table_name").isin(*tables))
    records = materialize(csv_records(chosen).drop("record"), "schedule-records")
    return StagedSchedule(records.withColumn("record", csv_record(F.col("header"), F.col("fields"))), listing, tables)


def of_snapshots(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """Raw lines of the ``chosen`` snapshots' table files.

    The short list of snapshots is written first, so its size is known and the lines stay where they are.
    """
    chosen = materialize(chosen.select(*SNAPSHOT).distinct(), "chosen-snapshots")
    return gtfs_files(lines).join(chosen, SNAPSHOT, "left_semi").select("file_path", "line_number", "line")


def latest_snapshots(lines: ScheduleInput) -> DataFrame:
    """Each source's latest snapshot, by ``partition_date`` text."""
    return snapshots(lines).groupBy("source").agg(F.max("partition_date").alias("partition_date"))


def schedule_records(lines, tables=GTFS_TABLES) -> DataFrame:
    """Records of the chosen schedule tables, one row per data line.

    Columns: ``table_name, source, partition_date, file_path, line_number,
    header, fields, record``.
    ``lines`` are raw landed lines or a :class:`StagedSchedule`.
    """
    if isinstance(lines, StagedSchedule):
        missing = set(tables) - set(lines.tables)
        if missing:
            raise ValueError(f"schedule tables {sorted(missing)} were not staged")
        recs = lines.records
        if set(tables) != set(lines.tables):
            recs = recs.where(F.col("table_name").isin(*tables))
        return recs
    files = gtfs_files(lines)
    if tuple(tables) != tuple(GTFS_TABLES):
        files = files.where(F.col("table_name").isin(*tables))
    return csv_records(files)


def table_files(lines) -> DataFrame:
    """``file_path, source, partition_date, table_name`` of every landed table file."""
    if isinstance(lines, StagedSchedule):
        return lines.files
    return gtfs_files(lines).select("file_path", *SNAPSHOT, "table_name").distinct()


def columns(recs: DataFrame, names: list[str], keep: list[str] | None = None, trim: bool = True) -> DataFrame:
    """Named columns of parsed records, unquoted, empty as NULL, trimmed.

    Fields are taken by header position in one projection and cleaned in
    the next, so no expression is repeated per use.
    """
    keep = list(keep or [])
    raw = recs.select(*keep, *[raw_field_at(F.col("header"), F.col("fields"), n).alias(f"_raw_{i}")
                              for i, n in enumerate(names)])
    out = []
    for i, n in enumerate(names):
        v = F.nullif(F.col(f"_raw_{i}"), F.lit(""))
        out.append((F.trim(v) if trim else v).alias(n))
    return raw.select(*keep, *out)


def field(name: str) -> Column:
    """A record field with surrounding spaces trimmed (from the record map)."""
    return F.trim(F.col("record")[name])


def table(lines: ScheduleInput, name: str, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """Trimmed text columns of one schedule table, per snapshot."""
    return columns(schedule_records(lines, (name,)), cols, keep=[*SNAPSHOT, *(keep or [])])


def snapshots(lines) -> DataFrame:
    """``source, partition_date`` of every snapshot with at least one table file."""
    return table_files(lines).select(*SNAPSHOT).distinct()


def table_presence(lines) -> DataFrame:
    """``source, partition_date, table_name`` for every table file a snapshot has."""
    return table_files(lines).select(*SNAPSHOT, "table_name").distinct()


# ---------------------------------------------------------------------------
# Typed tables
# ---------------------------------------------------------------------------

TIME_PATTERN = r"^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$"


def gtfs_seconds(text: Column) -> Column:
    """``H:MM:SS`` or ``HH:MM:SS`` (hours may pass 23) as seconds; else NULL."""
    parts = F.when(text.rlike(TIME_PATTERN), F.split(text, ":"))
    return F.aggregate(parts, F.lit(0), lambda acc, p: acc * 60 + p.cast("int"))


def integer(text: Column) -> Column:
    """Integer value of (trimmed) text, NULL when it is not an integer."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def typed_stop_times(lines: ScheduleInput) -> DataFrame:
    """Stop times with integer sequence and times in seconds after service-day start.

    Records equal in every output column collapse to one row.
    """
    text = table(lines, "stop_times", ["trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time"])
    return text.select(
        *SNAPSHOT, "trip_id", integer(F.col("stop_sequence")).alias("stop_sequence"), "stop_id",
        gtfs_seconds(F.col("arrival_time")).alias("arrival_secs"),
        gtfs_seconds(F.col("departure_time")).alias("departure_secs"),
    ).distinct()


def trips(lines: ScheduleInput) -> DataFrame:
    return table(lines, "trips", ["trip_id", "route_id", "service_id", "direction_id"])


# ---------------------------------------------------------------------------
# Service calendar
# ---------------------------------------------------------------------------

def service_dates(lines: ScheduleInput) -> DataFrame:
    """Dates on which each service of each snapshot runs.

    A calendar row runs on the weekdays it flags between its start and end
    dates, unless an exception of type 2 removes the date; an exception of
    type 1 adds a date with or without a calendar row.
    """
    cal = table(lines, "calendar", ["service_id", "start_date", "end_date", *WEEKDAY_COLUMNS])
    start, end = parse_yyyymmdd(F.col("start_date")), parse_yyyymmdd(F.col("end_date"))
    by_calendar = (
        cal.where(start.isNotNull() & end.isNotNull() & (start <= end))
        .select(*SNAPSHOT, "service_id", *WEEKDAY_COLUMNS,
                F.explode(F.sequence(start, end)).alias("service_date"))
        .where(F.element_at(F.array(*[F.col(c) for c in WEEKDAY_COLUMNS]), F.dayofweek("service_date")) == "1")
        .select(*SNAPSHOT, "service_id", "service_date")
    )
    exc = table(lines, "calendar_dates", ["service_id", "date", "exception_type"]).select(
        *SNAPSHOT, "service_id", parse_yyyymmdd(F.col("date")).alias("service_date"), "exception_type"
    ).where(F.col("service_date").isNotNull())
    removed = exc.where(F.col("exception_type") == "2").select(*SNAPSHOT, "service_id", "service_date")
    added = exc.where(F.col("exception_type") == "1").select(*SNAPSHOT, "service_id", "service_date")
    keys = [*SNAPSHOT, "service_id", "service_date"]
    return by_calendar.join(removed, keys, "left_anti").unionByName(added).distinct()


def _as_date(d) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def version_in_force(lines: ScheduleInput, from_date, to_date) -> DataFrame:
    """``source, service_date, partition_date``: the latest snapshot dated on or
    before each date of ``[from_date, to_date]``.

    Each snapshot covers the dates up to the day before the next one, so the
    range is expanded per snapshot with no join.  Snapshots whose folder date
    is not a valid ``yyyyMMdd`` are ignored.
    """
    snaps = snapshots(lines).withColumn("snap_date", parse_yyyymmdd(F.col("partition_date"))).where(
        F.col("snap_date").isNotNull()
    )
    w = Window.partitionBy("source").orderBy("snap_date", "partition_date")
    lo, hi = _as_date(from_date), _as_date(to_date)
    spans = snaps.withColumn("next_date", F.lead("snap_date").over(w)).select(
        "source", "partition_date",
        F.greatest(F.col("snap_date"), lo).alias("first_day"),
        F.least(F.coalesce(F.date_sub("next_date", 1), hi), hi).alias("last_day"),
    )
    return spans.where(F.col("first_day") <= F.col("last_day")).select(
        "source", F.explode(F.sequence("first_day", "last_day")).alias("service_date"), "partition_date"
    )


def running_trips(lines: ScheduleInput, from_date, to_date) -> DataFrame:
    """Trips of the snapshot in force that run on each date of the range.

    Columns: ``source, partition_date, service_date, trip_id, route_id,
    direction_id, service_id``.
    """
    in_force = version_in_force(lines, from_date, to_date)
    services = service_dates(lines).join(in_force, [*SNAPSHOT, "service_date"])
    return trips(lines).join(services, [*SNAPSHOT, "service_id"]).select(
        *SNAPSHOT, "service_date", "trip_id", "route_id", "direction_id", "service_id"
    )


def trip_stop_times(lines: ScheduleInput) -> DataFrame:
    """Typed stop times with ``is_last``: the row holds its trip's greatest stop_sequence."""
    st = typed_stop_times(lines)
    w = Window.partitionBy(*SNAPSHOT, "trip_id")
    return st.withColumn("is_last", F.col("stop_sequence") == F.max("stop_sequence").over(w))


def departures(lines: ScheduleInput, from_date, to_date) -> DataFrame:
    """Scheduled departures: stop times of running trips except each trip's last stop.

    Columns: ``source, partition_date, service_date, trip_id, route_id,
    direction_id, stop_id, stop_sequence, arrival_secs, departure_secs``.
    """
    run = running_trips(lines, from_date, to_date).drop("service_id").distinct()
    st = trip_stop_times(lines).where(~F.coalesce(F.col("is_last"), F.lit(False))).drop("is_last")
    return st.join(run, [*SNAPSHOT, "trip_id"])


def trip_departures(lines: ScheduleInput, from_date, to_date) -> DataFrame:
    """:func:`departures` with one row for each, also if its trip is listed under several routes; the least one stays."""
    run = running_trips(lines, from_date, to_date).groupBy(*SNAPSHOT, "service_date", "trip_id").agg(F.min("route_id").alias("route_id"))
    st = trip_stop_times(lines).where(~F.coalesce(F.col("is_last"), F.lit(False))).drop("is_last")
    return st.join(run, [*SNAPSHOT, "trip_id"])


def stop_departures_per_day(lines: ScheduleInput, from_date, to_date) -> DataFrame:
    deps = trip_departures(lines, from_date, to_date)
    return deps.groupBy("stop_id", "service_date").agg(
        F.count("*").alias("departures"),
        F.count_distinct("source").alias("sources"),
        F.min("departure_secs").alias("first_departure_secs"),
        F.max("departure_secs").alias("last_departure_secs"),
    )


def scheduled_trips_per_day(lines: ScheduleInput, from_date, to_date) -> DataFrame:
    return running_trips(lines, from_date, to_date).groupBy("source", "route_id", "service_date").agg(
        F.count_distinct("trip_id").alias("trips")
    )


def scheduled_headways(lines: ScheduleInput, from_date, to_date) -> DataFrame:
    """Gap to the previous departure of the same route and direction at the stop."""
    deps = departures(lines, from_date, to_date).where(F.col("departure_secs").isNotNull())
    w = Window.partitionBy("source", "route_id", "direction_id", "stop_id", "service_date").orderBy(
        "departure_secs", "trip_id"
    )
    return (
        deps.withColumn("prev", F.lag("departure_secs").over(w))
        .where(F.col("prev").isNotNull())
        .select("source", "route_id", "direction_id", "stop_id", "service_date", "trip_id", "departure_secs",
                (F.col("departure_secs") - F.col("prev")).alias("headway_secs"))
    )


def trip_spans(lines: ScheduleInput) -> DataFrame:
    st = typed_stop_times(lines)
    routes = trips(lines).groupBy(*SNAPSHOT, "trip_id").agg(F.min("route_id").alias("route_id"))
    spans = st.groupBy(*SNAPSHOT, "trip_id").agg(
        F.count("*").alias("stops"),
        F.least(F.min("arrival_secs"), F.min("departure_secs")).alias("first_secs"),
        F.greatest(F.max("arrival_secs"), F.max("departure_secs")).alias("last_secs"),
    )
    return spans.join(routes, [*SNAPSHOT, "trip_id"], "left").select(
        *SNAPSHOT, "trip_id", "route_id", "stops", "first_secs", "last_secs",
        (F.col("last_secs") - F.col("first_secs")).alias("duration_secs"),
    )


# ---------------------------------------------------------------------------
# Snapshot comparison and history
# ---------------------------------------------------------------------------

DIFF_KINDS = {"stop": ("stops", "stop_id"), "route": ("routes", "route_id"), "trip": ("trips", "trip_id")}


def snapshot_pairs(lines: ScheduleInput) -> DataFrame:
    """Each snapshot with its source's previous one, by partition_date text."""
    w = Window.partitionBy("source").orderBy("partition_date")
    return snapshots(lines).withColumn("previous_date", F.lag("partition_date").over(w)).where(
        F.col("previous_date").isNotNull()
    )


def schedule_snapshot_diff(lines: ScheduleInput) -> DataFrame:
    """Ids added, removed or changed between consecutive snapshots of a source.

    An id changed when its sets of distinct value tuples, over the columns
    both snapshots' headers share, differ.
    """
    pairs = snapshot_pairs(lines)
    recs = schedule_records(lines, tuple(t for t, _ in DIFF_KINDS.values()))
    kind_of = F.create_map(*[x for k, (t, _) in DIFF_KINDS.items() for x in (F.lit(t), F.lit(k))])
    id_of = F.coalesce(*[F.when(F.col("table_name") == t, F.trim(F.col("record")[c])) for t, c in DIFF_KINDS.values()])
    recs = recs.select(*SNAPSHOT, kind_of[F.col("table_name")].alias("kind"), id_of.alias("id"), "header", "record")
    headers = recs.groupBy(*SNAPSHOT, "kind").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("header")))).alias("cols"))
    kinds = F.array(*[F.lit(k) for k in DIFF_KINDS])
    # shared columns of every (snapshot, previous, kind); a missing file shares none
    shared = (
        pairs.select("*", F.explode(kinds).alias("kind"))
        .join(headers.withColumnRenamed("cols", "cur_cols"), [*SNAPSHOT, "kind"], "left")
        .join(headers.select("source", F.col("partition_date").alias("previous_date"), "kind",
                             F.col("cols").alias("prev_cols")), ["source", "previous_date", "kind"], "left")
        .select(*SNAPSHOT, "previous_date", "kind",
                F.array_sort(F.array_intersect(F.coalesce("cur_cols", F.array()), F.coalesce("prev_cols", F.array()))).alias("cols"))
    )
    keyed = recs.where(F.col("id").isNotNull())

    cur = keyed.join(shared, [*SNAPSHOT, "kind"]).select(
        "source", "partition_date", "previous_date", "kind", "id",
        F.transform("cols", lambda c: F.trim(F.col("record")[c])).alias("t"),
    )
    prev = keyed.withColumnRenamed("partition_date", "previous_date").join(
        shared, ["source", "previous_date", "kind"]
    ).select(
        "source", "partition_date", "previous_date", "kind", "id",
        F.transform("cols", lambda c: F.trim(F.col("record")[c])).alias("t"),
    )
    keys = ["source", "partition_date", "previous_date", "kind", "id"]
    cur_sets = cur.groupBy(*keys).agg(F.array_sort(F.collect_set("t")).alias("cur_t"))
    prev_sets = prev.groupBy(*keys).agg(F.array_sort(F.collect_set("t")).alias("prev_t"))
    both = cur_sets.join(prev_sets, keys, "full_outer")
    change = (
        F.when(F.col("prev_t").isNull(), F.lit("added"))
        .when(F.col("cur_t").isNull(), F.lit("removed"))
        .when(~F.col("cur_t").eqNullSafe(F.col("prev_t")), F.lit("changed"))
    )
    return both.select("source", "partition_date", "previous_date", "kind", "id", change.alias("change")).where(
        F.col("change").isNotNull()
    )


def stop_versions(lines: ScheduleInput) -> DataFrame:
    """Versioned stop dimension (type 2 history) over each source's snapshots."""
    snaps = snapshots(lines)
    w_snap = Window.partitionBy("source").orderBy("partition_date")
    ordered = snaps.withColumn("snap_idx", F.row_number().over(w_snap))
    text = table(lines, "stops", ["stop_id", "stop_name", "stop_lat", "stop_lon"])
    stops = text.select(
        *SNAPSHOT, "stop_id",
        F.struct(
            "stop_name",
            number(F.col("stop_lat")).alias("stop_lat"),
            number(F.col("stop_lon")).alias("stop_lon"),
        ).alias("attrs"),
    ).where(F.col("stop_id").isNotNull())
    per_snapshot = stops.groupBy(*SNAPSHOT, "stop_id").agg(F.min("attrs").alias("attrs")).join(ordered, SNAPSHOT)
    w = Window.partitionBy("source", "stop_id").orderBy("snap_idx")
    starts = (
        per_snapshot.withColumn("prev_idx", F.lag("snap_idx").over(w))
        .withColumn("prev_attrs", F.lag("attrs").over(w))
        .withColumn("is_start", F.col("prev_idx").isNull() | (F.col("prev_idx") != F.col("snap_idx") - 1)
                    | ~F.col("attrs").eqNullSafe(F.col("prev_attrs")))
        .withColumn("version", F.sum(F.col("is_start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    versions = starts.groupBy("source", "stop_id", "version").agg(
        F.min_by("partition_date", "snap_idx").alias("valid_from"),
        F.max("snap_idx").alias("last_idx"),
        F.min_by("attrs", "snap_idx").alias("attrs"),
    )
    following = ordered.select("source", (F.col("snap_idx") - 1).alias("last_idx"), F.col("partition_date").alias("valid_to"))
    return versions.join(following, ["source", "last_idx"], "left").select(
        "source", "stop_id", "valid_from", "valid_to",
        F.col("attrs.stop_name").alias("stop_name"), F.col("attrs.stop_lat").alias("stop_lat"),
        F.col("attrs.stop_lon").alias("stop_lon"), F.col("valid_to").isNull().alias("is_current"),
    )


# ---------------------------------------------------------------------------
# Validation
# ---------------------------------------------------------------------------

def schedule_integrity_checks(lines: ScheduleInput) -> DataFrame:
    """Broken references, repeated stop_times lines and missing files per snapshot."""
    present = table_presence(lines)
    snaps = snapshots(lines)

    def ids(name: str, col: str) -> DataFrame:
        return table(lines, name, [col]).where(F.col(col).isNotNull()).select(*SNAPSHOT, F.col(col).alias("ref")).distinct()

    def has(names: list[str]) -> DataFrame:
        return present.where(F.col("table_name").isin(*names)).select(*SNAPSHOT).distinct()

    def unknown(facts: DataFrame, col: str, refs: DataFrame, ref_tables: list[str], check: str) -> DataFrame:
        rows = facts.where(F.col(col).isNotNull()).join(has(ref_tables), SNAPSHOT, "left_semi")
        bad = rows.join(refs.withColumnRenamed("ref", col), [*SNAPSHOT, col], "left_anti")
        return bad.groupBy(*SNAPSHOT, F.col(col).alias("detail")).agg(F.count("*").alias("count")).withColumn(
            "check", F.lit(check)
        )

    st = table(lines, "stop_times", ["trip_id", "stop_id"])
    tr = table(lines, "trips", ["route_id", "service_id"])
    services = ids("calendar", "service_id").unionByName(ids("calendar_dates", "service_id")).distinct()
    checks = [
        unknown(st, "trip_id", ids("trips", "trip_id"), ["trips"], "stop_times_unknown_trip"),
        unknown(st, "stop_id", ids("stops", "stop_id"), ["stops"], "stop_times_unknown_stop"),
        unknown(tr, "route_id", ids("routes", "route_id"), ["routes"], "trips_unknown_route"),
        unknown(tr, "service_id", services, ["calendar", "calendar_dates"], "trips_unknown_service"),
    ]
    repeated = (
        columns(schedule_records(lines, ("stop_times",)), ["trip_id"], keep=[*SNAPSHOT, "file_path", "fields"])
        .groupBy(*SNAPSHOT, "file_path", "fields")
        .agg(F.count("*").alias("copies"), F.first("trip_id").alias("detail"))
        .where(F.col("copies") > 1)
        .groupBy(*SNAPSHOT, "detail")
        .agg(F.sum(F.col("copies") - 1).alias("count"))
        .withColumn("check", F.lit("stop_times_repeated_line"))
    )
    all_tables = snaps.select(*SNAPSHOT, F.explode(F.array(*[F.lit(t) for t in GTFS_TABLES])).alias("table_name"))
    missing = all_tables.join(present, [*SNAPSHOT, "table_name"], "left_anti").select(
        *SNAPSHOT, F.lit("missing_table").alias("check"), F.col("table_name").alias("detail"),
        F.lit(1).cast("bigint").alias("count"),
    )
    out = missing
    for c in [*checks, repeated]:
        out = out.unionByName(c.select(*SNAPSHOT, "check", "detail", F.col("count").cast("bigint")))
    return out


# ---------------------------------------------------------------------------
# Transfers
# ---------------------------------------------------------------------------

def running_stop_times(lines: ScheduleInput, from_date, to_date) -> DataFrame:
    """Typed stop times of running trips, with ``is_last`` and the trip's route."""
    run = running_trips(lines, from_date, to_date).drop("service_id").distinct()
    return trip_stop_times(lines).join(run, [*SNAPSHOT, "trip_id"])


# Tasks over which the arrivals at one stop are dealt, by route.
HUB_SHARES = 32


def hub_transfer_windows(lines: ScheduleInput, from_date, to_date, min_wait: int = 180, max_wait: int = 900) -> DataFrame:
    """Arrivals of one route followed within ``[min_wait, max_wait]`` seconds by a
    departure of another route at the same stop and service date.

    Routes are ``source:route_id``.  Pairs are counted as they are found and never stored.  A stop's departures are packed
    into one row for each span of time, and an arrival unpacks only the spans that its own window meets.  Stop times
    carry the list of their days, which is unfolded after counting.  Those of a busy stop are dealt by route over
    ``HUB_SHARES`` tasks, so that each pair of routes is counted within one task.
    """
    trip = [*SNAPSHOT, "trip_id"]
    # a trip listed twice on a day, with two directions, departs twice and arrives once
    listed = running_trips(lines, from_date, to_date).drop("service_id").distinct().groupBy(*trip, "route_id", "service_date").agg(
        F.count("*").alias("listed"))
    runs = listed.groupBy(*trip, "route_id", "listed").agg(F.array_sort(F.collect_list("service_date")).alias("days"))
    leaves = F.when(~F.coalesce(F.col("is_last"), F.lit(False)), F.col("departure_secs"))
    # arrivals and departures both come from these rows, so they are written once
    rows = materialize(
        trip_stop_times(lines).where("stop_id IS NOT NULL").join(runs, trip)
        .groupBy(*trip, "route_id", "listed", "stop_id", "stop_sequence", F.col("arrival_secs").alias("a"))
        .agg(F.first("days").alias("days"), F.collect_list(leaves).alias("leaving"))
        .select("stop_id", F.concat_ws(":", F.col("source"), F.coalesce(F.col("route_id"), F.lit(""))).alias("route"),
                "listed", "days", "a", "leaving"),
        "running-stop-times",
    )
    # every later step groups by these keys and more, so nothing is shuffled again
    keys = ["stop_id", "share"]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    arriving = rows.where(F.col("a").isNotNull()).withColumn("share", F.pmod(F.xxhash64("route"), F.lit(HUB_SHARES)))
    arrivals = arriving.select(*keys, F.col("route").alias("from_route"), F.col("days").alias("from_days"), "a").repartition(parts, *keys)
    span = max_wait - min_wait + 1
    departures = (
        rows.where(F.size("leaving") > 0).join(arriving.select(*keys).distinct(), "stop_id")
        .select(*keys, F.col("route").alias("to_route"), "listed", F.col("days").alias("to_days"), "leaving").repartition(parts, *keys)
        .select(*keys, "to_route", "listed", "to_days", F.explode("leaving").alias("t"))
        .groupBy(*keys, F.floor(F.col("t") / span).alias("span"))
        .agg(F.collect_list(F.struct("to_route", "t", "listed", "to_days")).alias("departures"))
    )
    near = arrivals.hint("merge").join(departures, keys).where(
        F.col("span").between(F.floor((F.col("a") + min_wait) / span), F.floor((F.col("a") + max_wait) / span))
    )
    wait = F.col("t") - F.col("a")
    routes = [*keys, "from_route", "to_route"]
    counted = (
        near.select(*keys, "from_route", "from_days", "a", F.inline("departures"))
        .where(wait.between(min_wait, max_wait) & (F.col("from_route") != F.col("to_route")))
        .groupBy(*routes, "from_days", "to_days").agg(F.sum("listed").alias("n"), F.min(wait).alias("wait"))
    )
    return (
        counted.select(*routes, F.explode(F.array_intersect("from_days", "to_days")).alias("service_date"), "n", "wait")
        .groupBy(*routes, "service_date").agg(F.sum("n").alias("transfers"), F.min("wait").cast("int").alias("best_wait_secs"))
        .select("stop_id", "service_date", "from_route", "to_route", "transfers", "best_wait_secs")
    )
