"""Schedule queries over the landed GTFS file lines ``gtfs_file_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators import network as net
from transitlake.operators import schedule as sch
from transitlake.session import shared_dir
from transitlake.sources.file_lines import file_headers, gtfs_files
from transitlake.sources.tables import read_table

# Default service-date range of the date-expanding queries: March 2025, which
# holds a schedule change and the switch to daylight time.
FROM_DATE = "2025-03-01"
TO_DATE = "2025-03-31"


def gtfs_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gtfs_file_lines")


# Tables read by the service calendar, and by queries over running trips.
CALENDAR = ("trips", "calendar", "calendar_dates")
RUNNING = ("trips", "calendar", "calendar_dates", "stop_times")


def staged_schedule(spark: SparkSession, data_dir: str, tables, from_date, to_date) -> sch.StagedSchedule:
    """The chosen schedule tables of the snapshots in force in the date range, parsed once."""
    return sch.stage(gtfs_lines(spark, data_dir), tables, lambda files: sch.version_in_force(files, from_date, to_date))


def ingest_schedule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the seven GTFS tables of every snapshot, as a name-to-field map."""
    return sch.schedule_records(gtfs_lines(spark, data_dir)).select(
        "table_name", "source", "partition_date", "file_path", "line_number", "record"
    )


def schedule_header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct headers of each GTFS table across snapshots, to spot column drift."""
    files = gtfs_files(gtfs_lines(spark, data_dir))
    headers = file_headers(files).join(
        files.select("file_path", "table_name", "partition_date").distinct(), "file_path"
    )
    return headers.groupBy("table_name", "header").agg(
        F.count("*").alias("file_count"),
        F.min("partition_date").alias("first_partition_date"),
        F.max("partition_date").alias("last_partition_date"),
    )


def typed_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return sch.typed_stop_times(gtfs_lines(spark, data_dir))


def service_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return sch.service_dates(gtfs_lines(spark, data_dir))


def schedule_version_in_force(spark: SparkSession, data_dir: str, from_date=FROM_DATE, to_date=TO_DATE) -> DataFrame:
    return sch.version_in_force(gtfs_lines(spark, data_dir), from_date, to_date)


def scheduled_trips_per_day(spark: SparkSession, data_dir: str, from_date=FROM_DATE, to_date=TO_DATE) -> DataFrame:
    return sch.scheduled_trips_per_day(staged_schedule(spark, data_dir, CALENDAR, from_date, to_date), from_date, to_date)


def stop_departures_per_day(spark: SparkSession, data_dir: str, from_date=FROM_DATE, to_date=TO_DATE) -> DataFrame:
    return sch.stop_departures_per_day(staged_schedule(spark, data_dir, RUNNING, from_date, to_date), from_date, to_date)


def scheduled_headways(spark: SparkSession, data_dir: str, from_date=FROM_DATE, to_date=TO_DATE) -> DataFrame:
    return sch.scheduled_headways(staged_schedule(spark, data_dir, RUNNING, from_date, to_date), from_date, to_date)


def trip_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return sch.trip_spans(gtfs_lines(spark, data_dir))


def schedule_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return sch.schedule_snapshot_diff(gtfs_lines(spark, data_dir))


def stop_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    return sch.stop_versions(gtfs_lines(spark, data_dir))


def schedule_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return sch.schedule_integrity_checks(sch.stage(gtfs_lines(spark, data_dir)))


def hub_transfer_windows(spark: SparkSession, data_dir: str, from_date=FROM_DATE, to_date=TO_DATE) -> DataFrame:
    return sch.hub_transfer_windows(staged_schedule(spark, data_dir, RUNNING, from_date, to_date), from_date, to_date)


def stop_network_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return net.stop_network_edges(gtfs_lines(spark, data_dir))


def stop_reachability(spark: SparkSession, data_dir: str, origin: str = "51000") -> DataFrame:
    """Hops from ``origin`` (by default the shared interchange) over the current network."""
    shared_dir(spark)
    return net.reachability(net.stop_network_edges(gtfs_lines(spark, data_dir)).checkpoint(), origin)


def stop_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    return net.connected_components(net.stop_network_edges(gtfs_lines(spark, data_dir)).checkpoint())


def stop_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    return net.pagerank(net.stop_network_edges(gtfs_lines(spark, data_dir)).checkpoint())


# Expected-result SQL (DuckDB, tables as views under their names) of the
# snapshot in force for the default date range.
SCHEDULE_VERSION_IN_FORCE_SQL = f"""
WITH parts AS (
    SELECT string_split(file_path, '/') AS p FROM gtfs_file_lines
), files AS (
    SELECT p[len(p) - 2] AS source, p[len(p) - 1] AS folder, p[len(p)] AS file_name
    FROM parts WHERE len(p) >= 3
), snaps AS (
    SELECT DISTINCT source, replace(folder, 'GTFS', '') AS partition_date
    FROM files
    WHERE starts_with(folder, 'GTFS')
      AND file_name IN ('agency.txt', 'stops.txt', 'routes.txt', 'trips.txt', 'stop_times.txt',
                        'calendar.txt', 'calendar_dates.txt')
), dated AS (
    SELECT source, partition_date, CAST(try_strptime(partition_date, '%Y%m%d') AS DATE) AS snap_date
    FROM snaps WHERE regexp_matches(partition_date, '^[0-9]{{8}}$')
), days AS (
    SELECT CAST(d AS DATE) AS service_date
    FROM generate_series(DATE '{FROM_DATE}', DATE '{TO_DATE}', INTERVAL 1 DAY) AS g(d)
)
SELECT source, service_date, arg_max(partition_date, snap_date) AS partition_date
FROM dated JOIN days ON snap_date <= service_date
WHERE snap_date IS NOT NULL
GROUP BY source, service_date
"""

# Expected-result SQL of the service calendar expansion.  Calendar fields
# (ids, 0/1 flags, dates) never hold commas, so lines are split on commas and
# each field unquoted.
SERVICE_DATES_SQL = r"""
WITH parts AS (
    SELECT file_path, line_number,
           regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS line,
           string_split(file_path, '/') AS p
    FROM gtfs_file_lines
), files AS (
    SELECT file_path, line_number, line, p[len(p) - 2] AS source,
           replace(p[len(p) - 1], 'GTFS', '') AS partition_date, p[len(p)] AS file_name
    FROM parts
    WHERE len(p) >= 3 AND starts_with(p[len(p) - 1], 'GTFS')
      AND p[len(p)] IN ('calendar.txt', 'calendar_dates.txt')
), split AS (
    SELECT *, list_transform(string_split(line, ','), lambda x:
               CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                    THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
    FROM files WHERE line <> ''
), hdr AS (
    SELECT file_path, f AS h FROM split WHERE line_number = 1
), recs AS (
    SELECT s.source, s.partition_date, s.file_name, s.f, h.h
    FROM split s JOIN hdr h USING (file_path) WHERE s.line_number > 1
), cal AS (
    SELECT source, partition_date,
           nullif(trim(f[list_position(h, 'service_id')]), '') AS service_id,
           trim(f[list_position(h, 'start_date')]) AS s, trim(f[list_position(h, 'end_date')]) AS e,
           [trim(f[list_position(h, 'sunday')]), trim(f[list_position(h, 'monday')]),
            trim(f[list_position(h, 'tuesday')]), trim(f[list_position(h, 'wednesday')]),
            trim(f[list_position(h, 'thursday')]), trim(f[list_position(h, 'friday')]),
            trim(f[list_position(h, 'saturday')])] AS flags
    FROM recs WHERE file_name = 'calendar.txt'
), cal_dated AS (
    SELECT *, CAST(try_strptime(s, '%Y%m%d') AS DATE) AS sd, CAST(try_strptime(e, '%Y%m%d') AS DATE) AS ed
    FROM cal WHERE regexp_matches(s, '^[0-9]{8}$') AND regexp_matches(e, '^[0-9]{8}$')
), by_calendar AS (
    SELECT source, partition_date, service_id, CAST(d AS DATE) AS service_date, flags
    FROM cal_dated, generate_series(sd, ed, INTERVAL 1 DAY) AS g(d)
    WHERE sd IS NOT NULL AND ed IS NOT NULL AND sd <= ed
), exc AS (
    SELECT source, partition_date,
           nullif(trim(f[list_position(h, 'service_id')]), '') AS service_id,
           CASE WHEN regexp_matches(trim(f[list_position(h, 'date')]), '^[0-9]{8}$')
                THEN CAST(try_strptime(trim(f[list_position(h, 'date')]), '%Y%m%d') AS DATE) END AS service_date,
           nullif(trim(f[list_position(h, 'exception_type')]), '') AS exception_type
    FROM recs WHERE file_name = 'calendar_dates.txt'
)
SELECT DISTINCT source, partition_date, service_id, service_date FROM (
    SELECT source, partition_date, service_id, service_date FROM by_calendar
    WHERE flags[dayofweek(service_date) + 1] = '1'
      AND NOT EXISTS (SELECT 1 FROM exc x WHERE x.exception_type = '2' AND x.service_date IS NOT NULL
                      AND x.source = by_calendar.source AND x.partition_date = by_calendar.partition_date
                      AND x.service_id = by_calendar.service_id
                      AND x.service_date = by_calendar.service_date)
    UNION ALL
    SELECT source, partition_date, service_id, service_date FROM exc
    WHERE exception_type = '1' AND service_date IS NOT NULL
)
"""
