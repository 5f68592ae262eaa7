"""CSV-from-lines parsing and the schedule operators, on small made-up snapshots."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import file_lines
from transitlake.functions.csvline import clean_line, csv_fields
from transitlake.operators import schedule as sch

BOM = "\ufeff"

# Two snapshots of one made-up operator.  The second reorders and adds
# columns, lacks calendar.txt and repeats a stop_times line; an old/ folder
# and a shapes file must be ignored.
FILES = {
    "gtfs/OPX/GTFS20250101/agency.txt": ["agency_id,agency_name", "OPX,Test Transit"],
    "gtfs/OPX/GTFS20250101/stops.txt": [
        BOM + "stop_id,stop_name,stop_lat,stop_lon\r",
        '001,"Main St, North",44.9,-93.2\r',
        '51000,"The ""Hub""",45.0,-93.3\r',
        "",
    ],
    "gtfs/OPX/GTFS20250101/routes.txt": ["route_id,agency_id,route_short_name", "R1,OPX,1"],
    "gtfs/OPX/GTFS20250101/trips.txt": ["route_id,service_id,trip_id,direction_id", "R1,WK,T1,0", "R1,WK,T2,1", "R9,XX,T3,0"],
    "gtfs/OPX/GTFS20250101/stop_times.txt": [
        "trip_id,arrival_time,departure_time,stop_id,stop_sequence",
        "T1,7:05:00,7:06:00,001,1",
        "T1,25:10:00,25:10:00,51000,2",
        "T2, 08:00:00 ,08:00:00,51000,1",
        "T2,,,001,2",
        "T2,08:30:00,08:31:00,999,3",
        "TX,09:00:00,9:00,001,1",
    ],
    "gtfs/OPX/GTFS20250101/calendar.txt": [
        "service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date",
        "WK,1,1,1,1,1,0,0,20250101,20250107",
    ],
    "gtfs/OPX/GTFS20250101/calendar_dates.txt": [
        "service_id,date,exception_type", "WK,20250102,2", "WK,20250104,1",
    ],
    "gtfs/OPX/GTFS20250105/stops.txt": [
        "stop_code,stop_lat,stop_id,stop_name,stop_lon,wheelchair_boarding",
        "C1,44.9,001,Main St North,-93.2,1",
        "C2,45.0,51000,\"The \"\"Hub\"\"\",-93.3,",
        "C3,44.8,002,New Stop,-93.1,0",
    ],
    "gtfs/OPX/GTFS20250105/trips.txt": ["trip_id,route_id,service_id,direction_id", "T1,R1,WK2,0"],
    "gtfs/OPX/GTFS20250105/stop_times.txt": [
        "trip_id,stop_sequence,stop_id,arrival_time,departure_time,timepoint",
        "T1,1,001,10:00:00,10:00:00,1",
        "T1,1,001,10:00:00,10:00:00,1",
        "T1,2,002,10:10:00,10:10:00,0",
    ],
    "gtfs/OPX/GTFS20250105/calendar_dates.txt": ["service_id,date,exception_type", "WK2,20250106,1"],
    "gtfs/OPX/GTFS20250105/shapes.txt": ["shape_id,shape_pt_lat", "S,1"],
    "gtfs/OPX/old/stops.txt": ["stop_id,stop_name", "999,Old"],
}


@pytest.fixture(scope="module")
def lines(spark):
    return file_lines(spark, FILES).cache()


def test_csv_fields(spark):
    df = spark.createDataFrame(
        [(BOM + 'a,"b, c","say ""hi""",,e\r',), ("x,",), ('"",y',)], "line string"
    )
    got = [r[0] for r in df.select(csv_fields(clean_line(F.col("line")))).collect()]
    assert got == [["a", "b, c", 'say "hi"', "", "e"], ["x", ""], ["", "y"]]


def test_records_align_by_name(spark, lines):
    recs = sch.schedule_records(lines).where(F.col("table_name") == "stops").collect()
    by_key = {(r["partition_date"], r["line_number"]): r["record"] for r in recs}
    assert by_key[("20250101", 2)] == {"stop_id": "001", "stop_name": "Main St, North", "stop_lat": "44.9", "stop_lon": "-93.2"}
    assert by_key[("20250101", 3)]["stop_name"] == 'The "Hub"'
    assert by_key[("20250105", 3)]["stop_id"] == "51000" and by_key[("20250105", 3)]["wheelchair_boarding"] is None
    tables = {r["table_name"] for r in sch.schedule_records(lines).select("table_name").distinct().collect()}
    assert "shapes" not in tables
    assert {r["source"] for r in recs} == {"OPX"}


def test_typed_stop_times(spark, lines):
    rows = {(r["partition_date"], r["trip_id"], r["stop_sequence"]): r for r in sch.typed_stop_times(lines).collect()}
    assert rows[("20250101", "T1", 1)]["arrival_secs"] == 7 * 3600 + 5 * 60
    assert rows[("20250101", "T1", 2)]["departure_secs"] == 25 * 3600 + 10 * 60
    assert rows[("20250101", "T2", 1)]["arrival_secs"] == 8 * 3600
    assert rows[("20250101", "T2", 2)]["arrival_secs"] is None
    assert rows[("20250101", "TX", 1)]["departure_secs"] is None  # "9:00" is malformed
    assert sum(1 for k in rows if k[0] == "20250105") == 2  # exact repeat collapses


def test_service_dates(spark, lines):
    got = {(r["partition_date"], r["service_id"], r["service_date"]) for r in sch.service_dates(lines).collect()}
    first = {d for p, s, d in got if p == "20250101"}
    # Wed 1, Fri 3, Mon 6, Tue 7 by calendar; Thu 2 removed; Sat 4 added
    assert first == {dt.date(2025, 1, d) for d in (1, 3, 4, 6, 7)}
    assert {(s, d) for p, s, d in got if p == "20250105"} == {("WK2", dt.date(2025, 1, 6))}


def test_version_in_force_and_trips_per_day(spark, lines):
    vif = {r["service_date"]: r["partition_date"] for r in sch.version_in_force(lines, "2024-12-30", "2025-01-07").collect()}
    assert min(vif) == dt.date(2025, 1, 1)
    assert vif[dt.date(2025, 1, 4)] == "20250101" and vif[dt.date(2025, 1, 5)] == "20250105"
    trips = {(r["route_id"], r["service_date"]): r["trips"] for r in
             sch.scheduled_trips_per_day(lines, "2025-01-01", "2025-01-07").collect()}
    assert trips[("R1", dt.date(2025, 1, 1))] == 2
    assert ("R1", dt.date(2025, 1, 2)) not in trips
    assert trips[("R1", dt.date(2025, 1, 6))] == 1  # the newer snapshot is in force


def test_departures_skip_last_stop(spark, lines):
    deps = sch.stop_departures_per_day(lines, "2025-01-01", "2025-01-01").collect()
    got = {(r["stop_id"]): r["departures"] for r in deps}
    # T1 departs 001 (seq 1); T2 departs 51000 and 001; last stops give none
    assert got == {"001": 2, "51000": 1}


def test_integrity_checks(spark, lines):
    got = {(r["partition_date"], r["check"], r["detail"]): r["count"] for r in sch.schedule_integrity_checks(lines).collect()}
    assert got[("20250101", "stop_times_unknown_trip", "TX")] == 1
    assert got[("20250101", "stop_times_unknown_stop", "999")] == 1
    assert got[("20250101", "trips_unknown_route", "R9")] == 1
    assert got[("20250101", "trips_unknown_service", "XX")] == 1
    assert got[("20250105", "stop_times_repeated_line", "T1")] == 1
    assert got[("20250105", "missing_table", "calendar")] == 1
    assert got[("20250105", "missing_table", "agency")] == 1
    assert ("20250105", "stop_times_unknown_stop", "002") not in got


def test_snapshot_diff_and_stop_history(spark, lines):
    diff = {(r["kind"], r["id"]): r["change"] for r in sch.schedule_snapshot_diff(lines).collect()}
    assert diff[("stop", "002")] == "added"
    assert diff[("stop", "001")] == "changed"  # name differs in a shared column
    assert ("stop", "51000") not in diff
    assert diff[("trip", "T2")] == "removed" and diff[("route", "R1")] == "removed"
    hist = {(r["stop_id"], r["valid_from"]): r for r in sch.stop_versions(lines).collect()}
    assert hist[("001", "20250101")]["valid_to"] == "20250105"
    assert hist[("001", "20250105")]["is_current"] and hist[("001", "20250105")]["stop_name"] == "Main St North"
    assert hist[("51000", "20250101")]["valid_to"] is None


def test_landed_files_read_like_landed_lines(spark, lines, tmp_path):
    from transitlake.sources.files import schedule_lines

    for path, content in FILES.items():
        target = tmp_path / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text("\n".join(content) + "\n", encoding="utf-8", newline="")
    read = schedule_lines(spark, str(tmp_path / "gtfs"))
    read = read.withColumn("file_path", F.regexp_extract("file_path", r"(gtfs/.*)$", 1))
    want = {(r["file_path"], r["line_number"], r["line"]) for r in lines.collect()}
    got = {(r["file_path"], r["line_number"], r["line"]) for r in read.collect()}
    assert got == want
    assert sch.typed_stop_times(read).count() == sch.typed_stop_times(lines).count()


def test_only_snapshots_in_use_are_parsed(spark, lines):
    staged = sch.stage(lines, ("stop_times", "trips"), lambda files: sch.version_in_force(files, "2025-01-02", "2025-01-03"))
    assert {r["partition_date"] for r in staged.records.collect()} == {"20250101"}
    # the snapshot that ends another's validity is still known
    assert {r["partition_date"] for r in sch.snapshots(staged).collect()} == {"20250101", "20250105"}
    latest = sch.of_snapshots(lines, sch.latest_snapshots(lines))
    assert {r["file_path"].split("/")[2] for r in latest.collect()} == {"GTFS20250105"}


def test_repeated_records_are_found_however_they_are_quoted(spark):
    lines = file_lines(spark, {"gtfs/OP0/GTFS20250301/stop_times.txt": [
        "trip_id,stop_id,stop_sequence", "T,A,1", '"T",A,1', 'T,"A","1"', "T,A,2", "T, A,1"]})
    found = sch.schedule_integrity_checks(lines).where(F.col("check") == "stop_times_repeated_line")
    assert [(r["detail"], r["count"]) for r in found.collect()] == [("T", 2)]
