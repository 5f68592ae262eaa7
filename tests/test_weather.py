"""Daily weather responses, the backfill planner and the yearly CSV exports."""

from __future__ import annotations

import datetime as dt
import json

from tests.builders import T0, file_lines, weather_responses
from transitlake.operators import weather as wx

STATION = "GHCND:TEST0001"


def body(*elements):
    return json.dumps({"metadata": {"resultset": {"count": len(elements)}}, "results": list(elements)})


def el(datatype, value, date="2025-01-01T00:00:00", station=STATION, **extra):
    e = {"date": date, "datatype": datatype, "station": station, "attributes": ",,W,", **extra}
    if value is not ...:
        e["value"] = value
    return e


def test_parse_values_and_rejects(spark):
    rows = [
        {"response_id": "a", "body": body(el("TMAX", 31), el("PRCP", 0.02), el("SNOW", "31"))},
        {"response_id": "b", "body": "{}"},
        {"response_id": "c", "body": '{"results": []}'},
        {"response_id": "d", "body": body(el("TMIN", ...), el("TAVG", None), el("AWND", "n/a"), el("SNWD", 1, date="2025-13-01"))},
        {"response_id": "e", "body": '{"results": [{"date": "2025-01-01'},
        {"response_id": "f", "status": 503, "body": "<html>busy</html>"},
        {"response_id": "g", "body": body(el("TMAX", 5, station="GHCND:OTHER"))},
    ]
    df = weather_responses(spark, rows + [dict(rows[0])])
    obs = {(r["response_id"], r["datatype"]): r for r in wx.daily_observations(df).collect()}
    assert obs[("a", "TMAX")]["value"] == 31.0 and obs[("a", "PRCP")]["value"] == 0.02
    assert obs[("a", "SNOW")]["value"] == 31.0 and obs[("a", "TMAX")]["date"] == dt.date(2025, 1, 1)
    assert obs[("g", "TMAX")]["station"] == "GHCND:OTHER"
    assert len(obs) == 4
    rejects = {(r["response_id"], r["element_index"]): r["reason"] for r in wx.daily_rejects(df).collect()}
    assert rejects == {("d", 0): "bad_value", ("d", 1): "bad_value", ("d", 2): "bad_value",
                       ("d", 3): "bad_date", ("e", None): "not_json"}


def test_current_values_are_order_free(spark):
    first = {"response_id": "r1", "fetched_at": T0, "body": body(el("PRCP", 0.1), el("SNOW", 1.0))}
    second = {"response_id": "r2", "fetched_at": T0 + dt.timedelta(days=1), "body": body(el("PRCP", 0.2))}
    both = wx.current_values(wx.daily_observations(weather_responses(spark, [second, first, dict(second)])))
    got = {r["datatype"]: (r["value"], r["fetch_count"]) for r in both.collect()}
    assert got == {"PRCP": (0.2, 2), "SNOW": (1.0, 1)}
    # merging run by run, and the same run twice, gives the same table
    table = wx.merge_current_values(
        wx.merge_current_values(
            wx.merge_current_values(
                spark.createDataFrame([], "station string, datatype string, date date, value double, fetched_at timestamp, "
                                          "response_id string, element_index int, response_ids array<string>"),
                wx.daily_observations(weather_responses(spark, [second]))),
            wx.daily_observations(weather_responses(spark, [first]))),
        wx.daily_observations(weather_responses(spark, [second])))
    assert {r["datatype"]: (r["value"], r["fetch_count"]) for r in table.collect()} == got
    log = wx.revision_log(wx.daily_observations(weather_responses(spark, [first, second]))).collect()
    assert [(r["datatype"], r["previous_value"], r["value"]) for r in log] == [("PRCP", 0.1, 0.2)]


def test_backfill_plan_and_missing_days(spark):
    stations = spark.createDataFrame([(STATION,)], "station_id string")
    plan = wx.backfill_requests(stations, "2024-03-02")
    days = sorted(r["day"] for r in plan.collect())
    assert days == [dt.date(2024, 2, d) for d in (26, 27, 28, 29)] + [dt.date(2024, 3, 1)]
    params = plan.where("day = date'2024-02-29'").first()["params"]
    assert params == {"datasetid": "GHCND", "stations": STATION, "startdate": "2024-02-29", "enddate": "2024-02-29",
                      "units": "standard", "limit": "1000"}
    obs = wx.daily_observations(weather_responses(spark, [{"body": body(el("PRCP", 0.0, date="2024-02-28T00:00:00"))}]))
    missing = {r["day"] for r in wx.missing_days(plan, obs).collect()}
    assert dt.date(2024, 2, 28) not in missing and len(missing) == 4


def test_weather_history(spark):
    files = {
        "weather/2023-abc.csv": ['"STATION","NAME","DATE","PRCP","TMAX"\r', '"S1","A, B","2023-01-01","0.5","10"\r',
                                 '"S1","A, B","2023-01-03","","12"\r', '"S1","A, B","2023-01-03","","12"\r'],
        "weather/2023x.csv": ['"STATION","DATE","NAME","TMAX","TMIN","AWND"', '"S2","2023-12-31","C","1","-5","x"'],
        "weather/2024-abc.CSV": ['"STATION","DATE"', '"S1","2024-01-01"'],
        "weather/notes.txt": ["hello"],
    }
    recs = wx.weather_history_records(file_lines(spark, files))
    years = {(r["file_path"], r["partition_year"]) for r in recs.collect()}
    assert years == {("weather/2023-abc.csv", "2023"), ("weather/2023x.csv", "2023x.csv")}
    typed = wx.typed_history(recs)
    rows = {(r["station"], r["date"], r["element"], r["line_number"]): r["value"] for r in typed.collect()}
    assert rows[("S2", dt.date(2023, 12, 31), "TMIN", 2)] == -5.0
    assert ("S2", dt.date(2023, 12, 31), "AWND", 2) not in rows
    assert ("S1", dt.date(2023, 1, 3), "PRCP", 3) not in rows
    summary = {r["station"]: r for r in wx.yearly_summary(typed).collect()}
    assert summary["S1"]["days"] == 2 and summary["S1"]["missing_days"] == 363
    assert summary["S1"]["prcp_total"] == 0.5 and summary["S1"]["tmax_max"] == 12.0 and summary["S1"]["snow_total"] is None
    gaps = [(r["station"], r["gap_start"], r["days"]) for r in wx.history_gaps(typed).collect()]
    assert gaps == [("S1", dt.date(2023, 1, 2), 1)]


def test_only_whole_json_bodies_are_read(spark):
    # made-up bodies: each holds an element, but not all are JSON documents
    element = '{"station": "S", "datatype": "TMAX", "value": 4, "date": "2025-01-01"}'
    good = f'{{"results": [{element}]}}'
    bodies = {
        "whole": good, "spaced": f" \n{good}\n ", "key_twice": f'{{"results": [], "results": [{element}]}}',
        "value_twice": good.replace('"value": 4', '"value": 3, "value": 4'), "odd_neighbours": f'{{"results": [7, null, [1], {element}]}}',
        "text_after": f"{good} <html>", "second_document": f"{good},{good}", "cut": good[:-1], "single_quotes": good.replace('"', "'"),
        "not_a_number": good.replace("4", "NaN"), "empty": "", "blank": "  ", "absent": None,
        "list": f"[{good}]", "nothing": "null", "object": "{}", "text_results": '{"results": "none"}',
    }
    df = weather_responses(spark, [{"response_id": k, "body": v} for k, v in bodies.items()])
    read = {r["response_id"]: r["value"] for r in wx.daily_observations(df).collect()}
    assert read == dict.fromkeys(["whole", "spaced", "key_twice", "value_twice", "odd_neighbours"], 4.0)
    rejects = sorted((r["response_id"], r["reason"]) for r in wx.daily_rejects(df).collect())
    assert rejects == sorted([(k, "not_json") for k in (
        "text_after", "second_document", "cut", "single_quotes", "not_a_number", "empty", "blank", "absent"
    )] + [("odd_neighbours", "bad_value")] * 3)


def test_unified_values_prefer_the_most_trusted_source(spark):
    def rows(*values):
        return spark.createDataFrame(list(values), "station string, date string, element string, value double")

    got = wx.unified_values({
        "daily": rows(("GHCND:S1", "d1", "TMAX", 1.0), (" GHCND:S1 ", "d1", "TMAX", 2.0), ("GHCND:", "d1", "TMAX", 1.0)),
        "archive": rows(("S1", "d1", "TMAX", 9.0), ("S1", "d2", " TMAX", 3.0), (None, "d1", "TMAX", 1.0), ("S1", "d1", " ", 1.0)),
        "export": rows(("S1", "d2", "TMAX", 8.0), ("S1", "d2", "tmax", 4.0), ("S1", "d2", "tmax", 4.0)),
    })
    assert sorted(map(tuple, got.collect())) == [
        ("S1", "d1", "TMAX", 2.0, "daily"), ("S1", "d2", "TMAX", 3.0, "archive"), ("S1", "d2", "tmax", 4.0, "export")]


def test_unified_values_are_dealt_before_they_are_compared(spark):
    rows = spark.createDataFrame([("S", "2025-01-01", "PRCP", 1.0)], "station string, date string, element string, value double")
    plan = wx.unified_values({"daily": rows, "export": rows})._jdf.queryExecution().executedPlan().toString()
    before_dealing = plan.rpartition("Exchange")[2]
    assert "Exchange" in plan and "Aggregate" not in before_dealing
