"""Queries with expected-result SQL, compared in DuckDB over the landed tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from transitlake.plans import schedule, weather

CASES = {
    "schedule_version_in_force": (schedule.schedule_version_in_force, schedule.SCHEDULE_VERSION_IN_FORCE_SQL,
                                  ["gtfs_file_lines"]),
    "service_dates": (schedule.service_dates, schedule.SERVICE_DATES_SQL, ["gtfs_file_lines"]),
    "missing_weather_days": (weather.missing_weather_days, weather.MISSING_WEATHER_DAYS_SQL,
                             ["weather_stations", "weather_responses"]),
    "typed_weather_history": (weather.typed_weather_history, weather.TYPED_WEATHER_HISTORY_SQL,
                              ["weather_file_lines"]),
    "weather_history_gaps": (weather.weather_history_gaps, weather.WEATHER_HISTORY_GAPS_SQL,
                             ["weather_file_lines"]),
    "weather_history_yearly_summary": (weather.weather_history_yearly_summary, weather.WEATHER_HISTORY_YEARLY_SQL,
                                       ["weather_file_lines"]),
}


def order(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v))) for v in row)


def norm(row):
    return tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    query, sql, tables = CASES[name]
    got_df = query(spark, data_dir)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    cur = con.execute(sql)
    assert [d[0] for d in cur.description] == got_df.columns
    want = sorted((norm(r) for r in cur.fetchall()), key=order)
    got = sorted((norm(tuple(r)) for r in got_df.collect()), key=order)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
