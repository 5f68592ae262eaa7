"""The daily-weather queries against their expected-result SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from transitlake.plans import weather

CASES = {
    "ingest_daily_weather": (weather.ingest_daily_weather, weather.INGEST_DAILY_WEATHER_SQL),
    "daily_weather_rejects": (weather.daily_weather_rejects, weather.DAILY_WEATHER_REJECTS_SQL),
    "upsert_daily_weather": (weather.upsert_daily_weather, weather.CURRENT_DAILY_WEATHER_SQL),
    "daily_weather_wide": (weather.daily_weather_wide, weather.DAILY_WEATHER_WIDE_SQL),
    "weather_revision_log": (weather.weather_revision_log, weather.WEATHER_REVISIONS_SQL),
}


def normal(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    return v


def key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    query, sql = CASES[name]
    got_df = query(spark, data_dir)
    got = sorted((tuple(normal(v) for v in r) for r in got_df.collect()), key=key)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW weather_responses AS SELECT * FROM '{data_dir}/weather_responses.parquet'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    assert cols == got_df.columns
    want = sorted((tuple(normal(v) for v in r) for r in cur.fetchall()), key=key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            else:
                assert a == b, (g, w)
