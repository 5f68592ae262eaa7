"""Fetching from a request table with an in-process transport (no network)."""

from __future__ import annotations

import datetime as dt
import tempfile

from tests.builders import payload_rows
from transitlake.operators import weather as wx
from transitlake.sources import http


def fake_transport(url, headers, timeout):
    # made-up responses keyed by the address
    if "missing" in url:
        return 404, b"Not Found"
    if "broken" in url:
        raise ConnectionError("connection reset")
    if "busy" in url:
        return 503, b"busy"
    return 200, (url + "|" + headers.get("token", "")).encode()


def test_fetch_lands_each_response_once(spark):
    snaps = payload_rows(spark, [
        {"url": "https://a.example.invalid/ok.pb", "feed": "alerts"},
        {"url": "https://a.example.invalid/ok.pb", "feed": "alerts"},
        {"url": "https://a.example.invalid/missing.pb", "feed": "alerts"},
        {"url": "https://a.example.invalid/broken.pb", "feed": "alerts"},
        {"url": "https://a.example.invalid/busy.pb", "feed": "alerts"},
    ])
    reqs = http.feed_requests(snaps)
    # the token is made up for the test
    fetched = http.fetch(reqs, transport=fake_transport, headers={"alerts": {"token": "t0ken"}}, retries=1, backoff=0.0)
    landed = http.land(fetched, tempfile.mkdtemp(prefix="landed-"))
    rows = {r["url"].rsplit("/", 1)[1]: r for r in landed.collect()}
    assert len(rows) == 4 and landed.count() == 4
    assert rows["ok.pb"]["status"] == 200 and rows["ok.pb"]["content"].endswith(b"t0ken")
    assert rows["missing.pb"]["status"] == 404 and rows["missing.pb"]["error"] is None
    assert rows["broken.pb"]["status"] is None and "connection reset" in rows["broken.pb"]["error"]
    assert rows["busy.pb"]["status"] == 503
    assert "token" not in " ".join(landed.columns)


def test_weather_requests_carry_the_plan(spark):
    stations = spark.createDataFrame([("GHCND:TEST0001",)], "station_id string")
    plan = wx.backfill_requests(stations, dt.date(2025, 3, 2), days=2)
    urls = sorted(r["url"] for r in http.weather_requests(plan, "https://api.example.invalid/data").collect())
    assert urls[0] == ("https://api.example.invalid/data?datasetid=GHCND&enddate=2025-02-28&limit=1000"
                       "&startdate=2025-02-28&stations=GHCND%3ATEST0001&units=standard")
