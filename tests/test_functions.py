"""Time-zone helpers around the switch to daylight time, independent of the session zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from transitlake.functions.timefn import local_date, local_hour, parse_yyyymmdd, service_day_start_epoch, utc_hour


def test_service_day_start_and_local_clock(spark):
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            days = spark.createDataFrame([(dt.date(2025, 3, 8),), (dt.date(2025, 3, 9),), (dt.date(2025, 3, 10),)], "d date")
            starts = [r[0] for r in days.select(service_day_start_epoch(F.col("d"))).orderBy("d").collect()]
            utc = dt.timezone.utc
            # CST (UTC-6) before the switch, CDT (UTC-5) on and after 2025-03-09
            assert starts == [int(dt.datetime(2025, 3, 8, 6, tzinfo=utc).timestamp()),
                              int(dt.datetime(2025, 3, 9, 5, tzinfo=utc).timestamp()),
                              int(dt.datetime(2025, 3, 10, 5, tzinfo=utc).timestamp())]
            ts = spark.createDataFrame([(1741500000,)], "s long").select(F.timestamp_seconds("s").alias("t"))
            row = ts.select(local_date(F.col("t")).alias("d"), local_hour(F.col("t")).alias("h"),
                            F.unix_seconds(utc_hour(F.col("t"))).alias("u")).first()
            # 1741500000 is 2025-03-09 06:00:00 UTC, 00:00 CST on the 9th
            assert (row["d"], row["h"], row["u"]) == (dt.date(2025, 3, 9), 0, 1741500000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)


def test_yyyymmdd_dates(spark):
    df = spark.createDataFrame([("20250309",), (" 20250228 ",), ("20250230",), ("2025-03-09",), (None,)], "s string")
    assert [r[0] for r in df.select(parse_yyyymmdd(F.col("s"))).collect()] == [
        dt.date(2025, 3, 9), dt.date(2025, 2, 28), None, None, None]
