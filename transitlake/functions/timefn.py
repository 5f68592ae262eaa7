"""Time helpers that do not depend on the session time zone.

Instants are converted with ``from_utc_timestamp``/``to_utc_timestamp`` and
epoch arithmetic, so a job gives the same answer under any
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local zone of the transit region; GTFS service days are defined in it.
LOCAL_TZ = "America/Chicago"


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, sub-second part truncated."""
    return F.unix_seconds(ts)


def utc_floor(ts: Column, seconds: int) -> Column:
    """Timestamp floored to a multiple of ``seconds`` since the epoch (UTC)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(seconds)) * F.lit(seconds))


def utc_hour(ts: Column) -> Column:
    return utc_floor(ts, 3600)


def local_seconds(ts: Column, tz: str = LOCAL_TZ) -> Column:
    """Epoch-style seconds of the local wall clock of instant ``ts``."""
    return F.unix_seconds(F.from_utc_timestamp(ts, tz))


def local_date(ts: Column, tz: str = LOCAL_TZ) -> Column:
    return F.date_from_unix_date(F.floor(local_seconds(ts, tz) / F.lit(86400)).cast("int"))


def local_hour(ts: Column, tz: str = LOCAL_TZ) -> Column:
    return F.pmod(F.floor(local_seconds(ts, tz) / F.lit(3600)), F.lit(24)).cast("int")


def local_hour_of_epoch(secs: Column, tz: str = LOCAL_TZ) -> Column:
    return local_hour(F.timestamp_seconds(secs), tz)


def service_day_start_epoch(service_date: Column, tz: str = LOCAL_TZ) -> Column:
    """Epoch seconds of a GTFS service day's start: local noon minus 12 hours.

    On the days clocks change this differs from local midnight, which is how
    GTFS defines times past midnight and across the switch.
    """
    noon_wall = F.timestamp_seconds(F.unix_date(service_date).cast("bigint") * 86400 + 43200)
    return F.unix_seconds(F.to_utc_timestamp(noon_wall, tz)) - F.lit(43200)


def parse_yyyymmdd(text: Column) -> Column:
    """``yyyyMMdd`` text as a date; NULL when it is not a valid date."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def format_yyyymmdd(d: Column) -> Column:
    return F.date_format(d, "yyyyMMdd")


def days_before(as_of: Column, n: Column) -> Column:
    """The calendar day ``n`` days before ``as_of`` as ``yyyy-MM-dd`` text."""
    return F.date_format(F.date_sub(as_of, n), "yyyy-MM-dd")
