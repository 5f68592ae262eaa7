"""Realtime feed operators: payload selection, decoding and flattening.

The pipeline for every feed is

    payload table -> ok_payloads -> unique_payloads -> decode_feed
                  -> valid_payloads / payload_rejects -> feed_entities
                  -> trip_update_rows | vehicle_rows | alert_rows

Only :func:`decode_feed` crosses into Python; the rest are native
expressions.  Status and feed filters run before the decoder so that they
reach the Parquet scan, and only the columns the decoder needs are passed in.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions.alerts import active_periods, first_translation, latest_period
from transitlake.operators.dedupe import unique_rows
from transitlake.session import materialize
from transitlake.sources.gtfs_realtime import KINDS, decode_feed

PAYLOAD_COLUMNS = ["payload_id", "source", "feed", "fetched_at", "landed_at", "content"]


def ok_payloads(snapshots: DataFrame, feed: str | None = None) -> DataFrame:
    """Fetches answered with HTTP 200, optionally of one feed only."""
    df = snapshots.where(F.col("status") == 200)
    if feed is not None:
        df = df.where(F.col("feed") == feed)
    return df


def unique_payloads(snapshots: DataFrame) -> DataFrame:
    """One row per ``payload_id``; rows landed twice are exact copies."""
    return unique_rows(snapshots, "payload_id")


def decoded_payloads(
    snapshots: DataFrame,
    feed: str | None = None,
    kinds: Iterable[str] = KINDS,
    columns: Iterable[str] = PAYLOAD_COLUMNS,
    copies: bool = True,
) -> DataFrame:
    """Status-200 payloads of ``feed`` (all feeds when None), once each, decoded.

    Without ``copies`` the ids are known to be unique, as in a deduplicated stream, and are not compared.
    """
    df = ok_payloads(snapshots, feed).select(*columns)
    return decode_feed(unique_payloads(df) if copies else df, kinds=kinds)


def latest_valid_payloads(snapshots: DataFrame, feed: str, as_of: int, kinds: Iterable[str] = KINDS) -> DataFrame:
    """Each source's latest payload of ``feed`` at ``as_of`` (epoch seconds) that decodes; ties go to the greatest id.

    The last ten minutes are decoded first.  Only sources without a valid payload there are looked up further back,
    in spans that each reach eight times as far.
    """
    left, until, reach, found = ok_payloads(snapshots, feed), as_of, 600, None
    while True:
        since = as_of - reach
        after = F.col("fetched_at") > F.timestamp_seconds(F.lit(since))
        span = left.where(after & (F.col("fetched_at") <= F.timestamp_seconds(F.lit(until))))
        valid = materialize(valid_payloads(decoded_payloads(span, kinds=kinds)), "valid-payloads")
        latest = valid.groupBy("source").agg(F.max_by("payload_id", F.struct("fetched_at", "payload_id")).alias("payload_id"))
        chosen = valid.join(latest, ["source", "payload_id"], "left_semi")
        found = chosen if found is None else found.unionByName(chosen)
        left = left.join(latest.select("source"), "source", "left_anti")
        if left.where(~after).isEmpty():
            return found
        until, reach = since, reach * 8


def valid_payloads(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNull())


def payload_rejects(decoded: DataFrame) -> DataFrame:
    """Payloads that failed to decode, one row each, with the reason."""
    return decoded.where(F.col("error").isNotNull()).select(
        "payload_id", "source", "feed", "fetched_at", "content_length", F.col("error").alias("reason")
    )


def feed_entities(decoded: DataFrame, keep: Iterable[str] = ("payload_id", "source", "feed", "fetched_at")) -> DataFrame:
    """One row per entity of every valid payload, ``entity_index`` 0-based."""
    return valid_payloads(decoded).select(
        *keep, "header_timestamp", F.posexplode("entities").alias("entity_index", "entity")
    )


def entities_of(entities: DataFrame, kind: str) -> DataFrame:
    """Entities carrying ``kind`` ('trip_update', 'vehicle' or 'alert')."""
    flag = {"trip_update": "has_trip_update", "vehicle": "has_vehicle", "alert": "has_alert"}[kind]
    return entities.where(F.col("entity.kinds")[flag])


def entity_kind(entity: Column) -> Column:
    """'trip_update', 'vehicle' or 'alert', the first present in that order."""
    k = entity["kinds"]
    return (
        F.when(k["has_trip_update"], F.lit("trip_update"))
        .when(k["has_vehicle"], F.lit("vehicle"))
        .when(k["has_alert"], F.lit("alert"))
    )


# ---------------------------------------------------------------------------
# Trip updates
# ---------------------------------------------------------------------------

TRIP_UPDATE_COLUMNS = [
    "payload_id", "fetched_at", "entity_index", "update_index", "trip_id", "route_id",
    "start_time", "start_date", "schedule_relationship", "stop_id", "stop_sequence",
    "arrival_time", "departure_time", "vehicle_id",
]


def trip_fields(trip: Column) -> list[Column]:
    """Trip descriptor fields with the defaults an unset field reads as."""
    return [
        F.coalesce(trip["trip_id"], F.lit("")).alias("trip_id"),
        F.coalesce(trip["route_id"], F.lit("")).alias("route_id"),
        F.coalesce(trip["start_time"], F.lit("")).alias("start_time"),
        F.coalesce(trip["start_date"], F.lit("")).alias("start_date"),
        F.coalesce(trip["schedule_relationship"], F.lit(0).cast("bigint")).alias("schedule_relationship"),
    ]


def trip_update_entities(entities: DataFrame, keep: Iterable[str] = ("payload_id", "source", "fetched_at")) -> DataFrame:
    """One row per trip_update entity, trip fields defaulted, updates still nested."""
    tu = F.col("entity.trip_update")
    return entities.where(tu.isNotNull()).select(
        *keep, "entity_index", *trip_fields(tu["trip"]),
        tu["vehicle"]["id"].alias("vehicle_id"), tu["timestamp"].alias("trip_timestamp"),
        tu["stop_time_update"].alias("stop_time_update"),
    )


def trip_update_rows(entities: DataFrame, keep: Iterable[str] = ("payload_id", "fetched_at")) -> DataFrame:
    """One row per stop time update, in list order; a trip with none gives no row.

    ``schedule_relationship`` is the trip's.  Only absolute times are read,
    so a delay-only event has NULL times.
    """
    keep = list(keep)
    trips = trip_update_entities(entities, keep=keep)
    stu = F.col("stu")
    exploded = trips.select(
        *keep, "entity_index", "trip_id", "route_id", "start_time", "start_date",
        "schedule_relationship", "vehicle_id",
        F.posexplode("stop_time_update").alias("update_index", "stu"),
    )
    out = [c for c in keep if c not in ("payload_id", "fetched_at")]
    return exploded.select(
        "payload_id", "fetched_at", "entity_index", "update_index", "trip_id", "route_id",
        "start_time", "start_date", "schedule_relationship",
        stu["stop_id"].alias("stop_id"), stu["stop_sequence"].alias("stop_sequence"),
        stu["arrival"]["time"].alias("arrival_time"), stu["departure"]["time"].alias("departure_time"),
        "vehicle_id", *out,
    )


# ---------------------------------------------------------------------------
# Vehicle positions
# ---------------------------------------------------------------------------

VEHICLE_COLUMNS = [
    "payload_id", "fetched_at", "entity_index", "entity_id", "vehicle_id", "trip_id", "route_id",
    "latitude", "longitude", "bearing", "speed", "timestamp",
]


def vehicle_rows(entities: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """One row per vehicle entity; every absent field, or whole absent part, is NULL."""
    v = F.col("entity.vehicle")
    return entities.where(v.isNotNull()).select(
        "payload_id", "fetched_at", "entity_index",
        F.col("entity.id").alias("entity_id"),
        v["vehicle"]["id"].alias("vehicle_id"),
        v["trip"]["trip_id"].alias("trip_id"),
        v["trip"]["route_id"].alias("route_id"),
        v["position"]["latitude"].alias("latitude"),
        v["position"]["longitude"].alias("longitude"),
        v["position"]["bearing"].alias("bearing"),
        v["position"]["speed"].alias("speed"),
        v["timestamp"].alias("timestamp"),
        *keep,
    )


# ---------------------------------------------------------------------------
# Alerts
# ---------------------------------------------------------------------------

ALERT_COLUMNS = [
    "payload_id", "fetched_at", "entity_index", "entity_id", "selector_index", "cause", "effect",
    "header", "description", "severity", "start", "end", "agency_id", "route_id", "stop_id",
]


def project_alerts(entities: DataFrame, as_of: Column | None = None, keep: Iterable[str] = ()) -> DataFrame:
    """One row per alert entity with codes, texts and the period in force.

    ``as_of`` is epoch seconds and defaults to the payload's own fetch time
    (whole seconds), so a replay judges periods the same way.  An alert with
    no active period is kept with NULL ``start`` and ``end``.
    """
    if as_of is None:
        as_of = F.unix_seconds(F.col("fetched_at"))
    a = F.col("entity.alert")
    chosen = latest_period(active_periods(a["active_period"], as_of))
    return (
        entities.where(a.isNotNull())
        .select(
            "payload_id", "fetched_at", "entity_index", F.col("entity.id").alias("entity_id"),
            a["cause"].alias("cause"), a["effect"].alias("effect"),
            first_translation(a["header_text"]).alias("header"),
            first_translation(a["description_text"]).alias("description"),
            a["severity_level"].alias("severity"),
            chosen.alias("period"),
            a["informed_entity"].alias("informed_entity"),
            *keep,
        )
        .withColumn("start", F.when(F.col("period").isNotNull(), F.coalesce(F.col("period.start"), F.lit(0).cast("bigint"))))
        .withColumn("end", F.when(F.col("period").isNotNull(), F.coalesce(F.col("period.end"), F.lit(0).cast("bigint"))))
        .drop("period")
    )


def explode_informed_entities(alerts: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """One row per informed entity in list order; none gives one row of NULL ids.

    Ids of an existing selector default to '', so a trip-only selector gives
    three empty strings.  Duplicate selectors stay.
    """
    sel = F.col("sel")
    exploded = alerts.select("*", F.posexplode_outer("informed_entity").alias("selector_index", "sel"))
    ids = [
        F.when(sel.isNotNull(), F.coalesce(sel[name], F.lit(""))).alias(name)
        for name in ("agency_id", "route_id", "stop_id")
    ]
    return exploded.select(
        "payload_id", "fetched_at", "entity_index", "entity_id", "selector_index", "cause", "effect",
        "header", "description", "severity", "start", "end", *ids, *keep,
    )


def alert_rows(entities: DataFrame, as_of: Column | None = None, keep: Iterable[str] = ()) -> DataFrame:
    """Alerts flattened to one row per alert and informed entity."""
    keep = list(keep)
    return explode_informed_entities(project_alerts(entities, as_of, keep=keep), keep=keep)
