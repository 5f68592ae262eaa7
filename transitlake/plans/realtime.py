"""Realtime feed queries over the landed payload table ``feed_snapshots``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions.timefn import utc_hour
from transitlake.operators import realtime as rt
from transitlake.operators import weather as wx
from transitlake.operators.sequence import with_previous
from transitlake.plans import weather
from transitlake.session import run_dir
from transitlake.sources import http
from transitlake.sources.tables import read_table


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_snapshots")


def ingest_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze trip-update rows: one per stop time update of every valid payload."""
    decoded = rt.decoded_payloads(snapshots(spark, data_dir), "trip_updates", kinds=("trip_update",))
    return rt.trip_update_rows(rt.feed_entities(decoded)).select(*rt.TRIP_UPDATE_COLUMNS)


def ingest_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze vehicle rows: one per vehicle entity, kept without a position."""
    decoded = rt.decoded_payloads(snapshots(spark, data_dir), "vehicle_positions", kinds=("vehicle",))
    return rt.vehicle_rows(rt.feed_entities(decoded)).select(*rt.VEHICLE_COLUMNS)


def ingest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze alert rows per alert and informed entity, period judged at fetch time."""
    decoded = rt.decoded_payloads(snapshots(spark, data_dir), "alerts", kinds=("alert",))
    return rt.alert_rows(rt.feed_entities(decoded)).select(*rt.ALERT_COLUMNS)


def decode_feed_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entity of every valid payload of any feed, with its kind and timestamps."""
    decoded = rt.decoded_payloads(snapshots(spark, data_dir), kinds=("trip_update", "vehicle"))
    e = F.col("entity")
    return rt.feed_entities(decoded).select(
        "payload_id", "source", "feed", "fetched_at", "header_timestamp",
        F.col("entity_index"), e["id"].alias("entity_id"),
        rt.entity_kind(e).alias("kind"),
        F.when(e["kinds"]["has_trip_update"], e["trip_update"]["timestamp"])
        .when(e["kinds"]["has_vehicle"], e["vehicle"]["timestamp"]).alias("entity_timestamp"),
    )


def feed_payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status-200 payloads whose body is not a valid feed message."""
    decoded = rt.decoded_payloads(snapshots(spark, data_dir), kinds=())
    return rt.payload_rejects(decoded)


def feed_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records each valid payload yields per ingest; alerts counted before the explode."""
    decoded = rt.valid_payloads(rt.decoded_payloads(snapshots(spark, data_dir), kinds=("trip_update", "alert")))
    counts = decoded.select(
        "payload_id", "source", "feed", "fetched_at",
        F.size("entities").cast("bigint").alias("entities"),
        F.aggregate(
            "entities", F.struct(*[F.lit(0).cast("bigint").alias(n) for n in ("tu", "vp", "al", "stu", "ar")]),
            lambda acc, e: F.struct(
                (acc["tu"] + F.when(e["kinds"]["has_trip_update"], 1).otherwise(0)).alias("tu"),
                (acc["vp"] + F.when(e["kinds"]["has_vehicle"], 1).otherwise(0)).alias("vp"),
                (acc["al"] + F.when(e["kinds"]["has_alert"], 1).otherwise(0)).alias("al"),
                (acc["stu"] + F.coalesce(F.array_size(e["trip_update"]["stop_time_update"]), F.lit(0))).alias("stu"),
                (acc["ar"] + F.when(e["alert"].isNotNull(),
                                    F.greatest(F.array_size(e["alert"]["informed_entity"]), F.lit(1))).otherwise(0)).alias("ar"),
            ),
        ).alias("c"),
    )
    return counts.select(
        "payload_id", "source", "feed", "fetched_at", "entities",
        F.col("c.tu").alias("trip_updates"), F.col("c.vp").alias("vehicles"), F.col("c.al").alias("alerts"),
        F.col("c.stu").alias("stop_time_updates"), F.col("c.ar").alias("alert_rows"),
    )


def alerts_active_at(spark: SparkSession, data_dir: str, as_of: int = 1741564800) -> DataFrame:
    """Alerts of each source's latest alerts payload at ``as_of`` that have a period in force.

    ``as_of`` is epoch seconds; the default is 2025-03-10 00:00 UTC.
    """
    ok = rt.ok_payloads(snapshots(spark, data_dir), "alerts").where(F.col("fetched_at") <= F.timestamp_seconds(F.lit(as_of)))
    decoded = rt.decoded_payloads(ok, kinds=("alert",))
    valid = rt.valid_payloads(decoded)
    latest = valid.groupBy("source").agg(
        F.max_by("payload_id", F.struct("fetched_at", "payload_id")).alias("payload_id")
    )
    chosen = valid.join(latest, ["source", "payload_id"], "left_semi")
    rows = rt.alert_rows(rt.feed_entities(chosen), as_of=F.lit(as_of).cast("bigint"), keep=["source"])
    return rows.where(F.col("start").isNotNull()).select(
        "source", "entity_id", "selector_index", "start", "end", "header", "agency_id", "route_id", "stop_id"
    )


def feed_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch outcomes per source, feed and UTC hour."""
    snaps = snapshots(spark, data_dir).select(
        "payload_id", "source", "feed", "fetched_at", "landed_at", "status", "content"
    )
    # decode only the status-200 rows; the others keep a NULL decode outcome
    decoded = rt.decode_feed(
        rt.unique_payloads(snaps.where(F.col("status") == 200)), kinds=()
    ).select("payload_id", "source", "feed", "fetched_at", "landed_at", "status", "error")
    others = rt.unique_payloads(
        snaps.where(F.col("status").isNull() | (F.col("status") != 200)).drop("content")
    ).withColumn("error", F.lit(None).cast("string"))
    rows = decoded.unionByName(others)
    ok = (F.col("status") == 200) & F.col("error").isNull()
    agg = rows.groupBy("source", "feed", utc_hour(F.col("fetched_at")).alias("hour")).agg(
        F.count("*").alias("fetches"),
        F.count_if(ok).alias("ok"),
        F.count_if((F.col("status") == 200) & F.col("error").isNotNull()).alias("undecodable"),
        F.count_if(F.col("status").isNotNull() & (F.col("status") != 200)).alias("http_error"),
        F.count_if(F.col("status").isNull()).alias("no_response"),
        F.count_if(F.col("landed_at") > F.col("fetched_at") + F.expr("INTERVAL 1 HOUR")).alias("late_landed"),
    )
    return agg.withColumn("availability", F.col("ok") / F.col("fetches"))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header-to-fetch lag, stale and unchanged payloads per source, feed and UTC hour."""
    snaps = rt.ok_payloads(snapshots(spark, data_dir)).select(
        "payload_id", "source", "feed", "fetched_at", "content",
        F.sha2("content", 256).alias("digest"), F.length("content").alias("content_bytes"),
    )
    decoded = rt.valid_payloads(rt.decode_feed(rt.unique_payloads(snaps), kinds=()))
    payloads = decoded.where(F.col("header_timestamp").isNotNull()).select(
        "payload_id", "source", "feed", "fetched_at", "digest", "content_bytes",
        (F.unix_seconds("fetched_at") - F.col("header_timestamp")).alias("lag_secs"),
    )
    ordered = with_previous(
        payloads, keys=["source", "feed"], order=["fetched_at", "payload_id"],
        values=["digest", "content_bytes"], bucket=F.to_date("fetched_at"),
    )
    unchanged = (F.col("prev_digest") == F.col("digest")) & (F.col("prev_content_bytes") == F.col("content_bytes"))
    return ordered.groupBy("source", "feed", utc_hour(F.col("fetched_at")).alias("hour")).agg(
        F.count("*").alias("payloads"),
        F.avg("lag_secs").alias("mean_lag_secs"),
        F.max("lag_secs").alias("max_lag_secs"),
        F.count_if(F.col("lag_secs") > 120).alias("stale_payloads"),
        F.count_if(F.coalesce(unchanged, F.lit(False))).alias("unchanged_payloads"),
    )


def fetch_feed_payloads(spark: SparkSession, data_dir: str, timeout: float = 5.0, retries: int = 0) -> DataFrame:
    """Fetch every feed address of the payload table and the last days of every weather station once, and land the responses.

    Without a network every row carries the transport error.  The landed
    copy lives below the shared checkpoint folder.
    """
    stations = read_table(spark, data_dir, "weather_stations")
    requests = http.feed_requests(snapshots(spark, data_dir)).unionByName(
        http.weather_requests(wx.backfill_requests(stations, weather.AS_OF), weather.API_URL)
    )
    fetched = http.fetch(requests, timeout=timeout, retries=retries,
                         concurrency=spark.sparkContext.defaultParallelism)
    return http.land(fetched, run_dir(spark, "fetched-payloads"))
