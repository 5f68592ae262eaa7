"""Structured Streaming jobs over the landed payload table.

Payload rows arrive as Parquet files.  Every job reads them with a declared
schema, drops repeated ``payload_id`` with streaming deduplication (its state
holds only the ids), and hands each micro-batch to the same batch code the
replay jobs use, inside ``foreachBatch``.

Outputs are written per micro-batch to ``<table>/batch=<id>`` with
overwrite, so a batch replayed after a failure or restart replaces its own
earlier attempt and never adds rows.

Tables with one row for each vehicle or alert live in the state of their stream:
a batch updates the keys that it holds, and readers take the state as the last batch left it.
Delay windows are written once, when no further payload can change them; those
still open are read from the state too.  Feed health and vehicle tracks write per-batch partial
results whose merge is associative, so they do not depend on where batch boundaries fell.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitlake.functions.timefn import utc_floor
from transitlake.operators import analytics as an
from transitlake.operators import realtime as rt
from transitlake.operators.bronze import batch_folder, write_batch
from transitlake.operators.schedule import ScheduleInput
from transitlake.plans.bronze import FEEDS, ingest_feed
from transitlake.session import materialize
from transitlake.sources.tables import exists

DEFAULT_TRIGGER = "60 seconds"


def unique_stream(stream: DataFrame, copies_within: str | None = None) -> DataFrame:
    """Payload rows with repeated ``payload_id`` dropped across all batches.

    By default every id seen stays in the state, which is exact for copies
    landed any time later.  When copies are known to land within a bound
    (``copies_within``, e.g. ``"2 days"`` of each other by ``landed_at``), the
    state is kept only that long.
    """
    if copies_within:
        return stream.withWatermark("landed_at", copies_within).dropDuplicatesWithinWatermark(["payload_id"])
    return stream.dropDuplicates(["payload_id"])


def start(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          every: str | None = DEFAULT_TRIGGER, available_now: bool = False, name: str | None = None,
          mode: str = "append") -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` per micro-batch with a checkpoint.

    A fixed-rate trigger of ``every``, or one run over all available data
    with ``available_now``.
    """
    writer = df.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All micro-batch outputs of one table, without the batch column."""
    return spark.read.parquet(path).drop("batch")


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``key`` and ``value`` of every row that a stream's aggregation holds after its last finished batch."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    aggregation = operators.where(F.col("operatorName") == "stateStoreSave").first()["operatorId"]
    return spark.read.format("statestore").option("operatorId", aggregation).load(checkpoint)


def read_picked(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The keys of a stream's ``max_by`` or ``min_by`` with the fields of the row picked for each."""
    state = read_state(spark, checkpoint)
    picked = state.schema["value"].dataType.names[0]  # the picked row stands before what it is ordered by
    return state.select("key.*", f"value.{picked}.*")


def keep_state(batch: DataFrame, batch_id: int) -> None:
    """Compute a batch for the state it leaves, and store nothing else."""
    batch.write.format("noop").mode("overwrite").save()


# ---------------------------------------------------------------------------
# Feed ingest
# ---------------------------------------------------------------------------

def stream_feed(stream: DataFrame, feed: str, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Ingest one feed continuously into ``out/<feed>`` and ``out/rejects/<feed>``.

    Periods of alerts are judged against each payload's own fetch time, so
    the stream gives the rows a replay gives.  A bad payload only adds a
    reject row.
    """
    src = unique_stream(rt.ok_payloads(stream, feed).select(*rt.PAYLOAD_COLUMNS, "status"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_feed(batch, feed, out, batch_id=batch_id)

    return start(src, handle, checkpoint, name=f"ingest_{feed}", **trigger)


def poll_feeds(requests: DataFrame, send: Callable[[DataFrame], DataFrame], out: str, checkpoint: str,
               **trigger) -> StreamingQuery:
    """Fetch, land, decode and store the realtime feeds asked for by the ``requests`` stream.

    ``send`` turns request rows into payload rows: :func:`transitlake.sources.http.fetch` over the network.
    Each batch's responses are landed in ``out/payloads`` before any is decoded, and a batch repeated after a
    failure reads those landed, so its addresses are not asked again.  Rows and undecodable payloads go where
    :func:`stream_feed` puts them.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = batch_folder(spark, f"{out}/payloads", batch_id)
        if not exists(spark, f"{folder}/_SUCCESS"):
            send(batch.dropDuplicates(["request_id"])).write.mode("overwrite").parquet(folder)
        landed = spark.read.parquet(folder)
        for feed in FEEDS:
            ingest_feed(landed, feed, out, batch_id=batch_id)

    return start(requests.where(F.col("feed").isin(*FEEDS)), handle, checkpoint, name="poll_feeds", **trigger)


def read_polls(spark: SparkSession, out: str) -> DataFrame:
    """What became of each request of :func:`poll_feeds`: ``failed``, ``rejected`` or ``stored``, and its bronze rows."""
    landed = read_batches(spark, f"{out}/payloads").select("payload_id", "source", "feed", "status")
    stored = rejected = None
    for feed in FEEDS:
        rows = read_batches(spark, f"{out}/{feed}").select("payload_id")
        stored = rows if stored is None else stored.unionByName(rows)
        if exists(spark, f"{out}/rejects/{feed}"):
            bad = read_batches(spark, f"{out}/rejects/{feed}").select("payload_id")
            rejected = bad if rejected is None else rejected.unionByName(bad)
    counts = stored.groupBy("payload_id").agg(F.count("*").alias("bronze_rows"))
    polls = landed.join(counts, "payload_id", "left")
    if rejected is not None:
        polls = polls.join(rejected.withColumn("rejected", F.lit(True)), "payload_id", "left")
    else:
        polls = polls.withColumn("rejected", F.lit(False))
    outcome = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("failed"))
        .when(F.col("rejected"), F.lit("rejected")).otherwise(F.lit("stored"))
    )
    return polls.select("payload_id", "source", "feed", "status", outcome.alias("outcome"),
                        F.coalesce("bronze_rows", F.lit(0)).alias("bronze_rows"))


# ---------------------------------------------------------------------------
# Aggregating streams: per-batch partials merged on read
# ---------------------------------------------------------------------------

def stream_feed_health(stream: DataFrame, out: str, checkpoint: str, late_after: str = "1 hour",
                       window_secs: int = 600, **trigger) -> StreamingQuery:
    """Fetch counts per source, feed and 10-minute window of fetch time."""
    src = unique_stream(stream.select(*rt.PAYLOAD_COLUMNS, "status")).where(
        F.col("landed_at") <= F.col("fetched_at") + F.expr(f"INTERVAL {late_after}")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        ok200 = rt.decode_feed(batch.where(F.col("status") == 200), kinds=()).select(
            "source", "feed", "fetched_at", F.col("error").isNull().alias("ok")
        )
        rest = batch.where(F.col("status").isNull() | (F.col("status") != 200)).select(
            "source", "feed", "fetched_at", F.lit(False).alias("ok")
        )
        part = ok200.unionByName(rest).groupBy(
            "source", "feed", utc_floor(F.col("fetched_at"), window_secs).alias("window_start")
        ).agg(F.count("*").alias("fetches"), F.count_if("ok").alias("ok"))
        write_batch(part, f"{out}/feed_health", batch_id)

    return start(src, handle, checkpoint, name="feed_health", **trigger)


def read_feed_health(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/feed_health").groupBy("source", "feed", "window_start").agg(
        F.sum("fetches").alias("fetches"), F.sum("ok").alias("ok")
    ).withColumn("failed", F.col("fetches") - F.col("ok"))


def stream_route_delays(stream: DataFrame, lines: ScheduleInput, out: str, checkpoint: str,
                        late_after: str = "2 hours", window: str = "15 minutes", **trigger) -> StreamingQuery:
    """Predicted delay per route in windows of fetch time, each written once to ``out/route_delays``.

    Every matched prediction counts (not only the latest per stop).  Payloads landed more than ``late_after`` after
    their fetch don't count.  Once a fetch lies that long after a window's end, no payload of the window can follow,
    as long as files arrive in landing order; the window is then written and leaves the state.  The schedule is
    prepared once, when the stream starts.
    """
    src = unique_stream(rt.ok_payloads(stream, "trip_updates").select(*rt.PAYLOAD_COLUMNS)).where(
        F.col("landed_at") <= F.col("fetched_at") + F.expr(f"INTERVAL {late_after}")
    )
    entities = rt.feed_entities(rt.decode_feed(src, kinds=("trip_update",)))
    rows = rt.trip_update_rows(entities, keep=["payload_id", "fetched_at", "source"]).withWatermark("fetched_at", late_after)
    timetable = materialize(an.timetable(lines), "timetable")
    delays = an.match_timetable(rows, timetable)
    delay = F.col("predicted_epoch") - F.col("scheduled_epoch")
    windows = delays.where(delay.isNotNull()).groupBy(
        "source", F.col("sched_route_id").alias("route_id"), F.window("fetched_at", window)
    ).agg(F.count("*").alias("events"), F.sum(delay).alias("delay_sum"), F.sum((delay > 300).cast("long")).alias("late_events"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(route_delay_columns(batch), f"{out}/route_delays", batch_id)

    return start(windows, handle, checkpoint, name="route_delays", **trigger)


def route_delay_columns(windows: DataFrame) -> DataFrame:
    return windows.select("source", "route_id", F.col("window.start").alias("window_start"), "events",
                          (F.col("delay_sum") / F.col("events")).alias("mean_delay_secs"), "late_events")


def read_route_delays(spark: SparkSession, out: str) -> DataFrame:
    """The windows that can no longer change."""
    return read_batches(spark, f"{out}/route_delays")


def read_open_route_delays(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The windows that later payloads may still change, as they are now."""
    sums = F.col("value").cast("struct<events: long, delay_sum: long, late_events: long>")
    state = read_state(spark, checkpoint).select("key", sums.alias("sums"))
    source, route, window = (F.col("key")[name] for name in state.schema["key"].dataType.names)
    return route_delay_columns(state.select(source.alias("source"), route.alias("route_id"), window.alias("window"), "sums.*"))


def stream_vehicle_state(stream: DataFrame, checkpoint: str,
                         on_change: Callable[[DataFrame, int], None] = keep_state, **trigger) -> StreamingQuery:
    """Latest position per vehicle, kept in the stream's state.

    A late payload with an older report never replaces a newer one.  ``on_change`` gets the positions of
    the vehicles that a batch reported, for example to pass them on; it must read them all.
    """
    src = unique_stream(rt.ok_payloads(stream, "vehicle_positions").select(*rt.PAYLOAD_COLUMNS))
    vehicles = rt.vehicle_rows(rt.feed_entities(rt.decode_feed(src, kinds=("vehicle",))), keep=["source"])
    return start(an.vehicle_latest_position(vehicles), on_change, checkpoint, name="vehicle_state", mode="update", **trigger)


def read_vehicle_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    return read_picked(spark, checkpoint).select(
        "source", "vehicle_id", "trip_id", "route_id", "latitude", "longitude", "bearing", "speed",
        F.timestamp_seconds("timestamp").alias("report_time"), "fetched_at",
    )


def stream_vehicle_track(stream: DataFrame, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Deduplicated track points per vehicle and report time, first observation wins."""
    src = unique_stream(rt.ok_payloads(stream, "vehicle_positions").select(*rt.PAYLOAD_COLUMNS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = rt.decode_feed(batch, kinds=("vehicle",))
        v = rt.vehicle_rows(rt.feed_entities(decoded), keep=["source"])
        write_batch(first_track_points(v), f"{out}/vehicle_track", batch_id)

    return start(src, handle, checkpoint, name="vehicle_track", **trigger)


def first_track_points(v: DataFrame) -> DataFrame:
    rows = v.where(
        F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull()
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    order = F.struct("fetched_at", "payload_id", "entity_index")
    return rows.groupBy("source", "vehicle_id", "timestamp").agg(
        F.min_by(F.struct("trip_id", "route_id", "latitude", "longitude", "bearing", "speed",
                          "fetched_at", "payload_id", "entity_index"), order).alias("p")
    ).select("source", "vehicle_id", "timestamp", "p.*")


def read_vehicle_sessions(spark: SparkSession, out: str, gap_secs: int = 1200) -> DataFrame:
    points = first_track_points(read_batches(spark, f"{out}/vehicle_track"))
    track = points.select("source", "vehicle_id", F.timestamp_seconds("timestamp").alias("ts"), "trip_id")
    return an.vehicle_sessions(track, gap_secs)


def stream_alert_first_seen(stream: DataFrame, checkpoint: str,
                            on_change: Callable[[DataFrame, int], None] = keep_state, **trigger) -> StreamingQuery:
    """Each alert's first publication, kept in the stream's state, whichever batch saw it earliest.

    ``on_change`` gets the alerts that a batch published, with what is known of their first publication by then.
    """
    src = unique_stream(rt.ok_payloads(stream).select(*rt.PAYLOAD_COLUMNS))
    alerts = rt.project_alerts(rt.feed_entities(rt.decode_feed(src, kinds=("alert",))), keep=["source"])
    return start(an.first_seen_alerts(alerts), on_change, checkpoint, name="alert_first_seen", mode="update", **trigger)


def read_alert_first_seen(spark: SparkSession, checkpoint: str) -> DataFrame:
    return read_picked(spark, checkpoint).withColumnRenamed("fetched_at", "first_seen")
