"""Streams equal their batch queries, whatever the batch boundaries, and restarts add nothing."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from transitlake.operators import analytics as an
from transitlake.operators import realtime as rt
from transitlake.operators import schedule as sch
from transitlake.plans import analytics, bronze, realtime
from transitlake.sources.tables import FEED_SNAPSHOTS, read_table, stream_table
from transitlake.streaming import feeds


def land_in_files(spark, data_dir, folder, parts):
    """Copy the payload table into ``parts`` files in landed_at order."""
    snaps = read_table(spark, data_dir, "feed_snapshots").orderBy("landed_at", "payload_id").collect()
    size = max(1, -(-len(snaps) // parts))
    for i in range(0, len(snaps), size):
        spark.createDataFrame(snaps[i:i + size], read_table(spark, data_dir, "feed_snapshots").schema) \
            .coalesce(1).write.parquet(os.path.join(folder, f"part{i // size:03d}"))


@pytest.fixture(scope="module")
def landing(spark, sf_mid):
    root = tempfile.mkdtemp(prefix="landing-")
    land_in_files(spark, sf_mid, root, 4)
    return root


def run_stream(spark, landing, out, checkpoint, feed, max_files=1):
    # the landing folder holds one sub-folder per landed part file
    stream = spark.readStream.schema(FEED_SNAPSHOTS).option(
        "maxFilesPerTrigger", str(max_files)).option("recursiveFileLookup", "true").parquet(landing)
    q = feeds.stream_feed(stream, feed, out, checkpoint, available_now=True)
    q.awaitTermination()
    assert q.exception() is None


@pytest.mark.parametrize("feed,query", [
    ("trip_updates", realtime.ingest_trip_updates),
    ("alerts", realtime.ingest_alerts),
])
def test_stream_equals_batch_and_restart_adds_nothing(spark, sf_mid, landing, feed, query):
    base = tempfile.mkdtemp(prefix="stream-")
    out, ckpt = f"{base}/out", f"{base}/ckpt"
    run_stream(spark, landing, out, ckpt, feed)
    cols = rt.TRIP_UPDATE_COLUMNS if feed == "trip_updates" else rt.ALERT_COLUMNS
    streamed = feeds.read_batches(spark, f"{out}/{feed}").select(*cols)
    batch = query(spark, sf_mid)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()
    batches_before = sorted(os.listdir(f"{out}/{feed}"))
    run_stream(spark, landing, out, ckpt, feed)  # restart from the checkpoint
    assert sorted(os.listdir(f"{out}/{feed}")) == batches_before
    assert feeds.read_batches(spark, f"{out}/{feed}").count() == batch.count()


def test_replayed_batch_replaces_itself(spark, sf_mid):
    base = tempfile.mkdtemp(prefix="replay-")
    snaps = read_table(spark, sf_mid, "feed_snapshots")
    first = bronze.ingest_feed(snaps, "vehicle_positions", base, batch_id=7)
    again = bronze.ingest_feed(snaps, "vehicle_positions", base, batch_id=7)
    assert first == again
    stored = spark.read.parquet(f"{base}/vehicle_positions")
    assert stored.count() == first["rows"]
    # bronze keeps the text rendering of the widened floats
    sample = stored.where(F.col("latitude").isNotNull()).first()
    assert isinstance(sample["latitude"], str) and float(sample["latitude"]) != 0


def test_stream_table_reads_single_file_table(spark, sf_mid):
    s = stream_table(spark, f"{sf_mid}/feed_snapshots.parquet", "feed_snapshots")
    assert s.isStreaming


def test_feed_health_partials_sum_to_batch(spark, sf_mid, landing):
    base = tempfile.mkdtemp(prefix="health-")
    stream = spark.readStream.schema(FEED_SNAPSHOTS).option(
        "maxFilesPerTrigger", "1").option("recursiveFileLookup", "true").parquet(landing)
    q = feeds.stream_feed_health(stream, f"{base}/out", f"{base}/ckpt", available_now=True)
    q.awaitTermination()
    streamed = feeds.read_feed_health(spark, f"{base}/out")
    snaps = read_table(spark, sf_mid, "feed_snapshots").dropDuplicates(["payload_id"])
    kept = snaps.where(F.col("landed_at") <= F.col("fetched_at") + F.expr("INTERVAL 1 HOUR"))
    assert streamed.agg(F.sum("fetches")).first()[0] == kept.count()


def land_and_run(spark, landing, run):
    """Land one part after the other and run the stream after each, then once more with nothing new."""
    folder = tempfile.mkdtemp(prefix="landed-")
    for part in [*sorted(p for p in os.listdir(landing) if p.startswith("part")), None]:
        if part:
            shutil.copytree(os.path.join(landing, part), os.path.join(folder, part))
        stream = spark.readStream.schema(FEED_SNAPSHOTS).option("recursiveFileLookup", "true").parquet(folder)
        query = run(stream)
        query.awaitTermination()
        assert query.exception() is None
        yield part


def test_delay_windows_are_written_once_when_they_close(spark, sf_mid, landing):
    base = tempfile.mkdtemp(prefix="delays-")
    lines = sch.stage(read_table(spark, sf_mid, "gtfs_file_lines"), ("stop_times", "trips"))
    seen = {}
    for _ in land_and_run(spark, landing, lambda s: feeds.stream_route_delays(s, lines, f"{base}/out", f"{base}/ckpt", available_now=True)):
        closed = [tuple(r) for r in feeds.read_route_delays(spark, f"{base}/out").collect()]
        written = {row[:3]: row for row in closed}
        assert len(written) == len(closed) and seen.items() <= written.items()
        seen = written
    left = {tuple(r)[:3]: tuple(r) for r in feeds.read_open_route_delays(spark, f"{base}/ckpt").collect()}
    assert seen and left and not seen.keys() & left.keys()

    punctual = read_table(spark, sf_mid, "feed_snapshots").where("landed_at <= fetched_at + INTERVAL 2 HOURS")
    rows = rt.trip_update_rows(rt.feed_entities(rt.decoded_payloads(punctual, "trip_updates")), keep=["payload_id", "fetched_at", "source"])
    matched = an.match_schedule(rows, lines).withColumn("delay", F.col("predicted_epoch") - F.col("scheduled_epoch")).where("delay IS NOT NULL")
    expected = matched.groupBy("source", "sched_route_id", F.window("fetched_at", "15 minutes").start.alias("window_start")).agg(
        F.count("*"), F.avg("delay"), F.count_if(F.col("delay") > 300))
    assert sorted((seen | left).values()) == sorted(tuple(r) for r in expected.collect())


def test_state_of_vehicles_and_alerts_survives_restarts(spark, sf_mid, landing):
    base = tempfile.mkdtemp(prefix="state-")
    changed = []

    def note(batch, batch_id):
        changed.append(batch.count())

    for part in land_and_run(spark, landing, lambda s: feeds.stream_vehicle_state(s, f"{base}/vehicles", note, available_now=True)):
        if part is None:
            assert sum(changed) == before  # nothing new, so no vehicle changes
        before = sum(changed)
    rows = sorted(map(tuple, feeds.read_vehicle_state(spark, f"{base}/vehicles").collect()), key=str)
    assert rows == sorted(map(tuple, analytics.vehicle_latest_position(spark, sf_mid).collect()), key=str)

    list(land_and_run(spark, landing, lambda s: feeds.stream_alert_first_seen(s, f"{base}/alerts", available_now=True)))
    rows = sorted(map(tuple, feeds.read_alert_first_seen(spark, f"{base}/alerts").collect()), key=str)
    assert rows == sorted(map(tuple, analytics.alert_first_seen(spark, sf_mid).collect()), key=str)
