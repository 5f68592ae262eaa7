"""End-to-end bronze ingest jobs: read landed inputs, transform, write tables.

Each job takes DataFrames and output paths, so the same code runs as a
one-off replay of an archive or inside a streaming ``foreachBatch``.  Jobs
return a small report of what they wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.functions.text import as_text
from transitlake.operators import realtime as rt
from transitlake.operators import schedule as sch
from transitlake.operators import weather as wx
from transitlake.operators.bronze import stamp_ingestion, write_append, write_batch
from transitlake.session import materialize
from transitlake.sources.tables import exists

# Bronze column layouts.  The payload id and fetch time follow the columns of
# each table, since one write may hold many snapshots.
TRIP_UPDATES_BRONZE = T.StructType([
    T.StructField("trip_id", T.StringType()), T.StructField("route_id", T.StringType()),
    T.StructField("start_time", T.StringType()), T.StructField("start_date", T.StringType()),
    T.StructField("schedule_relationship", T.LongType()), T.StructField("stop_id", T.StringType()),
    T.StructField("stop_sequence", T.LongType()), T.StructField("arrival_time", T.LongType()),
    T.StructField("departure_time", T.LongType()), T.StructField("vehicle_id", T.StringType()),
    T.StructField("ingestion_time", T.TimestampType()),
    T.StructField("payload_id", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("entity_index", T.IntegerType()), T.StructField("update_index", T.IntegerType()),
])

VEHICLES_BRONZE = T.StructType(
    [T.StructField(n, T.StringType()) for n in
     ("vehicle_id", "trip_id", "route_id", "latitude", "longitude", "bearing", "speed", "timestamp")]
    + [T.StructField("ingestion_time", T.TimestampType()),
       T.StructField("payload_id", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
       T.StructField("entity_index", T.IntegerType()), T.StructField("entity_id", T.StringType())]
)

ALERTS_BRONZE = T.StructType([
    T.StructField("cause", T.LongType()), T.StructField("effect", T.LongType()),
    T.StructField("header", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("severity", T.LongType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("ingestion_time", T.TimestampType()),
    T.StructField("agency_id", T.StringType()), T.StructField("route_id", T.StringType()),
    T.StructField("stop_id", T.StringType()),
    T.StructField("payload_id", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("entity_index", T.IntegerType()), T.StructField("entity_id", T.StringType()),
    T.StructField("selector_index", T.IntegerType()),
])

DAILY_WEATHER_BRONZE = T.StructType([
    T.StructField("station", T.StringType()), T.StructField("datatype", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("response_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("ingestion_time", T.TimestampType()),
    T.StructField("date", T.DateType()),
])

FEEDS = {
    "trip_updates": ("trip_update",),
    "vehicle_positions": ("vehicle",),
    "alerts": ("alert",),
}


def feed_rows(decoded: DataFrame, feed: str) -> DataFrame:
    """Query rows of one feed from decoded payloads."""
    entities = rt.feed_entities(decoded)
    if feed == "trip_updates":
        return rt.trip_update_rows(entities).select(*rt.TRIP_UPDATE_COLUMNS)
    if feed == "vehicle_positions":
        return rt.vehicle_rows(entities).select(*rt.VEHICLE_COLUMNS)
    if feed == "alerts":
        return rt.alert_rows(entities).select(*rt.ALERT_COLUMNS)
    raise ValueError(f"unknown feed {feed!r}")


def bronze_rows(rows: DataFrame, feed: str, at: dt.datetime | None = None) -> DataFrame:
    """Query rows in the bronze layout of ``feed``, stamped."""
    stamped = stamp_ingestion(rows, at)
    if feed == "trip_updates":
        schema = TRIP_UPDATES_BRONZE
    elif feed == "vehicle_positions":
        schema = VEHICLES_BRONZE
        stamped = stamped.select(
            *[as_text(F.col(c)).alias(c) if c in ("latitude", "longitude", "bearing", "speed", "timestamp") else F.col(c)
              for c in stamped.columns]
        )
    else:
        schema = ALERTS_BRONZE
    return stamped.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def ingest_feed(payloads: DataFrame, feed: str, out: str, at: dt.datetime | None = None,
                files: int | None = None, batch_id: int | None = None) -> dict:
    """Decode one feed's landed payloads and write bronze rows and rejects.

    ``out/<feed>`` receives the rows, ``out/rejects/<feed>`` the payloads
    that failed to decode.  With ``batch_id`` the write replaces folder
    ``batch=<id>`` (a streaming micro-batch, whose payload ids must be unique), otherwise it appends.  An empty
    batch writes nothing.  The report counts valid and rejected payloads,
    entities of the feed's kind (alerts before the informed-entity explode)
    and rows written.
    """
    kinds = FEEDS[feed]
    decoded = rt.decoded_payloads(payloads, feed, kinds=kinds, copies=batch_id is None).persist(StorageLevel.MEMORY_AND_DISK)
    rows = bronze_rows(feed_rows(decoded, feed), feed, at).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = rt.payload_rejects(decoded)
        flag = {"trip_update": "has_trip_update", "vehicle": "has_vehicle", "alert": "has_alert"}[kinds[0]]
        stats = rt.valid_payloads(decoded).select(
            F.size(F.filter("entities", lambda e: e["kinds"][flag])).alias("n")
        ).agg(F.count("*").alias("payloads"), F.coalesce(F.sum("n"), F.lit(0)).alias("records")).first()

        def put(df: DataFrame, path: str, n_files: int | None) -> bool:
            if batch_id is None:
                return write_append(df, path, files=n_files)
            return write_batch(df, path, batch_id)

        wrote_rows = put(rows, f"{out}/{feed}", files)
        n_rejects = rejects.count()
        if n_rejects:
            put(rejects, f"{out}/rejects/{feed}", None)
        return {
            "feed": feed, "valid_payloads": stats["payloads"], "rejected_payloads": n_rejects,
            "records": stats["records"], "rows": rows.count() if wrote_rows else 0,
        }
    finally:
        rows.unpersist()
        decoded.unpersist()


def distinct_names(names: list[str], taken: tuple[str, ...] = ("source", "partition_date")) -> list[str]:
    """``names`` with a number added to those that differ from an earlier or taken one only in case."""
    seen, out = set(taken), []
    for name in names:
        free, n = name, 1
        while free.lower() in seen:
            n += 1
            free = f"{name}_{n}"
        seen.add(free.lower())
        out.append(free)
    return out


def ingest_schedule(lines: DataFrame, out: str) -> dict:
    """One bronze table per GTFS table, partitioned by source and partition_date.

    Header columns are aligned by name across snapshots: the union of names
    is collected per table (a handful of strings) and absent ones are NULL.
    A header column named like a partition column gets a number after its name.
    """
    recs = sch.schedule_records(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        names = (
            recs.select("table_name", F.explode(F.map_keys("record")).alias("name")).distinct().collect()
        )
        by_table: dict[str, list[str]] = {}
        for r in names:
            by_table.setdefault(r["table_name"], []).append(r["name"])
        report = {}
        for table, cols in sorted(by_table.items()):
            cols = sorted(cols)
            df = recs.where(F.col("table_name") == table).select(
                *[F.col("record")[c].alias(name) for c, name in zip(cols, distinct_names(cols), strict=True)], "source", "partition_date"
            )
            write_append(df, f"{out}/{table}", partition_by=["source", "partition_date"], skip_empty=False)
            report[table] = len(cols)
        return report
    finally:
        recs.unpersist()


def ingest_weather_history(lines: DataFrame, out: str) -> dict:
    """The weather bronze table partitioned by partition_year, header columns as text.

    Names that differ only in case, or are taken by the partition column, get a number after them.
    """
    recs = wx.weather_history_records(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cols = sorted(
            r["name"] for r in recs.select(F.explode(F.map_keys("record")).alias("name")).distinct().collect()
        )
        names = distinct_names(cols, taken=("partition_year",))
        df = recs.select(*[F.col("record")[c].alias(name) for c, name in zip(cols, names, strict=True)], "partition_year")
        write_append(df, out, partition_by=["partition_year"], skip_empty=False)
        return {"columns": len(cols)}
    finally:
        recs.unpersist()


def ingest_daily_weather(responses: DataFrame, out: str, at: dt.datetime | None = None) -> dict:
    """Append typed daily observations partitioned by date, and quarantine rejects."""
    elements = wx.response_elements(responses).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = stamp_ingestion(
            elements.where(F.col("reason").isNull()).select(
                "station", "datatype", "value", "date", "response_id", "fetched_at"
            ), at,
        )
        bad = elements.where(F.col("reason").isNotNull()).select("response_id", "element_index", "reason")
        wrote = write_append(good, f"{out}/noaa_daily_weather", partition_by=["date"])
        write_append(bad, f"{out}/rejects/noaa_daily_weather")
        return {"rows": good.count() if wrote else 0, "rejects": bad.count()}
    finally:
        elements.unpersist()


def land_pages(requests: DataFrame, send: Callable[[DataFrame], DataFrame], path: str, most_pages: int = 10_000) -> DataFrame:
    """Send weather requests page by page until none has more records, and land every response below ``path``.

    The address answers at most ``wx.PAGE`` records, so each round asks for the next page of the requests whose
    last page was full.  A page's address and request id are those of the request with the offset added.
    Returns ``response_id, asked, page_offset, complete, station_id, day, fetched_at, status, body, error``: ``asked`` is the
    first ``request_id``, and ``complete`` says whether the request's last page was good and not full.
    """
    spark = requests.sparkSession
    pages = requests
    for page in range(most_pages):
        offset = page * wx.PAGE + 1
        asked = F.col("request_id")
        if page:
            asked = F.expr(f"left(request_id, length(request_id) - {len(f'#{offset}')})")
        send(pages).withColumn("asked", asked).withColumn("page_offset", F.lit(offset)).write.parquet(f"{path}/page={page + 1}")
        landed = spark.read.parquet(f"{path}/page={page + 1}")
        full = landed.where((F.col("status") == 200) & (wx.record_count(wx.body_text(F.col("content"))) >= wx.PAGE))
        if full.isEmpty():
            break
        following = f"offset={offset + wx.PAGE}"
        first_url = F.regexp_replace("url", f"[?&]offset={offset}$", "") if page else F.col("url")
        pages = full.select(
            F.concat("asked", F.lit(f"#{offset + wx.PAGE}")).alias("request_id"), "source", "feed",
            F.concat(first_url, F.when(first_url.contains("?"), "&").otherwise("?"), F.lit(following)).alias("url"),
            "day", F.col("fetched_at").alias("due_at"),
        )
    landed = spark.read.parquet(path).select(
        F.col("payload_id").alias("response_id"), "asked", "page_offset", F.col("source").alias("station_id"), "day", "fetched_at", "status",
        wx.body_text(F.col("content")).alias("body"), "error",
    )
    records = F.when(F.col("status") == 200, wx.record_count(F.col("body")))
    last = landed.groupBy("asked").agg(F.max_by(F.coalesce(records < wx.PAGE, F.lit(False)), "page_offset").alias("complete"))
    return landed.join(last, "asked")


def load_weather_archive(requests: DataFrame, send: Callable[[DataFrame], DataFrame], out: str) -> DataFrame:
    """Load long periods of weather, all pages of each request; returns the elements that were stored.

    Responses land in ``out/responses``, elements go to the daily weather table and its rejects to quarantine, and
    ``out/incomplete`` lists the requests whose last page failed.  What came before that page is kept.
    """
    run = uuid.uuid4().hex
    pages = materialize(land_pages(requests, send, f"{out}/responses/run={run}"), "weather-pages")
    ingest_daily_weather(pages, out)
    pages.where("not complete").select("asked", "station_id").distinct().write.parquet(f"{out}/incomplete/run={run}")
    return wx.daily_observations(pages).join(pages.select("response_id", "asked", "page_offset", "complete").distinct(), "response_id")


def backfill_daily_weather(wanted: DataFrame, requests: DataFrame, send: Callable[[DataFrame], DataFrame], out: str) -> DataFrame:
    """Fetch, land and store the ``wanted`` station-days that ``out`` does not hold yet; returns the rows added.

    ``wanted`` are ``station_id, day``; ``requests`` the request rows to choose from (the least ``request_id`` of each
    station-day), which ``send`` turns into payload rows.  All responses land in ``out/responses``, failed ones too.
    A station-day whose fetch fails or yields nothing stays wanted in the next run.
    """
    spark = wanted.sparkSession
    table = f"{out}/noaa_daily_weather"
    if exists(spark, table):
        stored = spark.read.schema(DAILY_WEATHER_BRONZE).parquet(table)
        wanted = wx.missing_days(wanted, stored)
    of_day = requests.where(F.col("feed") == "daily_weather").withColumnRenamed("source", "station_id")
    least = of_day.join(wanted, ["station_id", "day"], "left_semi").groupBy("station_id", "day").agg(
        F.min("request_id").alias("request_id")
    )
    chosen = requests.join(least.select("request_id"), "request_id", "left_semi")
    landed = land_pages(chosen, send, f"{out}/responses/run={uuid.uuid4().hex}")
    ingest_daily_weather(landed, out)
    if not exists(spark, table):
        return spark.createDataFrame([], DAILY_WEATHER_BRONZE)
    return spark.read.schema(DAILY_WEATHER_BRONZE).parquet(table).join(landed.select("response_id"), "response_id", "left_semi")


def upsert_daily_weather(spark, responses: DataFrame, table_path: str) -> dict:
    """Merge new responses into the current-value table, rewriting only touched dates.

    The merged partitions are checkpointed to the shared folder first, so the
    overwrite never reads the files it replaces.
    """
    obs = wx.daily_observations(responses)
    touched = obs.select("date").distinct()
    try:
        existing = spark.read.parquet(table_path).join(touched, "date", "left_semi")
    except Exception as exc:  # no table yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        existing = None
    if existing is None:
        empty = obs.limit(0).select(
            *wx.ELEMENT_KEY, "value", "fetched_at", "response_id", "element_index",
            F.array().cast("array<string>").alias("response_ids"),
        )
        existing = empty
    merged = wx.merge_current_values(existing, obs).checkpoint()
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(table_path)
    return {"keys": merged.count()}
