"""Fetching feeds and API pages from a request table, on the executors.

A request table names what to fetch; :func:`fetch` performs one HTTP GET
per row inside ``mapInArrow`` tasks and returns payload rows (status, body,
transport error).  The number of partitions bounds the concurrency.
Fetching is a side effect: a task retry or a second action fetches again, so
:func:`land` writes the responses once and parsing always reads that landed
copy.  Credentials travel in the headers of one feed given to :func:`fetch`;
they reach no other address and never become a column.  :func:`replay` answers
requests from recorded replies under the same rules, for runs without a network.
"""

from __future__ import annotations

import sys
import time
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.operators.dedupe import unique_rows

# transport(url, headers, timeout) -> (status, body bytes)
Transport = Callable[[str, dict, float], tuple[int, bytes]]

FETCHED = T.StructType([
    T.StructField("payload_id", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


REQUEST_COLUMNS = ["request_id", "source", "feed", "url", "day"]
TOO_MANY_REQUESTS = 429


def worth_retrying(status):
    """Whether a later attempt may succeed: the server failed or asked for fewer requests."""
    return (status >= 500) | (status == TOO_MANY_REQUESTS)


def urllib_transport(url: str, headers: dict, timeout: float) -> tuple[int, bytes]:
    """Plain HTTP GET; an HTTP error status still returns its body."""
    import urllib.error
    import urllib.request

    req = urllib.request.Request(url, headers=headers or {})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read()
    except urllib.error.HTTPError as err:
        return err.code, err.read()


def feed_requests(snapshots: DataFrame) -> DataFrame:
    """One request per distinct (source, feed, url) of the payload table."""
    return snapshots.select("source", "feed", "url").distinct().select(
        F.sha2(F.concat_ws("|", "source", "feed", "url"), 256).alias("request_id"),
        "source", "feed", "url", F.lit(None).cast("date").alias("day"),
    )


def request_rounds(spark: SparkSession, addresses: list[tuple[str, str, str]]) -> DataFrame:
    """A stream that asks for every ``(source, feed, url)`` once in each micro-batch.

    Started with a trigger of 60 seconds, it makes a round of requests every minute.
    """
    address = F.explode(F.array(*[
        F.struct(F.lit(s).alias("source"), F.lit(f).alias("feed"), F.lit(u).alias("url")) for s, f, u in addresses
    ]))
    rounds = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", "1").load()
    return rounds.select("value", address.alias("a")).select(
        F.concat_ws("|", "a.source", "a.feed", "a.url", F.col("value").cast("string")).alias("request_id"),
        "a.source", "a.feed", "a.url", F.lit(None).cast("date").alias("day"), F.current_timestamp().alias("due_at"),
    )


def weather_requests(plan: DataFrame, base_url: str) -> DataFrame:
    """Requests of a backfill plan (``station_id, day, params``) against ``base_url``."""
    query = F.array_join(
        F.transform(F.array_sort(F.map_entries("params")), lambda e: F.concat(e["key"], F.lit("="), F.url_encode(e["value"]))),
        "&",
    )
    return plan.select(
        F.col("station_id").alias("source"), F.lit("daily_weather").alias("feed"),
        F.concat(F.lit(base_url), F.lit("?"), query).alias("url"),
        F.sha2(F.concat_ws("|", "station_id", F.col("day").cast("string")), 256).alias("request_id"), "day",
    )


def period_requests(periods: DataFrame) -> DataFrame:
    """Requests for the weather of whole periods (``request_id, station_id, url, start_date, end_date``), due the day after each ends."""
    query = F.concat(
        F.lit("?datasetid=GHCND&enddate="), F.col("end_date").cast("string"), F.lit("&limit=1000&startdate="), F.col("start_date").cast("string"),
        F.lit("&stations="), F.url_encode("station_id"), F.lit("&units=standard"))
    return periods.select(
        "request_id", F.col("station_id").alias("source"), F.lit("daily_weather").alias("feed"), F.concat("url", query).alias("url"),
        F.lit(None).cast("date").alias("day"), F.date_add("end_date", 1).cast("timestamp").alias("due_at"),
    )


def fetch(requests: DataFrame, transport: Transport | None = None, headers: dict[str, dict] | None = None,
          timeout: float = 50.0, retries: int = 2, backoff: float = 1.0, concurrency: int | None = None) -> DataFrame:
    """One payload row per request: the last attempt's status and body, or the
    transport error when no response came.  Server errors (5xx), 429 and transport
    errors are retried ``retries`` times with growing pauses.  ``headers`` maps a
    feed to the headers that its requests carry."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    transport = transport or urllib_transport
    headers = dict(headers or {})
    if concurrency:
        requests = requests.repartition(concurrency)
    cols = REQUEST_COLUMNS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {f.name: [] for f in FETCHED.fields}
            for req in batch.select(cols).to_pylist():
                status, body, error = None, None, None
                started = time.time()
                for attempt in range(retries + 1):
                    started = time.time()
                    try:
                        status, body = transport(req["url"], headers.get(req["feed"], {}), timeout)
                        error = None
                        if not worth_retrying(status):
                            break
                    except Exception as exc:  # any transport failure lands as an error row
                        status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                    if attempt < retries:
                        time.sleep(backoff * (attempt + 1))
                out["payload_id"].append(str(uuid.uuid4()))
                for c in cols:
                    out[c].append(req[c])
                out["fetched_at"].append(int(started * 1_000_000))
                out["landed_at"].append(int(time.time() * 1_000_000))
                out["status"].append(status)
                out["content"].append(body)
                out["error"].append(error)
            yield pa.RecordBatch.from_pydict(
                {k: pa.array(v, type=_arrow(FETCHED[k].dataType)) for k, v in out.items()}
            )

    return requests.select(*cols).mapInArrow(run, FETCHED)


def replay(requests: DataFrame, replies: DataFrame, timeout: float = 50.0, retries: int = 2) -> DataFrame:
    """Payload rows of ``requests`` answered from recorded ``replies``, without a network.

    ``replies`` hold ``request_id, attempt, wait_ms, status, content, error``.  The rules are those of
    :func:`fetch`: a reply slower than ``timeout`` seconds counts as none, and the first attempt not worth
    retrying lands, else the last of ``retries + 1``.  A request's id becomes its payload's id, and its due
    time the time of the first attempt, so every run gives the same rows.
    """
    limit, attempts = int(timeout * 1000), retries + 1
    in_time = F.col("wait_ms") <= limit
    settled = in_time & F.col("status").isNotNull() & ~worth_retrying(F.col("status"))
    made = replies.where(F.col("attempt").between(1, attempts))
    # decided from the narrow columns; bodies only meet the join below
    landing = made.groupBy("request_id").agg(
        F.coalesce(F.min(F.when(settled, F.col("attempt"))), F.max("attempt")).alias("attempt")
    )
    answers = unique_rows(made.join(landing, ["request_id", "attempt"], "left_semi"), "request_id").select(
        "request_id", F.least("wait_ms", F.lit(limit)).alias("waited"),
        F.when(in_time, F.col("status")).alias("status"), F.when(in_time, F.col("content")).alias("content"),
        F.when(in_time, F.col("error")).otherwise(F.lit("TimeoutError: timed out")).alias("error"),
        F.lit(True).alias("answered"),
    )
    waited = F.make_dt_interval(secs=F.coalesce("waited", F.lit(0)) / 1000)
    return requests.join(answers, "request_id", "left").select(
        F.col("request_id").alias("payload_id"), *REQUEST_COLUMNS, F.col("due_at").alias("fetched_at"),
        (F.col("due_at") + waited).alias("landed_at"), "status", "content",
        F.when(F.col("answered"), F.col("error")).otherwise(F.lit("ConnectionError: no reply")).alias("error"),
    )


def _arrow(t: T.DataType) -> pa.DataType:
    if isinstance(t, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    if isinstance(t, T.DateType):
        return pa.date32()
    if isinstance(t, T.IntegerType):
        return pa.int32()
    if isinstance(t, T.BinaryType):
        return pa.binary()
    return pa.string()


def land(fetched: DataFrame, path: str) -> DataFrame:
    """Write fetched payloads once (append) and return the landed rows."""
    fetched.write.mode("append").parquet(path)
    return fetched.sparkSession.read.schema(FETCHED).parquet(path)
