"""Weather operators: daily API responses and yearly CSV exports.

Daily responses are JSON documents with a ``results`` array.  They are read
by the JVM's JSON parser in strict mode (``from_json``), level by level, so
one odd element never hides its neighbours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.timefn import days_before
from transitlake.functions.text import number
from transitlake.operators.dedupe import unique_rows
from transitlake.sources.file_lines import csv_records, weather_files

# Main elements of the daily summaries, in column order of the wide table.
MAIN_ELEMENTS = ["PRCP", "SNOW", "SNWD", "TMAX", "TMIN", "AWND", "TAVG"]

ELEMENT_KEY = ["station", "datatype", "date"]


def ok_responses(responses: DataFrame) -> DataFrame:
    """Status-200 responses, each ``response_id`` once (rows landed twice are copies)."""
    return unique_rows(responses.where(F.col("status") == 200), "response_id")


def iso_date(text: Column) -> Column:
    """First 10 characters as a strict ``yyyy-MM-dd`` date; NULL when not a valid date."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_fields(text: Column, schema: str) -> Column:
    """Fields of a JSON object as a struct; NULL for any other JSON value."""
    return F.when(text.startswith("{"), F.from_json(text, schema, STRICT_JSON))


#: Records in a full page of the weather address.
PAGE = 1000


def body_text(content: Column) -> Column:
    """A response body as text; NULL if it is not UTF-8."""
    text = content.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def json_document(body: Column) -> Column:
    """A body that is one whole JSON document, a JSON null as the text ``null``; NULL for anything else."""
    # within brackets, text after the document is an error instead of being passed over
    documents = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", STRICT_JSON)
    return F.when(F.size(documents) == 1, F.coalesce(documents[0], F.lit("null")))


def record_count(body: Column) -> Column:
    """How many elements a body's ``results`` hold, faulty ones included; 0 without ``results``, NULL if it is not JSON."""
    document = json_document(body)
    results = json_fields(document, "results array<string>")["results"]
    return F.when(document.isNotNull(), F.coalesce(F.when(results.isNotNull(), F.size(results)), F.lit(0)))


def response_elements(responses: DataFrame) -> DataFrame:
    """Every element of every status-200 response, with its parse outcome.

    Columns: ``response_id, fetched_at, station_id, body_ok, element_index,
    station, datatype, value, date, reason``; ``reason`` is NULL for a usable
    element, ``'not_json'`` for a body that is not JSON (one row, no
    element), ``'bad_value'`` or ``'bad_date'``.
    """
    parsed = ok_responses(responses).select(
        "response_id", "fetched_at", "station_id", json_document(F.col("body")).alias("doc"),
    )
    results = json_fields(F.col("doc"), "results array<string>")["results"]
    exploded = parsed.select(
        "response_id", "fetched_at", "station_id", F.col("doc").isNotNull().alias("body_ok"),
        F.posexplode_outer(F.when(F.col("doc").isNull(), F.array(F.lit(None).cast("string"))).otherwise(results))
        .alias("element_index", "e"),
    )
    e = json_fields(F.col("e"), "station string, datatype string, value string, date string")
    value, date = number(e["value"]), iso_date(e["date"])
    reason = (
        F.when(~F.col("body_ok"), F.lit("not_json"))
        .when(value.isNull(), F.lit("bad_value"))
        .when(date.isNull(), F.lit("bad_date"))
    )
    return exploded.where(~F.col("body_ok") | F.col("element_index").isNotNull()).select(
        "response_id", "fetched_at", "station_id", "body_ok",
        F.when(F.col("body_ok"), F.col("element_index")).alias("element_index"),
        e["station"].alias("station"), e["datatype"].alias("datatype"),
        value.alias("value"), date.alias("date"), reason.alias("reason"),
    )


def daily_observations(responses: DataFrame) -> DataFrame:
    """Usable elements: ``response_id, fetched_at, element_index, station, datatype, value, date``."""
    return response_elements(responses).where(F.col("reason").isNull()).select(
        "response_id", "fetched_at", "element_index", "station", "datatype", "value", "date"
    )


def daily_rejects(responses: DataFrame) -> DataFrame:
    """Bodies that are not JSON and elements without a usable value or date."""
    return response_elements(responses).where(F.col("reason").isNotNull()).select(
        "response_id", "element_index", "reason"
    )


def current_values(observations: DataFrame) -> DataFrame:
    """One current value per station, datatype and date.

    The element of the latest fetch wins (ties: greatest response_id, then
    the last element of that response); ``fetch_count`` counts distinct
    responses.  The result does not depend on the order or repetition of the
    input, so merging runs in any order gives the same table.
    """
    order = F.struct("fetched_at", "response_id", "element_index")
    return observations.groupBy(*ELEMENT_KEY).agg(
        F.max_by(F.struct("value", "fetched_at"), order).alias("w"),
        F.count_distinct("response_id").alias("fetch_count"),
    ).select(*ELEMENT_KEY, F.col("w.value").alias("value"), F.col("w.fetched_at").alias("fetched_at"), "fetch_count")


def merge_current_values(table: DataFrame, observations: DataFrame) -> DataFrame:
    """Merge new observations into a stored current-value table.

    The stored table keeps, per key, the winning ``(fetched_at, response_id,
    element_index)`` and the sorted distinct ``response_ids`` seen, so a
    rerun of the same responses changes nothing and ``fetch_count`` stays exact.
    """
    new = observations.groupBy(*ELEMENT_KEY).agg(
        F.max_by(F.struct("value", "fetched_at", "response_id", "element_index"),
                 F.struct("fetched_at", "response_id", "element_index")).alias("w"),
        F.array_sort(F.collect_set("response_id")).alias("response_ids"),
    )
    old = table.select(*ELEMENT_KEY, F.struct("value", "fetched_at", "response_id", "element_index").alias("w"),
                       "response_ids")
    both = old.unionByName(new)
    merged = both.groupBy(*ELEMENT_KEY).agg(
        F.max_by("w", F.struct(F.col("w.fetched_at"), F.col("w.response_id"), F.col("w.element_index"))).alias("w"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("response_ids")))).alias("response_ids"),
    )
    return merged.select(
        *ELEMENT_KEY, F.col("w.value").alias("value"), F.col("w.fetched_at").alias("fetched_at"),
        F.col("w.response_id").alias("response_id"), F.col("w.element_index").alias("element_index"),
        "response_ids", F.size("response_ids").cast("bigint").alias("fetch_count"),
    )


def unified_values(inputs: dict[str, DataFrame]) -> DataFrame:
    """One value per ``station, date, element`` that any input holds, and the ``origin`` that it comes from.

    ``inputs`` maps each origin to its ``station, date, element, value`` rows, the most trusted first.  The most trusted
    input that holds an observation gives its value, the greatest if it holds several.  Station ids meet
    without surrounding spaces and the ``GHCND:`` that the web service puts before them; rows without a station or element are left out.
    """
    rows = None
    for rank, (origin, df) in enumerate(inputs.items()):
        part = df.select(
            F.regexp_replace(F.trim("station"), "^GHCND:", "").alias("station"), "date", F.trim("element").alias("element"),
            F.struct(F.lit(-rank).alias("trust"), "value", F.lit(origin).alias("origin")).alias("v"),
        )
        rows = part if rows is None else rows.unionByName(part)
    key = ["station", "date", "element"]
    # few rows share a key, so they are dealt before they are compared: a task that reads a large file holds none of its rows
    return rows.where("station <> '' AND element <> ''").repartition(*key).groupBy(*key).agg(F.max("v").alias("v")).select(
        *key, "v.value", "v.origin")


def wide_daily(current: DataFrame) -> DataFrame:
    """One row per station and day, one column per main element."""
    return current.groupBy("station", "date").agg(
        *[F.max(F.when(F.col("datatype") == el, F.col("value"))).alias(el.lower()) for el in MAIN_ELEMENTS]
    )


def revision_log(observations: DataFrame) -> DataFrame:
    """Each element whose value differs from the previous fetch's value for its key."""
    w = Window.partitionBy(*ELEMENT_KEY).orderBy("fetched_at", "response_id", "element_index")
    return (
        observations.withColumn("previous_value", F.lag("value").over(w))
        .withColumn("previous_fetched_at", F.lag("fetched_at").over(w))
        .where(F.col("previous_value").isNotNull() & (F.col("value") != F.col("previous_value")))
        .select(*ELEMENT_KEY, "response_id", "fetched_at", "value", "previous_value", "previous_fetched_at")
    )


# ---------------------------------------------------------------------------
# Backfill planning
# ---------------------------------------------------------------------------

def backfill_requests(stations: DataFrame, as_of, days: int = 5) -> DataFrame:
    """One request per station and each of the ``days`` days before ``as_of``.

    ``params`` holds the query parameters of the daily-summaries API; the
    access token travels as a header of the fetch and is never a column.
    """
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    run = F.lit(as_of)
    day = F.date_sub(run, F.col("n"))
    text = days_before(run, F.col("n"))
    return (
        stations.select("station_id", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("n"))
        .withColumn("day", day)
        .select(
            "station_id", "day",
            F.create_map(
                F.lit("datasetid"), F.lit("GHCND"), F.lit("stations"), F.col("station_id"),
                F.lit("startdate"), text, F.lit("enddate"), text,
                F.lit("units"), F.lit("standard"), F.lit("limit"), F.lit("1000"),
            ).alias("params"),
        )
    )


def missing_days(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Planned station-days with no loaded element yet."""
    loaded = observations.select(F.col("station").alias("station_id"), F.col("date").alias("day")).distinct()
    return requests.select("station_id", "day").join(loaded, ["station_id", "day"], "left_anti")


# ---------------------------------------------------------------------------
# Yearly CSV exports
# ---------------------------------------------------------------------------

ID_COLUMNS = ["STATION", "NAME", "DATE"]


def weather_history_records(lines: DataFrame) -> DataFrame:
    """``file_path, line_number, partition_year, record`` of every ``*.csv`` export."""
    return csv_records(weather_files(lines)).select("file_path", "line_number", "partition_year", "record")


def typed_history(records: DataFrame) -> DataFrame:
    """One typed row per record and element column with a numeric value."""
    entries = records.select(
        "file_path", "line_number", "partition_year",
        F.col("record")["STATION"].alias("station"),
        iso_date(F.trim(F.col("record")["DATE"])).alias("date"),
        F.explode(F.map_filter("record", lambda k, v: ~k.isin(*ID_COLUMNS))).alias("element", "raw"),
    )
    raw = F.trim(F.col("raw"))
    value = number(raw)
    return entries.where(F.col("date").isNotNull() & (raw != "") & value.isNotNull()).select(
        "file_path", "line_number", "element", "station", "date", value.alias("value"), "partition_year"
    )


def yearly_summary(typed: DataFrame) -> DataFrame:
    """Observed days, totals, extremes and missing days per station and year."""
    per_day = typed.select("station", "date", "element", "value").distinct().groupBy(
        "station", "date", "element"
    ).agg(F.max("value").alias("value"))
    year = F.year("date")
    agg = per_day.groupBy("station", year.alias("year")).agg(
        F.count_distinct("date").alias("days"),
        F.sum(F.when(F.col("element") == "PRCP", F.col("value"))).alias("prcp_total"),
        F.sum(F.when(F.col("element") == "SNOW", F.col("value"))).alias("snow_total"),
        F.max(F.when(F.col("element") == "TMAX", F.col("value"))).alias("tmax_max"),
        F.min(F.when(F.col("element") == "TMIN", F.col("value"))).alias("tmin_min"),
    )
    days_in_year = F.datediff(F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)), F.make_date("year", F.lit(1), F.lit(1)))
    return agg.withColumn("missing_days", (days_in_year - F.col("days")).cast("bigint"))


def history_gaps(typed: DataFrame) -> DataFrame:
    """Maximal runs of missing days between a station's first and last observed dates."""
    observed = typed.select("station", "date").distinct()
    w = Window.partitionBy("station").orderBy("date")
    return (
        observed.withColumn("prev", F.lag("date").over(w))
        .where(F.datediff("date", "prev") > 1)
        .select("station", F.date_add("prev", 1).alias("gap_start"), F.date_sub("date", 1).alias("gap_end"),
                (F.datediff("date", "prev") - 1).alias("days"))
    )
