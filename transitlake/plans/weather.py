"""Weather queries over ``weather_responses``, ``weather_stations`` and ``weather_file_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators import weather as wx
from transitlake.operators.bronze import write_append
from transitlake.plans import bronze
from transitlake.session import run_dir
from transitlake.sources import http
from transitlake.sources.tables import read_table

# Default run date of the backfill planner.
AS_OF = "2025-03-13"
API_URL = "https://www.ncei.noaa.gov/cdo-web/api/v2/data"  # daily summaries of the public climate service


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_responses")


def ingest_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed observations of every status-200 response, one row per usable element."""
    return wx.daily_observations(responses(spark, data_dir)).select(
        "response_id", "fetched_at", "station", "datatype", "value", "date"
    )


def daily_weather_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.daily_rejects(responses(spark, data_dir))


def upsert_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.current_values(wx.daily_observations(responses(spark, data_dir)))


def daily_weather_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.wide_daily(wx.current_values(wx.daily_observations(responses(spark, data_dir))))


def weather_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.revision_log(wx.daily_observations(responses(spark, data_dir)))


def weather_backfill_requests(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 5) -> DataFrame:
    return wx.backfill_requests(read_table(spark, data_dir, "weather_stations"), as_of, days)


def missing_weather_days(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 5) -> DataFrame:
    plan = wx.backfill_requests(read_table(spark, data_dir, "weather_stations"), as_of, days)
    return wx.missing_days(plan, wx.daily_observations(responses(spark, data_dir)))


def backfill_daily_weather(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 5) -> DataFrame:
    """Observations that one backfill run adds: the missing station-days, answered from the recorded replies."""
    replies = read_table(spark, data_dir, "fetch_replies")
    added = bronze.backfill_daily_weather(
        missing_weather_days(spark, data_dir, as_of, days), read_table(spark, data_dir, "fetch_requests"),
        lambda due: http.replay(due, replies), run_dir(spark, "weather-backfill"),
    )
    return added.select(F.col("response_id").alias("payload_id"), "station", "datatype", "value", "date")


def load_weather_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements of the long periods wanted of every station, page by page, answered from the recorded pages."""
    wanted = read_table(spark, data_dir, "weather_archive_requests")
    pages = read_table(spark, data_dir, "weather_archive_replies")
    first = F.col("page_offset") == 1
    replies = pages.withColumn("request_id", F.when(first, F.col("request_id")).otherwise(F.concat_ws("#", "request_id", "page_offset")))
    loaded = bronze.load_weather_archive(
        http.period_requests(wanted), lambda due: http.replay(due, replies), run_dir(spark, "weather-archive"))
    return loaded.select(
        F.col("asked").alias("request_id"), "page_offset", "element_index", "station", "datatype", "value", "date", "complete")


def unified_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean daily weather table over all sources of observations, written partitioned by year."""
    clean = wx.unified_values({
        "daily": upsert_daily_weather(spark, data_dir).withColumnRenamed("datatype", "element"),
        "archive": load_weather_archive(spark, data_dir).withColumnRenamed("datatype", "element"),
        "export": typed_weather_history(spark, data_dir),
    })
    out = f"{run_dir(spark, 'unified-weather')}/daily_weather"
    write_append(clean.withColumn("year", F.year("date")), out, partition_by=["year"], skip_empty=False)
    return spark.read.schema(clean.schema).parquet(out).select(*clean.columns)


def history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_file_lines")


def ingest_weather_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.weather_history_records(history_lines(spark, data_dir))


def typed_weather_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.typed_history(wx.weather_history_records(history_lines(spark, data_dir)))


def weather_history_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.yearly_summary(wx.typed_history(wx.weather_history_records(history_lines(spark, data_dir))))


def weather_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.history_gaps(wx.typed_history(wx.weather_history_records(history_lines(spark, data_dir))))


# Expected-result SQL (DuckDB, tables as views under their names) stating what
# the daily-weather queries return; tests compare the queries with it.

DAILY_ELEMENTS_SQL = """
WITH ok AS (
    SELECT DISTINCT ON (response_id) response_id, fetched_at, body
    FROM weather_responses WHERE status = 200
), parsed AS (
    SELECT response_id, fetched_at, json_valid(body) AS body_ok,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.results[*]') END AS results
    FROM ok
), elements AS (
    SELECT response_id, fetched_at, i - 1 AS element_index, results[i] AS e
    FROM (SELECT *, unnest(range(1, len(results) + 1)) AS i FROM parsed WHERE body_ok AND results IS NOT NULL)
), typed AS (
    SELECT response_id, fetched_at, element_index,
           json_extract_string(e, '$.station') AS station,
           json_extract_string(e, '$.datatype') AS datatype,
           CASE WHEN json_type(e, '$.value') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'VARCHAR')
                THEN TRY_CAST(json_extract_string(e, '$.value') AS DOUBLE) END AS raw_value,
           CASE WHEN regexp_matches(left(json_extract_string(e, '$.date'), 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(left(json_extract_string(e, '$.date'), 10) AS DATE) END AS date
    FROM elements
)
SELECT response_id, fetched_at, element_index, station, datatype,
       CASE WHEN isfinite(raw_value) THEN raw_value END AS value, date
FROM typed
"""

INGEST_DAILY_WEATHER_SQL = f"""
SELECT response_id, fetched_at, station, datatype, value, date
FROM ({DAILY_ELEMENTS_SQL}) WHERE value IS NOT NULL AND date IS NOT NULL
"""

DAILY_WEATHER_REJECTS_SQL = f"""
SELECT DISTINCT ON (response_id) response_id, CAST(NULL AS INTEGER) AS element_index, 'not_json' AS reason
FROM weather_responses WHERE status = 200 AND NOT json_valid(body)
UNION ALL
SELECT response_id, element_index,
       CASE WHEN value IS NULL THEN 'bad_value' ELSE 'bad_date' END AS reason
FROM ({DAILY_ELEMENTS_SQL}) WHERE value IS NULL OR date IS NULL
"""

CURRENT_DAILY_WEATHER_SQL = f"""
WITH obs AS (
    SELECT * FROM ({DAILY_ELEMENTS_SQL}) WHERE value IS NOT NULL AND date IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station, datatype, date
                                 ORDER BY fetched_at DESC, response_id DESC, element_index DESC) AS rn,
           count(DISTINCT response_id) OVER (PARTITION BY station, datatype, date) AS fetch_count
    FROM obs
)
SELECT station, datatype, date, value, fetched_at, fetch_count FROM ranked WHERE rn = 1
"""

DAILY_WEATHER_WIDE_SQL = f"""
SELECT station, date,
       max(CASE WHEN datatype = 'PRCP' THEN value END) AS prcp,
       max(CASE WHEN datatype = 'SNOW' THEN value END) AS snow,
       max(CASE WHEN datatype = 'SNWD' THEN value END) AS snwd,
       max(CASE WHEN datatype = 'TMAX' THEN value END) AS tmax,
       max(CASE WHEN datatype = 'TMIN' THEN value END) AS tmin,
       max(CASE WHEN datatype = 'AWND' THEN value END) AS awnd,
       max(CASE WHEN datatype = 'TAVG' THEN value END) AS tavg
FROM ({CURRENT_DAILY_WEATHER_SQL}) GROUP BY station, date
"""

WEATHER_REVISIONS_SQL = f"""
WITH obs AS (
    SELECT *, lag(value) OVER w AS previous_value, lag(fetched_at) OVER w AS previous_fetched_at
    FROM ({DAILY_ELEMENTS_SQL})
    WHERE value IS NOT NULL AND date IS NOT NULL
    WINDOW w AS (PARTITION BY station, datatype, date ORDER BY fetched_at, response_id, element_index)
)
SELECT station, datatype, date, response_id, fetched_at, value, previous_value, previous_fetched_at
FROM obs WHERE previous_value IS NOT NULL AND value <> previous_value
"""

MISSING_WEATHER_DAYS_SQL = f"""
WITH plan AS (
    SELECT station_id, CAST(DATE '{AS_OF}' - CAST(n AS INTEGER) AS DATE) AS day
    FROM weather_stations, range(1, 6) AS r(n)
), loaded AS (
    SELECT DISTINCT station AS station_id, date AS day
    FROM ({DAILY_ELEMENTS_SQL}) WHERE value IS NOT NULL AND date IS NOT NULL
)
SELECT station_id, day FROM plan
EXCEPT ALL
SELECT p.station_id, p.day FROM plan p JOIN loaded l USING (station_id, day)
"""

# Expected-result SQL of the typed yearly exports, for exports whose fields
# are all double-quoted (as the landed exports are).
TYPED_WEATHER_HISTORY_SQL = r"""
WITH files AS (
    SELECT file_path, line_number,
           regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS line,
           string_split(file_path, '/')[-1] AS file_name
    FROM weather_file_lines
), chosen AS (
    SELECT *, split_part(file_name, '-', 1) AS partition_year FROM files WHERE ends_with(file_name, '.csv')
), split AS (
    SELECT file_path, line_number, partition_year,
           list_transform(string_split(line[2:-2], '","'), lambda x: replace(x, '""', '"')) AS f
    FROM chosen WHERE line <> ''
), headers AS (
    SELECT file_path, f AS h FROM split WHERE line_number = 1
), recs AS (
    SELECT s.file_path, s.line_number, s.partition_year, s.f, h.h
    FROM split s JOIN headers h USING (file_path) WHERE s.line_number > 1
), cells AS (
    SELECT file_path, line_number, partition_year, f, h, unnest(range(1, len(h) + 1)) AS i FROM recs
), keyed AS (
    SELECT file_path, line_number, partition_year,
           f[list_position(h, 'STATION')] AS station,
           trim(f[list_position(h, 'DATE')]) AS date_text,
           h[i] AS element, trim(f[i]) AS raw
    FROM cells WHERE i <= len(f) AND list_position(h, h[i]) = i
)
SELECT file_path, line_number, element, station,
       CASE WHEN regexp_matches(left(date_text, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN TRY_CAST(left(date_text, 10) AS DATE) END AS date,
       TRY_CAST(raw AS DOUBLE) AS value, partition_year
FROM keyed
WHERE element NOT IN ('STATION', 'NAME', 'DATE') AND raw <> ''
  AND TRY_CAST(raw AS DOUBLE) IS NOT NULL AND isfinite(TRY_CAST(raw AS DOUBLE))
  AND CASE WHEN regexp_matches(left(date_text, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           THEN TRY_CAST(left(date_text, 10) AS DATE) END IS NOT NULL
"""

WEATHER_HISTORY_GAPS_SQL = f"""
WITH observed AS (SELECT DISTINCT station, date FROM ({TYPED_WEATHER_HISTORY_SQL})),
seq AS (SELECT station, date, lag(date) OVER (PARTITION BY station ORDER BY date) AS prev FROM observed)
SELECT station, CAST(prev + 1 AS DATE) AS gap_start, CAST(date - 1 AS DATE) AS gap_end,
       CAST(date - prev - 1 AS INTEGER) AS days
FROM seq WHERE date - prev > 1
"""

WEATHER_HISTORY_YEARLY_SQL = f"""
WITH t AS (SELECT DISTINCT station, date, element, value FROM ({TYPED_WEATHER_HISTORY_SQL})),
d AS (SELECT station, date, element, max(value) AS value FROM t GROUP BY station, date, element),
y AS (
    SELECT station, CAST(year(date) AS INTEGER) AS year, count(DISTINCT date) AS days,
           sum(CASE WHEN element = 'PRCP' THEN value END) AS prcp_total,
           sum(CASE WHEN element = 'SNOW' THEN value END) AS snow_total,
           max(CASE WHEN element = 'TMAX' THEN value END) AS tmax_max,
           min(CASE WHEN element = 'TMIN' THEN value END) AS tmin_min
    FROM d GROUP BY station, year(date)
)
SELECT station, year, days, prcp_total, snow_total, tmax_max, tmin_min,
       CAST(date_diff('day', make_date(year, 1, 1), make_date(year + 1, 1, 1)) - days AS BIGINT) AS missing_days
FROM y
"""
