"""transitlake: Spark jobs that land and model a transit and weather data lake.

The package turns raw landed inputs (lines of GTFS schedule files and weather
CSV exports, GTFS-Realtime feed payloads, weather API responses) into typed
bronze tables and analytics.  Every transformation is a ``DataFrame ->
DataFrame`` function, so one code path serves a replay of an archive and a
live Structured Streaming job.  Importing the package creates no session.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
