"""CSV files landed line by line (``file_path, line_number, line``).

Each file has its own header, and headers drift between files: columns are
reordered, added or missing.  Records are therefore read as maps from header
name to field, so columns always align by name and never by position.

The header of every file is joined back to its data lines.  The header side
has one row per file; adaptive execution broadcasts it when its measured
size is small and otherwise runs a sort-merge join whose skewed keys (one
very large file) it splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions.csvline import clean_line, csv_fields, csv_record
from transitlake.session import materialize

# The seven GTFS schedule tables that are loaded.
GTFS_TABLES = ("agency", "stops", "routes", "trips", "stop_times", "calendar", "calendar_dates")


def path_part(path: Column, index: int) -> Column:
    """Path segment by position, negative from the end (-1 is the file name)."""
    return F.element_at(F.split(path, "/"), index)


def snapshot_key(folder: Column) -> Column:
    """``partition_date`` of a snapshot folder: its name with every ``GTFS`` removed (not checked to be a date)."""
    return F.replace(folder, F.lit("GTFS"), F.lit(""))


def year_key(file_name: Column) -> Column:
    """``partition_year`` of an export: the file name before its first '-', or all of it."""
    return F.substring_index(file_name, "-", 1)


CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def csv_records(lines: DataFrame, width: int | None = None) -> DataFrame:
    """One row per data line: the input's columns, ``header``, ``fields`` and ``record``.

    Line 1 of a file is its header; empty lines are skipped; every other line
    is one record, including repeated lines.  Data lines are parsed by the
    JVM CSV parser (``from_csv``) into ``width`` positional string fields,
    ``width`` being the widest header (found with one small aggregate when
    not given).  ``fields`` hold the unquoted values, NULL when empty;
    readers of a few columns take them by header position
    (:func:`transitlake.functions.csvline.raw_field_at`), and the unused
    ``record`` map is then pruned from the plan.
    """
    extra = [c for c in lines.columns if c not in ("file_path", "line_number", "line")]
    cleaned = lines.withColumn("line", clean_line(F.col("line")))
    headers = cleaned.where(F.col("line_number") == 1).select(
        "file_path", csv_fields(F.col("line")).alias("header")
    )
    # written first, so that its size is known when the join with the lines is planned
    headers = materialize(headers, "headers")
    if width is None:
        width = headers.agg(F.max(F.size("header"))).first()[0] or 1
    schema = ", ".join(f"c{i} string" for i in range(width))
    data = cleaned.where((F.col("line_number") > 1) & (F.col("line") != ""))
    parsed = data.withColumn("_csv", F.from_csv(F.col("line"), schema, CSV_OPTIONS))
    fields = F.array(*[F.col("_csv")[f"c{i}"] for i in range(width)])
    return parsed.join(headers, "file_path").select(
        *extra, "file_path", "line_number", "header", fields.alias("fields"),
        csv_record(F.col("header"), fields).alias("record"),
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """``file_path, header`` for every file, the header as a list of names."""
    return lines.where(F.col("line_number") == 1).select(
        "file_path", csv_fields(clean_line(F.col("line"))).alias("header")
    )


def gtfs_files(lines: DataFrame) -> DataFrame:
    """Lines of the seven schedule tables inside snapshot folders ``GTFS*``.

    Adds ``table_name``, ``source`` (operator folder) and ``partition_date``
    (folder name with every ``GTFS`` removed, not checked to be a date).
    """
    folder = path_part(F.col("file_path"), -2)
    file_name = path_part(F.col("file_path"), -1)
    table = F.regexp_extract(file_name, r"^(.*)\.txt$", 1)
    return (
        lines.where(folder.startswith("GTFS") & table.isin(*GTFS_TABLES) & (F.size(F.split("file_path", "/")) >= 3))
        .withColumn("table_name", table)
        .withColumn("source", path_part(F.col("file_path"), -3))
        .withColumn("partition_date", snapshot_key(folder))
    )


def weather_files(lines: DataFrame) -> DataFrame:
    """Lines of files named ``*.csv`` (case-sensitive), with ``partition_year``.

    The year is the file name before its first '-', or the whole name when
    it has none.
    """
    file_name = path_part(F.col("file_path"), -1)
    return lines.where(file_name.endswith(".csv")).withColumn("partition_year", year_key(file_name))
