"""Landed files on storage read into the ``(file_path, line_number, line)`` shape.

Every query of schedules and weather exports is defined over file lines,
so reading a folder of GTFS snapshots or yearly CSV exports into this shape
lets all of them run on files as landed.  Large files are read by several tasks, one
for each block.  Line endings other than ``\\n`` stay in the line, as in a landed
table.  Paths come back decoded from the percent-encoding of the file
listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.session import materialize


def landed_lines(spark: SparkSession, paths: str | list[str], glob: str | None = None) -> DataFrame:
    """Lines of every file under ``paths``, numbered from 1 within each file.

    ``glob`` filters file names (``pathGlobFilter``).  A trailing newline
    does not add an empty last line.

    A task only knows a line's place in its own block of the file, so the lines are written
    with that place first.  The lines of the blocks before it are then added; a line that crosses
    an edge belongs to the block where it begins.  The reader passes over a byte-order mark, which is put back where a file
    has three bytes more than its lines.
    """
    files = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=glob)
    lines = materialize(files.select(
        F.url_decode(F.col("_metadata.file_path")).alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"), F.col("_metadata.file_size").alias("size"),
    ), "file-lines")
    before = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row for each block
    blocks = lines.groupBy("file_path", "block").agg(
        F.min("place").alias("first"), F.count("*").alias("n"), F.sum(F.octet_length("line") + 1).alias("bytes"), F.max("size").alias("size"))
    rest = F.col("size") - F.sum("bytes").over(Window.partitionBy("file_path"))  # one less if the last line has no end
    blocks = blocks.select(
        "file_path", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"), rest.isin(2, 3).alias("marked")
    )
    number = (F.col("place") + F.col("shift")).cast("int")
    return lines.join(blocks, ["file_path", "block"]).select(
        "file_path", number.alias("line_number"),
        F.when(F.col("marked") & (number == 1), F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line")).alias("line"),
    )


def schedule_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the ``*.txt`` files below a GTFS root (``<source>/GTFS<date>/<table>.txt``)."""
    return landed_lines(spark, root, "*.txt")


def weather_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every file below a weather export folder; ``*.csv`` is chosen downstream."""
    return landed_lines(spark, root)
