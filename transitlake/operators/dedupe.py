"""Dropping copies of rows that carry large values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.session import materialize


def unique_rows(df: DataFrame, id_col: str) -> DataFrame:
    """One row for each ``id_col``, where rows that share it are copies.

    Repeated ids are found from the id column alone and written first, so their size is known
    when the joins are planned.  Only rows with a repeated id are shuffled whole; all others stay where they are.
    """
    repeated = df.groupBy(id_col).agg(F.count("*").alias("rows")).where("rows > 1").select(id_col)
    repeated = materialize(repeated, "repeated-ids")
    once = df.join(repeated, id_col, "left_anti")
    return once.unionByName(df.join(repeated, id_col, "left_semi").dropDuplicates([id_col])).select(*df.columns)
