"""Rendering of decoded values as bronze text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_text(c: Column) -> Column:
    """Value as text, NULL kept; floats render their widened double value."""
    return c.cast("string")


def number(text: Column) -> Column:
    """Text holding a finite decimal number as a double, else NULL; suffixes such as ``5d`` are not numbers."""
    v = F.when(text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), text.try_cast("double"))
    return F.when(F.abs(v) != F.lit(float("inf")), v)
