"""CSV parsing of single landed lines as Spark expressions.

A line without a double quote is split on commas directly.  A line with
quotes is split with one regular expression into raw fields (a quoted field
may hold commas and doubled quotes), and each field is unquoted when it is
read.  Everything stays inside the JVM; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after the start of the line or a comma: a double-quoted run in
# which "" stands for one quote, or any run without a comma.  The possessive
# quantifiers keep the regex engine from backtracking on long fields.
FIELD_PATTERN = r'(?:^|,)("(?:[^"]++|"")*+"|[^,]*+)'

BOM = "\ufeff"


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    no_bom = F.when(line.startswith(BOM), F.substring(line, F.lit(2), F.length(line))).otherwise(line)
    return F.when(no_bom.endswith("\r"), F.substring(no_bom, F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes of a quoted field and undo doubled quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def raw_fields(line: Column) -> Column:
    """Fields of a CSV line as ``array<string>``, still quoted where they were."""
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(
        F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1)
    )


def csv_fields(line: Column) -> Column:
    """The unquoted fields of a CSV line as ``array<string>``, verbatim."""
    return F.transform(raw_fields(line), unquote)


def raw_field_at(header: Column, fields: Column, name: str) -> Column:
    """Field of column ``name`` by header position; NULL when the header lacks it."""
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))


def csv_record(header: Column, fields: Column) -> Column:
    """``map<name, value>`` of a record from its header and unquoted fields.

    Empty fields are NULL, fields beyond the header are dropped, missing ones
    are absent, and a repeated header name keeps its first column.
    """
    pairs = F.zip_with(
        header, fields, lambda k, v: F.struct(k.alias("key"), F.nullif(v, F.lit("")).alias("value"))
    )
    kept = F.filter(
        pairs, lambda p, i: p["key"].isNotNull() & (F.array_position(header, p["key"]) == i + 1)
    )
    return F.map_from_entries(kept)
