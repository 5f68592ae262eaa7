"""Column functions over the nested lists of a service alert."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlake.sources.gtfs_realtime import TIME_RANGE


def active_periods(periods: Column, as_of: Column) -> Column:
    """Periods in force at ``as_of`` (epoch seconds), both bounds inclusive.

    An absent start counts as 0; an absent or zero end leaves the period open.
    """
    return F.filter(
        periods,
        lambda p: (F.coalesce(p["start"], F.lit(0)) <= as_of)
        & (p["end"].isNull() | (p["end"] == 0) | (as_of <= p["end"])),
    )


def latest_period(periods: Column) -> Column:
    """The period with the greatest start; the first in list order wins a tie.

    NULL for an empty list.  ``array_max`` would break ties on ``end``.
    """
    return F.aggregate(
        periods,
        F.lit(None).cast(TIME_RANGE),
        lambda acc, p: F.when(
            acc.isNull() | (F.coalesce(p["start"], F.lit(0)) > F.coalesce(acc["start"], F.lit(0))), p
        ).otherwise(acc),
    )


def first_translation(text: Column) -> Column:
    """Text of translation 0 whatever its language; NULL when there is none."""
    return F.get(text, 0)["text"]


def informed_entities(selectors: Column) -> Column:
    """Selectors narrowed to agency, route and stop ids, absent ids as ''."""
    return F.transform(
        selectors,
        lambda s: F.struct(
            F.coalesce(s["agency_id"], F.lit("")).alias("agency_id"),
            F.coalesce(s["route_id"], F.lit("")).alias("route_id"),
            F.coalesce(s["stop_id"], F.lit("")).alias("stop_id"),
        ),
    )
