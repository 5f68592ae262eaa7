"""Ordered-sequence helpers that keep every window partition bounded.

A window partitioned only by an entity key (a feed, a vehicle) holds that
entity's whole history in one task.  These helpers partition by the key and
a time bucket instead, and carry the last row of the previous non-empty
bucket across the boundary through a small aggregate, so no task ever sees
more than one bucket of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` treating NULL as equal; the right side's keys are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<v>`` for each of ``values``: the value of the previous row
    of the same ``keys`` in ``order``, NULL for the first row of a key.

    ``order`` must be a total order within a key.  ``bucket`` must be
    monotone in ``order`` (a day of the ordering timestamp, for example).
    """
    keys, order, values = list(keys), list(order), list(values)
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    b = b.withColumn("_rn", F.row_number().over(w))
    for v in values:
        b = b.withColumn(prefix + v, F.lag(v).over(w))
    last = b.groupBy(*keys, "_bucket").agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("_last")
    )
    carry = last.select(
        *keys, "_bucket", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket")).alias("_carry")
    )
    out = _null_safe_join(b, carry, keys + ["_bucket"], "left")
    for v in values:
        out = out.withColumn(
            prefix + v, F.when(F.col("_rn") == 1, F.col("_carry")[v]).otherwise(F.col(prefix + v))
        )
    return out.drop("_bucket", "_rn", "_carry")


def count_in_ranges(
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    probes: DataFrame,
    probe_keys: Sequence[str],
    lo: str,
    hi: str,
    bucket_secs: int = 86400,
) -> DataFrame:
    """``probes`` with ``count``: events of the same ``keys`` with ``lo <= time <= hi``.

    Times are epoch seconds.  Probe bounds and events are merged in one
    ordered pass per key and ``bucket_secs`` bucket: a running count of
    events gives, at each bound, the number of events before it, and the
    counts of earlier buckets are carried in from a per-bucket aggregate.
    No event is ever paired with a probe.  ``probe_keys`` must identify a
    probe uniquely.
    """
    keys, probe_keys = list(keys), list(probe_keys)
    def bucket(c: Column) -> Column:
        return F.floor(c / F.lit(bucket_secs))

    ev = events.select(*keys, F.col(time).cast("bigint").alias("_t"), F.lit(1).alias("_kind"))
    ids = [k for k in probe_keys if k not in keys]
    lows = probes.select(*keys, *ids, F.col(lo).cast("bigint").alias("_t"), F.lit(0).alias("_kind"))
    highs = probes.select(*keys, *ids, F.col(hi).cast("bigint").alias("_t"), F.lit(2).alias("_kind"))
    for c in ids:
        ev = ev.withColumn(c, F.lit(None).cast(probes.schema[c].dataType))
    rows = ev.unionByName(lows).unionByName(highs).withColumn("_b", bucket(F.col("_t")))
    w = Window.partitionBy(*keys, "_b").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_run", F.sum((F.col("_kind") == 1).cast("long")).over(w))
    # events in earlier buckets, per key and bucket of a bound
    per_bucket = ev.withColumn("_b", bucket(F.col("_t"))).groupBy(*keys, "_b").agg(F.count("*").alias("_n"))
    bound_buckets = rows.where(F.col("_kind") != 1).select(*keys, "_b").distinct().withColumn("_n", F.lit(0).cast("long"))
    marks = per_bucket.withColumn("_side", F.lit(1)).unionByName(bound_buckets.withColumn("_side", F.lit(0)))
    wb = Window.partitionBy(*keys).orderBy("_b", "_side").rowsBetween(Window.unboundedPreceding, 0)
    offsets = marks.withColumn("_before", F.sum("_n").over(wb)).where(F.col("_side") == 0).select(*keys, "_b", "_before")
    bounds = rows.where(F.col("_kind") != 1).join(offsets, [*keys, "_b"]).withColumn(
        "_c", F.col("_before") + F.col("_run")
    )
    counts = bounds.groupBy(*keys, *ids).agg(
        (F.max(F.when(F.col("_kind") == 2, F.col("_c"))) - F.max(F.when(F.col("_kind") == 0, F.col("_c")))).alias("count")
    )
    return _null_safe_join(probes, counts, [*keys, *ids], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
