"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.session import materialize

#: Documents of one source and size that are ranked together when copies are dealt out.
_RANKED = 1000


def targets(sizes: dict, weights: dict, most: float) -> dict:
    """Each source's share of the total size by weight, but at most ``most`` times its own size.

    What a source cannot take is shared among the others by weight, until none is above.
    """
    out, rest, open_ = {}, float(sum(sizes.values())), set(sizes)
    while open_:
        unit = rest / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * unit >= most * sizes[s]}
        if not full:
            return out | {s: weights[s] * unit for s in open_}
        out |= {s: most * sizes[s] for s in full}
        rest -= sum(out[s] for s in full)
        open_ -= full
    return out


def tilts(classes: DataFrame, goals: dict, most: float, tolerance: float = 1e-6) -> dict:
    """The exponent of each source, so that documents taken at their rates add up to its goal.

    A document of ``x`` times its source's mean size is taken ``min(most, exp(tilt * x))``
    times.  Of all rates that meet the goal these are the ones nearest to 1 in relative
    entropy, and the tilts solve the dual problem.  Every Newton iteration is one
    aggregation over all classes; the driver holds three numbers for each source.
    A step that leaves the interval known to hold the solution is replaced by its middle.
    """
    spark = classes.sparkSession
    spans = {r["source"]: (r["mean"], r["total"]) for r in classes.groupBy("source").agg(
        (F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"), F.sum(F.col("size") * F.col("n")).alias("total")).collect()}
    # at the upper end even a document of one word reaches the most copies
    ends = {s: (-math.inf, math.log(most) * mean) for s, (mean, _) in spans.items()}
    tilt = {s: ends[s][1] if goals[s] >= most * total * (1 - 1e-12) else 0.0 for s, (_, total) in spans.items()}
    open_ = {s for s in tilt if tilt[s] != ends[s][1]}
    while open_:
        at = spark.createDataFrame([(s, tilt[s], spans[s][0]) for s in open_], "source string, tilt double, mean double")
        x, tokens = F.col("size") / F.col("mean"), F.col("size") * F.col("n")
        power = F.exp(F.least(F.col("tilt") * x, F.lit(math.log(most))))
        slope = F.when(F.col("tilt") * x < math.log(most), tokens * power * x).otherwise(0.0)
        for row in classes.join(at, "source").groupBy("source").agg(F.sum(tokens * power).alias("sum"), F.sum(slope).alias("slope")).collect():
            s, off = row["source"], goals[row["source"]] - row["sum"]
            low, high = ends[s]
            low, high = (tilt[s], high) if off > 0 else (low, tilt[s])
            ends[s] = low, high
            step = tilt[s] + off / row["slope"] if row["slope"] > 0 else math.inf
            if abs(off) <= tolerance * goals[s] or high - low < 1e-12 * max(1, abs(high)):
                open_.discard(s)
            elif low < step < high:
                tilt[s] = step
            else:
                tilt[s] = (low + high) / 2 if low > -math.inf else 2 * high - 1
    return {s: (tilt[s], spans[s][0]) for s in tilt}


def _rounded(most: float):
    def run(classes: pd.DataFrame) -> pd.DataFrame:
        """Whole copies for each size, longest first; what rounding adds or leaves goes to the next size."""
        classes = classes.sort_values("size", ascending=False)
        rate = np.exp(np.minimum(classes["tilt"] * classes["size"] / classes["mean"], math.log(most)))
        owed, copies = 0.0, []
        for size, n, each in zip(classes["size"].tolist(), classes["n"].tolist(), rate.tolist(), strict=True):
            owed += size * n * each
            copies.append(min(max(round(owed / size), 0), int(most) * n))
            owed -= copies[-1] * size
        return classes.assign(copies=copies)[["source", "size", "n", "copies"]]
    return run


def mix(docs: DataFrame, weights, most: int = 3, id_col: str = "doc_id", source_col: str = "source", size_col: str = "size") -> DataFrame:
    """``docs`` with their source's ``source_size`` and ``target``, and the ``copies`` that the mix takes of each.

    ``weights`` gets the list of sources, in the order of their code points with null
    last, and returns their weights.  The copies of a source add up to within a few words of its
    target, and none is taken more than ``most`` times.  A source is one entry of the
    mixture's configuration, so the driver may hold a few numbers for each.

    The choice depends only on the rows, so reruns agree.  Sizes must not be null; documents of
    size 0 are taken once.  Rows that repeat an id are dealt copies separately.  ``docs`` is
    written to the shared scratch folder, so select only the columns that are needed.
    """
    # sources as text that also tells null from any other
    key = F.concat(F.when(F.col(source_col).isNull(), "1").otherwise("0"), F.coalesce(source_col, F.lit("")))
    docs = materialize(docs.withColumn("_key", key), "sizes")
    sizes = {r["_key"]: r["size"] for r in docs.groupBy("_key").agg(F.sum(size_col).alias("size")).collect()}
    named = sorted(sizes)
    goals = targets(sizes, dict(zip(named, weights([None if s[0] == "1" else s[1:] for s in named]), strict=True)), most)
    spark = docs.sparkSession
    classes = materialize(docs.where(F.col(size_col) > 0).groupBy(F.col("_key").alias("source"), F.col(size_col).alias("size")).agg(F.count("*").alias("n")), "classes")
    found = spark.createDataFrame([(s, *v) for s, v in tilts(classes, goals, most).items()], "source string, tilt double, mean double")
    dealt = classes.join(found, "source").groupBy("source").applyInPandas(_rounded(most), "source string, size long, n long, copies long")
    dealt = dealt.select(F.col("source").alias("_key"), F.col("size").alias("_size"), "n", "copies")

    # every document of a size gets the same whole number, and the rest goes to the first by hash;
    # a large class is ranked in buckets that share the rest by their rows
    rows = docs.join(dealt, (docs["_key"] == dealt["_key"]) & (docs[size_col] == dealt["_size"]), "left").drop(dealt["_key"])
    rows = rows.withColumn("_bucket", F.expr(f"coalesce(pmod(xxhash64(`{id_col}`), ceil(n / {_RANKED})), xxhash64(`{id_col}`))"))
    rows = materialize(rows, "dealt")
    same = ["_key", "_size"]
    upto = Window.partitionBy(*same).orderBy("_bucket")
    buckets = rows.where("n is not null").groupBy(*same, "_bucket", "n", "copies").agg(F.count("*").alias("here"))
    buckets = buckets.withColumn("past", F.sum("here").over(upto)).select(
        *same, "_bucket", F.expr("(copies % n) * past div n - (copies % n) * (past - here) div n").alias("_more"))
    rank = F.row_number().over(Window.partitionBy(*same, "_bucket").orderBy(F.xxhash64(F.lit("mix"), id_col), id_col))
    rows = rows.join(buckets, [*same, "_bucket"], "left").withColumn("_rank", rank)
    copies = F.expr("copies div n") + (F.col("_rank") <= F.col("_more")).cast("int")
    goal = spark.createDataFrame([(s, int(sizes[s]), float(goals[s])) for s in named], "_key string, source_size long, target double")
    kept = [c for c in docs.columns if c != "_key"]
    return rows.withColumn("copies", F.coalesce(copies, F.lit(1))).join(goal, "_key").select(*kept, "source_size", "target", "copies")
