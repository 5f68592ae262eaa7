"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of a link; the component is its least node.

    ``links`` has columns ``a`` and ``b`` of one orderable type.  Repeated links, links
    in both directions and links from a node to itself are allowed; links that name a
    null are ignored, and so is a node whose only links lead to itself.

    Each round joins every node's larger neighbours, then its smaller ones, to the
    least node next to it (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014).  Rounds are written to the shared scratch folder, so lineage stays
    short and a lost executor costs one round.
    """
    edges = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    )
    edges = materialize(edges.distinct(), "components")
    state = _fingerprint(edges)
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(small.union(least.select("u", "m")).distinct(), "components")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    digest = F.xxhash64("u", "v").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(digest)).first())
