"""The scheduled stop network as a graph, and iterative algorithms over it.

Iterations are driver-side loops over distributed DataFrames: each round is
one or two joins and an aggregate, and its result is checkpointed to the
shared ``spark.checkpoint.dir`` so lineage stays short and a lost executor
costs only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.operators import schedule as sch
from transitlake.session import shared_dir


def latest_snapshot_stop_times(lines: DataFrame) -> DataFrame:
    """Typed stop times of each source's latest snapshot, the only one that is parsed."""
    return sch.typed_stop_times(sch.of_snapshots(lines, sch.latest_snapshots(lines)))


def stop_network_edges(lines: DataFrame) -> DataFrame:
    """Directed edges between consecutive stops of every trip of the current schedules."""
    st = latest_snapshot_stop_times(lines).where(F.col("stop_sequence").isNotNull() & F.col("stop_id").isNotNull())
    w = Window.partitionBy("source", "partition_date", "trip_id").orderBy(
        "stop_sequence", "stop_id", "arrival_secs", "departure_secs"
    )
    pairs = (
        st.withColumn("to_stop_id", F.lead("stop_id").over(w))
        .withColumn("next_arrival", F.lead("arrival_secs").over(w))
        .where(F.col("to_stop_id").isNotNull())
    )
    return pairs.groupBy(F.col("stop_id").alias("from_stop_id"), "to_stop_id").agg(
        F.count("*").alias("trips"),
        F.count_distinct("source").alias("sources"),
        F.min(F.col("next_arrival") - F.col("departure_secs")).alias("min_travel_secs"),
    )


def _ensure_checkpoints(spark: SparkSession) -> None:
    shared_dir(spark)


def reachability(edges: DataFrame, origin: str, checkpoint_every: int = 1) -> DataFrame:
    """Least number of directed hops from ``origin`` to every reachable stop (BFS).

    Each level is found by joining the frontier to the edges and removing
    stops of earlier levels; levels are checkpointed and unioned, so no
    round rewrites the visited set.
    """
    spark = edges.sparkSession
    _ensure_checkpoints(spark)
    adj = edges.select(F.col("from_stop_id").alias("stop_id"), "to_stop_id").distinct().checkpoint()
    frontier = spark.createDataFrame([(origin, 0)], "stop_id string, hops int")
    levels = [frontier]
    hops = 0
    while True:
        hops += 1
        visited = levels[0]
        for lvl in levels[1:]:
            visited = visited.unionByName(lvl)
        nxt = (
            frontier.join(adj, "stop_id")
            .select(F.col("to_stop_id").alias("stop_id")).distinct()
            .join(visited.select("stop_id"), "stop_id", "left_anti")
            .withColumn("hops", F.lit(hops))
        )
        nxt = nxt.checkpoint() if hops % checkpoint_every == 0 else nxt.cache()
        if nxt.isEmpty():
            break
        levels.append(nxt)
        frontier = nxt
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    return out


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Undirected components labelled by their least stop_id (text order).

    Alternates the large-star and small-star rounds of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which
    converge in O(log^2 n) rounds, until a round changes nothing.  Every
    node then points at its component's least node.
    """
    spark = edges.sparkSession
    _ensure_checkpoints(spark)
    e = edges.where(F.col("from_stop_id") != F.col("to_stop_id")).select(
        F.least("from_stop_id", "to_stop_id").alias("u"), F.greatest("from_stop_id", "to_stop_id").alias("v")
    ).distinct().checkpoint()
    nodes = edges.select(F.col("from_stop_id").alias("stop_id")).union(
        edges.select(F.col("to_stop_id").alias("stop_id"))
    ).distinct()

    def large_star(pairs: DataFrame) -> DataFrame:
        # pairs hold (u, v) with u < v; each node links its larger neighbours
        # to the least of its closed neighbourhood
        sym = pairs.select("u", "v").union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = sym.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        out = sym.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        return out.where(F.col("a") != F.col("b")).select(
            F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")
        ).distinct()

    def small_star(pairs: DataFrame) -> DataFrame:
        # each node links itself and its smaller neighbours to the least of them
        m = pairs.groupBy(F.col("v").alias("node")).agg(F.min("u").alias("m"))
        linked = pairs.join(m, pairs["v"] == m["node"]).select(F.col("u").alias("a"), F.col("m").alias("b"))
        selves = m.select(F.col("node").alias("a"), F.col("m").alias("b"))
        out = linked.union(selves).where(F.col("a") != F.col("b"))
        return out.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct()

    for _ in range(max_rounds):
        nxt = small_star(large_star(e)).checkpoint()
        changed = nxt.exceptAll(e).limit(1).count() + e.exceptAll(nxt).limit(1).count()
        e = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # converged: every edge is (root, member)
    label = e.select(F.col("v").alias("stop_id"), F.col("u").alias("component"))
    comp = nodes.join(label, "stop_id", "left").withColumn("component", F.coalesce("component", "stop_id"))
    sizes = comp.groupBy("component").agg(F.count("*").alias("component_size"))
    return comp.join(sizes, "component").select("stop_id", "component", "component_size")


def pagerank(edges: DataFrame, damping: float = 0.85, rel_tol: float = 1e-7, budget_factor: int = 64,
             max_rounds: int = 10_000) -> DataFrame:
    """Weighted PageRank (weight = trips) with dangling mass spread evenly.

    Teleport and dangling mass reach every stop equally, so the fixed point
    is ``r = d P^T r + c 1`` for one scalar ``c``; hence ``r = s / sum(s)``
    with ``s = sum_k (A^T)^k 1`` and ``A = d P``.  The series is summed by
    doubling: from ``s_m`` (its first ``m`` terms) and the sparse power
    ``A^m``, ``s_2m = s_m + (A^m)^T s_m`` and ``A^2m = A^m A^m``.  Doubling
    continues while the product's pre-aggregation size stays within
    ``budget_factor`` times the edge count; after that the series advances
    ``m`` terms per round with the last power.

    The terms shrink by at least ``d`` per step and are non-increasing, so
    after a round that added ``delta`` (L1) over ``m`` terms the rest of the
    series is at most ``d / (1 - d) * delta / m``.  Every ``s`` is at least
    1, so that also bounds each rank's relative error; iteration stops once
    it is below ``rel_tol``.
    """
    spark = edges.sparkSession
    _ensure_checkpoints(spark)
    w = edges.select(F.col("from_stop_id").alias("u"), F.col("to_stop_id").alias("v"), F.col("trips").cast("double").alias("w"))
    out_w = w.groupBy("u").agg(F.sum("w").alias("wu"))
    power = w.join(out_w, "u").select("u", "v", (F.lit(damping) * F.col("w") / F.col("wu")).alias("a")).checkpoint()
    nodes = w.select(F.col("u").alias("stop_id")).union(w.select(F.col("v").alias("stop_id"))).distinct().checkpoint()
    n_edges = power.count()
    if n_edges == 0:
        return spark.createDataFrame([], "stop_id string, rank double")
    budget = budget_factor * n_edges

    def apply(p: DataFrame, s: DataFrame) -> DataFrame:
        # (p^T s)(v) for every node, 0 where nothing flows in
        flow = s.join(p, s["stop_id"] == p["u"]).groupBy(F.col("v").alias("stop_id")).agg(
            F.sum(F.col("s") * F.col("a")).alias("f")
        )
        return nodes.join(flow, "stop_id", "left").select("stop_id", F.coalesce("f", F.lit(0.0)).alias("f"))

    def advance(base: DataFrame, p: DataFrame, s: DataFrame) -> DataFrame:
        # base + p^T s
        return base.join(apply(p, s), "stop_id").select("stop_id", (F.col("s") + F.col("f")).alias("s")).checkpoint()

    def total(s: DataFrame) -> float:
        return s.agg(F.sum("s")).first()[0]

    n_nodes = nodes.count()
    s = nodes.select("stop_id", F.lit(1.0).alias("s"))
    s_total, m = float(n_nodes), 1
    while True:
        # s holds the first m terms and power is A^m; double both
        nxt = advance(s, power, s)
        nxt_total = total(nxt)
        if damping / (1 - damping) * (nxt_total - s_total) / m <= rel_tol:
            return _normalise(nxt, nxt_total)
        if n_nodes * n_nodes <= budget:
            size = 0  # even a dense power fits the budget
        else:
            indeg = power.groupBy(F.col("v").alias("mid")).agg(F.count("*").alias("i"))
            outdeg = power.groupBy(F.col("u").alias("mid")).agg(F.count("*").alias("o"))
            size = indeg.join(outdeg, "mid").agg(F.coalesce(F.sum(F.col("i") * F.col("o")), F.lit(0))).first()[0]
        if size > budget:
            # keep A^m: advance m terms per round from s_m
            block, s, s_total = s, nxt, nxt_total
            break
        left = power.select(F.col("u"), F.col("v").alias("mid"), F.col("a").alias("a1"))
        right = power.select(F.col("u").alias("mid"), F.col("v"), F.col("a").alias("a2"))
        power = left.join(right, "mid").groupBy("u", "v").agg(F.sum(F.col("a1") * F.col("a2")).alias("a")).checkpoint()
        s, s_total, m = nxt, nxt_total, 2 * m
    for _ in range(max_rounds):
        nxt = advance(block, power, s)
        nxt_total = total(nxt)
        done = damping / (1 - damping) * (nxt_total - s_total) / m <= rel_tol
        s, s_total = nxt, nxt_total
        if done:
            return _normalise(s, s_total)
    raise RuntimeError("PageRank did not converge")


def _normalise(s: DataFrame, total: float) -> DataFrame:
    return s.select("stop_id", (F.col("s") / F.lit(total)).alias("rank"))
