"""Graph, geometry and ordered-sequence operators against brute-force answers."""

from __future__ import annotations

import math
import random
from collections import deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import file_lines
from transitlake.operators import network as net
from transitlake.operators import schedule as sch
from transitlake.operators.nearest import nearest
from transitlake.operators.sequence import count_in_ranges, with_previous


def random_edges(seed: int, n: int, m: int):
    rnd = random.Random(seed)
    names = [f"{i:03d}" for i in range(n)]
    edges = {}
    for _ in range(m):
        a, b = rnd.choice(names), rnd.choice(names)
        edges[(a, b)] = edges.get((a, b), 0) + rnd.randint(1, 5)
    return [(a, b, w) for (a, b), w in edges.items()]


def edge_frame(spark, edges):
    return spark.createDataFrame(edges, "from_stop_id string, to_stop_id string, trips bigint")


@pytest.fixture(scope="module")
def graph(spark):
    # two clusters, one isolated pair, self-loops and dangling stops
    edges = random_edges(1, 30, 45) + [(f"x{i}", f"x{i + 1}", 1) for i in range(5)] + [("q1", "q2", 3), ("q2", "q2", 1)]
    return edges, edge_frame(spark, edges).cache()


def test_reachability_matches_bfs(spark, graph):
    edges, df = graph
    origin = edges[0][0]
    adj = {}
    for a, b, _ in edges:
        adj.setdefault(a, set()).add(b)
    dist, queue = {origin: 0}, deque([origin])
    while queue:
        u = queue.popleft()
        for v in adj.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    got = {r["stop_id"]: r["hops"] for r in net.reachability(df, origin).collect()}
    assert got == dist
    assert {r["stop_id"]: r["hops"] for r in net.reachability(df, "nowhere").collect()} == {"nowhere": 0}


def test_components_match_union_find(spark, graph):
    edges, df = graph
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for node in {x for e in edges for x in e[:2]}:
        members.setdefault(find(node), []).append(node)
    want = {node: (min(ms), len(ms)) for ms in members.values() for node in ms}
    got = {r["stop_id"]: (r["component"], r["component_size"]) for r in net.connected_components(df).collect()}
    assert got == want


@pytest.mark.parametrize("budget", [64, 1])
def test_pagerank_matches_power_iteration(spark, graph, budget):
    edges, df = graph
    nodes = sorted({x for e in edges for x in e[:2]})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, t in edges:
        w[idx[a], idx[b]] += t
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(3000):
        r = 0.15 / n + 0.85 * (p.T @ r) + 0.85 * r[out == 0].sum() / n
    got = {row["stop_id"]: row["rank"] for row in net.pagerank(df, budget_factor=budget).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[v] - r[idx[v]]) / r[idx[v]] for v in nodes) < 1e-6
    assert abs(sum(got.values()) - 1) < 1e-9


def haversine_km(a, b):
    (la1, lo1), (la2, lo2) = a, b
    p1, p2 = math.radians(la1), math.radians(la2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_matches_brute_force(spark):
    rnd = random.Random(7)
    stations = [(f"S{i:02d}", rnd.uniform(40, 50), rnd.uniform(-100, -85)) for i in range(15)]
    stations += [("FAR", -60.0, 170.0), ("TIE_B", 10.0, 10.0), ("TIE_A", 10.0, 10.0)]
    points = [(f"P{i}", rnd.uniform(43, 47), rnd.uniform(-96, -90)) for i in range(40)]
    points += [("remote", -70.0, -179.9), ("pole", 89.9, 0.0), ("tie", 10.0, 10.0)]
    pts = spark.createDataFrame(points, "stop_id string, lat double, lon double")
    tgs = spark.createDataFrame(stations, "station_id string, lat double, lon double")
    got = {r["stop_id"]: (r["station_id"], r["distance_km"]) for r in nearest(pts, ["stop_id"], tgs, "station_id").collect()}
    for pid, la, lo in points:
        best = min((haversine_km((la, lo), (sla, slo)), sid) for sid, sla, slo in stations)
        assert got[pid][0] == best[1], pid
        assert abs(got[pid][1] - best[0]) < 1e-6
    assert got["tie"][0] == "TIE_A"


def test_count_in_ranges_matches_brute_force(spark):
    rnd = random.Random(3)
    events = [(rnd.choice("ab"), rnd.randint(0, 400_000)) for _ in range(300)]
    probes = [(rnd.choice("abc"), i, lo, lo + rnd.randint(0, 200_000)) for i, lo in
              enumerate(rnd.randint(-10_000, 400_000) for _ in range(80))]
    ev = spark.createDataFrame(events, "k string, t long")
    pr = spark.createDataFrame(probes, "k string, id int, lo long, hi long")
    got = {r["id"]: r["count"] for r in count_in_ranges(ev, ["k"], "t", pr, ["k", "id"], "lo", "hi", bucket_secs=50_000).collect()}
    for k, i, lo, hi in probes:
        assert got[i] == sum(1 for ek, t in events if ek == k and lo <= t <= hi)


def test_with_previous_crosses_buckets(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice("xy"), t) for t in rnd.sample(range(0, 1_000_000), 200)]
    df = spark.createDataFrame(rows, "k string, t long")
    got = {(r["k"], r["t"]): r["prev_t"] for r in
           with_previous(df, ["k"], ["t"], ["t"], bucket=F.floor(F.col("t") / 86400)).collect()}
    for k in "xy":
        ts = sorted(t for kk, t in rows if kk == k)
        for prev, cur in zip([None] + ts[:-1], ts):
            assert got[(k, cur)] == prev


def test_hub_transfers_match_pairs(spark):
    # one made-up snapshot: three routes through stop H on one Wednesday
    st = ["trip_id,arrival_time,departure_time,stop_id,stop_sequence"]
    trips = ["route_id,service_id,trip_id,direction_id"]
    rnd = random.Random(11)
    times = {}
    for i in range(12):
        route = f"R{i % 3}"
        trips.append(f"{route},WK,T{i},0")
        h = rnd.randint(6 * 3600, 9 * 3600) // 60 * 60
        times[f"T{i}"] = (route, h)
        st += [f"T{i},{h // 3600:02d}:{h % 3600 // 60:02d}:00,{h // 3600:02d}:{h % 3600 // 60:02d}:00,H,1",
               f"T{i},{(h + 600) // 3600:02d}:{(h + 600) % 3600 // 60:02d}:00,,E,2"]
    files = {
        "gtfs/OPH/GTFS20250101/stop_times.txt": st,
        "gtfs/OPH/GTFS20250101/trips.txt": trips,
        "gtfs/OPH/GTFS20250101/calendar.txt": [
            "service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date",
            "WK,1,1,1,1,1,0,0,20250101,20250131"],
    }
    got = {(r["from_route"], r["to_route"]): (r["transfers"], r["best_wait_secs"]) for r in
           sch.hub_transfer_windows(file_lines(spark, files), "2025-01-01", "2025-01-01").where("stop_id = 'H'").collect()}
    want = {}
    for a_trip, (ra, ta) in times.items():
        for d_trip, (rd, td) in times.items():
            wait = td - ta
            if ra != rd and 180 <= wait <= 900:
                n, best = want.get((f"OPH:{ra}", f"OPH:{rd}"), (0, None))
                want[(f"OPH:{ra}", f"OPH:{rd}")] = (n + 1, wait if best is None else min(best, wait))
    assert got == want


def test_hub_transfers_are_counted_without_a_shuffle_of_pairs(spark):
    # one made-up snapshot; trip A runs under two services, with another direction each
    files = {
        "gtfs/OPH/GTFS20250101/stop_times.txt": [
            "trip_id,arrival_time,departure_time,stop_id,stop_sequence",
            "A,08:00:00,08:00:00,H,1", "A,08:30:00,08:30:00,E,2", "B,08:05:00,08:05:00,H,1", "B,08:20:00,08:20:00,E,2",
            "C,07:50:00,07:50:00,H,1", "C,08:40:00,08:40:00,E,2"],
        "gtfs/OPH/GTFS20250101/trips.txt": ["route_id,service_id,trip_id,direction_id", "R1,WK,A,0", "R1,WD,A,1", "R2,WK,B,0", "R3,WK,C,0"],
        "gtfs/OPH/GTFS20250101/calendar.txt": [
            "service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date",
            "WK,1,1,1,1,1,0,0,20250101,20250131", "WD,0,0,1,0,0,0,0,20250101,20250131"],
    }
    df = sch.hub_transfer_windows(file_lines(spark, files), "2025-01-01", "2025-01-02").where("stop_id = 'H'")
    got = {(r["service_date"].day, r["from_route"][-2:], r["to_route"][-2:]): (r["transfers"], r["best_wait_secs"]) for r in df.collect()}
    assert got == {
        (1, "R1", "R2"): (1, 300), (1, "R3", "R1"): (2, 600), (1, "R3", "R2"): (1, 900),
        (2, "R1", "R2"): (1, 300), (2, "R3", "R1"): (1, 600), (2, "R3", "R2"): (1, 900)}
    above_join, join, _ = df._jdf.queryExecution().executedPlan().toString().partition("SortMergeJoin")
    assert join and "Exchange" not in above_join and "Window" not in above_join


def test_nearest_is_exact_among_crowded_targets_and_from_any_place(spark):
    rnd = random.Random(9)
    stations = [(f"S{i:04d}", rnd.uniform(44.9, 45.1), rnd.uniform(-93.1, -92.9)) for i in range(3000)]
    points = [(f"P{i}", rnd.uniform(44.9, 45.1), rnd.uniform(-93.1, -92.9)) for i in range(60)] + [("zero", 0.0, 0.0), ("typo", 450.0, -93.0)]
    df = nearest(spark.createDataFrame(points, "stop_id string, lat double, lon double"), ["stop_id"],
                 spark.createDataFrame(stations, "station_id string, lat double, lon double"), "station_id")
    rows = df.collect()
    assert len(rows) == len(points)
    for r in rows:
        place = next(p[1:] for p in points if p[0] == r["stop_id"])
        best = min((haversine_km(place, s[1:]), s[0]) for s in stations)
        assert r["station_id"] == best[1] and abs(r["distance_km"] - best[0]) < 1e-6
