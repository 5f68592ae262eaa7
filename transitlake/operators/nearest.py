"""Exact nearest-neighbour assignment between two point sets on the sphere.

Places become points of the unit sphere in space, where the straight distance
grows with the great-circle distance.  Targets (weather stations) lie in nested
cubes, each split into 64 smaller ones.  Every query point (a stop) starts with
the largest cubes and goes down level by level.  A cube is left out once even
its nearest corner or side is farther away than one target that is known from
another cube.  So a point only meets the few targets around its nearest one,
however many there are, and far-away points need no wider search.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.geo import haversine_km
from transitlake.session import materialize

# Rounding of unit-sphere distances stays far below this (6 micrometres on Earth).
SLACK = 1e-12
# Smallest cubes are split further while one holds more places than this, down to a size of about three metres.
CROWD, DEEPEST = 32, 11


def _in_space(lat: Column, lon: Column) -> list[Column]:
    phi, lam = F.radians(lat), F.radians(lon)
    return [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]


def _cube(axis: Column, level: int) -> Column:
    return F.floor((axis + 1) / (2 / 4**level))


def _distance(gaps: list[Column]) -> Column:
    return F.sqrt(sum((g * g for g in gaps[1:]), gaps[0] * gaps[0]))


def nearest(points: DataFrame, keys: list[str], targets: DataFrame, target_id: str, cell_deg: float = 0.5) -> DataFrame:
    """For each point (``keys``, ``lat``, ``lon``) the target with the least
    haversine distance (km); ties go to the least ``target_id``.

    ``targets`` hold ``target_id``, ``lat``, ``lon``.  Returns ``keys``,
    ``target_id`` and ``distance_km``; points are dropped only when there
    are no targets at all.  The smallest cubes are about ``cell_deg`` degrees wide, or less where targets crowd.
    """
    axes = ["x", "y", "z"]
    places = targets.where("lat IS NOT NULL AND lon IS NOT NULL").groupBy(F.col("lat").alias("_t_lat"), F.col("lon").alias("_t_lon")).agg(
        F.min(target_id).alias("_t_id"))
    places = materialize(places.select("*", *[c.alias(f"_t_{a}") for a, c in zip(axes, _in_space(F.col("_t_lat"), F.col("_t_lon")))]), "places")

    def cubes(level: int, prefix: str) -> list[Column]:
        return [_cube(F.col(f"_t_{a}"), level).alias(f"{prefix}{a}") for a in axes]

    depth = min(DEEPEST, max(1, math.ceil(math.log(2 / math.radians(cell_deg), 4))))
    while depth < DEEPEST and not places.groupBy(*cubes(depth, "_")).count().where(F.col("count") > CROWD).isEmpty():
        depth += 1

    points = points.select(*keys, "lat", "lon").distinct()
    found = points.select("lat", "lon").distinct().select(
        "*", *[c.alias(f"_p_{a}") for a, c in zip(axes, _in_space(F.col("lat"), F.col("lon")))])
    place = found.columns
    for level in range(1, depth + 1):
        inside = places.groupBy(*cubes(level - 1, "_up_"), *cubes(level, "_in_")).agg(
            *[F.min_by(f"_t_{a}", F.struct("_t_lat", "_t_lon")).alias(f"_one_{a}") for a in axes])
        if level == 1:  # at most 64 cubes
            near = found.crossJoin(F.broadcast(inside))
        else:
            # written first, so that its size is known when the join is planned
            near = found.join(materialize(inside, "cubes"), [f"_up_{a}" for a in axes])
        side = 2 / 4**level
        low = {a: F.col(f"_in_{a}") * side - 1 for a in axes}
        outside = [F.greatest(F.lit(0.0), low[a] - F.col(f"_p_{a}"), F.col(f"_p_{a}") - low[a] - side) for a in axes]
        least, known = _distance(outside), _distance([F.col(f"_p_{a}") - F.col(f"_one_{a}") for a in axes])
        found = (
            near.select(*place, *[F.col(f"_in_{a}").alias(f"_up_{a}") for a in axes], least.alias("_least"), known.alias("_known"))
            .withColumn("_best", F.min("_known").over(Window.partitionBy("lat", "lon")))
            .where(F.col("_least") <= F.col("_best") + SLACK)
            .drop("_least", "_known", "_best")
        )
    met = found.join(places.select("*", *cubes(depth, "_up_")), [f"_up_{a}" for a in axes])
    distance = haversine_km(F.col("lat"), F.col("lon"), F.col("_t_lat"), F.col("_t_lon"))
    best = met.groupBy("lat", "lon").agg(F.min(F.struct(distance.alias("d"), F.col("_t_id").alias("t"))).alias("b"))
    return points.join(best, ["lat", "lon"]).select(*keys, F.col("b.t").alias(target_id), F.col("b.d").alias("distance_km"))
