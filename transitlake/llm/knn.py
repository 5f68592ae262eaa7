"""Exact top-k search by inner product: a Voronoi-partitioned nearest-neighbour join.

Following Lu et al., "Efficient Processing of k Nearest Neighbor Joins using
MapReduce" (2012): pivots split the space into cells, small summaries of the cells
bound how far the neighbours of a cell's queries can be, and only rows within that
bound are sent to a group of queries, which is then solved in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.session import materialize

#: Pivots; their coordinates and the k least distances of each cell are all that the driver holds.
PIVOTS = 32
#: Queries and data rows that meet in one task.
QUERIES, ROWS = 1024, 65536
_SLICE = 2048


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` columns; shorter vectors are padded with zeros."""
    at = np.asarray(lists.offsets, np.int64)
    values = np.asarray(lists.flatten(), np.float64)
    sizes = np.diff(at)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


class _Cells:
    """Distances to the pivots, in a space where the nearest row has the largest product.

    A row gets one more coordinate that brings it to the greatest length of all rows, and
    a query gets a zero there.  Then the squared distance of a query and a row is a
    constant of the query less twice their inner product.
    """

    def __init__(self, pivots: np.ndarray, longest: float):
        self.width, self.longest = pivots.shape[1], longest
        self.pivots = np.column_stack([pivots, self._rest(pivots)])

    def _rest(self, x: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.longest**2 - (x**2).sum(axis=1), 0))

    def distances(self, x: np.ndarray, queries: bool) -> np.ndarray:
        x = np.column_stack([x, np.zeros(len(x)) if queries else self._rest(x)])
        squares = (x**2).sum(axis=1)[:, None] + (self.pivots**2).sum(axis=1) - 2 * x @ self.pivots.T
        return np.sqrt(np.maximum(squares, 0))

    def assign(self, queries: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                far = self.distances(_matrix(batch.column(1), self.width), queries)
                cell = far.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(cell, pa.int32()), pa.array(far.min(axis=1))], ["id", "cell", "far"])
        return run

    def reach(self, groups: list[int], limits: np.ndarray):
        """Adds to each row the groups of queries whose neighbours it may be."""
        members = np.zeros((len(self.pivots), max(groups) + 1), bool)
        members[np.arange(len(groups)), groups] = True

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                near = (self.distances(_matrix(batch.column(1), self.width), False) <= limits) @ members
                row, group = np.nonzero(near)
                at = np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.ListArray.from_arrays(pa.array(at), pa.array(group.astype(np.int32)))],
                    ["id", "vector", "groups"])
        return run


def _solve(k: int, width: int, own: bool):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", queries.schema.field("id").type), ("id", rows.schema.field("id").type), ("score", pa.float64())])
        if not len(queries) or not len(rows):
            return schema.empty_table()
        rows = rows.sort_by("id")
        q = _matrix(queries["vector"].combine_chunks(), width)
        x = _matrix(rows["vector"].combine_chunks(), width)
        same = rows["id"].to_numpy() if own else None
        asked = queries["id"].to_numpy() if own else None
        who = np.zeros(0, np.int64)
        which, score = np.zeros(0, np.int64), np.zeros(0)
        least = np.full(len(q), -np.inf)
        start = 0
        while start < len(x):
            stop = min(len(x), start + (_SLICE if start else 4 * k))
            found = q @ x[start:stop].T
            # rows come in the order of their ids, so a later one must beat the k-th to count
            hit = found > least[:, None]
            if own:
                hit &= asked[:, None] != same[start:stop]
            i, j = np.nonzero(hit)
            who, which, score = np.concatenate([who, i]), np.concatenate([which, j + start]), np.concatenate([score, found[i, j]])
            order = np.lexsort((which, -score, who))
            who, which, score = who[order], which[order], score[order]
            rank = np.arange(len(who)) - np.searchsorted(who, who)
            who, which, score, rank = (a[rank < k] for a in (who, which, score, rank))
            least[who[rank == k - 1]] = score[rank == k - 1]
            start = stop
        return pa.Table.from_arrays([queries["id"].take(pa.array(who)), rows["id"].take(pa.array(which)), pa.array(score)], schema=schema)
    return run


def top_k(
    queries: DataFrame, rows: DataFrame, k: int = 10, id_col: str = "id", vector_col: str = "vector", own: bool = False
) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` rows with the largest inner product for each query.

    Ties go to the smaller id.  A query gets all rows if there are fewer than ``k``.  With
    ``own``, the row that has the query's id is left out.  Vectors that are null or hold a
    null, a NaN or an infinity take no part; a shorter vector counts as padded with
    zeros.  Products are added up as doubles, so whole numbers are exact below 2**53.
    Both tables may repeat rows and hold other columns.  Without queries or rows the
    result is empty.
    """
    spark = rows.sparkSession
    usable = f"{vector_col} is not null and not exists({vector_col}, x -> x is null or isnan(x) or abs(x) = double('inf'))"

    def clean(df: DataFrame) -> DataFrame:
        return df.where(usable).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))

    rows, queries = materialize(clean(rows), "vectors"), materialize(clean(queries), "queries")
    kind = rows.schema["id"].dataType.simpleString()
    result = f"query_id {queries.schema['id'].dataType.simpleString()}, id {kind}, score double"
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    total, longest, width = rows.agg(F.count("*"), F.sqrt(F.max(square)), F.max(F.size("vector"))).first()
    asked, wider = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not total or not asked:
        return spark.createDataFrame([], f"query_id {result.split()[1].rstrip(',')}, rank int, id {kind}, score double")
    width = max(width, wider, 1)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).toArrow()["vector"].combine_chunks()
    cells = _Cells(np.unique(_matrix(sample, width), axis=0), longest)

    # summaries: the queries of each cell and how far they reach, and the cell's nearest rows
    placed = materialize(queries.mapInArrow(cells.assign(True), "id " + result.split()[1] + " cell int, far double"), "cells")
    counts = {r["cell"]: (r["n"], r["far"]) for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("far").alias("far")).collect()}
    nearest = Window.partitionBy("cell").orderBy("far")
    first = rows.mapInArrow(cells.assign(False), f"id {kind}, cell int, far double").withColumn("rank", F.row_number().over(nearest))
    first = first.where(F.col("rank") <= k + 1).select("cell", "far").toPandas()
    apart = np.sqrt(np.maximum(((cells.pivots[:, None] - cells.pivots) ** 2).sum(axis=2), 0))
    limits = np.full(len(cells.pivots), -1.0)
    for cell, (_, far) in counts.items():
        bounds = np.sort(far + apart[cell, first["cell"]] + first["far"])
        # at least k rows other than the query's own lie within the bound
        limits[cell] = (bounds[min(k, len(bounds) - 1)] if len(bounds) > k else np.inf) + far
    limits = limits * (1 + 1e-9) + 1e-6

    # neighbouring cells share a group until it has enough queries; a larger cell is split
    groups, blocks, here, group, size = [0] * len(limits), {}, 0, 0, 0
    left = set(range(len(limits)))
    while left:
        left.discard(here)
        n = counts.get(here, (0, 0))[0]
        if size and size + n > QUERIES:
            group, size = group + 1, 0
        groups[here], size = group, size + n
        blocks[group] = -(-size // QUERIES) or 1
        here = min(left, key=lambda c: apart[here, c]) if left else here
    parts = -(-total // ROWS)
    plan = spark.createDataFrame(
        [(c, g, blocks[g]) for c, g in enumerate(groups)], "cell int, group int, blocks int")
    asking = (
        placed.join(plan, "cell").join(queries, "id")
        .select("id", "vector", "group", F.expr("pmod(xxhash64(id), blocks)").alias("block"))
        .distinct().withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    )
    sent = (
        rows.mapInArrow(cells.reach(groups, limits), f"id {kind}, vector array<double>, groups array<int>")
        .select("id", "vector", F.explode("groups").alias("group"), F.expr(f"int(pmod(xxhash64(id), {parts}))").alias("part"))
        .join(plan.select("group", "blocks").distinct(), "group")
        .select("id", "vector", "group", F.explode(F.expr("sequence(0L, blocks - 1L)")).alias("block"), "part")
    )
    keys = ["group", "block", "part"]
    found = asking.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(_solve(k, width, own), result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
