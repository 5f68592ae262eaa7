"""Exact top-k search against all inner products."""

import numpy as np
import pytest

from transitlake.llm.knn import top_k


def brute_force(rows, k):
    out = set()
    for query, vector in rows:
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, other in rows if i != query)
        out |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scored[:k])}
    return out


@pytest.mark.parametrize("copies", [0, 150])
def test_top_k_equals_all_products(spark, copies):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-20, 20, 6) * (1 + i % 3)]) for i in range(250)]
    rows += [(250 + i, rows[7][1]) for i in range(copies)]  # ties between many equal vectors
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "id long, vector array<double>, score string")
    got = {tuple(r) for r in top_k(df.where("id < 40"), df, 5, own=True).collect()}
    assert got == {r for r in brute_force(rows, 5) if r[0] < 40}


def test_unusable_short_and_missing_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [3.0]), (6, [float("inf"), 0.0]), (7, [])]
    df = spark.createDataFrame(rows, "id int, vector array<double>")
    got = [tuple(r) for r in top_k(df.where("id = 1"), df, 10, own=True).orderBy("rank").collect()]
    assert got == [(1, 1, 5, 3.0), (1, 2, 7, 0.0)]
    assert top_k(df.where("id = 2"), df, 3).count() == 0
    assert top_k(df, df.where("false"), 3).columns == ["query_id", "rank", "id", "score"]
