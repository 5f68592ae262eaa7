"""Merkle manifests against trees built level by level."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from transitlake.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves):
    """The root, and for each leaf its siblings from the bottom up."""
    siblings, under = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        above, members = [], []
        for i in range(0, len(leaves), 2):
            run = leaves[i : i + 2]
            for k in range(len(run)):
                for leaf in under[i + k]:
                    siblings[leaf] += run[:k] + run[k + 1 :]
            above.append(sha(*run))
            members.append(sum(under[i : i + 2], []))
        leaves, under = above, members
    return leaves[0], siblings


def expected(rows):
    """``{row: (leaf, subroot, root, siblings)}`` for rows ``(id, lang, text)``."""
    langs = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for lang in langs:
        members = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees[lang] = members, *tree([leaf_of(r) for r in members])
    root, above = tree([trees[lang][1] for lang in langs])
    return root, {
        (r, i): (leaf_of(r), subroot, siblings[i] + above[langs.index(lang)])
        for lang, (members, subroot, siblings) in trees.items() for i, r in enumerate(members)}


@pytest.mark.parametrize("block", [4, 4096])
def test_roots_and_witnesses_equal_a_tree_built_by_levels(spark, block):
    rng = random.Random(5)
    sizes = {"de": 37, "en": 64, "fr": 1, None: 17, "é": 3, "z": 2}
    rows = [(rng.randrange(10**6), lang, rng.choice(["", "ä", "text", None])) for lang, n in sizes.items() for _ in range(n)]
    rows += [(None, "de", "no id"), (7, "de", "repeated"), (7, "de", "repeated"), (8, "en", "x" * 200_000)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "id long, lang string, text string, Root string")
    root, want = expected(rows)
    made = merkle.manifest(df, ["id", "lang", "text"], "lang", "id", ["id", "Root"], block=block)
    assert made.columns == ["id", "leaf", "subroot", "root", "witness"]
    got = made.withColumn("folded", merkle.fold(F.col("leaf"), F.col("witness"))).withColumn("proof", merkle.witness_digest(F.col("witness")))
    got = got.collect()
    assert {r["root"] for r in got} == {root} == {r["folded"] for r in got}
    found = sorted((str(r["id"]), r["leaf"], r["subroot"], r["proof"]) for r in got)
    assert found == sorted((str(r[0]), leaf, subroot, sha(*siblings)) for (r, _), (leaf, subroot, siblings) in want.items())


def test_a_changed_row_does_not_lead_to_the_root(spark):
    df = spark.createDataFrame([(i, "a", f"text {i}") for i in range(9)], "id long, lang string, text string")
    made = merkle.manifest(df.withColumn("altered", merkle.row_digest("id", "lang", F.concat("text", F.lit(".")))), ["id", "lang", "text"], "lang", "id", ["altered"])
    assert made.where(merkle.fold(F.col("altered"), F.col("witness")) == F.col("root")).count() == 0


def test_one_row_and_none(spark):
    df = spark.createDataFrame([(1, None, None)], "id long, lang string, text string")
    (row,) = merkle.manifest(df, ["id", "lang", "text"], "lang", "id", ["id"]).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == sha("1:1--") and row["witness"] == []
    assert merkle.manifest(df.where("id > 1"), ["id", "lang", "text"], "lang", "id", ["id"]).collect() == []
