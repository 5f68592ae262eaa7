"""Laws of shards and of the source mixture."""

import random

from pyspark.sql import functions as F

from transitlake.llm.mixture import mix, targets
from transitlake.llm.shards import assign_shards, write_shards


def test_shards_are_contiguous_gapless_and_balanced(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, None if i % 50 == 0 else i % 7, rng.choice([1, 1, 5, 300, 2000])) for i in range(3000)]
    df = spark.createDataFrame(rows + rows[:5], "id long, key int, size long").repartition(6)
    out = assign_shards(df, 16, "size", ["key", "id"])
    got = sorted(out.collect(), key=lambda r: (r["shard"], r["slot"]))
    order = [(-1 if r["key"] is None else r["key"], r["id"]) for r in got]
    assert len(got) == 3005 and order == sorted(order)
    sizes, slots = [0] * 16, [0] * 16
    for r in got:
        assert r["slot"] == slots[r["shard"]]
        slots[r["shard"]] += 1
        sizes[r["shard"]] += r["size"]
    assert max(sizes) - min(sizes) <= 2 * 2000
    assert assign_shards(df.where("false"), 16, "size", ["id"]).count() == 0
    write_shards(out, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == 16


def test_targets_stop_at_the_most_a_source_can_give():
    assert targets({"a": 10, "b": 1000}, {"a": 1, "b": 1}, 3) == {"a": 30.0, "b": 980.0}
    assert targets({"a": 0, "b": 5}, {"a": 1, "b": 2}, 3) == {"a": 0.0, "b": 5.0}


def test_mixture_meets_its_targets(spark):
    rng = random.Random(5)
    sources = ["a", "b", None, "ä", "nothing"]
    rows = [(i, s, 0 if s == "nothing" else rng.choice([1, 3, 40, 900]), "x") for i in range(4000) for s in [rng.choice(sources)]]
    rows += [(5000 + i, "a", 7, "x") for i in range(2500)]  # one size that is ranked in buckets
    df = spark.createDataFrame(rows, "doc_id long, source string, size long, target string").drop("target").repartition(5)
    asked = []

    def weigh(names):
        asked.extend(names)
        return range(1, len(names) + 1)

    out = mix(df, weigh)
    assert asked == ["a", "b", "nothing", "ä", None] and out.count() == len(rows)
    for r in out.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target"), F.max("copies").alias("most")).collect():
        assert abs(r["taken"] - r["target"]) <= 3 and r["most"] <= 3
    assert out.exceptAll(mix(df.repartition(3), lambda names: range(1, len(names) + 1))).count() == 0
    assert mix(df.where("false"), lambda names: []).count() == 0
