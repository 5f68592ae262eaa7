"""Spelling variants against comparisons of all pairs."""

import random
from collections import Counter

from pyspark.sql import functions as F

from transitlake.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts):
    counts = {w: n for w, n in counts.items() if w and len(w) >= 5 and n >= 3}
    close = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for w, others in close.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    root = {}
    for w in counts:
        last = w
        while form[last]:
            last = form[last]
        root[w] = last
    return {w: (form[w], root[w], n, len(close[w]), counts.get(form[w])) for w, n in counts.items()}


def group(spark, counts, **columns):
    df = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, times int")
    rows = df.withColumn("n", F.explode(F.sequence(F.lit(1), "times"))).withColumn("form", F.lit("clash"))
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.group_variants(rows).collect()}


def test_equals_comparing_all_pairs(spark):
    """Invented words of few different letters, so that many are close and share most of their grams."""
    rng = random.Random(2)
    words = {"".join(rng.choices("abé", k=rng.randint(4, 8))) for _ in range(700)}
    words |= {"".join(rng.choices("abcdefghij", k=5)) for _ in range(200)} | {"a" * n for n in range(4, 40)}
    words |= {w[:k] + rng.choice("xyz") + w[k:] for w in list(words)[:300] for k in [rng.randint(0, len(w))]}
    counts = Counter({w: rng.choice([1, 2, 3, 4, 8, 9, 20, 50]) for w in sorted(words)}) | {None: 9, "": 9, "a" * 5000: 3, "a" * 4999 + "b": 7}
    assert group(spark, counts) == expected(counts)


def test_follows_forms_to_the_last(spark):
    counts = {"aaaaabbbbb"[k:] + "ccccc": 3 * 2**k for k in range(8)}
    got = group(spark, counts)
    assert got == expected(counts)
    assert {root for _, root, *_ in got.values()} == {"bbbccccc"}


def test_without_words(spark):
    assert group(spark, {"word": 9, "rare words": 1}) == {}


def test_letter_runs_keep_accents_and_lower_only_ascii(spark):
    df = spark.createDataFrame([("Été, ÉTÉ x2y don't",), (None,), ("",)], "text string")
    assert [r[0] for r in df.select(spelling.letter_runs(F.col("text"))).collect()] == [["Été", "ÉtÉ", "x", "y", "don", "t"], [], []]
