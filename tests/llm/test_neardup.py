"""Near-duplicate groups against links between all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from transitlake.llm.components import connected_components
from transitlake.llm.neardup import near_duplicates, sketches
from transitlake.llm.words import shingle_sets, word_hashes


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups_of(texts, width):
    sets = {i: shingles(t, width) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return sets, group


def made_up_texts():
    """Invented texts: groups of edited copies, exact copies, and odd ones."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    texts = {}
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(30, 90))
        for _ in range(15):
            copy = [rng.choice(words) if rng.random() < rng.choice([0, 0.02, 0.05, 0.1]) else w for w in base]
            texts[len(texts)] = " ".join(copy)
    odd = [None, "", " \n ", "one", "One", "one two", "Ärger mit Umlaut", "ärger mit Umlaut", "x" * 300_000, texts[0].upper(), "a b c", "a b c"]
    return texts | {1000 + i: t for i, t in enumerate(odd)}


def test_groups_equal_brute_force(spark):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, bands string")
    for width in (2, 5):
        sets, group = groups_of(texts, width)
        got = {r["doc_id"]: r for r in near_duplicates(df, width=width).collect()}
        assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
        assert {i: r["component_id"] for i, r in got.items()} == group
        assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())


def test_close_pairs_of_a_large_family_are_found(spark):
    """Invented texts of 330 words out of 400, so about 70 % alike, and for every fiftieth one a partner at 80.3 %."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = {i: rng.sample(words, 330) for i in range(2000)}
    partners = {5000 + i: i for i in range(0, 2000, 50)}
    for partner, i in partners.items():
        texts[partner] = texts[i][36:] + sorted(set(words) - set(texts[i]))[:36]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(df, width=1).collect()}
    assert got == {i: partners.get(i, i) for i in texts}


def test_empty_table_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "a b c")], "doc_id long, text string")
    assert near_duplicates(df.where("false")).count() == 0
    assert sorted(tuple(r) for r in near_duplicates(df, width=2).collect()) == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(2)
    for size in (3, 40, 3000):
        a = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
        b = np.concatenate([a[: size * 4 // 5], rng.integers(0, 1 << 63, size - size * 4 // 5).astype(np.uint64)])
        at = np.array([0, len(a), len(a) + len(b)])
        s = sketches(np.concatenate([a, b]), at, 1000)
        share = len(set(a.tolist()) & set(b.tolist())) / len(set(a.tolist()) | set(b.tolist()))
        assert abs((s[0] == s[1]).mean() - share) < 0.12
        assert (s != np.iinfo(np.uint64).max).all()


def test_words_end_with_their_text():
    texts = pa.array(["skip", "ab", "cd", None, "", "AB  cd\n", "é" * 200_000 + " ab"])[1:]
    hashes, at = word_hashes(texts)
    assert np.diff(at).tolist() == [1, 1, 0, 0, 2, 2]
    assert hashes[0] == hashes[2] == hashes[5] and hashes[1] == hashes[3]
    keys, at = shingle_sets(pa.array(["a b a b", "b a", "a"]), 2)
    assert np.diff(at).tolist() == [2, 1, 1]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(200, 200), (301, 300), (300, 301), (None, 5)]
    df = spark.createDataFrame(links, "a long, b long").repartition(3)
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)} | {300: 300, 301: 300}
    assert connected_components(df.where(F.lit(False))).count() == 0
