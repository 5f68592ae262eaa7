"""Counts of the quality rules against plain Python, and held-out accuracy of language identification."""

import math
import os
import re
from collections import defaultdict

from pyspark.sql import functions as F

from transitlake.llm.language import identify, train
from transitlake.llm.quality import divergence, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words, windows = WORD.findall(text or ""), defaultdict(list)
    for i in range(len(words) - 4):
        windows[tuple(words[i : i + 5])].append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = sum(map((text or "").count, "#*$%&|<>"))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_python(spark):
    texts = [
        None, "", " \n\t", "one two three four five", "a b c d e a b c d e", "a a a a a a a", "x\ny\nx\n\nx\n ", "# $$ |a| <b>",
        "a b c d e f a b c d e g b c d e f", "é 日本   x\x0by\x0cz", "w " * 3000, "tail\r\ntail\r\n" * 5,
    ]
    rows = [(i, t, "en" if i % 2 else None, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words string")
    got = {r["doc_id"]: r for r in quality(df).collect()}
    for i, text in enumerate(texts):
        expected = counts(text)
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected, text
        failed = expected[0] < 10 or 100 * expected[4] > 20 * expected[0]
        assert got[i]["base_failed"] == failed and got[i]["kept"] == (not failed)
    assert quality(df.where("false")).count() == 0


def test_divergence_is_the_jensen_shannon_distance(spark):
    row = spark.range(1).select(
        divergence(F.array(*map(F.lit, [1.0, 3.0, 0.0])), F.array(*map(F.lit, [2.0, 0.0, 2.0]))).alias("some"),
        divergence(F.array(F.lit(1.0), F.lit(0.0)), F.array(F.lit(0.0), F.lit(5.0))).alias("all"),
        divergence(F.array(F.lit(2.0), F.lit(4.0)), F.array(F.lit(1.0), F.lit(2.0))).alias("none")).first()
    p, q = [0.25, 0.75, 0], [0.5, 0, 0.5]
    terms = [x * math.log2(2 * x / (x + y)) for a, b in ((p, q), (q, p)) for x, y in zip(a, b) if x]
    assert abs(row["some"] - math.sqrt(sum(terms) / 2)) < 1e-12
    assert row["all"] == 1 and row["none"] < 1e-7


def test_texts_unlike_their_language_are_dropped(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    kept = quality(docs).join(docs, "doc_id").where("not base_failed and n_words >= 40")
    junk = F.col("text").rlike(r"[#$%&*]{3}|(\| \S+ ){5}")
    share = {r["junk"]: r["kept"] for r in kept.groupBy(junk.alias("junk")).agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[False] > 0.99 and share[True] < 0.1


def test_held_out_accuracy(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify(docs.where(held_out), train(docs.where(~held_out)), ["doc_id", "lang"])
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_and_training_without_languages(spark):
    rows = [(i, t, "de" if i < 3 else None) for i, t in enumerate(["der die das", "und", "ein Haus", None, "", "12 !?", "x"])]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify(df, train(df), ["doc_id"]).collect()}
    assert [got[i][0] for i in range(7)] == ["de", "de", "de", "und", "und", "und", "de"]
    assert all(0 <= score <= 1 for _, score in got.values()) and got[3][1] == 0
    nothing = train(df.where("lang is null"))
    assert {r["lang_pred"] for r in identify(df, nothing, ["doc_id"]).collect()} == {"und"}
    assert identify(df.where("false"), nothing, ["doc_id"]).count() == 0
