"""Stages of the corpus pipeline on invented documents whose ids repeat or are missing."""

import os
import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import apply_quality_rules, drop_near_duplicates, identify_languages, mix_to_weights, run

COLUMNS = "doc_id long, text string, lang string, source string"


def text(seed, n=40):
    return " ".join(random.Random(seed).sample([f"{a}{b}" for a in "bcdfghklmnprst" for b in ("an", "el", "ir", "os", "um")], n))


def test_rows_are_dropped_one_by_one(spark):
    rows = [(1, text(1), "xx", "a")] * 3 + [(None, text(2), "xx", "a"), (None, "too short", "yy", "a"), (2, text(3), "yy", "a"), (3, "...", "yy", "a")]
    docs = identify_languages(spark, spark.createDataFrame(rows, COLUMNS), "").localCheckpoint()
    assert docs.count() == docs.select("row_id").distinct().where("row_id is not null").count() == 6
    docs = apply_quality_rules(spark, docs, "")
    assert sorted(r["text"] for r in docs.collect()) == sorted([text(1)] * 3 + [text(2), text(3)])
    assert sorted(r["text"] for r in drop_near_duplicates(spark, docs, "").collect()) == sorted([text(1), text(2), text(3)])


def test_repeated_and_missing_ids_meet_the_mixture(spark):
    rows = [(i, 1 if i < 60 else None if i < 90 else i, text(i, 10), "xx", "a" if i < 60 else "b") for i in range(120)]
    docs = spark.createDataFrame(rows, f"row_id long, {COLUMNS}")
    n = dict(mix_to_weights(spark, docs, "").groupBy("source").agg(F.count("*")).collect())
    assert abs(2 * n["a"] - n["b"]) <= 3


@pytest.mark.parametrize("rows, kept", [
    ([(i, text(i), None, "a") for i in range(20)], 20), ([(None, text(i), "xx", "a") for i in range(20)], 20), ([], 0)])
def test_whole_run_keeps_documents_without_languages_or_ids(spark, tmp_path, rows, kept):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    packed = run(spark, str(tmp_path))
    assert packed.count() == kept and packed.where(F.octet_length("tokens") != 4 * F.col("length")).count() == 0
