"""The operators applied to whole tables of a data folder, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import knn, language, licenses, mixture, neardup, packing, page_text, privacy, quality, shards, urls
from transitlake.sources.tables import read_table

#: Tokens of a training sequence.
SEQUENCE = 1024

#: Which addresses may be crawled: host, path and verdict.
URL_RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings with the largest inner product for every hundredth one, in whole 1/1024 steps."""
    steps = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = read_table(spark, data_dir, "embeddings").where(usable).select("vec_id", steps.alias("vector"))
    found = knn.top_k(rows.where("vec_id % 100 = 0"), rows, 10, "vec_id", "vector", own=True)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    return pack_tokens(read_table(spark, data_dir, "documents"))


def pack_tokens(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, tokenizer_file(), SEQUENCE, end=2)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")), SEQUENCE)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances from the language and the verdict of the quality rules for every document."""
    return quality.quality(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language.identify(docs, language.train(docs.where(~held_out)), ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80 % alike."""
    return neardup.near_duplicates(read_table(spark, data_dir, "documents"), width=2, percent=80)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names or grants; the score is the share of its words in such places."""
    found = licenses.license_places(read_table(spark, data_dir, "documents"))
    base = F.filter("places", lambda p: p["kind"] == "phrase")

    def joined(places) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    inside = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p["first"], p["past"] - 1))))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform(base, lambda p: p["first"])).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.col("places")).alias("labels"),
        F.when(F.col("n_words") > 0, F.size(inside) / F.col("n_words")).otherwise(0.0).alias("score"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return page_text.main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the address of every page may be used, and the rule that says so."""
    pages = read_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = urls.judge(pages.select("page_id", "url"), rules, urls.declared_aliases(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards of equal bytes; equal texts lie side by side."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    placed = shards.assign_shards(rows, 16, "size", ["text_hash", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the training mix takes of every document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Copies of every document, for sources that weigh 1, 2, 3 and so on in the order of their names."""
    sizes = docs.select(id_col, "source", F.size(quality.words(F.col("text"))).cast("long").alias("size"))
    return mixture.mix(sizes, lambda sources: [i % 3 + 1 for i in range(len(sources))], id_col=id_col)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data, or words that would give it away."""
    found = privacy.sanitise(read_table(spark, data_dir, "documents"), ["doc_id"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = ((F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in privacy.FORMS)
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
