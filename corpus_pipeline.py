"""From crawled documents to packed training sequences.

``STAGES`` lists the steps in their order.  Each takes ``(spark, docs, data_dir)``, works on all that the one
before it kept, and returns documents with the columns it was given; the last returns the packed pieces.
The first also numbers the rows in ``row_id``, by which later steps keep or drop them, since a ``doc_id`` may repeat or be null.
``run`` applies them to a folder's documents and writes what each returns to the
shared scratch folder, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import language, neardup, packing, quality
from transitlake.llm.queries import SEQUENCE, mix_sources, tokenizer_file
from transitlake.session import materialize
from transitlake.sources.tables import read_table


#: From this score on, a predicted language replaces the one that a document came with.
SURE = 0.75


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows in ``dropped``, written first: a short list is broadcast, and the texts stay in place."""
    return docs.join(materialize(dropped.select("row_id"), "dropped"), "row_id", "left_anti").select(*docs.columns)


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a letter, which are in no language.

    The others take the language that the model is sure of, else the one that they had, else the likeliest.
    Where no document has a language, there is nothing to learn from, and theirs stays null.
    """
    rows = docs.withColumn("row_id", F.monotonically_increasing_id())
    found = language.identify(rows, language.train(rows, id_col="row_id"), rows.columns)
    likely = F.when(F.col("lang_pred") != language.UNKNOWN, F.col("lang_pred"))
    sure = F.when(F.col("score") >= SURE, likely)
    return found.where(F.col("text").rlike(r"\p{L}")).withColumn("lang", F.coalesce(sure, "lang", likely)).select(*rows.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are too short, repeat themselves or are unlike others of their language."""
    return _without(docs, quality.quality(docs, "row_id").where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group whose sets of five-word shingles are at least 80 % alike."""
    return _without(docs, neardup.near_duplicates(docs, "row_id", width=5, percent=80).where("not kept"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents, so that the words of the sources follow their weights."""
    copies = mix_sources(docs, "row_id").select("row_id", F.col("copies").alias("_copies"))
    taken = docs.join(copies.where("_copies > 0"), "row_id")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the ``tokens`` (32-bit ids) of all documents into as few sequences of one length as possible."""
    pieces = packing.token_pieces(docs, tokenizer_file(), SEQUENCE, end=2)
    return packing.pack(pieces, SEQUENCE)


STAGES = [
    ("language identification", identify_languages),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
