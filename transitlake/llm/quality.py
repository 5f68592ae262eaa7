"""Quality rules for documents, among them how far a text diverges from others of its language.

Everything here is a DataFrame expression, so it runs inside Spark's executors without Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.session import materialize

WINDOW = 5

#: Classes of the characters that are not a-z, and what to take out of a text to leave only them.
CLASSES = {
    "upper": r"[^A-Z]+", "digit": r"[^0-9]+", "stop": r"[^.,;:!?'\"()-]+", "symbol": r"[^#*$%&|<>]+",
    "space": r"[^\x20\x09-\x0D]+", "beyond_ascii": r"[\x00-\x7F]+",
}

# A document needs this many words before its histograms say anything.
MIN_WORDS = 40
#: Common words of a language: this many, and no longer than this.
COMMON, COMMON_LENGTH = 20, 4
#: A language needs this many documents to be a reference.
MIN_DOCUMENTS = 20
# Greatest distances from the language that a document may have.
MAX_CHARACTERS, MAX_WORDS = 0.3, 0.4


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, also where ``use`` names it inside another lambda."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space.  A null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def _repeated_words(found: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that occurs twice or more."""
    def covered(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        twice = _let(ranked, lambda r: F.filter(
            r, lambda x, k: x["w"].eqNullSafe(F.get(r, k - 1)["w"]) | x["w"].eqNullSafe(F.get(r, k + 1)["w"])))
        places = F.sort_array(F.transform(twice, lambda x: x["i"]))
        # each place covers its window up to the next place
        steps = _let(places, lambda p: F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(F.aggregate(steps, F.lit(0), lambda a, b: a + b))

    hashes = F.transform(found, lambda word: F.xxhash64(word))
    windows = _let(hashes, lambda h: F.transform(
        F.slice(h, 1, F.size(h) - (WINDOW - 1)), lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, WINDOW)))))
    return F.when(F.size(found) <= WINDOW, 0).otherwise(_let(windows, covered)).cast("long")


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(lines, lambda rows: F.size(rows) - F.size(F.array_distinct(rows))).cast("long")


def divergence(counts: Column, reference: Column) -> Column:
    """The Jensen-Shannon distance of two histograms with the same bins, from 0 to 1."""
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def distance(sums: Column) -> Column:
        terms = F.zip_with(counts, reference, lambda a, b: _let(
            F.struct((a / sums["a"]).alias("p"), (b / sums["b"]).alias("q")), lambda x: part(x["p"], x["q"]) + part(x["q"], x["p"])))
        return F.sqrt(F.greatest(total(terms) / 2, F.lit(0.0)))

    sums = F.struct(total(counts).alias("a"), total(reference).alias("b"))
    return F.when((total(counts) > 0) & (total(reference) > 0), _let(sums, distance))


def common_words(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(lang, common)``: the most frequent short words of each language, over all its documents."""
    short = F.filter(words(F.col(text_col)), lambda word: F.length(word) <= COMMON_LENGTH)
    counts = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.explode(short).alias("word"))
    counts = counts.groupBy("lang", "word").agg(F.count("*").alias("n"))
    best = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = counts.withColumn("rank", best).where(F.col("rank") <= COMMON)
    return top.groupBy("lang").agg(F.sort_array(F.collect_list("word")).alias("common"))


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row for each document: its counts, its distances from its language, and whether it is kept.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines``
    (lines with a word that equal an earlier line) and ``n_repeat_words`` (words in windows of five
    that occur twice or more) are counted over the whole text.  ``base_failed`` marks
    texts of under 10 words, or with over 20 % repeated words.

    ``char_distance`` and ``word_distance`` compare the text's character classes and its use of
    the language's common words with those of all documents of the language.  A document
    is kept if it passes the base rules and neither distance is too large.  Texts of under
    ``MIN_WORDS`` words, documents without a language and languages of under
    ``MIN_DOCUMENTS`` documents are not compared, and their distances are null.

    A null text has no words.  Repeated rows each give a row; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(lang_col).alias("lang"))
    # written first, so that its size is known when the join with the texts is planned
    common = materialize(common_words(rows), "common-words")
    def uses(found: Column) -> Column:
        known = F.filter(found, lambda word: (F.length(word) <= COMMON_LENGTH) & F.array_contains("common", word))
        each = _let(known, lambda k: F.concat(
            F.transform("common", lambda word: (F.size(k) - F.size(F.array_remove(k, word))).cast("double")),
            F.array((F.size(found) - F.size(k)).cast("double"))))
        return F.when(F.col("common").isNotNull(), each)

    # the letters a to z are most of a text, so the other classes are counted in what is left of it
    short = rows.join(common, "lang", "left").withColumn("rest", F.regexp_replace("text", "[a-z]+", ""))
    classes = [F.length(F.regexp_replace("rest", others, "")) for others in CLASSES.values()]
    counted = short.select(
        "id", "lang", F.length("text").alias("size"), F.length("rest").alias("rest"), F.array(*classes).alias("classes"),
        _repeated_lines(F.col("text")).alias("n_dup_lines"),
        _let(words(F.col("text")), lambda found: F.struct(
            F.size(found).cast("long").alias("n_words"), _repeated_words(found).alias("n_repeat_words"), uses(found).alias("uses"))).alias("w"))
    at = {name: F.get("classes", F.lit(i)) for i, name in enumerate(CLASSES)}
    known = F.aggregate("classes", F.lit(0), lambda a, b: a + b)
    measured = materialize(counted.select(
        "id", "lang", "w.n_words", (F.col("size") - at["space"]).cast("long").alias("word_chars"), at["symbol"].cast("long").alias("n_symbols"),
        "n_dup_lines", "w.n_repeat_words", "w.uses",
        F.concat("classes", F.array(F.col("size") - F.col("rest"), F.col("rest") - known)).cast("array<double>").alias("classes")), "measured")

    def added(name: str, bins: int) -> Column:
        return F.array(*(F.coalesce(F.sum(F.get(name, F.lit(i))), F.lit(0.0)) for i in range(bins))).alias(f"all_{name}")

    languages = measured.where(F.col("lang").isNotNull()).groupBy("lang").agg(
        F.count("*").alias("documents"), added("classes", len(CLASSES) + 2), added("uses", COMMON + 1))
    # a language with fewer common words has its last bin sooner
    languages = materialize(languages.where(F.col("documents") >= MIN_DOCUMENTS), "languages")
    compared = measured.join(languages, "lang", "left")
    long_enough = F.col("n_words") >= MIN_WORDS
    characters = F.when(long_enough, divergence(F.col("classes"), F.col("all_classes")))
    usage = F.when(long_enough, divergence(F.col("uses"), F.slice("all_uses", F.lit(1), F.size("uses"))))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    fits = (F.coalesce("char_distance", F.lit(0.0)) <= MAX_CHARACTERS) & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORDS)
    return compared.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        characters.alias("char_distance"), usage.alias("word_distance"), failed.alias("base_failed"),
    ).withColumn("kept", ~F.col("base_failed") & fits)
