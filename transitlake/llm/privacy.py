"""Personal data in texts, and the words that would give it away after it is masked.

Addresses and numbers are found by their form.  Around each, the words of the whole corpus are weighed as Sánchez and Batet do in
"C-sanitized: A Privacy Model for Document Redaction and Sanitization" (2016).  The information of an entity ``c`` is
``-log2 p(c)``, and a term ``t`` discloses ``log2 p(c, t) / (p(c) p(t))`` of it, both estimated from how often they occur
together.  What stays hidden is the difference, ``-log2 p(c | t)``.  A term that leaves less than ``HIDDEN_BITS`` of an entity hidden is
replaced by its beginning if that says little enough, or else removed.

Everything here is a DataFrame expression, so it runs inside Spark's executors without Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.session import materialize

# The forms of each kind.  A match begins where the one before it ended or where no character that it could begin with
# stands before it, and takes all it can, so no text makes the search go back and forth.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Characters without which a text has nothing of the kind.
SIGNS = {"email": "@", "phone": "+"}
_OVER_255 = r"(?:^|\.)0*+(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])"

#: Characters on each side of an entity in which words count as near it.
NEAR = 100
#: Different surroundings in which a word must be near an entity; copies of a text only count once.
SURROUNDINGS = 3
#: Bits of an entity that must stay hidden from a reader of the word: with one bit, it stands elsewhere more often than near the entity.
HIDDEN_BITS = 1.0
#: Letters that stay of a generalised word.
BEGINNING = 3

_WORD = r"\p{L}+"
_PART = 1024  # elements of an array that are added up at a time


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _sums(values: Column) -> Column:
    """0 and the sum up to each element of an array; the array is copied for each, so it should be short."""
    return F.aggregate(values, F.array(F.lit(0)), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))


def _running_total(values: Column) -> Column:
    """The sum up to each element of an array of any length, by parts whose totals are added up in turn."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_PART))
    parts = F.transform(starts, lambda start: _sums(F.slice(values, start, F.lit(_PART))))
    return _let(parts, lambda p: _let(_sums(F.transform(p, lambda sums: F.element_at(sums, -1))), lambda before: F.flatten(F.transform(
        p, lambda sums, i: F.transform(F.slice(sums, F.lit(2), F.size(sums) - 1), lambda x: x + F.get(before, i))))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a number fits: every second digit from the right counts double, less 9 if over 9."""
    doubled = F.array(*(F.lit(n) for n in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 0, F.get(doubled, digit)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """Whether text of the right form is an entity of the kind."""
    if kind == "ip":
        return ~value.rlike(_OVER_255)
    if kind == "card":
        return _let(_digits(value), lambda d: F.when(F.length(d).between(16, 19), _luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _cut(text: Column, form: Column) -> Column:
    """A struct of a text's ``matches`` and the ``pieces`` around them."""
    return _let(text, lambda t: F.struct(F.regexp_extract_all(t, form, F.lit(0)).alias("matches"), F.split(t, form, -1).alias("pieces")))


def _places(cut: Column, entry: Callable[[Column, Column, Column], Column]) -> Column:
    """``entry(value, start, index)`` for every match, with the code points before it."""
    steps = F.transform(cut["matches"], lambda m, i: F.length(F.get(cut["pieces"], i)) + F.coalesce(F.length(F.get(cut["matches"], i - 1)), F.lit(0)))
    return _let(_let(steps, _running_total), lambda starts: F.transform(cut["matches"], lambda m, i: entry(m, F.get(starts, i), i)))


def entities(text: Column) -> Column:
    """The entities of a text by kind and place: ``kind``, ``start``, ``end`` (code points), ``value``, and the text ``before`` and ``after``.

    Within a kind they don't overlap, and of overlapping ones the first counts.  Entities of different kinds may overlap.
    """
    def found(kind: str, form: str) -> Column:
        def entry(cut: Column) -> Callable[[Column, Column, Column], Column]:
            def fields(value: Column, start: Column, i: Column) -> Column:
                before, after = F.get(cut["pieces"], i), F.get(cut["pieces"], i + 1)
                # a word that the edge cuts is left out
                before = F.when(F.length(before) > NEAR, F.regexp_replace(F.right(before, F.lit(NEAR)), r"^\p{L}+", "")).otherwise(before)
                after = F.when(F.length(after) > NEAR, F.regexp_replace(F.left(after, F.lit(NEAR)), r"\p{L}+$", "")).otherwise(after)
                return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"),
                                before.alias("before"), after.alias("after"))
            return fields

        places = _let(_cut(text, F.lit(form)), lambda cut: _places(cut, entry(cut)))
        held = F.filter(places, lambda p: _holds(kind, p["value"]))
        likely = text.contains(SIGNS[kind]) if kind in SIGNS else text.rlike("[0-9][0-9. -]")
        return F.when(likely, held)

    kinds = F.array(*(found(kind, form) for kind, form in FORMS.items()))
    return F.flatten(F.filter(kinds, lambda k: k.isNotNull()))


def _masked(text: Column) -> Column:
    """A text with its entities replaced by their kinds."""
    def joined(kind: str) -> Callable[[Column], Column]:
        return lambda cut: F.array_join(F.transform(cut["pieces"], lambda piece, i: F.concat(piece, _let(
            F.coalesce(F.get(cut["matches"], i), F.lit("")),
            lambda m: F.when((m != "") & _holds(kind, m), f"<{kind}>").otherwise(m)))), "")

    for kind, form in FORMS.items():
        text = _let(_cut(text, F.lit(form)), joined(kind))
    return text


def _words_near(entity_rows: DataFrame) -> DataFrame:
    """``(row, kind, value, surroundings, term)`` for every word near an entity."""
    each = entity_rows.select("row", F.explode("found").alias("e"))
    around = F.concat("e.before", F.lit(" "), "e.after")
    return each.select("row", "e.kind", "e.value", F.xxhash64(around).alias("surroundings"),
                       F.explode(F.regexp_extract_all(F.lower(around), F.lit(_WORD), F.lit(0))).alias("term"))


def disclosing_terms(near: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(kind, value, term, replacement)``: the words that give an entity away, and what may stand in their place.

    ``near`` has a row for every word near an entity, as ``(kind, value, surroundings, term)``.  ``vocabulary`` has the count ``n`` of every ``word`` in
    the corpus.  ``replacement`` is the word's beginning if all words that begin so leave enough of the entity hidden, else ``<term>``.
    """
    share = 2.0 ** -HIDDEN_BITS  # p(c | t) from which on too little is hidden
    together = near.groupBy("kind", "value", "term", "surroundings").agg(F.count("*").alias("n"))
    together = together.groupBy("kind", "value", "term").agg(F.sum("n").alias("n_near"), F.count("*").alias("places"))
    beginning = F.left("term", F.lit(BEGINNING))
    close = together.where(F.col("places") >= SURROUNDINGS).join(vocabulary.withColumnRenamed("word", "term"), "term")
    close = close.where(F.col("n_near") >= share * F.col("n")).select("kind", "value", "term", beginning.alias("beginning"))
    near_so = together.groupBy("kind", "value", beginning.alias("beginning")).agg(F.sum("n_near").alias("n_near"))
    all_so = vocabulary.groupBy(F.left("word", F.lit(BEGINNING)).alias("beginning")).agg(F.sum("n").alias("n"))
    general = close.join(near_so, ["kind", "value", "beginning"]).join(all_so, "beginning")
    vague = (F.col("n_near") < share * F.col("n")) & (F.length("term") > BEGINNING)
    return general.select("kind", "value", "term", F.when(vague, F.concat("beginning", F.lit("…"))).otherwise("<term>").alias("replacement"))


def sanitise(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, with its ``spans`` and its ``clean_text``.

    ``spans`` has ``kind``, ``start`` and ``end`` in code points: first the entities of each kind in ``FORMS``, then every place of a ``term`` that
    gives away an entity near which it stands in the same text.  In ``clean_text`` both are replaced; it is null where nothing is.

    A null text is empty.  Repeated rows each give a row.  A kept column with the name of a new one is left out.  An empty table
    gives an empty result.
    """
    keep = [c for c in keep if c.lower() not in ("spans", "clean_text")]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(F.lit(0).alias("_"), *keep).alias("kept"), text.alias("text"), entities(text).alias("found"))
    some = F.size("found") > 0
    # texts without an entity are not needed again
    rows = materialize(rows.select(
        "kept", "found", some.alias("some"), F.when(some, F.col("text")).alias("text"), F.monotonically_increasing_id().alias("row")), "entities")
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(text_col), F.lit(_WORD), F.lit(0))).alias("word"))
    vocabulary = materialize(words.groupBy("word").agg(F.count("*").alias("n")), "vocabulary")
    near = _words_near(rows.where("some"))
    terms = materialize(disclosing_terms(near, vocabulary), "disclosing")
    hits = near.join(terms, ["kind", "value", "term"]).groupBy("row").agg(F.collect_set(F.struct("term", "replacement")).alias("terms"))

    form = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.transform("terms", lambda t: t["term"]), "|"), F.lit(r")(?!\p{L})"))
    span = "array<struct<kind: string, start: int, end: int>>"
    base = F.transform("found", lambda e: F.struct(e["kind"], e["start"], e["end"])).cast(span)
    of_terms = _let(_cut(F.col("text"), form), lambda cut: _places(
        cut, lambda value, start, i: F.struct(F.lit("term").alias("kind"), start.alias("start"), (start + F.length(value)).alias("end")))).cast(span)

    def generalised(cut: Column) -> Column:
        def instead(match: Column) -> Column:
            return F.get(F.filter("terms", lambda t: t["term"] == F.lower(match)), F.lit(0))["replacement"]
        return F.array_join(F.transform(cut["pieces"], lambda piece, i: F.concat(
            piece, F.coalesce(instead(F.get(cut["matches"], i)), F.get(cut["matches"], i), F.lit("")))), "")

    masked = _masked(F.col("text"))
    found = rows.where("some").join(hits, "row", "left").select(
        "kept", F.when(F.col("terms").isNull(), base).otherwise(F.concat(base, of_terms)).alias("spans"),
        F.when(F.col("terms").isNull(), masked).otherwise(_let(_cut(masked, form), generalised)).alias("clean_text"))
    clean = rows.where("not some").select("kept", F.array().cast(span).alias("spans"), F.lit(None).cast("string").alias("clean_text"))
    return clean.union(found).select(*(F.col("kept")[c].alias(c) for c in keep), "spans", "clean_text")
