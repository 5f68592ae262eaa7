"""Spelling variants: words that differ by one inserted, deleted or replaced character, found by variable-length grams.

The method follows Li, Wang and Yang, "VGRAM: Improving Performance of Approximate Queries on String
Collections Using Variable-Length Grams" (2007).  A word is cut into one gram for each place where one can
begin.  A gram grows until few words hold it, so common beginnings get longer grams and rare ones stay
short.  One changed character only affects the grams over its place.  Each word knows the most grams that one
change can affect, hence how many grams it must share with every word next to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.words import mix
from transitlake.session import materialize

#: Words must have this many characters: with grams of up to three, at least ``SHARED`` of their grams survive any change.
SHORTEST_WORD = 5
#: Places where a gram may occur before it is made longer.
COMMON = 100
LONGEST_GRAM = 3
#: Grams that two words must have in common to be compared.
SHARED = 3

_BEGIN, _END = "\x01", "\x02\0\0"  # around each word; the zeros keep grams from running into the next one
_CLASSES = 160  # characters are counted by their code modulo this, so at most 160**3 grams are counted in all scripts
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _codes(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(f"{_BEGIN}{word}{_END}" for word in words).encode("utf-32-le"), np.uint32).astype(np.int64)


def _triples(codes: np.ndarray) -> np.ndarray:
    """A number for the three characters from each place on."""
    c = np.concatenate([codes % _CLASSES, [0, 0]])
    return (c[:-2] * _CLASSES + c[1:-1]) * _CLASSES + c[2:]


class Grams:
    """How often each start of two and of three characters occurs, which decides how long the grams are."""

    def __init__(self, triples: np.ndarray, counts: np.ndarray):
        order = np.argsort(triples)
        self.triples, self.n3 = triples[order], counts[order]
        self.pairs, first = np.unique(self.triples // _CLASSES, return_index=True)
        self.n2 = np.add.reduceat(self.n3, first) if len(first) else self.n3

    @staticmethod
    def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        if not len(keys):
            return np.zeros(len(wanted), np.int64)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], 0)

    def keys(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``(owner, key)``: keys of which any two words next to each other have at least one in common.

        Two such words share at least ``SHARED`` grams.  The grams of a word are ordered from rare to common, the same way
        for all words.  If a change affects up to ``a`` grams, then the first ``SHARED`` common ones are among the first
        ``a + SHARED`` of either word.  So every choice of ``SHARED`` of those makes a key.
        """
        codes = _codes(words)
        triples = _triples(codes)
        n2 = self._look_up(self.pairs, self.n2, triples // _CLASSES)
        n3 = self._look_up(self.triples, self.n3, triples)
        ends, begins = np.flatnonzero(codes == ord(_END[0])), np.flatnonzero(codes == ord(_BEGIN))
        owner = np.repeat(np.arange(len(words)), ends - begins)  # one gram from each place before the end mark
        start = np.arange(len(owner)) + np.repeat(begins - np.concatenate([[0], np.cumsum(ends - begins)[:-1]]), ends - begins)
        # length and order of a gram depend on its own characters only, so a change elsewhere leaves both as they are
        length = np.minimum(np.where(n2[start] <= COMMON, 2, LONGEST_GRAM), ends[owner] - start + 1)
        often = np.where(length == 2, n2[start], n3[start])

        steps = np.zeros(len(codes) + 1, np.int64)
        np.add.at(steps, start, 1)
        np.add.at(steps, start + length, -1)
        affected = np.maximum.reduceat(np.cumsum(steps)[:-1], begins)

        with np.errstate(over="ignore"):
            gram = np.zeros(len(start), np.uint64)
            for k in range(LONGEST_GRAM):
                reach = length > k
                gram[reach] = mix(gram[reach] * _STEP + codes[start[reach] + k].astype(np.uint64) + np.uint64(1))
            order = np.lexsort((gram, often, owner))
            gram, owner = gram[order], owner[order]
            place = np.arange(len(gram)) - np.searchsorted(owner, owner)
            again = np.zeros(len(gram), np.uint64)  # the second of two equal grams in a word only equals a second one
            for back in range(1, int(np.bincount(owner).max())):
                same = (gram[back:] == gram[:-back]) & (owner[back:] == owner[:-back])
                if not same.any():
                    break
                again[back:] += same
            gram = mix(gram + again)
            kept = LONGEST_GRAM + SHARED
            first = np.zeros((len(words), kept), np.uint64)
            chosen = place < np.minimum(affected[owner] + SHARED, kept)
            first[owner[chosen], place[chosen]] = gram[chosen]
            size = np.bincount(owner[chosen], minlength=len(words))
            owners, keys = [], []
            for choice in combinations(range(kept), SHARED):
                has = np.flatnonzero(size > choice[-1])
                key = np.zeros(len(has), np.uint64)
                for i in choice:
                    key = mix(key * _STEP + first[has, i])
                owners.append(has)
                keys.append(key)
        return np.concatenate(owners), np.concatenate(keys).view(np.int64)


def letter_runs(text: Column) -> Column:
    """The words of a text: runs of Latin letters, with A-Z in lower case.  A null text has none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate(F.coalesce(text, F.lit("")), upper, upper.lower())
    return F.regexp_extract_all(lowered, F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def count_grams(words: DataFrame) -> Grams:
    """The gram dictionary of a table's ``word`` column; it holds at most ``160**3`` counts, however many words there are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found, counts = np.unique(_triples(_codes(batch.column(0).to_pylist())), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["gram", "n"])

    counts = words.select("word").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    return Grams(counts["gram"].to_numpy(), counts["n"].to_numpy())


def near_pairs(words: DataFrame) -> DataFrame:
    """``(a, n_a, b, n_b)``: all pairs of words with ``a < b`` that differ by exactly one character, each once.

    ``words`` has distinct values ``word`` of at least ``SHORTEST_WORD`` characters and their counts ``n``.
    """
    grams = count_grams(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                owner, keys = grams.keys(batch.column(0).to_pylist())
                for at in range(0, len(owner), 1 << 16):
                    rows = batch.take(pa.array(owner[at : at + (1 << 16)]))
                    yield pa.RecordBatch.from_arrays([pa.array(keys[at : at + (1 << 16)]), *rows.columns], ["key", "word", "n", "letters"])

    # one bit for each letter, modulo 64
    letters = F.aggregate(F.split("word", ""), F.lit(0).cast("long"), lambda bits, c: bits.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.when(c == "", 0).otherwise(F.ascii(c) % 64))))
    keyed = words.select("word", "n", letters.alias("letters")).mapInArrow(run, "key long, word string, n long, letters long")
    keyed = materialize(keyed, "gram-keys")
    a, b = keyed.alias("a"), keyed.alias("b")
    # cheap checks that hold for all words next to each other come first: a change flips two letters at most, and leaves one half
    half = F.floor((F.least(F.length("a.word"), F.length("b.word")) - 1) / 2).cast("int")
    same_half = (F.left("a.word", half) == F.left("b.word", half)) | (F.right("a.word", half) == F.right("b.word", half))
    letters_fit = F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))) <= 2
    close = letters_fit & same_half & (F.levenshtein("a.word", "b.word", 1) == 1)
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.word") < F.col("b.word")) & close)
    return pairs.select(F.col("a.word").alias("a"), F.col("a.n").alias("n_a"), F.col("b.word").alias("b"), F.col("b.n").alias("n_b")).distinct()


def group_variants(occurrences: DataFrame, word_col: str = "word", least: int = 3, times: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of at least ``SHORTEST_WORD`` characters that occurs ``least`` times.

    ``occurrences`` has a row for each occurrence; nulls and other columns are ignored.  ``n_near`` counts the words that differ by exactly one
    inserted, deleted or replaced character.  ``form`` is the most frequent of them (of equals, the first in code-point order)
    if it occurs at least ``times`` as often as the word; it and its count ``form_n`` are null otherwise.  ``root`` is
    where following the forms ends, the word itself if it has none.  Without words the result is empty.
    """
    words = occurrences.select(F.col(word_col).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    words = materialize(words.where((F.length("word") >= SHORTEST_WORD) & (F.col("n") >= least)), "words")
    pairs = near_pairs(words)
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("other"), F.col("n_b").alias("n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("other"), F.col("n_a").alias("n")))).alias("x")).select("x.*")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "other")).alias("best"))
    joined = words.join(best, "word", "left")
    fits = -F.col("best.n") >= times * F.col("n")
    forms = materialize(joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(fits, F.col("best.other")).alias("form"), F.when(fits, -F.col("best.n")).alias("form_n")), "forms")
    return forms.join(_ends(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _ends(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for the words with a form.  Each round doubles how far ahead a word sees; counts grow along the way, so it ends."""
    ahead = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        ahead = materialize(ahead, "roots")
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ahead.join(further, "root", "left_semi").isEmpty():
            return ahead
        ahead = ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
