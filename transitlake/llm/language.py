"""Language identification: the language family first, then the languages within it."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.words import text_chunks

#: Languages with common roots, which are easily mistaken for each other.  A language not listed is its own family.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"],
    "romance": ["ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "baltic": ["lt", "lv"],
    "celtic": ["br", "cy", "ga", "gd"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "ky", "tk", "tr", "tt", "ug", "uz"],
    "iranian": ["fa", "ku", "ps", "tg"],
    "indic": ["as", "bn", "gu", "hi", "mr", "ne", "or", "pa", "si", "ur"],
    "malayic": ["id", "jv", "ms", "su"],
    "semitic": ["am", "ar", "he", "mt"],
}
UNKNOWN = "und"

_BINS = 2048
_LETTER = re.compile(r"[^\W\d_]")
# Bytes as they count: letters lower-cased, everything else in ASCII a space.
_FOLDED = np.array([b | 32 if chr(b).isalpha() or b >= 128 else 32 for b in range(128)] + list(range(128, 256)), np.uint32)


def features(texts: pa.Array) -> np.ndarray:
    """Hashed counts of the three-byte runs of each whole text: square roots, scaled to length 1."""
    out = np.zeros((len(texts), _BINS), np.float32)
    for i, text in enumerate(texts):
        data = text.as_buffer()
        if data is None or data.size < 1:
            continue
        x = _FOLDED[np.frombuffer(data, np.uint8)]
        x = np.concatenate([[32], x, [32]]).astype(np.uint32)
        runs = (x[:-2] << np.uint32(16)) | (x[1:-1] << np.uint32(8)) | x[2:]
        runs = runs[x[1:-1] != 32]
        out[i] = np.sqrt(np.bincount((runs * np.uint32(2654435761)) >> np.uint32(21), minlength=_BINS))
    norms = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.where(norms > 0, norms, 1)


def train_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 10.0, rounds: int = 200) -> np.ndarray:
    """A linear support vector machine with squared hinge loss; the last weight is the bias.

    Both classes weigh the same, however many rows they have.  Solved by accelerated gradient steps.
    """
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(np.float32) * penalty * 100
    step = 1 / (1 + 4 * float(share.sum()))  # rows have length 1, and 1 more for the bias
    w = before = np.zeros(x.shape[1] + 1, np.float32)
    for i in range(rounds):
        ahead = w + i / (i + 3) * (w - before)
        pull = 2 * share * y * np.maximum(1 - y * (x @ ahead[:-1] + ahead[-1]), 0)
        before, w = w, ahead - step * (ahead - np.append(pull @ x, pull.sum()))
    return w


class LanguageModel:
    """One machine for each pair of families, and one for each pair of languages of a family."""

    def __init__(self, x: np.ndarray, langs: np.ndarray):
        family = {lang: next((f for f, members in FAMILIES.items() if lang in members), lang) for lang in set(langs.tolist())}
        self.members = {f: sorted(lang for lang in family if family[lang] == f) for f in sorted(set(family.values()))}
        families = np.array([family[lang] for lang in langs.tolist()])
        self.machines = {}
        for names, labels in [(list(self.members), families), *((m, langs) for m in self.members.values())]:
            for a, b in combinations(names, 2):
                rows = (labels == a) | (labels == b)
                self.machines[a, b] = train_svm(x[rows], labels[rows] == a)

    def _choose(self, x: np.ndarray, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The name with the most won pairs for each row, and how surely it won the closest one, from 0 to 1."""
        sure = np.ones((len(names), len(names), len(x)))
        for (i, a), (j, b) in combinations(enumerate(names), 2):
            w = self.machines[a, b]
            sure[i, j] = 1 / (1 + np.exp(np.clip(-2 * (x @ w[:-1] + w[-1]), -50, 50)))
            sure[j, i] = 1 - sure[i, j]
        best = ((sure > 0.5).sum(axis=1) + sure.mean(axis=1) / 2).argmax(axis=0)
        return best, sure.min(axis=1)[best, np.arange(len(x))]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        x = features(texts)
        langs, score = np.full(len(x), UNKNOWN, object), np.zeros(len(x))
        readable = np.array([bool(text.is_valid and _LETTER.search(text.as_py())) for text in texts], bool)
        if self.members and readable.any():
            families, sure = self._choose(x, list(self.members))
            for i, names in enumerate(self.members.values()):
                rows = np.flatnonzero(readable & (families == i))
                best, surest = self._choose(x[rows], names)
                langs[rows] = np.array(names, object)[best]
                score[rows] = sure[rows] * surest
        return langs.tolist(), score


def train(docs: DataFrame, per_language: int = 400, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learns from at most ``per_language`` documents of each language, the first by a hash of their ids.

    The sample is all that the driver gets to see.  Documents without a language, a text or
    an id are not used.  Without any others the model answers ``und``.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
    counts = known.groupBy("lang").agg(F.count("*").alias("n")).collect()
    if not counts:
        return LanguageModel(np.zeros((0, _BINS), np.float32), np.zeros(0, object))
    # a range of hashes with about four times as many documents as are taken, so that few are ranked
    share = F.create_map(*(F.lit(v) for row in counts for v in (row["lang"], 4.0 * per_language / row["n"])))
    drawn = known.withColumn("draw", F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / (1 << 40)).where(F.col("draw") < share[F.col("lang")])
    first = Window.partitionBy("lang").orderBy("draw", "id")
    sample = drawn.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= per_language).select("id")
    texts = docs.where(F.col(lang_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                rows = [row.tobytes() for row in features(part["text"].cast(pa.string()))]
                yield pa.RecordBatch.from_arrays([part["id"], part["lang"], pa.array(rows, pa.binary())], ["id", "lang", "x"])

    # the broadcast holds per_language ids for each language at most
    chosen = texts.join(F.broadcast(sample), "id", "left_semi")
    table = chosen.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, lang string, x binary").toArrow().sort_by("id")
    x = np.frombuffer(b"".join(table["x"].to_pylist()), np.float32).reshape(-1, _BINS)
    return LanguageModel(x, np.array(table["lang"].to_pylist(), object))


def identify(docs: DataFrame, model: LanguageModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of every document with its ``lang_pred`` and ``score``, from its whole text alone.

    ``score`` is how surely the family and the language were told from the closest others,
    from 0 to 1.  A null text, or one without a letter, is ``und`` with score 0.  Repeated
    rows each give a row.  The kept columns may not be named like the new ones.
    """
    fields = [*docs.select(*keep).schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_chunks(pa.array(range(len(batch))), batch.column(0)):
                for i in range(0, len(rows), 256):
                    part = texts.slice(i, 256)
                    langs, score = model.predict(part)
                    kept = batch.slice(rows[i].as_py(), len(part)).columns[1:]
                    yield pa.RecordBatch.from_arrays([*kept, pa.array(langs, pa.string()), pa.array(score)], [f.name for f in fields] + ["lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return docs.select(F.col(text_col).alias("_text"), *keep).mapInArrow(run, f"{schema}, lang_pred string, score double")
