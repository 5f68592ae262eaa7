"""Token ids of documents, and their packing into training sequences of one length."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.words import text_chunks
from transitlake.session import materialize

#: Pieces packed by one task; more leave a smaller share of sequences unfilled.
GROUP = 8192

# How byte-level tokenizers split a text before merging bytes.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A single space between other characters always starts a new word there.
_SPLIT, _RUN = re.compile(r"(?<=\S) (?=\S)"), re.compile(r"\s \s*|\s+ |^ | $")
_LONG_SPACE = re.compile(r"\s{1000}")  # deeper than tiktoken's pattern can go
_REMEMBERED = 500_000


class Encoder(dict):
    """Encodes texts as little-endian 32-bit ids with a byte-level BPE tokenizer file.

    Ids are those of the ``tokenizers`` library.  Merges never cross words, so the ids of
    each word are remembered and a text is put together from them, which is several
    times faster than encoding it whole.  Texts that spell out a special token or hold very long
    white space are rare and go to the library as they are.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the file writes as themselves
        rest = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        self.special = [t["content"] for t in spec["added_tokens"]]
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.words = tiktoken.Encoding("words", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.path = path

    @cached_property
    def whole(self) -> tokenizers.Tokenizer:
        """The library's own tokenizer, loaded for the first text that needs it."""
        return tokenizers.Tokenizer.from_file(self.path)

    def _ids(self, text: str) -> bytes:
        return np.array(self.words.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        ids = self._ids(" " + word)
        if len(word) < 100:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if _LONG_SPACE.search(text) or any(token in text for token in self.special):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *others = _SPLIT.split(text) if _RUN.search(text) else text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, others))


@cache
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def token_pieces(
    docs: DataFrame, tokenizer: str, length: int = 1024, end: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, piece, start, length, tokens)``: each document's ids, cut where they exceed ``length``.

    A document is the ids of its whole text and then the id ``end``; a null text is empty.
    Only a document of more than ``length`` ids is cut.  Its first piece takes the
    remainder, so all others are full.  ``tokens`` holds little-endian unsigned 32-bit
    ids.  ``tokenizer`` is the path of a byte-level BPE file that every executor can open.
    Repeated rows each give their pieces; other columns are ignored.
    """
    last = np.array([end], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for ids, texts in text_chunks(batch.column(0), batch.column(1)):
                rows = []
                for i, text in enumerate(texts.to_pylist()):
                    tokens = encoder.encode(text or "") + last
                    n = len(tokens) // 4
                    cuts = [0, *range(n % length or length, n + 1, length)] if n > length else [0, n]
                    rows += [(i, k, a, b - a, tokens[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
                owner, piece, start, size, tokens = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start), pa.array(size), pa.array(tokens, pa.binary())],
                    [id_col, "piece", "start", "length", "tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, piece int, start long, length long, tokens binary")


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of every item, by the sum-of-squares rule, longest first.

    ``gaps[g]`` counts the open bins with ``g`` free places.  An item goes to the bin that
    leaves the sum of the squared counts smallest (Csirik et al., "On the Sum-of-Squares
    Algorithm for Bin Packing", 2006), which keeps gaps of all sizes at hand.  A new
    bin is opened only if no open one has room.
    """
    gaps = np.zeros(capacity + 1, np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    bins = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        had = gaps[size:capacity]  # bins with room, by the gap that they would keep
        change = np.where(had > 0, gaps[: capacity - size] - had, capacity * len(lengths))
        left = int(change.argmin()) if had.any() else capacity - size
        if had.any():
            gaps[left + size] -= 1
            at = open_bins[left + size].pop()
        else:
            at, bins = bins, bins + 1
        where[i], offset[i] = at, capacity - left - size
        if left:
            gaps[left] += 1
            open_bins[left].append(at)
    return where, offset


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` where each is placed.

    ``length`` says how long a piece is, from 1 to ``capacity``; offsets within a sequence
    start at 0 and have no gaps.  Pieces are dealt by a hash of all their columns into groups of
    about ``GROUP``, and each group is packed in one task.  The pieces are written to
    the shared scratch folder first, so that they are made once.  Equal rows are
    placed apart.  Without pieces the result is empty.
    """
    pieces = materialize(pieces, "pieces")
    names = pieces.columns
    groups = -(-pieces.count() // GROUP) or 1

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in names])
        where, offset = place(table["length"].to_numpy(), capacity)
        group = table["group"].to_numpy()
        return table.select(names).append_column("sequence_id", pa.array(where * groups + group)).append_column("offset", pa.array(offset))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(*names), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(run, f"{schema}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, tokens)``: the ids of each packed sequence, from pieces with their ``tokens``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_, part: F.concat(all_, part["tokens"]))
    return packed.groupBy("sequence_id").agg(joined.alias("tokens"))
