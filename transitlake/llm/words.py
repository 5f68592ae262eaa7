"""Hashes of the words and shingles of many texts at once, for use inside tasks.

Texts stay in their Arrow buffers.  Words are found by a lookup table over
UTF-8 bytes, which is exact because every separator is a single ASCII byte,
and hashed with array arithmetic, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The six ASCII white-space characters that separate words: tab to carriage return, and space.
SPACES = bytes([0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20])

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SPAN = 1 << 18  # bytes hashed at a time; bounds the 8-byte temporaries


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n - 1, base, np.uint64), dtype=np.uint64)])


_POW = _powers(_BASE, _SPAN)
_INV = _powers(pow(_BASE, -1, 1 << 64), _SPAN)

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(ids: pa.Array, texts: pa.Array, max_bytes: int = 1 << 21) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Slices of a batch whose texts hold about ``max_bytes`` together, or a single longer text."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    block = np.cumsum(sizes) // max_bytes
    edges = np.concatenate([[0], np.flatnonzero(np.diff(block)) + 1, [len(texts)]])
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        if b > a:
            yield ids.slice(a, b - a), texts.slice(a, b - a)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word, A-Z lower-cased, and where each text's words begin.

    Words are runs of anything but ASCII white space.  The second array has one entry
    more than there are texts.  A null text has no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    first, last = (int(offsets[0]), int(offsets[-1])) if n else (0, 0)
    if first == last:
        return np.zeros(0, np.uint64), np.zeros(n + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first:last]
    offsets = offsets - first
    inside = _IS_WORD[data]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < last - first)]  # words never run on into the next text
    start[edge] = inside[edge]
    end[edge - 1] = inside[edge - 1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    out = np.empty(len(starts), np.uint64)
    i = 0
    with np.errstate(over="ignore"):
        while i < len(starts):
            base = starts[i]
            j = int(np.searchsorted(ends, base + _SPAN, side="right"))
            if j <= i:  # a single word longer than the span
                out[i] = xxhash.xxh64_intdigest(_LOWER[data[base : ends[i]]].tobytes())
                i += 1
                continue
            seg = _LOWER[data[base : ends[j - 1]]].astype(np.uint64) + np.uint64(1)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(seg * _POW[: len(seg)], dtype=np.uint64)])
            a, b = starts[i:j] - base, ends[i:j] - base
            out[i:j] = mix((total[b] - total[a]) * _INV[a])
            i = j
    return out, np.searchsorted(starts, offsets).astype(np.int64)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``width``-word shingles of every text as sorted hashes, and where each text's begin.

    A text with fewer words than ``width`` has its whole word sequence as its one
    shingle; a text without words has none.
    """
    words, at = word_hashes(texts)
    counts = np.diff(at)
    if not len(words):
        return words, np.zeros(len(texts) + 1, np.int64)
    with np.errstate(over="ignore"):
        keys = np.zeros(len(words), np.uint64)
        left = np.repeat(at[1:], counts) - np.arange(len(words))  # words from here to the text's end
        for k in range(width):
            reach = left > k
            part = np.zeros(len(words), np.uint64)
            part[reach] = words[np.flatnonzero(reach) + k]
            keys = mix(keys * np.uint64(_BASE) + part)
    position = np.arange(len(words)) - np.repeat(at[:-1], counts)
    keep = (left >= width) | (position == 0)
    owner = np.repeat(np.arange(len(counts)), counts)[keep]
    keys = keys[keep]
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    keys, owner = keys[fresh], owner[fresh]
    return keys, np.searchsorted(owner, np.arange(len(counts) + 1)).astype(np.int64)
