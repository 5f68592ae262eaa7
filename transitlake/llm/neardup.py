"""Near-duplicate documents: similarity sketches, banding and exact verification.

Two documents are linked when the Jaccard similarity of their sets of word shingles
reaches a threshold.  Linked documents form groups, and one of each group is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.components import connected_components
from transitlake.llm.words import mix, shingle_sets, text_chunks
from transitlake.session import materialize

# Coordinates of a sketch, and how many of them a bucket's key joins.
COORDINATES, ROWS = 160, 5
# Shingles are counted in so many bins, and so many documents of a shingle are compared with the others in one group.
BINS, BLOCK = 1 << 20, 512
# Numbers of 64 bits that say which of their bits an odd count of a document's shingles falls on.
PARITIES = [f"odd{i}" for i in range(8)]

_EMPTY = np.iinfo(np.uint64).max
_STEP = 0x9E3779B97F4A7C15


def sketches(keys: np.ndarray, at: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """Sketches of many sets of hashes: one row of ``size`` coordinates for each set.

    Each round throws all elements of a set into the ``size`` bins, and a bin keeps the
    least value of the first round that reaches it.  After ``size`` rounds, round
    ``size + i`` throws everything into bin ``i``, so every coordinate fills.  Two sets
    agree in a coordinate with the probability of their Jaccard similarity, and the
    share of equal coordinates is concentrated as if bins were drawn without
    replacement (Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching", 2017).
    """
    n = len(at) - 1
    out = np.full(n * size, _EMPTY, np.uint64)
    owner = np.repeat(np.arange(n), np.diff(at))
    with np.errstate(over="ignore"):
        for i in range(2 * size):
            if not len(keys):
                break
            x = mix(keys + np.uint64((i + 1) * _STEP % (1 << 64)))
            bins = (x % np.uint64(size)).astype(np.int64) if i < size else i - size
            np.minimum.at(out, owner * size + bins, (np.uint64(i) << np.uint64(54)) | (x >> np.uint64(10)))
            unfilled = (out.reshape(n, size) == _EMPTY).any(axis=1)[owner]
            keys, owner = keys[unfilled], owner[unfilled]
    return out.reshape(n, size)


def _joined(sketch: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """One hash for each row of ``columns``, the coordinates that it joins."""
    with np.errstate(over="ignore"):
        out = np.zeros((len(sketch), len(columns)), np.uint64) + np.arange(len(columns), dtype=np.uint64)
        for column in columns.T:
            out = mix(out * np.uint64(_STEP) + sketch[:, column])
    return out


def _lists(values: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values.view(np.int64)))


def _sketch_batches(width: int):
    columns = np.arange(COORDINATES).reshape(-1, ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in text_chunks(batch.column(0), batch.column(1)):
                keys, at = shingle_sets(texts, width)
                bands = _joined(sketches(keys, at), columns)
                sets = [xxhash.xxh3_128_digest(keys[a:b].tobytes()) for a, b in zip(at[:-1], at[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.diff(at)), pa.array(sets, pa.binary()),
                     _lists(bands.ravel(), np.arange(len(ids) + 1) * bands.shape[1])],
                    ["id", "n_shingles", "same", "bands"])
    return run


def _set_batches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in text_chunks(batch.column(0), batch.column(1)):
                yield pa.RecordBatch.from_arrays([ids, _lists(*shingle_sets(texts, width))], ["id", "shingles"])
    return run


def _sorted_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches, with the hashes in their ``shingles`` and where each document's begin."""
    for batch in batches:
        for i in range(0, len(batch), 256):
            part = batch.slice(i, 256)
            at = np.asarray(part["shingles"].offsets, np.int64)
            yield part, np.asarray(part["shingles"].flatten()).view(np.uint64), at - at[0]


def _bin_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BINS, np.int64)
    for _, keys, _ in _sorted_sets(batches):
        np.add.at(counts, keys % np.uint64(BINS), 1)
    bins = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(bins), pa.array(counts[bins])], ["bin", "n"])


def _rarest(counts: np.ndarray, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, keys, at in _sorted_sets(batches):
            size = np.diff(at)
            owner = np.repeat(np.arange(len(part)), size)
            bits = 64 * len(PARITIES)
            odd = np.bincount(owner * bits + (keys >> np.uint64(32)).astype(np.int64) % bits, minlength=len(part) * bits) & 1
            odd = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(part), -1)
            keys = keys[np.lexsort((keys, counts[keys % np.uint64(BINS)], owner))]
            place = np.arange(len(keys)) - at[owner]
            first = place <= (100 - percent) * size[owner] // 100
            owner = owner[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[first].view(np.int64)), part["id"].take(pa.array(owner)), part["component"].take(pa.array(owner)),
                 pa.array(size[owner].astype(np.int32)), pa.array(place[first].astype(np.int32)),
                 *map(pa.array, odd[owner].T)],
                ["key", "id", "component", "size", "place", *PARITIES])
    return run


def _across(sets: DataFrame, percent: int) -> DataFrame:
    """``(a, b)``: all documents of different components that can be ``percent`` % alike.

    The shingles of every document are sorted by one order, rare ones first.  Two sets that
    are alike enough share one of their first shingles, and behind the first that they share enough
    must be left in both (Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection", 2008).  This holds for any order; the counts only keep the lists short.

    Every bit in which the parities of two sets differ stands for a shingle that only one of
    them holds, so most pairs are ruled out without their whole sets.

    Documents of a shingle's largest component are compared with those of the others only.
    """
    counts = np.zeros(BINS, np.int32)
    found = sets.select("shingles").mapInArrow(_bin_counts, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    counts[found["bin"].to_numpy()] = np.minimum(found["n"].to_numpy(), np.iinfo(np.int32).max)
    kind = sets.schema["id"].dataType.simpleString()
    rows = materialize(sets.select("id", "component", "shingles").mapInArrow(
        _rarest(counts, percent), f"key long, id {kind}, component {kind}, size int, place int, {' long, '.join(PARITIES)} long"), "rarest")

    parts = rows.groupBy("key", "component").agg(F.count("*").alias("n"))
    keys = parts.groupBy("key").agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("n"), F.count("*").alias("parts"))
    keys = keys.where("parts > 1").select(
        "key", F.col("most.component").alias("main"), F.ceil((F.col("n") - F.col("most.n")) / BLOCK).cast("int").alias("blocks"))
    shared = materialize(rows.join(keys, "key"), "shared")
    left = shared.where("component != main").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    right = shared.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    enough = f"{100 + percent} * least(l.size - l.place, r.size - r.place) >= {percent} * (l.size + r.size)"
    differ = " + ".join(f"bit_count(l.{odd} ^ r.{odd})" for odd in PARITIES)
    enough += f" and {100 + percent} * (l.size + r.size - ({differ})) >= {2 * percent} * (l.size + r.size)"
    once = "l.component != r.component and (r.component = r.main or l.id < r.id)"
    met = left.alias("l").join(right.alias("r"), F.expr(f"l.key = r.key and l.block = r.block and {once} and {enough}"))
    return met.select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b")).distinct()


def _met(bands: DataFrame) -> DataFrame:
    """``(key, id, hub)`` of every bucket that documents share; its hub is the least of them."""
    rows = bands.select("id", F.explode("bands").alias("key"))
    hubs = rows.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last"), F.count("*").alias("n"))
    return rows.join(hubs.where("hub != last").select("key", "hub", "n"), "key")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are at least ``percent`` % alike."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    near = f"100 * least(size(x), size(y)) >= {percent} * greatest(size(x), size(y))"
    both = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(left, "a").join(right, "b").where(near)
        .select("a", "b", both.alias("both"), (F.size("x") + F.size("y")).alias("total"))
        .where(f"100 * both >= {percent} * (total - both)").select("a", "b")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """``(id_col, n_shingles, component_id, kept)`` for every document.

    ``component_id`` is the least id that links lead to, and the document with that id is
    kept.  Documents with equal sets form a class, and only one of each class is compared
    further.  In every bucket of equal sketch keys, each document is compared with the
    bucket's least one, which joins most groups at little cost.  Documents of buckets that
    still hold different groups are then compared with all documents of other groups that
    can be alike enough, however many share a bucket.  Every link is confirmed on whole
    sets; with the default keys a pair at 80 % similarity meets in a bucket in all but
    4 of a million cases.

    Null, empty and blank texts have no shingles and link with nothing.  A text shorter
    than ``width`` words is its one shingle.  Rows that repeat an id count as one document
    and each get its result.  The ids may not be null.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    spread = materialize(texts.mapInArrow(
        _sketch_batches(width), f"id {id_type}, n_shingles long, same binary, bands array<long>"), "sketches")
    classes = spread.where("n_shingles > 0").groupBy("same").agg(F.min("id").alias("first"))
    single = spread.where("n_shingles > 0").join(classes.select(F.col("first").alias("id")), "id", "left_semi")

    met = materialize(_met(single), "buckets")
    pairs = met.where("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    needed = met.select("id").distinct()
    sets = materialize(texts.join(needed, "id", "left_semi").mapInArrow(
        _set_batches(width), f"id {id_type}, shingles array<long>"), "shingles")
    links = materialize(_linked(pairs, sets, percent), "links")

    # a bucket of three or more may hold links that its least document has no part in
    groups = connected_components(links).select(F.col("node").alias("id"), "component")
    crowded = met.where("n > 2").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = crowded.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    again = crowded.join(mixed, "key", "left_semi").select("id", "component").distinct()
    found = _linked(_across(sets.join(again, "id"), percent), sets, percent)

    same = spread.where("n_shingles > 0").join(classes, "same").select("id", "first").where("id != first")
    every = links.union(found).union(same.select(F.col("first").alias("a"), F.col("id").alias("b")))
    groups = connected_components(every).select(F.col("node").alias("id"), "component")
    out = spread.select("id", "n_shingles").join(groups, "id", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                      (component == F.col("id")).alias("kept"))
