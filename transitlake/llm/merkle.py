"""A Merkle manifest of a dataset: one digest for all rows, and a witness for each row that proves it belongs.

Rows are leaves.  The leaves of a group form a tree, and the roots of the groups form another above them.  A tree is
built by aligned appends: open subtrees wait for a sibling of their height, and when it is complete the
witnesses in both grow by the other's digest.  Each task appends one aligned block of leaves.  The roots of the
blocks are then appended in the same way, so no task and no round ever holds more than ``BLOCK`` nodes at a time.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.session import materialize

#: Nodes appended by one task; a power of two, so that blocks are whole subtrees.
BLOCK = 4096

_IN_PARTITION = (1 << 33) - 1  # the bits of monotonically_increasing_id that count within a partition


def row_digest(*values: Column | str) -> Column:
    """The SHA-256 digest of a row as hex text: each value's length in bytes, a colon and the value, or ``-`` for a null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*(part(F.col(v) if isinstance(v, str) else v) for v in values)), 256)


def _parent(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


class Subtrees:
    """Leaves appended one by one, with a witness for each that grows as subtrees are completed.

    A witness has one entry for each level from the leaf up: the sibling's digest after ``<`` if it stands on the left or ``>``
    if on the right, or nothing where a node has no sibling.
    """

    def __init__(self) -> None:
        self.witnesses: list[list[str]] = []
        self.open: list[tuple[int, str, int]] = []  # height, digest and first leaf; heights fall from left to right

    def append(self, digest: str) -> None:
        self.open.append((0, digest, len(self.witnesses)))
        self.witnesses.append([])
        self._join()

    def _join(self) -> None:
        while len(self.open) > 1 and self.open[-2][0] == self.open[-1][0]:
            (height, left, first), (_, right, middle) = self.open[-2:]
            for witness in self.witnesses[first:middle]:
                witness.append(">" + right)
            for witness in self.witnesses[middle:]:
                witness.append("<" + left)
            self.open[-2:] = [(height + 1, _parent(left, right), first)]

    def close(self, height: int = 0) -> str:
        """The root, at ``height`` or above; nodes without a sibling are hashed alone."""
        while len(self.open) > 1 or self.open[0][0] < height:
            level, digest, first = self.open.pop()
            for witness in self.witnesses[first:]:
                witness.append("")
            self.open.append((level + 1, _parent(digest), first))
            self._join()
        return self.open[0][1]


def _numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with their place from 0 in the order of ``order``, from the totals of the range partitions before them."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    placed = materialize(placed, "ordered").withColumn("_part", F.shiftright("_at", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each partition
    totals = placed.groupBy("_part").agg(F.count("*").alias("_n"))
    totals = totals.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit(_IN_PARTITION))
    return placed.join(totals, "_part").select(*rows.columns, place.alias(name))


def _append_blocks(nodes: DataFrame, size: int) -> DataFrame:
    """``(tree, place, witness, root)`` for nodes ``(tree, place, digest, nodes)``: the witness up to the block's root."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        block = Subtrees()
        for digest in table["digest"].to_pylist():
            block.append(digest)
        alone = table["nodes"][0].as_py() <= size
        root = block.close(0 if alone else size.bit_length() - 1)
        witness = pa.array(block.witnesses, pa.list_(pa.string()))
        return table.select(["tree", "place"]).append_column("witness", witness).append_column("root", pa.array([root] * len(table)))

    blocks = nodes.groupBy("tree", F.expr(f"place div {size}"))
    return materialize(blocks.applyInArrow(run, "tree long, place long, witness array<string>, root string"), "subtrees")


def _witnesses(nodes: DataFrame, size: int) -> DataFrame:
    """``(tree, place, witness, root)`` for nodes ``(tree, place, digest, nodes)``: the whole witness and the root of the tree."""
    done = _append_blocks(nodes, size)
    if done.where(F.col("place") >= size).isEmpty():
        return done
    sizes = nodes.select("tree", F.expr(f"(nodes + {size - 1}) div {size}").alias("nodes")).distinct()
    roots = done.where(F.col("place") % size == 0).select("tree", F.expr(f"place div {size}").alias("place"), F.col("root").alias("digest"))
    above = _witnesses(roots.join(sizes, "tree"), size).select("tree", F.col("place").alias("block"), F.col("witness").alias("rest"), "root")
    lower = done.drop("root").withColumn("block", F.expr(f"place div {size}"))
    return lower.join(above, ["tree", "block"]).select("tree", "place", F.concat("witness", "rest").alias("witness"), "root")


def manifest(rows: DataFrame, digest_of: list[str], group_col: str, order_col: str, keep: list[str], block: int = BLOCK) -> DataFrame:
    """The columns ``keep`` of every row, with its ``leaf``, ``subroot``, ``root`` and ``witness``.

    ``leaf`` is the digest of the columns ``digest_of``.  The leaves of a group stand in the order of ``order_col``; every two
    neighbours are hashed together, level by level, and a last one without a neighbour alone, until ``subroot`` is left.
    The subroots, in the order of ``group_col``, give ``root`` in the same way.  ``witness`` holds the siblings from the
    leaf to the root, as in :class:`Subtrees`; :func:`fold` recomputes the root from them.

    Nulls come first in either order.  Ties, such as repeated rows, are ordered by their leaf, and equal ones all count.
    A kept column with the name of a new one is left out.  An empty table gives an empty result.  ``block``, a power of two, changes how
    the work is dealt out and not the result.
    """
    new = ["leaf", "subroot", "root", "witness"]
    others = F.struct(F.lit(0).alias("_"), *(F.col(c) for c in keep if c.lower() not in new))
    leaves = rows.select(
        F.col(group_col).alias("group"), F.col(order_col).alias("order"), row_digest(*digest_of).alias("leaf"), others.alias("row"))
    # the row number keeps a value that fills many rows from going to one task
    leaves = materialize(leaves, "leaves").withColumn("tie", F.monotonically_increasing_id())
    leaves = materialize(_numbered(leaves, ["group", "order", "leaf", "tie"], "number"), "numbered")
    groups = leaves.groupBy("group").agg(F.min("number").alias("first"), F.count("*").alias("nodes"))
    groups = materialize(_numbered(groups, ["first"], "tree"), "groups")
    leaves = leaves.join(groups, leaves["group"].eqNullSafe(groups["group"])).select(
        "tree", (F.col("number") - F.col("first")).alias("place"), F.col("leaf").alias("digest"), "nodes", "row")
    leaves = materialize(leaves, "placed")
    found = _witnesses(leaves.drop("row"), block)
    subroots = found.where("place = 0").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("root").alias("digest"))
    above = _witnesses(subroots.withColumn("nodes", F.lit(groups.count())), block).select(
        F.col("place").alias("tree"), F.col("witness").alias("rest"), F.col("root").alias("top"))
    joined = leaves.join(found, ["tree", "place"]).join(above, "tree")
    return joined.select(*(F.col("row")[c].alias(c) for c in keep if c.lower() not in new), F.col("digest").alias("leaf"), F.col("root").alias("subroot"), F.col("top").alias("root"),
                         F.concat("witness", "rest").alias("witness"))


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to; it equals the manifest's only if the row is unchanged."""
    def up(digest: Column, entry: Column) -> Column:
        sibling = F.substring(entry, 2, 64)
        return F.sha2(F.when(entry.startswith("<"), F.concat(sibling, digest)).otherwise(F.concat(digest, sibling)), 256)

    return F.aggregate(witness, leaf, up)


def witness_digest(witness: Column) -> Column:
    """The digest of all siblings in a witness, from the leaf up."""
    return F.sha2(F.array_join(F.transform(witness, lambda entry: F.substring(entry, 2, 64)), ""), 256)
