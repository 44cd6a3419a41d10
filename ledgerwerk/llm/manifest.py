"""A Merkle manifest of a dataset: one root for all rows, and for every row the witness that ties it to the root.

Each group of rows has a tree of its own, whose root is a leaf of the tree over all groups.  Trees grow
by appending digests from left to right.  A new node starts with a partial witness, the siblings before
it, and each sibling that is completed later extends it.  Tasks build aligned blocks of a tree; the roots of
the blocks are appended to the next round's blocks in the same way, until one is left per tree.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwerk.llm.store import stored
from ledgerwerk.llm.words import batched, rows

#: Children of a node, and levels that one task builds at once.
RUN, LEVELS = 8, 4
BLOCK = RUN ** LEVELS


class Node:
    __slots__ = ("digest", "before", "after", "parent")

    def __init__(self, digest: str, before: str):
        self.digest, self.before, self.after, self.parent = digest, before, "", None

    def witness(self) -> list[dict]:
        """The siblings on each level up to the root: those before the node, and those after it."""
        found, node = [], self
        while node.parent:
            found.append({"before": node.before, "after": node.after})
            node = node.parent
        return found


class GrowingTree:
    """A tree to which digests are appended.  `open` holds each level's last, unfinished run of nodes."""

    def __init__(self):
        self.open: list[list[Node]] = []
        self.sizes: list[int] = []

    def append(self, digest: str, level: int = 0) -> Node:
        if level == len(self.open):
            self.open.append([])
            self.sizes.append(0)
        run = self.open[level]
        node = Node(digest, "".join(n.digest for n in run))
        for earlier in run:
            earlier.after += digest
        run.append(node)
        self.sizes[level] += 1
        if len(run) == RUN:
            self._close(level)
        return node

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        parent = self.append(hashlib.sha256("".join(n.digest for n in run).encode()).hexdigest(), level + 1)
        for node in run:
            node.parent = parent

    def finish(self, levels: int | None = None) -> str:
        """Close the open runs and return the root: the only node of its level, or the one `levels` up."""
        level = 0
        while self.sizes[level] > 1 if levels is None else level < levels:
            if self.open[level]:
                self._close(level)
            level += 1
        return self.open[level][0].digest


def field(value: Column) -> Column:
    """A cell as text that can't be mistaken for two cells: its length in bytes and itself, or `-` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(*values: Column) -> Column:
    return F.sha2(F.concat(*[field(v) for v in values]), 256)


def folded(digest: Column, witness: Column) -> Column:
    """The root that follows from a leaf and its witness."""
    return F.aggregate(witness, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


_NODES = ["tree", "total", "position", "key", "digest", "found"]
_BLOCK = pa.schema([("tree", pa.string()), ("total", pa.int64()), ("block", pa.int64()), ("root", pa.string()),
                    ("keys", pa.list_(pa.string())), ("digests", pa.list_(pa.string())), ("founds", pa.list_(pa.string()))])
_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
_PROVEN = pa.schema([("tree", pa.string()), ("position", pa.int64()), ("key", pa.string()), ("digest", pa.string()),
                     ("found", pa.string()), ("top", pa.string()), ("witness", _STEPS)])
_PROVEN_TYPES = ("tree string, position long, key string, digest string, found string, top string, "
                 "witness array<struct<before:string,after:string>>")


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """`nodes` with each row's `position` in its tree and the tree's `total`; no task needs to see a whole tree."""
    at = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                .withColumn("at", F.monotonically_increasing_id()), "ordered-leaves").withColumn("piece", F.expr("at >> 33"))
    pieces = at.groupBy("tree", "piece").agg(F.min("at").alias("start"), F.count("*").alias("n"))
    earlier = Window.partitionBy("tree").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    shifts = pieces.select("tree", "piece", F.sum("n").over(Window.partitionBy("tree")).alias("total"),
                           (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("start")).alias("shift"))
    return at.join(shifts, ["tree", "piece"]).withColumn("position", F.col("at") + F.col("shift")).select(*_NODES)


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per aligned block of a tree's nodes, with the root of the block."""
    def build(group: pa.Table) -> pa.Table:
        group, tree = group.sort_by("position"), GrowingTree()
        for digest in group.column("digest").to_pylist():
            tree.append(digest)
        name, total, block = (group.column(c)[0].as_py() for c in ("tree", "total", "block"))
        values = (name, total, block, tree.finish(None if total <= BLOCK else LEVELS),
                  *(group.column(c).to_pylist() for c in ("key", "digest", "found")))
        return pa.Table.from_pylist([dict(zip(_BLOCK.names, values))], schema=_BLOCK)

    cut = nodes.withColumn("block", F.expr(f"position div {BLOCK}"))
    return stored(cut.groupBy("tree", "block").applyInArrow(
        build, "tree string, total long, block long, root string, keys array<string>, digests array<string>, "
               "founds array<string>"), "tree-blocks")


def _grown(nodes: DataFrame) -> list[DataFrame]:
    """The blocks of every round, from the leaves up to one block per tree."""
    rounds = [_blocks(nodes)]
    while not rounds[-1].where("block > 0").isEmpty():
        none = F.lit(None).cast("string")
        rounds.append(_blocks(rounds[-1].select("tree", F.ceil(F.col("total") / BLOCK).alias("total"),
                                                F.col("block").alias("position"), none.alias("key"),
                                                F.col("root").alias("digest"), none.alias("found"))))
    return rounds


def _proven(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf with its witness; `above` (tree, top, witness) continues the witnesses of whole trees."""
    def expand(batches):
        for tree, block, total, top, upper, *lists in rows(batches, "tree", "block", "total", "top", "witness", "keys",
                                                           "digests", "founds"):
            grown = GrowingTree()
            nodes = [grown.append(digest) for digest in lists[1]]
            grown.finish(None if total <= BLOCK else LEVELS)
            for i, (node, key, digest, found) in enumerate(zip(nodes, *lists)):
                yield tree, block * BLOCK + i, key, digest, found, top, node.witness() + upper

    for depth, blocks in enumerate(reversed(rounds)):
        upper = above if depth == 0 else above.select("tree", F.col("position").alias("block"), "top", "witness")
        above = blocks.drop("root").join(upper, ["tree"] if depth == 0 else ["tree", "block"]).mapInArrow(
            lambda batches: batched(expand(batches), _PROVEN), _PROVEN_TYPES)
    return above


def dataset_manifest(docs: DataFrame, columns: list[str], group: str = "lang", order: str = "doc_id",
                     found: dict[str, Column] | None = None) -> DataFrame:
    """The manifest of `docs` over `columns`: one row per document with its leaf, its witness and the roots.

    Leaves are digests of `columns`.  In each group they stand in the order of `order` (nulls first, equal ones
    by digest), and groups in the order of their names, null first.  `found` gives columns as they were found
    later, for instance in a copy: `found_root` is the root that follows from them, equal to `root` only
    if nothing was changed.  Repeated rows are leaves of their own.  An empty table has no rows and no root.

    Returns `order`, leaf, subroot (of the group), root, witness (a list of before and after, the digests of
    siblings on each level), found_root and verified.
    """
    values = [F.col(c) for c in columns]
    later = [(found or {}).get(c, F.col(c)) for c in columns]
    leaves = stored(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("tree"), F.col(order).alias("rank"),
        F.col(order).cast("string").alias("key"), leaf(*values).alias("digest"),
        (leaf(*later) if found else F.lit(None).cast("string")).alias("found")), "leaves")
    rounds = _grown(_placed(leaves, "rank", "digest"))
    none = F.lit(None).cast("string")
    tops = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("digest"), none.alias("found"))
    over = _grown(_placed(tops, "key"))
    root = over[-1].select("root").first()
    start = over[-1].select("tree", none.alias("top"), F.expr("array()").cast(
        "array<struct<before:string,after:string>>").alias("witness"))
    groups = _proven(over, start).select(F.col("key").alias("tree"), F.col("digest").alias("top"), "witness")
    return _proven(rounds, groups).select(
        F.col("key").cast(docs.schema[order].dataType).alias(order), F.col("digest").alias("leaf"), F.col("top").alias("subroot"),
        F.lit(root and root[0]).cast("string").alias("root"), "witness",
        folded(F.coalesce("found", "digest"), F.col("witness")).alias("found_root")).withColumn(
        "verified", F.col("found_root") == F.col("root"))
