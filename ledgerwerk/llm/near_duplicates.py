"""Exact Jaccard join of word-shingle sets, as a join in a metric space.

1 - Jaccard similarity is a distance, so the triangle inequality can rule out pairs unseen.

1. Documents with equal sets are collapsed to one.
2. Sets are dealt into regions.  Distances between unrelated texts are all close to 1, where
   pivot documents can't tell them apart, so the top level uses parts of the sets: within a band of
   sizes, hash values cut each set into more parts than two linked sets can differ in, so they
   share parts that are equal in both.  Sets near the edge of a band are replicated into the
   band below.  There are spare parts, so each set can do without as many of its most common parts, such as
   those that a widespread line fills.  Sets connected by the other equal parts form a region.
3. Within a region, pivots are compared with all members.  A member whose distances to the pivots
   differ by more than the radius from those of every document outside its component can't add a link.
4. A region too large for one task is dealt into blocks.  Each is joined by itself; then the blocks'
   components meet through their pivots, and only pairs of components that the triangle
   inequality leaves open are compared member by member.  Pivots too many for one task are dealt into
   tiles, and each pair of tiles meets in a task of its own, with the pivots whose components
   have an equal part in the other tile.
"""

from __future__ import annotations

import functools
import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwerk.llm.components import components
from ledgerwerk.llm.repeats import packed, unpack_flags, with_flags
from ledgerwerk.llm.store import stored, table
from ledgerwerk.llm.words import WordHashes, batched, mix, rows, window_hashes

SHINGLE_WORDS, PERCENT = 3, 90
#: Shingles that one task holds, and those that it may look at while it compares each set with all others.
#: Larger regions are dealt into blocks.
BLOCK_SHINGLES, BLOCK_WORK = 4_000_000, 1e10
#: Fewest parts beyond the number of differences, so that empty parts need no comparison.
SPARE_PARTS = 3


def shingles(text: bytes | None, hash_of: WordHashes, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words; a shorter text is one run."""
    words = hash_of.of((text or b"").lower().split())
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def size_band(size: int) -> tuple[int, int]:
    """The first size of the band that holds `size`, and of the next band."""
    low = 1
    while (high := max(low + 1, math.ceil(low * 1.3))) <= size:
        low = high
    return low, high


@functools.cache
def spare_parts(low: int, differences: int) -> int:
    """Spare parts for sets of `low` hashes or more, so that hardly any set has more empty parts than that."""
    for spare in range(SPARE_PARTS, differences + SPARE_PARTS):
        n = differences + 1 + spare
        empty = n * math.exp(-low / n)
        if spare >= empty + 3 * math.sqrt(empty):
            return spare
    return differences + SPARE_PARTS


def parts_by_band(found: np.ndarray, percent: int) -> list[tuple[np.ndarray, int]]:
    """Hashes of the parts of a set in each of its bands, and how many of them it can do without.

    Without as many of their most common parts, two sets that link still have one in common.
    """
    low, high = size_band(len(found))
    bands = [(low, high)]
    if low > 1 and len(found) * percent <= (low - 1) * 100:
        bands.append(size_band(low - 1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found, found, 1))])
    parts = []
    for first, after in bands:
        differences = (after - 1) * (100 - percent) // percent
        spare = spare_parts(first, differences)
        n = differences + 1 + spare
        edges = np.searchsorted(((found >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32),
                                np.arange(n + 1, dtype=np.uint64))
        part = mix(sums[edges[1:]] - sums[edges[:-1]], np.arange(n, dtype=np.uint64), first)
        filled = np.diff(edges) > 0
        empty = n - int(filled.sum())
        parts.append((part, 0) if empty > spare else (part[filled], spare - empty))
    return parts


def equal_parts(found: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of parts of a set, of which two sets that link have at least one in common."""
    return np.concatenate([part for part, _ in parts_by_band(found, percent)])


class Region:
    """Sets held together for comparison, each against all others at once."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes, self.percent = np.array([len(s) for s in sets]), percent
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)[:-1]])
        _, self.words = np.unique(np.concatenate(sets), return_inverse=True)
        self.mark = np.zeros(self.words.max() + 1, dtype=np.int32)

    def compare(self, pivot: int) -> tuple[np.ndarray, np.ndarray]:
        """Which sets link with `pivot`, and the distances of all sets from it."""
        own = self.words[self.starts[pivot]:self.starts[pivot] + self.sizes[pivot]]
        self.mark[own] = 1
        shared = np.add.reduceat(self.mark[self.words], self.starts)
        self.mark[own] = 0
        union = self.sizes + self.sizes[pivot] - shared
        return 100 * shared >= self.percent * union, 1 - shared / union

    def join(self, side: np.ndarray | None = None) -> np.ndarray:
        """Component of every set by links, named by its first member.

        With `side`, the sets of one side are known to be connected and only links across matter.
        """
        group = np.arange(len(self.sizes)) if side is None else np.where(side, np.argmax(side), np.argmin(side))
        seen: list[np.ndarray] = []
        radius = 1 - self.percent / 100 + 1e-9
        for pivot in range(len(self.sizes)):
            open_ = group != group[pivot]
            for distances in seen:
                open_ &= np.abs(distances - distances[pivot]) <= radius
            if not open_.any():
                continue
            linked, distances = self.compare(pivot)
            if len(seen) < 8:
                seen.append(distances)
            touched = np.unique(group[linked])
            group[np.isin(group, touched)] = touched[0]
        return group


_PACKS = pa.schema([("pack", pa.string()), ("n_hashes", pa.int64()), ("hashes", pa.binary()),
                    ("sizes", pa.list_(pa.int64())), ("doc_ids", pa.list_(pa.int64())),
                    ("n_shingles", pa.list_(pa.int64())), ("keys", pa.list_(pa.binary())),
                    ("bands", pa.list_(pa.list_(pa.int64())))])
_PARTS = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("band", pa.int64()), ("spare", pa.int64()),
                    ("parts", pa.list_(pa.int64()))])
_MEMBERS = pa.schema([("region", pa.int64()), ("block", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int64()),
                      ("radius", pa.float64())])
_OPEN = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("linked", pa.bool_())])


def near_duplicate_components(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE_WORDS,
                              block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group documents that links connect; two link if their shingle sets overlap by `percent` of their union.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links reach.  Null and
    wordless texts have no shingles and stand alone.  doc_id must be unique.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def cut(batches):
        hash_of = WordHashes()
        for doc_id, text in rows(batches, "doc_id", "text"):
            found = shingles(text, hash_of, size)
            key = hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None
            bands = parts_by_band(found, percent) if len(found) else []
            yield (np.concatenate([found[:0], *(part for part, _ in bands)]),
                   (doc_id, len(found), key, [n for part, spare in bands for n in (len(part), spare)]))

    packs = stored(texts.mapInArrow(lambda b: batched(packed(cut(b)), _PACKS, 1), "pack string, n_hashes long, "
                                    "hashes binary, sizes array<long>, doc_ids array<long>, n_shingles array<long>, "
                                    "keys array<binary>, bands array<array<long>>"), "set-parts")
    every = packs.select(F.explode(F.arrays_zip("doc_ids", "n_shingles", "keys")).alias("d")).select(
        F.col("d.doc_ids").alias("doc_id"), F.col("d.n_shingles").alias("n_shingles"), F.col("d.keys").alias("key"))
    copies = every.where("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("first"))

    def suspects(batches):
        for hashes, flags, doc_ids, counts, bands in rows(batches, "hashes", "flags", "doc_ids", "n_shingles", "bands"):
            hashes, at = np.frombuffer(hashes, np.uint64), 0
            found = unpack_flags(hashes, flags)
            for doc_id, count, own in zip(doc_ids, counts, bands):
                for band, (n, spare) in enumerate(zip(own[::2], own[1::2])):
                    shared = hashes[at:at + n][found[at:at + n]]
                    if len(shared) > spare:
                        yield doc_id, count, band, spare, shared.view(np.int64).tolist()
                    at += n

    flagged = with_flags(packs.drop("keys")).mapInArrow(
        lambda b: batched(suspects(b), _PARTS), "doc_id long, n_shingles long, band long, spare long, parts array<long>")
    shared = stored(flagged.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"), "shared-parts").select(
        "doc_id", "n_shingles", "band", "spare", F.explode("parts").alias("part"))
    common = Window.partitionBy("doc_id", "band").orderBy(F.desc("count"), "part")
    parts = stored(shared.join(shared.groupBy("part").count(), "part").withColumn("place", F.row_number().over(common))
                   .where("place > spare").groupBy("doc_id", "n_shingles").agg(F.collect_set("part").alias("parts")), "rare-parts")
    by_part = parts.select("doc_id", F.explode("parts").alias("part"))
    first = by_part.groupBy("part").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    regions = components(by_part.join(first, "part").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))

    sized = regions.select(F.col("node").alias("doc_id"), F.col("component").alias("region")).join(
        parts.select("doc_id", "n_shingles"), "doc_id")
    total = F.sum("n_shingles")
    blocks = sized.groupBy("region").agg(F.greatest(
        F.ceil(total / block_shingles), F.ceil(F.sqrt(total * F.count("*") / BLOCK_WORK))).alias("blocks"))
    members = sized.join(blocks, "region").select("doc_id", "region", "blocks", F.expr(
        "pmod(xxhash64(doc_id), blocks)").alias("block"))

    def link(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        ids, hash_of = group.column("doc_id").to_pylist(), WordHashes()
        region = Region([shingles(t, hash_of, size) for t in group.column("text").to_pylist()], percent)
        joined = region.join()
        radius = np.zeros(len(ids))
        if group.column("blocks")[0].as_py() > 1:
            for part in np.unique(joined).tolist():
                radius[joined == part] = region.compare(part)[1][joined == part].max()
        return pa.table([group.column("region"), group.column("block"), ids, [ids[p] for p in joined.tolist()], radius],
                        schema=_MEMBERS)

    linked = stored(texts.join(members, "doc_id").groupBy("region", "block").applyInArrow(
        link, "region long, block long, doc_id long, part long, radius double"), "linked-blocks")
    merged = _merge_blocks(texts, linked, parts, percent, size, block_shingles)
    found = linked.join(merged, "part", "left").select(
        F.col("doc_id").alias("first"), F.coalesce("component", "part").alias("component"))
    named = copies.join(found, "first", "left").select("key", F.coalesce("component", "first").alias("component"))
    return every.join(named, "key", "left").select("doc_id", "n_shingles",
                                                   F.coalesce("component", "doc_id").alias("component_id"))


def _tiled(linked: DataFrame, parts: DataFrame, block_shingles: int) -> DataFrame:
    """The pivots of `linked` once for each pair of tiles (low, high) in which they can meet others.

    Two tiles hold `block_shingles` on average, so a task's size doesn't depend on the region's.
    """
    pivots = linked.where("doc_id = part").join(parts.select("doc_id", "n_shingles"), "doc_id")
    tiles = pivots.groupBy("region").agg(F.sum("n_shingles").alias("n")).select("region", F.when(
        F.col("n") <= block_shingles, 1).otherwise(F.ceil(2 * F.col("n") / block_shingles)).alias("tiles"))
    placed = stored(pivots.join(tiles, "region").withColumn("tile", F.expr("pmod(xxhash64(doc_id, 1), tiles)"))
                    .select("region", "block", "doc_id", "radius", "tiles", "tile"), "tiles")
    held = linked.select("doc_id", "part").join(placed.where("tiles > 1").select(
        F.col("doc_id").alias("part"), "region", "tile"), "part").join(parts.select("doc_id", "parts"), "doc_id").select(
        "part", "region", "tile", F.explode("parts").alias("key")).distinct()
    others = held.select("region", "key", F.col("tile").alias("other")).distinct()
    across = held.join(others, ["region", "key"]).where("tile <> other").select(
        F.col("part").alias("doc_id"), F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    own = placed.select("doc_id", F.col("tile").alias("low"), F.col("tile").alias("high"))
    return placed.drop("tiles").join(own.unionAll(across.distinct()), "doc_id")


def _merge_blocks(texts: DataFrame, linked: DataFrame, parts: DataFrame, percent: int, size: int,
                  block_shingles: int) -> DataFrame:
    """(part, component) for components of blocks that links connect across the blocks of a region."""
    spread = linked.groupBy("region").agg(F.min("block").alias("low"), F.max("block").alias("high")).where("low < high")
    if spread.isEmpty():
        return linked.select("part", F.col("part").alias("component")).limit(0)
    pivots = _tiled(linked.join(spread, "region", "left_semi"), parts, block_shingles).join(texts, "doc_id")

    def meet(group: pa.Table) -> pa.Table:
        ids, blocks = group.column("doc_id").to_pylist(), np.array(group.column("block"))
        radius, tiles, hash_of = np.array(group.column("radius")), np.array(group.column("tile")), WordHashes()
        own = group.column("low")[0] == group.column("high")[0]
        region = Region([shingles(t, hash_of, size) for t in group.column("text").to_pylist()], percent)
        joined, reach, found = region.join(), 1 - percent / 100 + 1e-9, []
        for i, part in enumerate(joined.tolist()):
            if i != part:
                found.append((ids[i], ids[part], True))
            if (joined != part).any():
                near = (region.compare(i)[1] <= radius + radius[i] + reach) & (joined != part) & (blocks != blocks[i])
                if not own:
                    near &= tiles != tiles[i]
                found += [(ids[i], ids[j], False) for j in np.flatnonzero(near).tolist() if j > i]
        return pa.Table.from_batches(batched(iter(found), _OPEN), schema=_OPEN)

    met = stored(pivots.groupBy("region", "low", "high").applyInArrow(meet, "a long, b long, linked boolean"), "met-blocks")
    left = met.where("NOT linked").select("a", "b")
    sides = [left.join(linked.select(F.col("part").alias(s), "doc_id"), s).withColumn("side", F.lit(s == "a"))
             .select("a", "b", "doc_id", "side") for s in ("a", "b")]

    def across(group: pa.Table) -> pa.Table:
        hash_of = WordHashes()
        region = Region([shingles(t, hash_of, size) for t in group.column("text").to_pylist()], percent)
        one = len(np.unique(region.join(np.array(group.column("side"))))) == 1
        return pa.table([group.column("a")[:1], group.column("b")[:1], [one]], schema=_OPEN)

    crossed = sides[0].unionAll(sides[1]).join(texts, "doc_id").groupBy("a", "b").applyInArrow(
        across, "a long, b long, linked boolean")
    joined = components(met.where("linked").unionAll(crossed.where("linked")).select("a", "b"))
    return joined.select(F.col("node").alias("part"), "component")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates: three-word shingles, 90 % overlap."""
    return near_duplicate_components(table(spark, data_dir, "documents"))
