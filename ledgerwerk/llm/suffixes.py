"""Remove byte strings that a corpus repeats, by sorting suffixes.

Not every suffix is sorted.  Of the places where a string of `length` bytes may hold a core of CORE bytes, the
one with the smallest hash is its anchor, so equal strings have their anchors at the same place.  A text thus
has one anchor in about 35 bytes, and those whose core is unique in the corpus are left out at once.

1. Suffixes that start at anchors are dealt into ranges by their leading bytes, with splitters from a sample.
   Each takes along the text around it that its strings cover.
2. A range sorts the strings of suffixes with an equal core by multikey quicksort, eight bytes at a time.  All but the
   first of equal strings are repeats.
3. A string whose part behind the anchor begins a splitter may also stand in the ranges beyond it.  The first
   of such strings in each range are compared across the ranges.
"""

from __future__ import annotations

import bisect
import functools
import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwerk.llm.repeats import packed, unpack_flags, with_flags
from ledgerwerk.llm.store import stored, table
from ledgerwerk.llm.words import batched, rows

LENGTH, CORE = 100, 32
#: Bytes that are hashed at once.
PIECE = 1 << 20
#: Suffixes that a task sorts at once, most ranges, and one in how many suffixes is looked at for splitters.
RANGE_SUFFIXES, RANGES, SAMPLED = 30_000, 20_000, 1_000
#: Texts around anchors that a task remembers, to send each only once.
REMEMBERED = 1_000_000

_BASE = 0x9E3779B97F4A7C15


@functools.cache
def _powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, dtype=np.uint64)
    found[0] = 1
    return np.cumprod(found)


def core_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` bytes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers(_BASE, 2 * PIECE)[:len(data)], out=sums[1:])
    x = (sums[size:] - sums[:-size]) * _powers(pow(_BASE, -1, 2**64), 2 * PIECE)[:len(data) - size + 1]
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every run of `width`."""
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    return np.minimum(values[:len(values) - width + span], values[width - span:]) if span < width else values


def anchored(text: bytes, length: int, core: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Strings of `length` bytes by anchor: first start, number of starts, anchor, and the hash of its core."""
    found = [[np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)]]
    for at in range(0, len(text) - length + 1, PIECE):
        hashes = core_hashes(np.frombuffer(text, np.uint8, min(PIECE + length - 1, len(text) - at), at), core)
        places = np.arange(len(hashes), dtype=np.uint64)
        low = np.uint64((1 << 21) - 1)
        anchors = (least_of((hashes & ~low) | places, length - core + 1) & low).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        found.append([first + at, np.diff(first, append=len(anchors)), anchors[first] + at, hashes[anchors[first]]])
    return tuple(np.concatenate(parts) for parts in zip(*found))


def equal_strings(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """A group number for each string of `length` bytes at `starts`, the same for equal strings.

    Multikey quicksort: strings are sorted by eight bytes, and only those that agree on them by the next eight.
    """
    tokens = np.ndarray(max(len(data) - 7, 0), ">u8", data, strides=(1,)).astype(np.uint64)
    group, open_ = np.zeros(len(starts), dtype=np.int64), np.arange(len(starts))
    used = 1
    for at in range(0, length, 8):
        key = tokens[starts[open_] + min(at, length - 8)]
        order = np.lexsort((key, group[open_]))
        open_, key = open_[order], key[order]
        old = group[open_]
        new = np.ones(len(open_), dtype=bool)
        new[1:] = (old[1:] != old[:-1]) | (key[1:] != key[:-1])
        number = np.cumsum(new) - 1
        group[open_] = used + number
        open_ = open_[np.bincount(number)[number] > 1]
        used += len(new)
        if not len(open_):
            break
    return group


def common_prefix(a: bytes, b: bytes) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


_PACKS = pa.schema([("pack", pa.string()), ("n_hashes", pa.int64()), ("hashes", pa.binary()), ("sizes", pa.list_(pa.int64())),
                    ("rows", pa.list_(pa.int64())), ("samples", pa.list_(pa.list_(pa.binary())))])
_SHARED = pa.schema([("row", pa.int64()), ("n", pa.int64()), ("flags", pa.binary())])
_AROUND = pa.schema([("range", pa.int64()), ("part", pa.int64()), ("row", pa.int64()), ("start", pa.int64()), ("n", pa.int64()),
                     ("lead", pa.int64()), ("around", pa.binary())])
_REPEATS = pa.schema([("row", pa.int64()), ("start", pa.int64()), ("n", pa.int64()), ("string", pa.binary())])
_REPEAT_TYPES = "row long, start long, n long, string binary"


def _shared_anchors(texts: DataFrame, length: int, core: int) -> tuple[DataFrame, DataFrame]:
    """Per row, which anchors have a core that the corpus repeats; and a sample of suffixes at anchors."""
    def look(batches):
        for row, text in rows(batches, "row", "text"):
            _, _, anchors, cores = anchored(text, length, core)
            some = anchors[(anchors + row) * 0x9E3779B1 % SAMPLED == 0].tolist()
            yield cores, (row, [text[a:a + length] for a in some])

    packs = stored(texts.mapInArrow(lambda b: batched(packed(look(b)), _PACKS, 1), "pack string, n_hashes long, hashes binary, "
                                    "sizes array<long>, rows array<long>, samples array<array<binary>>"), "anchors")

    def pick(batches):
        for hashes, sizes, flags, numbers in rows(batches, "hashes", "sizes", "flags", "rows"):
            found, at = unpack_flags(np.frombuffer(hashes, np.uint64), flags), 0
            for size, row in zip(sizes, numbers):
                if found[at:at + size].any():
                    yield row, int(found[at:at + size].sum()), np.packbits(found[at:at + size]).tobytes()
                at += size

    shared = with_flags(packs.drop("samples")).mapInArrow(lambda b: batched(pick(b), _SHARED), "row long, n long, flags binary")
    return stored(shared, "shared-anchors"), packs.select(F.explode(F.flatten("samples")).alias("suffix"))


def _splitters(sample: DataFrame, ranges: int) -> list[bytes]:
    """Suffixes that cut the sample into `ranges` equal parts.  About 20 suffixes a range reach the driver."""
    share = min(1.0, 20 * ranges / max(sample.count(), 1))
    found = sorted(bytes(r[0]) for r in sample.sample(share, 1).collect())
    return sorted({found[i * len(found) // ranges] for i in range(1, ranges)}) if found else []


def repeated_strings(texts: DataFrame, length: int = LENGTH, core: int = CORE) -> DataFrame:
    """(row, start, n): strings of `length` bytes at `n` starts from `start` on that also start earlier.

    `texts` has a unique number `row`, whose order is that of the corpus, and `text` as bytes.
    """
    shared, sample = _shared_anchors(texts, length, core)
    total = shared.agg(F.sum("n")).first()[0] or 0
    wanted = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // RANGE_SUFFIXES))
    splitters = _splitters(sample, min(wanted, RANGES))
    parts = -(-wanted // RANGES)

    def around(batches):
        sent = {}
        for row, text, flags in rows(batches, "row", "text", "flags"):
            starts, counts, anchors, cores = anchored(text, length, core)
            held = np.flatnonzero(np.unpackbits(np.frombuffer(flags, np.uint8), count=len(starts)))
            if len(sent) > REMEMBERED:
                sent.clear()
            for start, n, anchor, hashed in zip(*(a[held].tolist() for a in (starts, counts, anchors, cores))):
                held_text = text[start:start + n + length - 1]
                key = xxhash.xxh3_128_digest(held_text)
                if sent.get(key, (row, start)) < (row, start):
                    yield row % (len(splitters) + 1), 0, row, start, n, 0, None
                else:
                    sent[key] = (row, start)
                    dealt = bisect.bisect_right(splitters, text[anchor:anchor + length])
                    yield dealt, hashed % parts, row, start, n, anchor - start, held_text

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("row", "ascending"), ("start", "ascending")])
        row, start, n, lead = (np.array(group.column(c), dtype=np.int64) for c in ("row", "start", "n", "lead"))
        texts_around, number = group.column("around").to_pylist(), group.column("range")[0].as_py()
        first: dict[bytes, int] = {}
        for i, held in enumerate(texts_around):
            if held is not None:
                first.setdefault(held, i)
        again = np.ones(len(row), dtype=bool)
        again[list(first.values())] = False
        found = [(row[again], start[again], n[again], np.full(again.sum(), None))]
        edges = splitters[max(number - 1, 0):number + 1]
        cores = Counter(t[lead[i]:lead[i] + core] for t, i in first.items())
        beyond = {i: max((common_prefix(t[lead[i]:], e) for e in edges), default=0) for t, i in first.items()}
        held = np.array([i for t, i in first.items() if cores[t[lead[i]:lead[i] + core]] > 1 or beyond[i] >= core], dtype=np.int64)
        if len(held):
            found += _sorted_repeats(texts_around, held, row, start, n, lead, np.array([beyond[i] for i in held.tolist()]), length)
        columns = [np.concatenate(c) for c in zip(*found)]
        return pa.table([pa.array(c, t) for c, t in zip(columns, _REPEATS.types)], schema=_REPEATS)

    suffixes = texts.join(shared, "row").mapInArrow(
        lambda b: batched(around(b), _AROUND, 4096), "range long, part long, row long, start long, n long, lead long, around binary")
    found = stored(suffixes.groupBy("range", "part").applyInArrow(compare, _REPEAT_TYPES), "repeats")
    earlier = Window.partitionBy("string").orderBy("row", "start")
    across = found.where("string IS NOT NULL").withColumn("place", F.row_number().over(earlier)).where("place > 1")
    return found.where("string IS NULL").select("row", "start", "n").unionAll(across.select("row", "start", "n"))


def _sorted_repeats(around: list, held: np.ndarray, row: np.ndarray, start: np.ndarray, n: np.ndarray, lead: np.ndarray,
                    beyond: np.ndarray, length: int) -> list[tuple]:
    """Repeats among the strings around the anchors `held`, which stand in the order of the corpus.

    A string whose part behind the anchor is no longer than `beyond` may also stand in other ranges; the first
    of each such string is returned with its text.
    """
    data = b"".join([around[i] for i in held.tolist()])
    sizes = n[held]
    owner = np.repeat(np.arange(len(held)), sizes)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    places = np.repeat(np.cumsum(sizes + length - 1) - sizes - length + 1, sizes) + offset
    group = equal_strings(data, places, length)
    _, first = np.unique(group, return_index=True)
    again = np.ones(len(group), dtype=bool)
    again[first] = False
    runs = np.flatnonzero(again & ~(np.append(False, again[:-1]) & (offset > 0)))
    ends = np.flatnonzero(again & ~np.append(again[1:] & (offset[1:] > 0), False))
    inside = (row[held][owner[runs]], start[held][owner[runs]] + offset[runs], ends - runs + 1, np.full(len(runs), None))
    open_ = np.flatnonzero(~again & (length - lead[held][owner] + offset <= beyond[owner]))
    strings = np.array([data[p:p + length] for p in places[open_].tolist()] + [None], dtype=object)[:-1]
    return [inside, (row[held][owner[open_]], start[held][owner[open_]] + offset[open_], np.ones(len(open_), np.int64), strings)]


_KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                   ("kept_sha256", pa.string()), ("kept", pa.binary())])


def without_repeated_strings(docs: DataFrame, length: int = LENGTH, core: int = CORE) -> DataFrame:
    """Drop each byte of a text that lies in a string of `length` bytes which also starts earlier in the corpus.

    Earlier is a smaller doc_id, or the same text further ahead.  Strings are judged on the input and never cross texts.
    Null texts are empty.  Rows with a null doc_id come first, and those that repeat one stand in the order
    of their texts.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept_sha256 and `kept`, the bytes
    that stay, or null where all do.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    if texts.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        texts = texts.withColumn("row", F.col("doc_id"))
    else:
        texts = stored(texts.orderBy("doc_id", "text").withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
    repeats = repeated_strings(texts.select("row", "text"), length, core).groupBy("row").agg(
        F.collect_list("start").alias("starts"), F.collect_list("n").alias("counts"))

    def cut(batches):
        for doc_id, text, starts, counts in rows(batches, "doc_id", "text", "starts", "counts"):
            edges = np.zeros(len(text) + 1, dtype=np.int64)
            if starts:
                np.add.at(edges, np.array(starts), 1)
                np.subtract.at(edges, np.array(starts) + np.array(counts) + length - 1, 1)
            gone = np.cumsum(edges[:-1]) > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if starts else text
            spans = gone.sum() - (gone[1:] & gone[:-1]).sum()
            yield (doc_id, len(text), len(text) - len(kept), int(spans), hashlib.sha256(kept).hexdigest(),
                   kept if starts else None)

    return texts.join(repeats, "row", "left").mapInArrow(
        lambda b: batched(cut(b), _KEPT, 256),
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document after removing strings of 100 bytes or more that stand earlier in the corpus."""
    return without_repeated_strings(table(spark, data_dir, "documents")).drop("kept")
