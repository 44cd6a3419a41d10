"""Find benchmark passages in documents, allowing a few edits.

Q-gram lemma: a passage of m bytes with at most k edits still shares m - q + 1 - k*q of its q-grams
with the original, all on neighbouring diagonals (place in the text less place in the passage).
Shared q-grams are counted in overlapping bands of diagonals; bands that reach the bound are
verified by alignment within the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwerk.llm.store import table
from ledgerwerk.llm.words import batched, rows

Q = 8
#: Edits allowed per byte of a passage.
EDIT_SHARE = 0.08
#: Bytes of passages that one pass over the documents looks for; more passages take more passes.
PASS_BYTES = 8_000_000
TEXT_BYTES = 1_000_000
_TABLE_BITS = 22


def grams(data: bytes) -> np.ndarray:
    """Every q-gram of `data` as a number."""
    return np.ndarray((max(len(data) - Q + 1, 0),), "<u8", data, strides=(1,)).copy()


def _slot(found: np.ndarray) -> np.ndarray:
    return (found * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)


def align(passage: bytes, text: bytes, width: int) -> tuple[int, int]:
    """(fewest edits, end in `text`) of `passage` along the first `width` diagonals of `text`."""
    letters = np.frombuffer(text.ljust(len(passage) + width, b"\0"), np.uint8)
    steps, cost = np.arange(width), np.zeros(width, dtype=np.int64)
    for i, letter in enumerate(passage):
        cost = np.minimum(cost + (letters[i:i + width] != letter), np.append(cost[1:], len(text)) + 1)
        cost = np.minimum.accumulate(cost - steps) + steps
    best = int(cost.argmin())
    return int(cost[best]), min(len(passage) + best, len(text))


class PassageFinder:
    """Passages with their q-grams indexed, for scanning many texts at once."""

    def __init__(self, passages: list[tuple[int, bytes]], edit_share: float):
        self.passages = passages
        self.edits = np.array([min(int(len(p) * edit_share), (len(p) - Q) // Q) for _, p in passages])
        lengths = np.array([len(p) for _, p in passages])
        self.need = lengths - Q + 1 - self.edits * Q
        found = [grams(p) for _, p in passages]
        owner = np.repeat(np.arange(len(passages)), [len(g) for g in found])
        place = np.concatenate([np.arange(len(g)) for g in found])
        every = np.concatenate(found)
        order = np.argsort(every, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.grams, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        self.known = np.zeros(2**_TABLE_BITS, dtype=bool)
        self.known[_slot(self.grams)] = True
        reach = lengths + self.edits
        self.window, self.reach = int(reach.min()), int(reach.max())
        self.dense = int(np.min(np.ceil(self.need / np.ceil(reach / self.window))))

    def hits(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Places and values of the q-grams of `data` that lie where enough passages' q-grams are close together."""
        found = grams(data)
        shared = self.known[_slot(found)]
        total = np.concatenate([[0], np.cumsum(shared, dtype=np.int32)])
        window = min(self.window, len(found))
        full = np.flatnonzero(total[window:] - total[:-window] >= self.dense) if window else np.zeros(0, np.int64)
        edges = np.zeros(len(found) + 1, dtype=np.int32)
        np.add.at(edges, np.maximum(full - self.reach, 0), 1)
        np.subtract.at(edges, np.minimum(full + window + self.reach, len(found)), 1)
        places = np.flatnonzero(shared & (np.cumsum(edges[:-1]) > 0))
        return places, found[places]

    def regions(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """(passage number, first and last diagonal) of every band that reaches its passage's bound."""
        places, values = self.hits(data)
        at = np.minimum(np.searchsorted(self.grams, values), len(self.grams) - 1)
        same = self.grams[at] == values
        places, at = places[same], at[same]
        times = self.count[at]
        ends = np.cumsum(times)
        entry = np.repeat(self.first[at] - ends + times, times) + np.arange(ends[-1] if len(ends) else 0)
        owner, diagonal = self.owner[entry], np.repeat(places, times) - self.place[entry] + self.reach
        step = self.edits[owner] + 1
        for shift in (0, 1):
            band = (diagonal + shift * step) // (2 * step)
            key, index, n = np.unique(owner * np.int64(2**40) + band, return_index=True, return_counts=True)
            full = n >= self.need[owner[index]]
            for number, low, wide in zip(owner[index][full].tolist(), key[full].tolist(), step[index][full].tolist()):
                start = (low % 2**40) * 2 * wide - shift * wide - self.reach
                yield number, start, start + 2 * wide

    def find(self, texts: list[tuple[int, bytes]]) -> Iterator[tuple[int, int, int, int, int]]:
        """(doc_id, item_id, start, end, edits) of every passage found, in bytes of the text."""
        data = (b"\0" * Q).join(t for _, t in texts)
        starts = np.cumsum([0, *(len(t) + Q for _, t in texts)])
        seen = set()
        for number, low, high in self.regions(data):
            item, passage = self.passages[number]
            edits = int(self.edits[number])
            doc = max(int(np.searchsorted(starts, max(low + len(passage) // 2, 0), "right")) - 1, 0)
            if doc >= len(texts):
                continue
            doc_id, text = texts[doc]
            from_, width = low - edits - int(starts[doc]), high - low + 2 * edits + 1
            part = b"\0" * -from_ + text[max(from_, 0):max(from_ + width + len(passage), 0)]
            at = part.find(passage)
            if at >= 0:
                cost, begin, end = 0, from_ + at, from_ + at + len(passage)
            else:
                cost, stop = align(passage, part, width)
                if cost > edits:
                    continue
                _, back = align(passage[::-1], part[:stop][::-1], 2 * edits + 1)
                begin, end = max(from_ + stop - back, 0), min(from_ + stop, len(text))
            if (doc, number, begin) not in seen:
                seen.add((doc, number, begin))
                yield doc_id, item, begin, end, cost


_FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()),
                    ("edits", pa.int64())])
_FOUND_TYPES = "doc_id long, item_id long, start long, end long, edits long"


def _passes(items: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    held, size = [], 0
    for item_id, text in items.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        passage = bytes(text or b"").lower().strip()
        if len(passage) >= Q:
            held.append((item_id, passage))
            size += len(passage)
        if size >= PASS_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def benchmark_passages(docs: DataFrame, items: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """Every place where a document holds an item's whole text with at most `edit_share` edits per byte.

    Returns doc_id, item_id, start and end (bytes of the UTF-8 text) and edits.  ASCII letter case is
    ignored.  Null texts and items shorter than 8 bytes match nothing.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")

    def scan(passages: list[tuple[int, bytes]]) -> DataFrame:
        def find(batches):
            finder, held, size = PassageFinder(passages, edit_share), [], 0
            for doc_id, text in rows(batches, "doc_id", "text"):
                held.append((doc_id, text.lower()))
                size += len(text)
                if size >= TEXT_BYTES:
                    yield from finder.find(held)
                    held, size = [], 0
            if held:
                yield from finder.find(held)

        return texts.mapInArrow(lambda b: batched(find(b), _FOUND), _FOUND_TYPES)

    found = [scan(p) for p in _passes(items)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], _FOUND_TYPES)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All benchmark passages found in the documents."""
    return benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
