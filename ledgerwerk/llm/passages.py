"""Remove passages that a corpus repeats, by windows of words that double in length.

Short windows are checked first, and only where one is repeated is a window of twice the
length checked, up to the length asked for.  At each level below the last, one window stands for
its neighbourhood: every long window contains the short window with the smallest hash among
those inside it, so equal long windows agree on it, and a tenth of the windows need checking.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwerk.llm.repeats import packed, unpack_flags, with_flags
from ledgerwerk.llm.store import stored, table
from ledgerwerk.llm.words import WordHashes, batched, rows, window_hashes

WINDOW = 35


def doubling_lengths(window: int, shortest: int = 12) -> list[int]:
    """Window lengths from a short one up to `window`, each at most twice the one before."""
    lengths = [window]
    while lengths[0] > 2 * shortest - 1 or (len(lengths) == 1 and window > 1):
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def anchors(words: np.ndarray, starts: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of `length` words stand for the long windows at `starts`.

    Returns the hashes to check and how many consecutive starts each stands for.
    """
    hashes = window_hashes(words, length)
    if length == window:
        return hashes[starts], np.ones(len(starts), dtype=np.int64)
    frames = np.lib.stride_tricks.sliding_window_view(hashes, window - length + 1)
    chosen = starts + frames[starts].argmin(axis=1)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    return hashes[chosen[first]], np.diff(first, append=len(chosen))


_PACKS = pa.schema([("pack", pa.string()), ("n_hashes", pa.int64()), ("hashes", pa.binary()),
                    ("sizes", pa.list_(pa.int64())), ("doc_ids", pa.list_(pa.int64())),
                    ("texts", pa.list_(pa.binary())), ("starts", pa.list_(pa.binary())),
                    ("runs", pa.list_(pa.binary())), ("n_words", pa.list_(pa.int64())),
                    ("digests", pa.list_(pa.string()))])
_PACK_TYPES = ("pack string, n_hashes long, hashes binary, sizes array<long>, doc_ids array<long>, "
               "texts array<binary>, starts array<binary>, runs array<binary>, n_words array<long>, digests array<string>")


def _candidates(source: DataFrame, length: int, window: int, first: bool) -> DataFrame:
    """Packs of the hashes to check for the still possible window starts of `source` (doc_id, text[, starts])."""
    last, columns = length == window, source.columns

    def look(batches):
        hash_of = WordHashes()
        for doc_id, text, *known in rows(batches, *columns):
            words = (text or b"").split()
            starts = (np.arange(max(len(words) - window + 1, 0)) if first
                      else np.frombuffer(known[0], np.uint32).astype(np.int64))
            found, runs = (anchors(hash_of.of(words), starts, length, window) if len(starts)
                           else (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
            yield found, (doc_id, b" ".join(words) if last else None,
                          None if first and not last else starts.astype(np.uint32).tobytes(), runs.astype(np.uint32).tobytes(),
                          len(words), hashlib.sha256(b" ".join(words)).hexdigest() if first else None)

    return stored(source.mapInArrow(lambda b: batched(packed(look(b)), _PACKS, 1), _PACK_TYPES), "passage-windows")


def _documents(pack: tuple):
    """A flagged pack's documents with their windows' flags."""
    hashes, sizes, flags, *lists = pack
    found, at = unpack_flags(np.frombuffer(hashes, np.uint64), flags), 0
    for size, *values in zip(sizes, *lists):
        yield found[at:at + size], *values
        at += size


_ALIVE = pa.schema([("doc_id", pa.int64()), ("starts", pa.binary())])


def _alive(packs: DataFrame) -> DataFrame:
    """Per document, the window starts that survive; documents without any are left out."""
    def pick(batches):
        for pack in rows(batches, "hashes", "sizes", "flags", "doc_ids", "starts", "runs"):
            for found, doc_id, starts, runs in _documents(pack):
                if found.any():
                    alive = np.repeat(found, np.frombuffer(runs, np.uint32))
                    before = np.arange(len(alive)) if starts is None else np.frombuffer(starts, np.uint32)
                    yield doc_id, before[alive].astype(np.uint32).tobytes()

    kept = with_flags(packs.select("pack", "n_hashes", "hashes", "sizes", "doc_ids", "starts", "runs"))
    return kept.mapInArrow(lambda b: batched(pick(b), _ALIVE), "doc_id long, starts binary")


_KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                   ("kept_sha256", pa.string()), ("kept", pa.binary())])
_KEPT_TYPES = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept binary"


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drop each word that lies in a run of `window` words that also starts elsewhere in the corpus.

    Windows are judged on the input, so every copy of a passage goes, also within one document.
    Returns doc_id, n_words, n_removed, kept_sha256 (of the kept words joined by one space) and
    `kept`, those words themselves where some were removed and null where the text keeps them all.
    Words stand between ASCII white space; null and short texts lose nothing.  doc_id must be unique.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    source, lengths = texts, doubling_lengths(window)
    every = None
    for length in lengths:
        packs = _candidates(source, length, window, first=every is None)
        every = packs if every is None else every
        if length != window:
            source = texts.join(_alive(packs), "doc_id")

    def cut(batches):
        for pack in rows(batches, "hashes", "sizes", "flags", "doc_ids", "texts", "starts", "n_words"):
            for found, doc_id, text, starts, n_words in _documents(pack):
                places = np.frombuffer(starts, np.uint32)[found].astype(np.int64)
                edges = np.zeros(n_words + 1, dtype=np.int64)
                np.add.at(edges, places, 1)
                np.subtract.at(edges, places + window, 1)
                covered = np.cumsum(edges[:-1]) > 0
                words = text.split(b" ")
                kept = b" ".join([words[i] for i in np.flatnonzero(~covered).tolist()])
                yield (doc_id, n_words, int(covered.sum()), hashlib.sha256(kept).hexdigest(),
                       kept if len(places) else None)

    columns = ["pack", "n_hashes", "hashes", "sizes", "doc_ids", "texts", "starts", "n_words"]
    changed = with_flags(packs.select(columns)).mapInArrow(lambda b: batched(cut(b), _KEPT, 256), _KEPT_TYPES)
    whole = every.select(F.explode(F.arrays_zip("doc_ids", "n_words", "digests")).alias("d")).select(
        F.col("d.doc_ids").alias("doc_id"), F.col("d.n_words").alias("n_words"), F.col("d.digests").alias("digest"))
    both = whole.join(changed.drop("n_words"), "doc_id", "left")
    return both.select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                       F.coalesce("kept_sha256", "digest").alias("kept_sha256"), "kept")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document after removing passages of 35 words or more that occur more than once."""
    return without_repeats(table(spark, data_dir, "documents")).drop("kept")
