"""Words and word hashes of UTF-8 text, for Python tasks that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Entries a task keeps before it starts its word table anew; bounds memory at roughly 150 MB.
WORD_TABLE_LIMIT = 1_000_000


class WordHashes(dict):
    """64-bit hashes of byte strings, computed once per distinct word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_TABLE_LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def mix(left: np.ndarray, right: np.ndarray, salt: int) -> np.ndarray:
    """Hash of a pair of hashes; `salt` separates the uses."""
    x = left * np.uint64(0x9E3779B97F4A7C15) + np.bitwise_xor(right, np.uint64(salt * 0xD6E8FEB86659FD93 % 2**64))
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of `length` consecutive words, each made from the hashes of its two halves."""
    if len(words) < length:
        return words[:0]
    if length == 1:
        return words
    half = (length + 1) // 2
    part = window_hashes(words, half)
    shift = length - half
    return mix(part[: len(part) - shift], part[shift:], length)


def rows(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """The values of the named columns, row by row, decoding a few rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            piece = batch.slice(start, 512)
            yield from zip(*(piece.column(piece.schema.get_field_index(n)).to_pylist() for n in names))


def batched(records: Iterator[tuple], schema: pa.Schema, size: int = 1024) -> Iterator[pa.RecordBatch]:
    """Pack records into Arrow batches of up to `size` rows."""
    held: list[tuple] = []
    for record in records:
        held.append(record)
        if len(held) >= size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(held: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
