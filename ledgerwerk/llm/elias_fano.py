"""Elias-Fano coding of sorted whole numbers, with a sampled select structure."""

from __future__ import annotations

import struct

import numpy as np

#: One position is kept for every so many values; a lookup scans from the nearest one.
SAMPLE = 256
_HEAD = struct.Struct("<QQQBB")


class EliasFano:
    """Non-decreasing non-negative integers in about 2 + log2(largest / count) bits each.

    Each value is split: its `low_bits` low bits are stored as they are, and its high
    part as a run-length in `upper`, where value number i sets bit (high part + i).
    """

    def __init__(self, count: int, largest: int, low_bits: int, low: np.ndarray, upper: np.ndarray,
                 samples: np.ndarray):
        self.count, self.largest, self.low_bits = count, largest, low_bits
        self.low, self.upper, self.samples = low, upper, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.uint64)
        count, largest = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (largest // count).bit_length() - 1) if count else 0
        high = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        bits = np.zeros((int(high[-1]) if count else 0) + 1, dtype=np.uint8)
        bits[high] = 1
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8), bitorder="little")
        return cls(count, largest, low_bits, low, np.packbits(bits, bitorder="little"),
                   high[::SAMPLE].astype("<u8" if len(bits) > 2**32 else "<u4"))

    def __getitem__(self, index: int) -> int:
        """The value at `index`, without decoding the others."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        position, left = int(self.samples[index // SAMPLE]), index % SAMPLE
        while left:
            first = position + 1
            bits = np.unpackbits(self.upper[first // 8: first // 8 + 64], bitorder="little")[first % 8:]
            ones = np.flatnonzero(bits)
            step = min(left, len(ones))
            position = first + int(ones[step - 1]) if step else position + len(bits)
            left -= step
        value, start = position - index, index * self.low_bits
        piece = int.from_bytes(self.low[start // 8: (start + self.low_bits + 7) // 8].tobytes(), "little")
        return (value << self.low_bits) | ((piece >> (start % 8)) & ((1 << self.low_bits) - 1))

    def values(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.upper, bitorder="little")) - np.arange(self.count)
        bits = np.unpackbits(self.low, bitorder="little", count=self.count * self.low_bits)
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        low = (bits.reshape(self.count, self.low_bits).astype(np.uint64) * weights).sum(axis=1, dtype=np.uint64)
        return (high.astype(np.uint64) << np.uint64(self.low_bits)) | low

    def to_bytes(self) -> bytes:
        head = _HEAD.pack(self.count, self.largest, len(self.upper), self.low_bits, self.samples.dtype.itemsize)
        return b"".join((head, self.low.tobytes(), self.upper.tobytes(), self.samples.tobytes()))

    @classmethod
    def from_bytes(cls, data: memoryview) -> tuple[EliasFano, int]:
        """The coded numbers at the start of `data`, and the bytes they took."""
        count, largest, n_upper, low_bits, wide = _HEAD.unpack_from(data)
        at = _HEAD.size
        n_low, n_samples = (count * low_bits + 7) // 8, (count + SAMPLE - 1) // SAMPLE
        low = np.frombuffer(data, np.uint8, n_low, at)
        upper = np.frombuffer(data, np.uint8, n_upper, at + n_low)
        samples = np.frombuffer(data, f"<u{wide}", n_samples, at + n_low + n_upper)
        return cls(count, largest, low_bits, low, upper, samples), at + n_low + n_upper + n_samples * wide
