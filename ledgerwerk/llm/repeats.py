"""Tell which hashes occur more than once in a whole corpus, at about 8 bytes of shuffle per hash.

Documents travel in packs: one row with the hashes of many documents side by side.  A pack
sends each hash to the bucket that owns its range, packed into one array per bucket, and gets
one bit per hash back.  A hash that half the corpus shares still arrives once per pack at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwerk.llm.words import batched, rows

#: Hashes that one bucket is meant to hold; their number follows from the corpus.
HASHES_PER_BUCKET = 1_000_000

_SENT = pa.schema([("bucket", pa.int64()), ("pack", pa.string()), ("hashes", pa.binary())])
_FLAGS = pa.schema([("pack", pa.string()), ("bucket", pa.int64()), ("n", pa.int64()), ("flags", pa.binary())])


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def with_flags(packs: DataFrame) -> DataFrame:
    """`packs` (pack, n_hashes, hashes, ...) with a column `flags`, which `unpack_flags` reads.

    `packs` is read several times, so store it first.  `hashes` are u64 bytes; equal hashes of one
    pack count as repeated too.
    """
    total = packs.agg(F.sum("n_hashes")).first()[0] or 0
    buckets = max(int(packs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // HASHES_PER_BUCKET))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for pack, data in rows(batches, "pack", "hashes"):
            hashes = np.sort(np.frombuffer(data, np.uint64))
            edges = np.searchsorted(bucket_of(hashes, buckets), np.arange(buckets + 1, dtype=np.uint64))
            for bucket in np.flatnonzero(np.diff(edges)).tolist():
                yield bucket, pack, hashes[edges[bucket]:edges[bucket + 1]].tobytes()

    def compare(group: pa.Table) -> pa.Table:
        parts = [np.frombuffer(h, np.uint64) for h in group.column("hashes").to_pylist()]
        together = np.sort(np.concatenate(parts))
        repeated = np.append(together[1:][together[1:] == together[:-1]], together[-1:])
        last_is_single = len(together) < 2 or together[-1] != together[-2]
        flags = []
        for part in parts:
            found = repeated[np.searchsorted(repeated, part)] == part
            if last_is_single:
                found &= part != together[-1]
            flags.append(np.packbits(found).tobytes())
        return pa.table([group.column("pack"), group.column("bucket"), pa.array(map(len, parts), pa.int64()),
                         pa.array(flags, pa.binary())], schema=_FLAGS)

    sent = packs.select("pack", "hashes").mapInArrow(lambda b: batched(send(b), _SENT, 256),
                                                     "bucket long, pack string, hashes binary")
    flags = sent.groupBy("bucket").applyInArrow(compare, "pack string, bucket long, n long, flags binary")
    gathered = flags.groupBy("pack").agg(F.sort_array(F.collect_list(F.struct("bucket", "n", "flags"))).alias("flags"))
    return packs.join(gathered, "pack", "left")


def unpack_flags(hashes: np.ndarray, flags: list[dict] | None) -> np.ndarray:
    """Whether each of a pack's hashes is repeated, in their own order.  Buckets follow the order of hashes."""
    found = np.zeros(len(hashes), dtype=bool)
    if flags:
        found[np.argsort(hashes)] = np.concatenate(
            [np.unpackbits(np.frombuffer(f["flags"], np.uint8), count=f["n"]) for f in flags]).astype(bool)
    return found


def packed(documents: Iterator[tuple[np.ndarray, tuple]], size: int = 500_000) -> Iterator[tuple]:
    """Gather (hashes, values) of documents into packs: name, n_hashes, hashes, hashes per document, *lists of values."""
    part, number, held, total = TaskContext.get().partitionId(), 0, [], 0
    for hashes, values in documents:
        held.append((hashes, values))
        total += len(hashes)
        if total >= size or len(held) >= 5_000:
            yield _pack(f"{part}-{number}", held, total)
            number, held, total = number + 1, [], 0
    if held:
        yield _pack(f"{part}-{number}", held, total)


def _pack(name: str, held: list, total: int) -> tuple:
    return (name, total, np.concatenate([h for h, _ in held]).astype(np.uint64).tobytes(), [len(h) for h, _ in held],
            *map(list, zip(*(v for _, v in held))))
