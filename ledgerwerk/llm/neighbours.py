"""Nearest neighbours by one-bit codes of randomly rotated vectors, reranked exactly.

Vectors are grouped around centres that a bounded sample gives.  A vector less its centre is scaled to
length 1 and rotated at random; its code keeps one sign bit per dimension, its length, and how well the
signs represent it.  A query is rounded to a few bits per dimension, so that counting common bits of packed
words estimates their inner product, with a bound on its error.  Only vectors whose distance could, within
that bound, be among the nearest are compared exactly.

A query visits the groups nearest to it.  Their number follows from the sample: so many that nearly all true
neighbours of sampled vectors are found.  Large groups are cut into blocks, and their queries into shares, so
that no task holds more than one of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwerk.llm.store import stored, table

#: Standard deviations of the estimate's error that the bound allows for, and bits that a query keeps per dimension.
ERROR_WIDTH, QUERY_BITS = 3.0, 4
#: Vectors from which groups are found at most, sampled vectors per group, and sampled vectors that set the visits.
SAMPLE_ROWS, ROWS_PER_GROUP, TRIALS = 16_384, 128, 512
#: Share of the sampled vectors' neighbours that lie in the groups visited.
REACH = 0.98
#: Numbers in one block of vectors, in one share of queries, and in one exact comparison.
BLOCK_VALUES, SHARE_VALUES, STEP_VALUES = 4_000_000, 250_000, 8_000_000
SEED = 7


def rotation(dimensions: int) -> np.ndarray:
    """A random rotation, the same wherever it is made."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows with an id whose vector is not null, zero or partly null or not finite."""
    value = F.col("embedding")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & value.isNotNull() & F.coalesce(sound, F.lit(False)) & F.exists(value, lambda x: x != 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def squares(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two matrices, up to rounding."""
    return np.maximum((left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T, 0)


@dataclass
class Groups:
    """Centres of the groups, and how many of them a query visits."""

    centres: np.ndarray
    visits: int

    @classmethod
    def of(cls, sample: np.ndarray, k: int) -> Groups:
        """Groups of a sample of distinct vectors by a few rounds of moving each centre to the mean of its group."""
        rng = np.random.default_rng(SEED)
        centres = sample[rng.permutation(len(sample))[:-(-len(sample) // ROWS_PER_GROUP)]]
        for _ in range(8):
            own = squares(sample, centres).argmin(axis=1)
            n = np.bincount(own, minlength=len(centres))
            total = np.zeros_like(centres)
            np.add.at(total, own, sample)
            centres = np.where(n[:, None] > 0, total / np.maximum(n, 1)[:, None], centres)
        own = squares(sample, centres).argmin(axis=1)
        tried = rng.permutation(len(sample))[:TRIALS]
        apart = squares(sample[tried], sample)
        apart[np.arange(len(tried)), tried] = np.inf
        near = apart.argsort(axis=1)[:, :min(k, len(sample) - 1)]
        place = squares(sample[tried], centres).argsort(axis=1).argsort(axis=1)
        visited = np.sort(np.take_along_axis(place, own[near], axis=1), axis=None)
        return cls(centres, int(visited[int(REACH * (len(visited) - 1))]) + 1 if len(visited) else 1)


def _vector_type(vectors: DataFrame) -> str:
    return vectors.schema["embedding"].dataType.simpleString()


def one_bit_index(vectors: DataFrame, groups: Groups) -> DataFrame:
    """Every vector's nearest group and code: packed signs, length, and inner product of signs and vector."""
    centres = groups.centres

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(centres.shape[1])
        for batch in (b.slice(i, 2048) for b in batches for i in range(0, b.num_rows, 2048)):
            found = _matrix(batch.column(1))
            own = squares(found, centres).argmin(axis=1)
            found -= centres[own]
            length = np.linalg.norm(found, axis=1)
            turned = found @ turn / np.where(length > 0, length, 1)[:, None]
            codes = np.packbits(turned > 0, axis=1, bitorder="little")
            fit = np.abs(turned).sum(axis=1) / np.sqrt(centres.shape[1])
            yield pa.RecordBatch.from_arrays([
                pa.array(own, pa.int32()), batch.column(0).cast(pa.int64()), batch.column(1),
                pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(length), pa.array(np.where(fit > 0, fit, 1))],
                names=["group", "vec_id", "embedding", "code", "length", "fit"])

    return vectors.mapInArrow(encode, f"group int, vec_id long, embedding {_vector_type(vectors)}, code binary, "
                                      "length double, fit double")


def _words(codes: np.ndarray) -> np.ndarray:
    """Packed bits (last axis: bytes) as 64-bit words."""
    room = -codes.shape[-1] % 8
    return np.ascontiguousarray(np.pad(codes, [(0, 0)] * (codes.ndim - 1) + [(0, room)])).view(np.uint64)


class PackedVectors:
    """Vectors of one group with their codes, for estimating distances to many queries."""

    def __init__(self, codes: list[bytes], length: np.ndarray, fit: np.ndarray, dimensions: int):
        self.words = _words(np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1))
        self.ones = np.bitwise_count(self.words).sum(axis=1, dtype=np.int64)
        self.length, self.fit, self.dimensions = length, fit, dimensions
        self.error = np.sqrt(np.maximum(1 - fit**2, 0) / max(dimensions - 1, 1))

    def bounds(self, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest likely squared distance of every vector from rotated queries (less the group's centre)."""
        lengths = np.linalg.norm(turned, axis=1)
        unit = turned / np.where(lengths > 0, lengths, 1)[:, None]
        low = unit.min(axis=1)
        step = np.maximum((unit.max(axis=1) - low) / (2**QUERY_BITS - 1), 1e-30)
        levels = np.rint((unit - low[:, None]) / step[:, None]).astype(np.uint8)
        common = np.zeros((len(unit), len(self.words)), dtype=np.int64)
        for bit in range(QUERY_BITS):
            plane = _words(np.packbits(levels >> bit & 1, axis=1, bitorder="little"))
            for word in range(plane.shape[1]):
                common += np.bitwise_count(plane[:, word, None] & self.words[:, word]).astype(np.int64) << bit
        rounded = low[:, None] + step[:, None] * levels
        lost = np.linalg.norm(unit - rounded, axis=1) / np.sqrt(self.dimensions)
        signed = 2 * (low[:, None] * self.ones + step[:, None] * common) - rounded.sum(axis=1)[:, None]
        product = signed / (np.sqrt(self.dimensions) * self.fit)
        error = ERROR_WIDTH * (self.error + lost[:, None]) / self.fit
        base, scale = self.length**2 + lengths[:, None]**2, 2 * self.length * lengths[:, None]
        return base - scale * np.minimum(product + error, 1), base - scale * np.maximum(product - error, -1)


_NEAR = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _search(centres: np.ndarray, k: int):
    """A function that finds the k nearest vectors of one block for each query of one share."""
    dimensions = centres.shape[1]

    def search(key: tuple, block: pa.Table, share: pa.Table) -> pa.Table:
        if not block.num_rows or not share.num_rows:
            return _NEAR.empty_table()
        names, vectors = block.column("vec_id").to_numpy(), _matrix(block.column("embedding"))
        packed = PackedVectors(block.column("code").to_pylist(), block.column("length").to_numpy(),
                               block.column("fit").to_numpy(), dimensions)
        ids, queries = share.column("query_id").to_numpy(), _matrix(share.column("query"))
        turned = (queries - centres[key[0].as_py()]) @ rotation(dimensions)
        found, at_once = [], max(STEP_VALUES // dimensions // len(names), 1)
        for start in range(0, len(ids), at_once):
            part = slice(start, start + at_once)
            least, most = packed.bounds(turned[part])
            other = ids[part, None] != names
            most[~other] = np.inf
            limit = np.partition(most, k - 1, axis=1)[:, k - 1] if len(names) > k else np.full(len(most), np.inf)
            query, near = np.nonzero((least <= (limit * (1 + 1e-9) + 1e-12)[:, None]) & other)
            exact = np.sqrt(((vectors[near] - queries[part][query]) ** 2).sum(axis=1))
            order = np.lexsort((names[near], exact, query))
            query, near, exact = query[order], near[order], exact[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < k
            found.append((ids[part][query[best]], names[near[best]], exact[best]))
        return pa.table([np.concatenate(c) for c in zip(*found)], schema=_NEAR)

    return search


def _visits(queries: DataFrame, groups: Groups, sizes: np.ndarray, k: int) -> DataFrame:
    """A row for each group that a query visits: the nearest ones, and more while they hold too few vectors."""
    held = np.flatnonzero(sizes)
    centres, sizes, visits = groups.centres[held], sizes[held], groups.visits

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 512) for b in batches for i in range(0, b.num_rows, 512)):
            order = squares(_matrix(batch.column(1)), centres).argsort(axis=1)
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            query, place = np.nonzero((np.arange(len(held)) < visits) | (before <= k))
            yield pa.RecordBatch.from_arrays([
                pa.array(held[order[query, place]], pa.int32()), batch.column(0).cast(pa.int64()).take(pa.array(query)),
                batch.column(1).take(pa.array(query))], names=["group", "query_id", "query"])

    return queries.mapInArrow(visit, f"group int, query_id long, query {_vector_type(queries)}")


def _sizes(rows: DataFrame, groups: int) -> np.ndarray:
    sizes = np.zeros(groups, dtype=np.int64)
    for group, n in rows.groupBy("group").count().collect():
        sizes[group] = n
    return sizes


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's k nearest other vectors by Euclidean distance: query_id, rank, vec_id, score.

    Both inputs have vec_id and embedding.  Vectors that `usable` leaves out, or of another length than most
    of `vectors`, take no part.  Ties go to the smaller vec_id.  Rows that repeat a vec_id are candidates each;
    a query stands for all rows of its vec_id, by the smallest vector, and none of them is a candidate for it.
    """
    vectors = usable(vectors)
    common = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dimensions, total = common
    vectors = vectors.where(F.size("embedding") == dimensions)
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(2**40))
    sample = vectors.where(drawn <= min(2 * SAMPLE_ROWS / total, 1) * 2**40).orderBy(drawn).limit(SAMPLE_ROWS).toArrow()
    known = _matrix(sample.column("embedding")) if sample.num_rows else np.zeros((1, dimensions))
    groups = Groups.of(np.unique(known, axis=0), k)

    index = stored(one_bit_index(vectors, groups), "one-bit-index")
    sizes = _sizes(index, len(groups.centres))
    asked = usable(queries).where(F.size("embedding") == dimensions).groupBy("vec_id").agg(
        F.min("embedding").alias("embedding"))
    visits = stored(_visits(asked, groups, sizes, k), "neighbour-queries")
    shares = np.ceil(_sizes(visits, len(sizes)) * dimensions / SHARE_VALUES)
    blocks = np.ceil(sizes * dimensions / BLOCK_VALUES)
    # One row per group; their number is bounded by the sample.
    plan = F.broadcast(vectors.sparkSession.createDataFrame(
        [(g, int(blocks[g]), int(shares[g])) for g in np.flatnonzero(shares * blocks).tolist()],
        "group int, blocks int, shares int"))

    def dealt(rows: DataFrame, key: str, own: str, count: str, other: str, others: str) -> DataFrame:
        """`rows` under a number of their own, once for every part of the other side."""
        return rows.join(plan, "group").withColumn(own, F.pmod(F.xxhash64(key, F.lit(SEED)), count).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(others) - 1))).drop("blocks", "shares")

    near = dealt(index, "vec_id", "block", "blocks", "share", "shares").groupBy("group", "block", "share").cogroup(
        dealt(visits, "query_id", "share", "shares", "block", "blocks").groupBy("group", "block", "share")).applyInArrow(
        _search(groups.centres, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
