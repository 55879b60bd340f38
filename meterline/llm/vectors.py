"""Nearest neighbours by one-bit codes of randomly rotated vectors.

A vector is centred, scaled to length one, padded with zeros and rotated at random; the signs of the result are its
code. The share of the vector that its code keeps corrects the inner product of the code with a rotated query, and
the error of that estimate is bounded with high probability. Only vectors whose bound could place them among a
query's nearest have their exact distance computed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.common import BROADCAST_BYTES, keep, map_batches

# Code bits per component: more bits tighten the bound.
BITS_PER_COMPONENT = 4
# Standard deviations of the estimate that the bound allows for.
DEVIATIONS = 3.0
# Bits per component of a rotated query.
QUERY_BITS = 3
# Vectors per block, rows of a block that are estimated together, and pairs whose exact distance is computed together.
BLOCK, TILE, PAIRS = 2048, 256, 16384

CODES = "vec_id long, embedding array<float>, code binary, norm double, kept double"


@functools.lru_cache(maxsize=4)
def rotation(size: int, bits: int) -> np.ndarray:
    """Columns of a random orthogonal matrix that turn ``size`` components, padded with zeros, into ``bits``."""
    q, r = np.linalg.qr(np.random.default_rng(7).standard_normal((bits, bits)))
    return (q * np.sign(np.diag(r)))[:, :size].T.astype(np.float32)


def _usable(batch: pa.RecordBatch, size: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the rows that have ``size`` finite components, not all zero."""
    column = batch.column("embedding")
    rows = [(i, v) for i, v in zip(batch.column("vec_id").to_pylist(), column.to_pylist(), strict=True)
            if i is not None and v and (size is None or len(v) == size) and None not in v]
    if not rows:
        return np.zeros(0, dtype=np.int64), np.zeros((0, size or 0))
    ids, vectors = np.array([i for i, _ in rows], dtype=np.int64), np.array([v for _, v in rows], dtype=np.float64)
    good = np.isfinite(vectors).all(axis=1) & (vectors != 0).any(axis=1)
    return ids[good], vectors[good]


def _sums(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _usable(batch, size)[1]
            yield pa.RecordBatch.from_pydict({"component": np.arange(size), "total": vectors.sum(axis=0) if len(vectors) else np.zeros(size),
                                              "vectors": np.full(size, len(vectors))})

    return run


def _encode(center: np.ndarray, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(len(center), bits)
        for batch in batches:
            ids, vectors = _usable(batch, len(center))
            apart = vectors - center
            norms = np.sqrt((apart**2).sum(axis=1))
            turned = (apart / np.maximum(norms, 1e-30)[:, None]).astype(np.float32) @ turn
            kept = np.abs(turned).sum(axis=1) / np.sqrt(bits)
            yield pa.RecordBatch.from_arrays([
                pa.array(ids), pa.array(list(vectors.astype(np.float32)), pa.list_(pa.float32())),
                pa.array([c.tobytes() for c in np.packbits(turned > 0, axis=1)], pa.binary()), pa.array(norms),
                pa.array(kept.astype(np.float64))], names=["vec_id", "embedding", "code", "norm", "kept"])

    return run


def build_index(embeddings: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes and correction numbers of all usable vectors, as a written table, and the centre they refer to.

    Vectors have as many components as most rows have; others, and null, zero or non-finite ones, take no part.
    """
    embeddings = embeddings.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
    sizes = embeddings.where("size(embedding) > 0").groupBy(F.size("embedding").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 1
    sums = map_batches(embeddings, _sums(size), "component long, total double, vectors long")
    center = np.zeros(size)
    for row in sums.groupBy("component").agg((F.sum("total") / F.greatest(F.sum("vectors"), F.lit(1))).alias("mean")).collect():
        center[row["component"]] = row["mean"]
    bits = -(-size * BITS_PER_COMPONENT // 64) * 64
    return keep(map_batches(embeddings, _encode(center, bits), CODES), "vector_codes"), center


def best(query: np.ndarray, ids: np.ndarray, distance: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` nearest entries, ties to the smaller id, ordered by query and rank."""
    order = np.lexsort((ids, distance, query))
    ordered = query[order]
    first = np.searchsorted(ordered, ordered)
    return order[np.arange(len(order)) - first < k]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows in blocks, each written as one value."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            yield pa.RecordBatch.from_pydict({"rows": pa.array([batch.slice(start, BLOCK).serialize().to_pybytes()], pa.binary())})


ROWS = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32())), ("code", pa.binary()), ("norm", pa.float64()), ("kept", pa.float64())])


class _Block:
    """The rows of one block as arrays."""

    def __init__(self, rows: bytes):
        batch = pa.ipc.read_record_batch(pa.py_buffer(rows), ROWS)
        self.ids, self.norms, self.kept = (batch.column(c).to_numpy() for c in ("vec_id", "norm", "kept"))
        self.vectors = batch.column("embedding").flatten().to_numpy().reshape(len(self.ids), -1).astype(np.float64)
        self.codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), dtype=np.uint64).reshape(len(self.ids), -1)


class _Queries(_Block):
    """A block of queries and the nearest vectors found for them so far.

    A query's rotated components are rounded to ``2 ** QUERY_BITS`` levels and cut into bit planes, so that its inner product
    with a code is a weighted count of common bits.
    """

    def __init__(self, rows: bytes, center: np.ndarray, k: int):
        super().__init__(rows)
        bits = self.codes.shape[1] * 64
        turned = ((self.vectors - center) / np.maximum(self.norms, 1e-30)[:, None]).astype(np.float32) @ rotation(len(center), bits)
        self.low, self.step = turned.min(axis=1), np.maximum(np.ptp(turned, axis=1), 1e-30) / (2**QUERY_BITS - 1)
        levels = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.uint8)
        self.total = self.low * bits + self.step * levels.sum(axis=1)
        self.planes = [np.packbits(levels >> j & 1, axis=1).view(np.uint64).T.copy() for j in range(QUERY_BITS)]
        self.k, self.limit = k, np.full(len(self.ids), np.inf)
        self.found = (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))

    def bounds(self, block: _Block, rows: slice) -> tuple[np.ndarray, np.ndarray]:
        """Estimated squared distances of some rows of a block to all queries, and how far off they may be."""
        codes = block.codes[rows]
        # The largest weighted count has QUERY_BITS bits more than the length of a code.
        common = np.zeros((len(codes), len(self.ids)), dtype=np.uint16 if codes.shape[1] * 64 << QUERY_BITS <= 1 << 16 else np.uint32)
        both, ones = np.empty(common.shape, dtype=np.uint64), np.empty(common.shape, dtype=np.uint8)
        for plane in reversed(self.planes):
            common <<= 1
            for word in range(codes.shape[1]):
                np.bitwise_and(codes[:, word, None], plane[word], out=both)
                common += np.bitwise_count(both, out=ones)
        bits = codes.shape[1] * 64
        kept = np.maximum(block.kept[rows], 1e-6).astype(np.float32)[:, None]
        inner = np.bitwise_count(codes).sum(axis=1, dtype=np.float32)[:, None] * self.low + common * self.step.astype(np.float32)
        cosine = (2 * inner - self.total.astype(np.float32)) / (kept * np.float32(np.sqrt(bits)))
        error = DEVIATIONS * np.sqrt(np.maximum(1 - kept**2, 0) / (bits - 1) + self.step.max() ** 2 / 12) / kept + 1e-5
        norm, norms = block.norms[rows].astype(np.float32)[:, None], self.norms.astype(np.float32)
        scale = 2 * norm * norms
        return norm**2 + norms**2 - scale * cosine, scale * error

    def search(self, block: _Block) -> None:
        """Look for nearer vectors in a block: only those that may be near enough have their distance computed."""
        for start in range(0, len(block.ids), TILE):
            tile = slice(start, start + TILE)
            about, error = self.bounds(block, tile)
            if len(about) > self.k and np.isinf(self.limit).any():
                self.limit = np.minimum(self.limit, np.partition(about + error, self.k, axis=0)[self.k] * (1 + 1e-5) + 1e-12)
            row, query = np.nonzero(about - error <= (self.limit * (1 + 1e-5) + 1e-12).astype(np.float32))
            row += start
            other = block.ids[row] != self.ids[query]
            row, query = row[other], query[other]
            distance = np.concatenate([np.sqrt(((block.vectors[row[i : i + PAIRS]] - self.vectors[query[i : i + PAIRS]]) ** 2).sum(axis=1))
                                       for i in range(0, max(1, len(row)), PAIRS)])
            found = tuple(np.concatenate(x) for x in zip(self.found, (query, block.ids[row], distance), strict=True))
            top = best(*found, self.k)
            self.found = tuple(x[top] for x in found)
            counts = np.bincount(self.found[0], minlength=len(self.ids))
            full = counts == self.k
            self.limit[full] = np.minimum(self.limit[full], self.found[2][np.cumsum(counts)[full] - 1] ** 2)


def _search(center: np.ndarray, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task meets one block of queries, or all if they are few.
        queries: dict[bytes, _Queries] = {}
        for batch in batches:
            for asked, rows in zip(batch.column("queries"), batch.column("rows"), strict=True):
                asked = asked.as_py()
                if asked not in queries:
                    queries[asked] = _Queries(asked, center, k)
                queries[asked].search(_Block(rows.as_py()))
        for block in queries.values():
            query, ids, distance = block.found
            yield pa.RecordBatch.from_arrays([pa.array(block.ids[query]), pa.array(ids), pa.array(distance)],
                                             names=["query_id", "vec_id", "score"])

    return run


def nearest_neighbours(index: DataFrame, center: np.ndarray, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of each query by Euclidean distance, a query's own row left out.

    ``index`` and ``center`` come from ``build_index``; ``queries`` are rows of the index. Returns ``query_id``,
    ``rank`` (from 1, ties to the smaller id), ``vec_id`` and ``score``, the exact distance. With fewer candidates than
    ``k`` all are returned.

    Blocks of queries meet blocks of the index: every task gets all queries if these take at most ``BROADCAST_BYTES``, else
    one block of them, and one part of the index. A task returns its ``k`` best per query, so the result is combined from
    small rows.
    """
    count = queries.count()
    asked = map_batches(queries.select(index.columns).repartition(max(1, -(-count // BLOCK))), _blocks, "rows binary")
    # A row holds its components, their code and three numbers.
    small = count * (len(center) * (4 + BITS_PER_COMPONENT / 8) + 32) <= BROADCAST_BYTES
    asked = asked.withColumnRenamed("rows", "queries").hint("broadcast" if small else "shuffle_replicate_nl")
    pairs = asked.crossJoin(map_batches(index, _blocks, "rows binary"))
    found = map_batches(pairs, _search(center, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
