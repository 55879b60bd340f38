"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Scores are inner products. A further component gives all vectors of a tree the same length, so that close vectors have
close inner products with any anchor. Cover trees over these vectors hold, for every node and level, the distance to the
farthest vector below it. That bounds the inner products below the node, and a search leaves out nodes that lie outside its
window of scores or below what it has already found. What is left is scored exactly, in whole numbers.

The trees are a table with one row per vector. Blocks of searches meet every tree in some task; each task holds one block
and one tree at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.common import keep, map_batches
from meterline.llm.vectors import best

# Vectors of one tree, searches that travel together, and searches that go down a tree at once.
TREE = 2048
BLOCK = 16_384
STEP = 512
# Components whose signs bring similar vectors into the same tree.
SIGNS = 12

TREES = "tree long, place int, vec_id long, label long, vector array<long>, level int, parent int, reach array<double>"
_CELLS = ["cell", "kind", "tree", "place", "vec_id", "positive_id", "label", "vector", "low", "high", "level", "parent", "reach"]


class Tree(NamedTuple):
    """A cover tree, nodes in order of the level where they begin; a node is also its own child on all deeper levels.

    ``reach[i, l]`` is the distance from node i to the farthest vector below it on level l.
    """

    level: np.ndarray
    parent: np.ndarray
    reach: np.ndarray


def grow(vectors: np.ndarray) -> tuple[np.ndarray, Tree]:
    """Build the cover tree of some vectors of whole numbers. Returns their order in the tree, and the tree.

    On each level nodes are farther apart than its radius, which halves from level to level, and every vector lies within
    the radius of a node. Equal vectors become nodes on the last level.
    """
    squares = (vectors**2).sum(axis=1)
    longest = squares.max()
    points = np.column_stack([vectors, np.sqrt(longest - squares)])
    apart = np.sqrt(np.maximum(2 * longest - 2 * (points @ points.T), 0))
    count = len(vectors)
    level, parent = np.full(count, -1), np.zeros(count, dtype=np.int64)
    level[0], nearest, gap = 0, np.zeros(count, dtype=np.int64), apart[0].copy()
    radius, depth = gap.max(), 0
    while (level < 0).any():
        radius, depth = radius / 2, depth + 1
        above = nearest.copy()
        uncovered = np.flatnonzero((level < 0) & (gap > radius)) if radius >= 0.5 else np.zeros(0, dtype=np.int64)
        while len(uncovered):
            node = uncovered[0]
            level[node], parent[node] = depth, above[node]
            nearest[apart[node] < gap] = node
            gap = np.minimum(gap, apart[node])
            uncovered = uncovered[gap[uncovered] > radius]
        if radius < 0.5:
            rest = level < 0
            level[rest], parent[rest] = depth, above[rest]
    reach = np.zeros((count, level.max() + 1))
    node = np.arange(count)
    for depth in range(level.max(), -1, -1):
        node = np.where(level[node] > depth, parent[node], node)
        np.maximum.at(reach[:, depth], node, apart[node, np.arange(count)])
    order = np.argsort(level, kind="stable")
    place = np.empty(count, dtype=np.int64)
    place[order] = np.arange(count)
    return order, Tree(level[order], place[parent[order]], reach[order])


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of ``size`` whole numbers; shorter ones are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), size), dtype=np.int64)
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _runs(batches: Iterator[pa.RecordBatch], names: list[str], most: int | None = None) -> Iterator[pa.Table]:
    """Consecutive rows that agree in ``names``, as tables of at most ``most`` rows."""
    waiting, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(n).to_numpy(zero_copy_only=False) for n in names], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            key = tuple(keys[start])
            if waiting and key != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            last = key
            while start < end:
                room = end - start if most is None else min(end - start, most - sum(b.num_rows for b in waiting))
                waiting.append(batch.slice(start, room))
                start += room
                if most is not None and sum(b.num_rows for b in waiting) == most:
                    yield pa.Table.from_batches(waiting)
                    waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)


def _grow_trees(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, ["label"], TREE):
            order, tree = grow(_matrix(rows.column("vector"), size).astype(np.float64))
            rows = rows.take(pa.array(order)).combine_chunks()
            reach = [tree.reach[i, at:] for i, at in enumerate(tree.level)]
            # The smallest id names the tree.
            name = pc.min(rows.column("vec_id")).as_py()
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(order), name)), pa.array(np.arange(len(order), dtype=np.int32)),
                *[rows.column(n).chunk(0) for n in ("vec_id", "label", "vector")], pa.array(tree.level.astype(np.int32)),
                pa.array(tree.parent.astype(np.int32)), pa.array(reach, pa.list_(pa.float64()))],
                names=["tree", "place", "vec_id", "label", "vector", "level", "parent", "reach"])

    return run


def build_trees(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Cover trees over ``vec_id``, ``label`` and ``vector`` (whole numbers), as a written table, and the vectors' length.

    A tree holds vectors of one label, brought together by the signs of their first components. Rows with a null take no
    part. Of rows with the same id one counts, the smallest by label and vector. Shorter vectors count as filled up with zeros.
    """
    rows = vectors.where("vec_id is not null and label is not null and vector is not null and forall(vector, x -> x is not null)")
    rows = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"))).alias("row"))
    rows = keep(rows.select("vec_id", "row.*"), "whole_vectors")
    size = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 1)
    signs = F.transform(F.slice("vector", 1, SIGNS), lambda x: x > 0)
    rows = rows.withColumn("near", signs).repartitionByRange("label", "near", "vec_id").sortWithinPartitions("label", "near", "vec_id")
    return keep(map_batches(rows.drop("near"), _grow_trees(size), TREES), "cover_trees"), size


class _Found(NamedTuple):
    """The best rows of each search so far: search, id and score."""

    search: np.ndarray
    ids: np.ndarray
    score: np.ndarray


_NOTHING = _Found(*(np.zeros(0, dtype=np.int64) for _ in range(3)))


class _Block:
    """A block of searches with what they have found."""

    def __init__(self, rows: pa.Table, size: int, k: int):
        self.ids, self.positive, self.label, self.low, self.high = (
            rows.column(n).to_numpy() for n in ("vec_id", "positive_id", "label", "low", "high"))
        self.vectors, self.k, self.found = _matrix(rows.column("vector"), size), k, _NOTHING
        # The score and id that a row has to beat.
        self.bar, self.bar_id = self.low.copy(), np.full(len(self.ids), np.iinfo(np.int64).max)

    def descend(self, some: np.ndarray, tree: Tree, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a search and a vector that the bounds leave over, for some searches."""
        # Searches of one anchor differ in their windows alone and share the products.
        _, first, anchor = np.unique(self.ids[some], return_index=True, return_inverse=True)
        asked = self.vectors[some[first]].astype(np.float64)
        length = np.sqrt((asked**2).sum(axis=1))
        slack = 0.5 + 1e-6 * length * np.sqrt((vectors**2).sum(axis=1).max())
        product = np.zeros((len(asked), len(vectors)))
        alive = np.ones((len(some), len(vectors)), dtype=bool)
        ends = np.searchsorted(tree.level, np.arange(tree.level[-1] + 1), side="right")
        low, high = self.bar[some, None] - slack[anchor, None], self.high[some, None] + slack[anchor, None]
        start = 0
        for depth, end in enumerate(ends):
            if start:
                alive[:, start:end] = alive[:, tree.parent[start:end]]
            new = start + np.flatnonzero(alive[:, start:end].any(axis=0))
            product[:, new] = asked @ vectors[new].T
            here = product[anchor, :end]
            spread = length[anchor, None] * tree.reach[:end, depth]
            alive[:, :end] &= (here + spread >= low) & (here - spread <= high)
            start = end
        # Best first: the leaves with the highest products raise the bar for all others. One of them may be the anchor.
        leaves = np.where(alive & (product[anchor] <= self.high[some, None] - slack[anchor, None]), product[anchor], -np.inf)
        if leaves.shape[1] > self.k:
            bar = np.partition(leaves, -self.k - 1, axis=1)[:, -self.k - 1]
            alive &= product[anchor] >= (bar - 2 * slack[anchor])[:, None]
        search, node = np.nonzero(alive)
        return some[search], node

    def visit(self, rows: pa.Table, same_label: bool) -> None:
        """Search one tree."""
        level, parent, ids = (rows.column(n).to_numpy() for n in ("level", "parent", "vec_id"))
        reach = np.zeros((len(level), int(level[-1]) + 1))
        for i, known in enumerate(rows.column("reach").to_pylist()):
            reach[i, level[i]:] = known
        tree, exact = Tree(level, parent, reach), _matrix(rows.column("vector"), self.vectors.shape[1])
        vectors = exact.astype(np.float64)
        searches = np.flatnonzero((self.label == rows.column("label")[0].as_py()) == same_label)
        for at in range(0, len(searches), STEP):
            search, node = self.descend(searches[at : at + STEP], tree, vectors)
            parts = [_NOTHING]
            for i in range(0, len(search), 1 << 16):
                s, n = search[i : i + (1 << 16)], node[i : i + (1 << 16)]
                score = np.einsum("ij,ij->i", self.vectors[s], exact[n])
                good = (score >= self.low[s]) & (score <= self.high[s]) & (ids[n] != self.ids[s])
                good &= (score > self.bar[s]) | (score == self.bar[s]) & (ids[n] < self.bar_id[s])
                parts.append(_Found(s[good], ids[n[good]], score[good]))
            fresh = _Found(*map(np.concatenate, zip(*parts, strict=True)))
            if len(fresh.search):
                self.add(fresh)

    def add(self, fresh: _Found) -> None:
        found = _Found(*(np.concatenate(x) for x in zip(self.found, fresh, strict=True)))
        top = best(found.search, found.ids, -found.score, self.k)
        self.found = found = _Found(*(x[top] for x in found))
        counts = np.bincount(found.search, minlength=len(self.ids))
        full = np.flatnonzero(counts == self.k)
        last = np.cumsum(counts)[full] - 1
        self.bar[full], self.bar_id[full] = found.score[last], found.ids[last]

    def result(self) -> pa.RecordBatch:
        s = self.found.search
        return pa.RecordBatch.from_pydict({"anchor_id": self.ids[s], "positive_id": self.positive[s], "vec_id": self.found.ids,
                                           "score": self.found.score})


def _search(size: int, k: int, same_label: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for rows in _runs(batches, ["cell", "kind", "tree"]):
            if rows.column("kind")[0].as_py() == 0:
                if block is not None:
                    yield block.result()
                block, cell = _Block(rows, size, k), rows.column("cell")[0].as_py()
            elif block is not None and cell == rows.column("cell")[0].as_py():
                block.visit(rows, same_label)
        if block is not None:
            yield block.result()

    return run


def _best_rows(trees: DataFrame, size: int, searches: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For each search the ``k`` rows with the highest score from ``low`` to ``high``, ties to the smaller id, with ``rank``.

    ``searches`` has ``vec_id``, ``positive_id``, ``label``, ``vector``, ``low`` and ``high``. They are dealt into blocks and the
    trees into groups, and every block meets every group in a task of its own. Each group returns at most ``k`` rows per search.
    """
    blocks = max(1, -(-searches.count() // BLOCK))
    groups = max(1, -(-trees.sparkSession.sparkContext.defaultParallelism // blocks))
    block, group = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("tree"), F.lit(groups))
    asked = searches.withColumns({"cell": F.explode(F.sequence(block * groups, block * groups + (groups - 1))), "kind": F.lit(0), "tree": F.lit(0)})
    offered = trees.withColumns({"cell": F.explode(F.sequence(group, group + (blocks - 1) * groups, F.lit(groups))), "kind": F.lit(1)})
    both = asked.unionByName(offered, allowMissingColumns=True).select(_CELLS)
    both = both.repartitionByRange(blocks * groups, "cell").sortWithinPartitions("cell", "kind", "tree", "place")
    found = map_batches(both, _search(size, k, same_label), "anchor_id long, positive_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80) -> DataFrame:
    """Hard negatives of the rows for which ``is_anchor`` holds, searched among all rows.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of whole numbers whose inner products fit 64 bits; see
    ``build_trees`` for nulls and repeated rows. An anchor's positives are its ``positives`` best-scoring other rows of the
    same label. For each of them the ``negatives`` best rows of other labels are returned that score at most as high as the
    positive and at least ``least_percent`` of it: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Ties go to the smaller id. Where there are fewer rows, all are returned; a positive
    with a negative score has none.
    """
    trees, size = build_trees(vectors)
    anchors = trees.where(is_anchor).select("vec_id", "label", "vector")
    # Bounds beyond any score, with room for the slack of the estimates.
    everything = {"positive_id": F.lit(-1).cast("long"), "low": F.lit(-(1 << 62)), "high": F.lit(1 << 62)}
    near = _best_rows(trees, size, anchors.withColumns(everything), positives, same_label=True)
    near = keep(near.select(F.col("anchor_id").alias("vec_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("high")), "positives")
    windows = near.where("high >= 0").withColumn("low", F.expr(f"({least_percent} * high + 99) div 100")).join(anchors, "vec_id")
    found = _best_rows(trees, size, windows, negatives, same_label=False)
    scores = near.select(F.col("vec_id").alias("anchor_id"), "positive_id", F.col("high").alias("positive_score"))
    return found.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
