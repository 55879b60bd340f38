"""Similarity join of texts on word n-gram sets by vertical partitioning.

The global order of n-grams is the order of their 64-bit hashes. Two sets that are similar enough differ in few
n-grams, so when the order is cut into more fragments than they may differ in, several fragments hold the same n-grams
in both. Fragments are ranked by how many blocks of texts hold them, and each set leaves out as many of its commonest
as linked sets must share beyond one: linked sets still meet in a fragment, while texts that only quote the same
passages do not. The join then counts the overlap of these candidates fragment by fragment, sums the counts per pair
and keeps the pairs that reach the threshold. No linked pair is lost, and pairs never become rows: tasks return a
spanning forest of the links they find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.common import keep, map_batches, passing_tables, raw_texts, small_side, text_slices
from meterline.llm.components import components
from meterline.llm.rolling import mix
from meterline.llm.shingles import shingle_sets

# Fragments that a set leaves out, for each one by which it looks for partners.
SPARE_SHARE = 0.5
# Fragments in a block of texts; a block sends each distinct fragment once.
BLOCK_FRAGMENTS = 500_000
# Texts for each bucket of fragments; a task holds all fragments of one bucket.
BUCKET_TEXTS = 1000
# Sets and n-grams that one verification task holds; larger candidate groups are cut into blocks.
CELL_SETS = 1500
CELL_NGRAMS = 2_000_000

SKETCH = {"kind": pa.string(), "doc_id": pa.int64(), "n_shingles": pa.int64(), "set_id": pa.int64(), "block": pa.int64(),
          "bucket": pa.int32(), "start": pa.int64(), "fragments": pa.binary(), "runs": pa.binary()}
SHARED = {"block": pa.int64(), "bucket": pa.int32(), "places": pa.binary(), "fragments": pa.binary(), "blocks": pa.binary()}
RAREST = {"kind": pa.string(), "a": pa.int64(), "b": pa.int64(), "bucket": pa.int32(), "fragments": pa.binary(),
          "sets": pa.binary()}
SQL_TYPES = {pa.string(): "string", pa.int64(): "long", pa.int32(): "int", pa.binary(): "binary"}


class SizeClasses:
    """Set sizes cut so that linked sets lie in the same or in neighbouring classes."""

    def __init__(self, percent: int):
        self.percent, lows = percent, [1]
        while lows[-1] < 1 << 40:
            lows.append(lows[-1] * 100 // percent + 1)
        self.lows = np.array(lows, dtype=np.int64)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.lows, sizes, side="right") - 1

    def differences(self, classes: np.ndarray) -> np.ndarray:
        """The most n-grams in which linked sets can differ if the larger one lies in the class."""
        return 2 * (self.lows[classes + 1] - 1) * (100 - self.percent) // (100 + self.percent)


def fragment_keys(hashes: np.ndarray, ends: np.ndarray, classes: SizeClasses, fresh: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all fragments of the ``fresh`` sets, and the runs of keys that belong together.

    A set has two runs, as the larger and as the smaller set of a pair. A run is a column of (index of the set, number
    of fragments, number of fragments by which the set looks for partners).
    """
    starts = np.concatenate([[0], ends[:-1]])
    sizes = ends - starts
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(mix(hashes ^ np.uint64(0xA5A5A5A5)), out=sums[1:])
    keys, runs = [np.zeros(0, dtype=np.uint64)], [np.zeros((3, 0), dtype=np.int64)]
    for step in (0, 1):
        used = np.flatnonzero((sizes > 0) & fresh)
        group = classes.of(sizes[used]) + step
        differ = classes.differences(group)
        used, group, differ = used[differ > 0], group[differ > 0], differ[differ > 0]
        if not len(used):
            continue
        parts = differ + 1 + np.maximum(1, (SPARE_SHARE * (differ + 1)).astype(np.int64))
        base = np.cumsum(parts) - parts
        before = np.cumsum(sizes[used]) - sizes[used]
        at = np.repeat(starts[used] - before, sizes[used]) + np.arange(sizes[used].sum())
        part = ((hashes[at] >> np.uint64(32)) * np.repeat(parts, sizes[used]).astype(np.uint64)) >> np.uint64(32)
        counts = np.bincount(part.astype(np.int64) + np.repeat(base, sizes[used]), minlength=parts.sum())
        owner = np.repeat(np.arange(len(used)), parts)
        number = np.arange(parts.sum()) - base[owner]
        begin = (starts[used] - before)[owner] + np.cumsum(counts) - counts
        content = sums[begin + counts] - sums[begin]
        keys.append(mix(content + mix(group[owner].astype(np.uint64) << np.uint64(32) | number.astype(np.uint64))))
        runs.append(np.stack([used, parts, differ + 1]))
    return np.concatenate(keys), np.concatenate(runs, axis=1)


def _stars(keys: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with their smallest set, and (set, smallest set) for the other sets of each key."""
    order = np.lexsort((sets, keys))
    keys, sets = keys[order], sets[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, dtype=bool)
    hubs = sets[new][np.cumsum(new) - 1] if len(keys) else sets
    apart = sets != hubs
    edges = np.unique(np.stack([sets[apart], hubs[apart]]), axis=1)
    return keys[new], sets[new], edges[0], edges[1]


def _rows(schema: dict[str, pa.DataType], size: int, **columns) -> pa.RecordBatch:
    """A batch with the given columns; a text stands for every row, and columns not given are null."""
    columns = {n: [v] * size if isinstance(v, str) else v for n, v in columns.items()}
    arrays = [pa.array(columns[n], t) if n in columns else pa.nulls(size, t) for n, t in schema.items()]
    return pa.RecordBatch.from_arrays(arrays, names=list(schema))


def _sql(schema: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {SQL_TYPES[kind]}" for name, kind in schema.items())


def _sketch(words: int, percent: int, buckets: int):
    """Texts to: a row per text, and for each block of texts its distinct fragments by bucket and who has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = SizeClasses(percent)
        block = TaskContext.get().partitionId() << 32
        held: list[tuple[np.ndarray, np.ndarray]] = []
        seen = np.zeros(0, dtype=np.int64)

        def flush() -> Iterator[pa.RecordBatch]:
            keys, places = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
            bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            cuts = np.searchsorted(bucket, np.arange(buckets + 1))
            full = np.flatnonzero(cuts[1:] > cuts[:-1])
            low = keys.astype(np.uint32)
            yield _rows(SKETCH, len(full), kind="fragments", block=np.full(len(full), block), bucket=full.astype(np.int32),
                        start=cuts[full], fragments=[low[cuts[i] : cuts[i + 1]].tobytes() for i in full])
            runs = np.concatenate([r for _, r in held], axis=1)
            yield _rows(SKETCH, 1, kind="block", block=[block], fragments=[places.astype(np.uint32).tobytes()],
                        runs=[runs.tobytes()])

        for part in text_slices(batches, "text"):
            hashes, ends = shingle_sets(raw_texts(part.column("text")), words)
            starts = np.concatenate([[0], ends[:-1]])
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes))]).astype(np.uint64)
            sizes = ends - starts
            ids = mix(sums[ends] - sums[starts] + sizes.astype(np.uint64)).view(np.int64)
            yield _rows(SKETCH, len(ends), kind="text", doc_id=part.column("doc_id"), n_shingles=sizes, set_id=ids)
            fresh = np.zeros(len(ids), dtype=bool)
            fresh[np.unique(ids, return_index=True)[1]] = True
            fresh &= ~np.isin(ids, seen)
            seen = np.concatenate([seen, ids[fresh]])
            keys, runs = fragment_keys(hashes, ends, classes, fresh)
            if len(keys):
                runs[0] = ids[runs[0]]
                held.append((keys, runs))
            if sum(len(k) for k, _ in held) >= BLOCK_FRAGMENTS:
                yield from flush()
                held, seen, block = [], seen[:0], block + 1
        if held:
            yield from flush()

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fragments of whole buckets to those that several blocks have, sent back to each of these blocks."""
    for (bucket,), rows in sorted_groups(batches, ["bucket"]):
        lists = [np.frombuffer(x, dtype=np.uint32) for x in rows["fragments"]]
        _, which, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        blocks = np.split(counts[which].astype(np.uint32), np.cumsum([len(x) for x in lists])[:-1])
        common = [np.flatnonzero(n > 1) for n in blocks]
        yield _rows(SHARED, len(lists), block=rows["block"], bucket=np.full(len(lists), bucket, dtype=np.int32),
                    places=[(at + start).astype(np.uint32).tobytes() for at, start in zip(common, rows["start"], strict=True)],
                    fragments=[x[at].tobytes() for x, at in zip(lists, common, strict=True)],
                    blocks=[n[at].tobytes() for n, at in zip(blocks, common, strict=True)])


def _rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole blocks to the rarest fragments of their sets, as far as another set has them too.

    Returns candidate edges found inside the block and one packed list of distinct fragments per bucket. Fragments
    are ranked by the number of blocks, those of a single block by the number of its sets.
    """
    inside = np.uint64(1 << 63)
    for _, rows in sorted_groups(batches, ["block"]):
        whole = next(i for i, runs in enumerate(rows["runs"]) if runs is not None)
        places = np.frombuffer(rows["places"][whole], dtype=np.uint32)
        ids, parts, wanted = np.frombuffer(rows["runs"][whole], dtype=np.int64).reshape(3, -1)
        owners = np.bincount(places)
        blocks = np.ones(len(owners), dtype=np.int64)
        keys = np.arange(len(owners), dtype=np.uint64) | inside
        for i, bucket in enumerate(rows["bucket"]):
            if i != whole:
                at = np.frombuffer(rows["places"][i], dtype=np.uint32)
                blocks[at] = np.frombuffer(rows["blocks"][i], dtype=np.uint32)
                keys[at] = np.frombuffer(rows["fragments"][i], dtype=np.uint32).astype(np.uint64) | np.uint64(bucket << 32)
        order = np.lexsort((keys, np.where(blocks > 1, 0, owners), blocks))
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        run = np.repeat(np.arange(len(ids)), parts)
        ranked = order[np.sort(run << 32 | rank[places]) & 0xFFFFFFFF]
        number = np.arange(len(run)) - np.repeat(np.cumsum(parts) - parts, parts)
        chosen = (number < wanted[run]) & ((blocks > 1) | (owners > 1))[ranked]
        found, sets, a, b = _stars(keys[ranked[chosen]], ids[run[chosen]])
        yield _rows(RAREST, len(a), kind="edge", a=a, b=b)
        found, sets = found[found < inside], sets[found < inside]
        full, cuts = np.unique(found >> np.uint64(32), return_index=True)
        cuts = np.append(cuts, len(found))
        yield _rows(RAREST, len(full), kind="fragments", bucket=full.astype(np.int32),
                    fragments=[found[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:], strict=True)],
                    sets=[sets[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:], strict=True)])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fragment lists of whole buckets to candidate edges."""
    for _, rows in sorted_groups(batches, ["bucket"]):
        keys = np.concatenate([np.frombuffer(x, dtype=np.uint64) for x in rows["fragments"]])
        sets = np.concatenate([np.frombuffer(x, dtype=np.int64) for x in rows["sets"]])
        _, _, a, b = _stars(keys, sets)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[tuple, dict[str, list]]]:
    """Groups of rows that follow each other with equal keys, as (key, columns), over batch borders."""
    key, held = None, None
    for batch in batches:
        columns = batch.to_pydict()
        names = list(zip(*(columns[k] for k in keys), strict=True))
        start = 0
        for i in range(1, len(names) + 1):
            if i < len(names) and names[i] == names[start]:
                continue
            rows = {c: v[start:i] for c, v in columns.items()}
            if held is not None and key == names[start]:
                for c, v in rows.items():
                    held[c] += v
            else:
                if held is not None:
                    yield key, held
                key, held = names[start], rows
            start = i
    if held is not None:
        yield key, held


def overlap_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Common n-grams of every two sets, counted fragment by fragment of the global order and summed."""
    hashes = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    column = np.cumsum(new) - 1
    common = np.bincount(column) > 1
    keep_row = common[column]
    owner, column = owner[keep_row], (np.cumsum(common) - 1)[column[keep_row]]
    total = np.zeros((len(sets), len(sets)), dtype=np.int64)
    width = max(64, (1 << 21) // len(sets))
    cuts = np.searchsorted(column, np.arange(0, common.sum() + width, width))
    for k, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        fragment = np.zeros((len(sets), width), dtype=np.float32)
        fragment[owner[i:j], column[i:j] - k * width] = 1
        # A fragment has far fewer than 2**24 n-grams, so its own counts are exact.
        total += (fragment @ fragment.T).astype(np.int64)
    return total


def linked(common: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set the smallest index that it reaches over links, given the common n-grams of every two sets."""
    link = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(link, True)
    root = np.arange(len(sizes), dtype=np.int32)
    while True:
        lower = np.where(link, root[None, :], np.int32(len(sizes))).min(axis=1)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _link_cells(percent: int):
    """Cells of candidates to edges that connect what is linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in sorted_groups(batches, ["cell"]):
            if len(rows["set_id"]) < 2:
                continue
            ids, sizes = np.array(rows["set_id"], dtype=np.int64), np.array(rows["n"], dtype=np.int64)
            common = overlap_counts([np.frombuffer(x, dtype=np.uint64) for x in rows["hashes"]])
            root = linked(common, sizes, percent)
            moved = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], names=["a", "b"])

    return run


def _hash_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            hashes, ends = shingle_sets(raw_texts(part.column("text")), words)
            starts = np.concatenate([[0], ends[:-1]])
            sets = pa.array([hashes[i:j].tobytes() for i, j in zip(starts, ends, strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("set_id"), part.column("n"), sets], names=["set_id", "n", "hashes"])

    return run


def ngram_jaccard_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts connected by n-gram Jaccard similarity of at least ``percent`` in a hundred.

    Returns one row per document: ``doc_id``, ``n_shingles`` (distinct n-grams of ``words`` words) and
    ``component_id``, the smallest doc_id reachable over links, its own included. A text with fewer words has its
    word sequence as its only n-gram. Null, empty and blank texts have no n-grams and link with nothing. Equal sets
    always link, however many they are. Extra columns are ignored; an empty table gives an empty result.
    """
    with passing_tables():
        return keep(_groups(documents, words, percent), "ngram_groups", lasting=True)


def _groups(documents: DataFrame, words: int, percent: int) -> DataFrame:
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), documents.count() // BUCKET_TEXTS)
    sketch = keep(map_batches(documents, _sketch(words, percent, buckets), _sql(SKETCH)), "ngram_sketch")
    texts = sketch.where("kind = 'text'").select("doc_id", "n_shingles", "set_id")

    fragments = sketch.where("kind = 'fragments'").select("block", "bucket", "start", "fragments")
    fragments = fragments.repartition(buckets, "bucket").sortWithinPartitions("bucket")
    shared = map_batches(fragments, _shared, _sql(SHARED))
    blocks = sketch.where("kind = 'block'").select("block", F.col("fragments").alias("places"), "runs")
    blocks = shared.unionByName(blocks, allowMissingColumns=True).repartition(buckets, "block").sortWithinPartitions("block")
    rarest = keep(map_batches(blocks, _rarest, _sql(RAREST)), "ngram_rarest")

    fragments = rarest.where("kind = 'fragments'").select("bucket", "fragments", "sets")
    met = map_batches(fragments.repartition(buckets, "bucket").sortWithinPartitions("bucket"), _meet, "a long, b long")
    inside = rarest.where("kind = 'edge'").select("a", "b")
    groups = components(met.unionByName(inside)).withColumnsRenamed({"id": "set_id", "root": "coarse"})

    first = texts.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("n"))
    members = keep(groups.join(first, "set_id"), "ngram_members")

    wanted = small_side(keep(members.select("set_id", "n", F.col("first").alias("doc_id")), "ngram_wanted"))
    sets = documents.join(wanted, "doc_id").select("set_id", "n", "text")
    sets = keep(map_batches(sets, _hash_sets(words), "set_id long, n long, hashes binary"), "ngram_sets")
    links = components(_links(_cells(members, percent), sets, percent, buckets))
    named = first.join(links.select(F.col("id").alias("set_id"), "root"), "set_id")
    lowest = named.groupBy("root").agg(F.min("first").alias("linked"))
    named = keep(named.join(lowest, "root").select("set_id", "linked"), "ngram_named")
    found = first.join(named, "set_id", "left").select("set_id", F.coalesce("linked", "first").alias("component_id"))
    return texts.join(found, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _cells(members: DataFrame, percent: int) -> DataFrame:
    """Cells in which any two candidates of similar size meet; large groups are cut into pairs of blocks."""
    classes = SizeClasses(percent)
    bounds = F.array(*(F.lit(int(x)) for x in classes.lows[classes.lows < 1 << 31]))
    size_class = F.size(F.filter(bounds, lambda low: low <= F.col("n")))
    placed = members.withColumn("class", F.explode(F.array(size_class, size_class + 1)))
    blocks = placed.groupBy("coarse", "class").agg(
        F.greatest(F.ceil(F.count("*") / (CELL_SETS // 2)), F.ceil(F.sum("n") / (CELL_NGRAMS // 2))).cast("int").alias("blocks"),
        F.count("*").alias("sets"))
    placed = placed.join(blocks.where("sets > 1"), ["coarse", "class"])
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    placed = placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.xxhash64("coarse", "class", F.least("own", "other"), F.greatest("own", "other"))
    return placed.select("set_id", cell.alias("cell")).distinct()


def _links(cells: DataFrame, sets: DataFrame, percent: int, buckets: int) -> DataFrame:
    ready = cells.join(sets, "set_id").repartition(buckets, "cell").sortWithinPartitions("cell")
    return map_batches(ready, _link_cells(percent), "a long, b long")
