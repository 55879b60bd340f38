"""Packing of token sequences by bin completion, planned on piece lengths and carried out on all pieces.

Pieces of equal length are interchangeable, so the plan needs only how many pieces each length has: a table that never
has more rows than a sequence has tokens. The plan is a list of patterns (lengths that fill a sequence) with the number
of sequences that follow each. Pieces then find their places from their rank among the pieces of their length.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.byte_bpe import SPLIT, byte_characters
from meterline.llm.common import keep, map_batches, small_side, text_slices

# Steps of the search for better fillings than the best fit, and fillings tried over all: beyond them the best packing
# found stands. Packing by best fit comes first and has no limit.
FILLING_STEPS = 400
SEARCH_FILLINGS = 4_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, block int, place long"


def lower_bound(counts: np.ndarray, capacity: int) -> int:
    """Sequences that any packing needs: large pieces cannot share one, and the rest must fit beside them."""
    lengths = np.arange(len(counts))
    pieces = np.concatenate([[0], np.cumsum(counts)])
    tokens = np.concatenate([[0], np.cumsum(counts * lengths)])
    small = np.arange(capacity // 2 + 1)
    half = capacity // 2 + 1
    alone = pieces[-1] - pieces[np.maximum(capacity - small + 1, half)]
    large = pieces[np.maximum(capacity - small + 1, half)] - pieces[half]
    room = large * capacity - (tokens[np.maximum(capacity - small + 1, half)] - tokens[half])
    rest = tokens[half] - tokens[np.minimum(small, half)]
    return int((alone + large + np.maximum(0, -(-(rest - room) // capacity))).max())


def best_fit_decreasing(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Put each piece, longest first, into the fullest sequence that has room for it.

    Sequences with equal contents are handled as one, so the work depends on the lengths and not on the pieces.
    """
    with_room: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(capacity + 1)]
    for n in np.flatnonzero(counts)[::-1].tolist():
        left, room = int(counts[n]), n
        while left:
            while room < capacity and not with_room[room]:
                room += 1
            times = room // n
            lengths, number = with_room[room].pop() if with_room[room] else ((), -(-left // times))
            full, rest = min(number, left // times), 0
            left -= full * times
            if full:
                with_room[room - times * n].append((lengths + (n,) * times, full))
            if left and full < number:
                with_room[room - left * n].append((lengths + (n,) * left, 1))
                left, rest = 0, 1
            if lengths and full + rest < number:
                with_room[room].append((lengths, number - full - rest))
    return [group for groups in with_room for group in groups]


def best_fit(counts: np.ndarray, room: int) -> tuple[int, tuple[int, ...]]:
    """Fill ``room`` tokens with the largest piece that fits, again and again: (tokens left over, piece lengths)."""
    chosen: list[int] = []
    for n in np.flatnonzero(counts[: room + 1])[::-1].tolist():
        times = min(int(counts[n]), room // n) if n else 0
        chosen += [n] * times
        room -= n * times
    return room, tuple(chosen)


def fillings(counts: np.ndarray, room: int, most: int = 2) -> list[tuple[int, ...]]:
    """Undominated sets of piece lengths for ``room`` tokens, least waste first; there is at least the best fit.

    Depth-first over falling lengths, beginning with the best fit. A filling is dominated, and left out, if one of its
    pieces could give way to a larger one that is at hand and still fits. A branch ends when all smaller pieces
    together would waste more than the fillings found.
    """
    present = [int(n) for n in np.flatnonzero(counts[: room + 1]) if n]
    left = {n: int(counts[n]) for n in present}
    below = dict(zip(present, np.cumsum([n * left[n] for n in present]).tolist(), strict=True))
    found = [best_fit(counts, room)]
    steps = 0

    def search(room: int, top: int, chosen: tuple[int, ...]) -> None:
        nonlocal steps
        at = bisect_right(present, min(room, top))
        fits = False
        for n in reversed(present[:at]):
            if not left[n]:
                continue
            fits = True
            waste = found[-1][0] if len(found) == most else room + 1
            if steps > FILLING_STEPS or found[0][0] == 0 or room - below[n] >= waste:
                return
            steps += 1
            left[n] -= 1
            search(room - n, n, (*chosen, n))
            left[n] += 1
        if not fits and (room, chosen) not in found:
            for n in set(chosen):
                larger = bisect_right(present, n + room)
                if any(left[m] for m in present[bisect_right(present, n) : larger]):
                    return
            found.append((room, chosen))
            found.sort(key=lambda f: f[0])
            del found[most:]

    search(room, room, ())
    return [lengths for _, lengths in found]


def plan_patterns(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns with their numbers of sequences, for ``counts[n]`` pieces of n tokens.

    Branch and bound: the largest piece left gets each of its best fillings in turn, a pattern is used as often as
    the pieces allow, and a branch ends when its lower bound reaches the best packing found. The first incumbent is the
    packing by best fit, so the plan is never worse.
    """
    best = best_fit_decreasing(counts, capacity)
    fewest, goal, tried = sum(number for _, number in best), lower_bound(counts, capacity), 0
    if fewest == goal:
        return best
    stack: list[tuple[np.ndarray, int, list]] = [(counts.copy(), 0, [])]
    while stack and tried < SEARCH_FILLINGS:
        left, used, chain = stack.pop()
        present = np.flatnonzero(left)
        if not len(present):
            if used < fewest:
                fewest, best = used, []
                while chain:
                    chain, step = chain
                    best.append(step)
                if fewest == goal:
                    break
            continue
        if used + lower_bound(left, capacity) >= fewest:
            continue
        top = int(present[-1])
        left[top] -= 1
        options = fillings(left, capacity - top)
        left[top] += 1
        tried += 1
        for filling in reversed(options):
            lengths, times = np.unique([top, *filling], return_counts=True)
            repeat = int((left[lengths] // times).min())
            rest = left.copy()
            rest[lengths] -= times * repeat
            stack.append((rest, used + repeat, [chain, ((top, *filling), repeat)]))
    return best


def encoding(definition: str):
    """A fast encoder with the ids of a byte-level tokenizer definition, one per Python worker."""
    global _ENCODING
    if _ENCODING is None or _ENCODING[0] != definition:
        import tiktoken

        values = {c: b for b, c in enumerate(byte_characters())}
        ranks = {bytes(values[c] for c in token): number for token, number in json.loads(definition)["model"]["vocab"].items()
                 if all(c in values for c in token)}
        for added in json.loads(definition)["added_tokens"]:
            ranks.pop(added["content"].encode(), None)
        _ENCODING = definition, tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _ENCODING[1]


_ENCODING = None


def _cut_pieces(definition: str, capacity: int, end: int):
    """Documents to token pieces, each with its place among the pieces of its length in this task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, block = encoding(definition), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for part in text_slices(batches, "text"):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                ids = np.append(coder.encode_to_numpy(text or "", disallowed_special=()), end).astype("<u4")
                first = len(ids) % capacity or capacity
                for piece, stop in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, stop - capacity)
                    length = stop - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start:stop].tobytes()), block, seen[length]))
                    seen[length] += 1
            names, types = zip(*(c.split() for c in PIECES.split(", ")), strict=True)
            kinds = [pa.int64() if t == "long" else pa.int32() for t in types]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    return run


def _places(plan: list[tuple[tuple[int, ...], int]], capacity: int):
    """Ranks within a length to sequences and offsets: each length has its patterns in order, found by bisection."""
    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    used = np.zeros(capacity + 1, dtype=np.int64)
    sequence = 0
    for lengths, repeat in plan:
        offset = 0
        for n, times in zip(*np.unique(lengths, return_counts=True), strict=True):
            slots.setdefault(int(n), []).append((int(used[n]), sequence, int(times), offset))
            used[n] += times * repeat
            offset += int(n * times)
        sequence += repeat
    tables = {n: np.array(rows, dtype=np.int64).T for n, rows in slots.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            found, offset = np.zeros(len(rank), dtype=np.int64), np.zeros(len(rank), dtype=np.int64)
            for n in np.unique(length):
                at = np.flatnonzero(length == n)
                low, first, times, begin = tables[int(n)]
                slot = np.searchsorted(low, rank[at], side="right") - 1
                step = rank[at] - low[slot]
                found[at] = first[slot] + step // times[slot]
                offset[at] = begin[slot] + step % times[slot] * n
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(found), pa.array(offset)], names=names)

    return run


def pack_documents(documents: DataFrame, definition: str, capacity: int = 1024, end: int = 2) -> DataFrame:
    """Pack whole documents into as few sequences of at most ``capacity`` tokens as the search finds.

    A document is its token ids under the tokenizer ``definition`` followed by the id ``end``; a null text counts as
    empty. Only documents longer than a sequence are cut: into full pieces, the first of which may be shorter. Returns
    a row per piece: ``doc_id``, ``piece``, ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` (of
    its ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset`` there. Sequences have no gaps.
    """
    pieces = keep(map_batches(documents.select("doc_id", "text"), _cut_pieces(definition, capacity, end), PIECES), "pieces")
    blocks = keep(pieces.groupBy("length", "block").agg(F.count("*").alias("pieces")), "piece_counts")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in blocks.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():  # a row per length at most
        counts[row["length"]] = row["pieces"]
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = blocks.select("length", "block", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("base"))
    ranked = pieces.join(small_side(keep(bases, "piece_bases")), ["length", "block"])
    ranked = ranked.withColumn("rank", F.col("base") + F.col("place"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return map_batches(ranked, _places(plan_patterns(counts, capacity), capacity), schema)
