"""Token counts under a unigram tokenizer: the best segmentation of every word, found once per shared prefix.

The distinct words of a batch form a trie. Its nodes are visited depth by depth: the best score of a prefix is the
best over its last piece of the score before that piece plus the piece's own, so a prefix that many words share is
scored once. The number of pieces on the best path of a whole word is stored with the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterline.llm.common import map_batches, raw_texts, text_slices
from meterline.llm.rolling import mix

# Longer words go down the trie alone.
SHARED_BYTES = 200

_STEP = np.uint64(0xD6E8FEB86659FD93)
_SEED = np.uint64(0x51ED2701)


class Pieces:
    """Scores of vocabulary pieces, found by the hash of their bytes, and the ends of pieces, which tell when to stop.

    A vocabulary of ranks has no probabilities; by Zipf's law the piece of rank r is taken to have a share
    proportional to 1 / (r + 1). Single bytes outside the vocabulary have the lowest score.
    """

    def __init__(self, ranks: dict[bytes, int]):
        total = np.log(np.log(len(ranks) + 1))
        scores = {piece: -np.log(rank + 1) - total for piece, rank in ranks.items() if piece}
        lowest = min(scores.values(), default=0.0) - 10
        scores = {bytes([b]): lowest for b in range(256)} | scores
        self.longest, self.plain = max(map(len, scores)), scores
        lengths: dict[bytes, set[int]] = {}
        for piece in scores:
            lengths.setdefault(piece[-2:], set()).add(len(piece))
        self.lengths = {end: sorted(found) for end, found in lengths.items()}
        values: dict[int, float] = {}
        for piece, score in scores.items():
            key = 0
            for byte in reversed(piece):
                key = (key * int(_STEP) + byte + int(_SEED)) & 0xFFFFFFFFFFFFFFFF
                values.setdefault(key, -np.inf)
            values[key] = score
        keys = mix(np.fromiter(values, dtype=np.uint64, count=len(values)))
        order = np.argsort(keys)
        self.keys, self.scores = np.append(keys[order], np.uint64(0)), np.append(np.array(list(values.values()))[order], -np.inf)
        self.bits = np.uint64(64 - 21)
        self.first = np.searchsorted(self.keys[:-1] >> self.bits, np.arange((1 << 21) + 1, dtype=np.uint64)).astype(np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys end some piece, and the score of each piece; minus infinity where the key is no piece."""
        keys = mix(keys)
        slot = (keys >> self.bits).astype(np.int64)
        at, end = self.first[slot], self.first[slot + 1]
        found = (at < end) & (self.keys[at] == keys)
        open_ = np.flatnonzero(~found & (at + 1 < end))
        while len(open_):
            at[open_] += 1
            hit = self.keys[at[open_]] == keys[open_]
            found[open_[hit]] = True
            open_ = open_[~hit & (at[open_] + 1 < end[open_])]
        return found, np.where(found, self.scores[at], -np.inf)


def count_alone(word: bytes, pieces: Pieces) -> int:
    """Pieces on the best path of one word, by the same rule as ``count_pieces``: for words too long to share prefixes."""
    best, used = [0.0], [0]
    for end in range(1, len(word) + 1):
        top, count = -np.inf, 0
        for size in (1, *pieces.lengths.get(word[max(0, end - 2) : end], ())):
            if size <= end and (score := pieces.plain.get(word[end - size : end])) is not None and score + best[end - size] > top:
                top, count = score + best[end - size], used[end - size] + 1
        best.append(top)
        used.append(count)
    return used[-1]


def count_pieces(words: list[bytes], pieces: Pieces) -> np.ndarray:
    """Pieces on the best path of each word; ``words`` are distinct and sorted, so that prefixes lie side by side."""
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    data = np.frombuffer(b"".join(words), dtype=np.uint8)
    begins = np.cumsum(sizes) - sizes
    counts = np.zeros(len(words), dtype=np.int64)
    live = np.flatnonzero(sizes > 0)
    node = np.zeros(len(words), dtype=np.int64)
    # The trie's last levels: of each node its parent, byte, best score and number of pieces.
    levels = [(np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.uint8), np.zeros(1), np.zeros(1, dtype=np.int64))]
    depth = 0
    while len(live):
        byte = data[begins[live] + depth]
        above = node[live]
        new = np.ones(len(live), dtype=bool)
        new[1:] = (above[1:] != above[:-1]) | (byte[1:] != byte[:-1])
        parent, last = above[new], byte[new]
        node[live] = np.cumsum(new) - 1
        best, used = np.full(len(parent), -np.inf), np.zeros(len(parent), dtype=np.int64)
        at, key, above, letter = np.arange(len(parent)), np.zeros(len(parent), dtype=np.uint64), parent, last
        for back in range(1, min(pieces.longest, depth + 1) + 1):
            key = key * _STEP + letter + _SEED
            open_, score = pieces.find(key)
            at, key, above, score = at[open_], key[open_], above[open_], score[open_]
            if not len(at):
                break
            ancestors = levels[-back]
            score = score + ancestors[2][above]
            better = score > best[at]
            best[at[better]], used[at[better]] = score[better], ancestors[3][above[better]] + 1
            letter, above = ancestors[1][above], ancestors[0][above]
        levels.append((parent, last, best, used))
        del levels[: -pieces.longest - 1]
        depth += 1
        done = live[sizes[live] == depth]
        counts[done] = used[node[done]]
        live = live[sizes[live] > depth]
    return counts


def _count(ranks: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(ranks)
        for part in text_slices(batches, "text"):
            cut = [t.split() for t in raw_texts(part.column("text"))]
            words = sorted(set().union(*cut))
            shared = [w for w in words if len(w) <= SHARED_BYTES]
            place = dict(zip(shared, count_pieces([b" " + w for w in shared], pieces).tolist(), strict=True))
            place |= {w: count_alone(b" " + w, pieces) for w in words if len(w) > SHARED_BYTES}
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "n_words": pa.array([len(c) for c in cut], pa.int64()),
                "n_tokens": pa.array([sum(map(place.__getitem__, c)) for c in cut], pa.int64())})

    return run


def count_tokens(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Tokens of every whole text under a unigram tokenizer with the vocabulary ``ranks`` (piece to rank).

    Words are cut at white space and start with a space each. Returns ``doc_id``, ``n_words`` and ``n_tokens``; both
    are 0 for null, empty and blank texts. Extra columns are ignored.
    """
    return map_batches(documents.select("doc_id", "text"), _count(ranks), "doc_id long, n_words long, n_tokens long")
