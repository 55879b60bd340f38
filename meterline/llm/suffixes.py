"""Suffix arrays of short text pieces, kept as a logarithmic family of levels."""

from __future__ import annotations

import numpy as np


class Level:
    """Window starts of some pieces of text, sorted by the ``length`` bytes that follow each start.

    ``data`` holds the pieces one after the other, ``starts`` the places whose windows count and ``labels`` a number
    for each start, by which the caller knows it.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, labels: np.ndarray, length: int):
        self.data, self.length = data, length
        ranks = window_ranks(data, starts, length)
        order = np.argsort(ranks, kind="stable")
        self.starts, self.labels, self.ranks = starts[order], labels[order], ranks[order]

    def repeated(self) -> np.ndarray:
        """Labels of the starts whose window also starts elsewhere in this level: neighbours in suffix order."""
        same = self.ranks[1:] == self.ranks[:-1]
        mark = np.zeros(len(self.ranks), dtype=bool)
        mark[1:] |= same
        mark[:-1] |= same
        return self.labels[mark]

    def merged(self, other: Level) -> Level:
        data = np.concatenate([self.data, other.data])
        starts = np.concatenate([self.starts, other.starts + len(self.data)])
        return Level(data, starts, np.concatenate([self.labels, other.labels]), self.length)


def window_ranks(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Places of the windows of ``length`` bytes in lexicographic order; equal windows share a number.

    Prefix multiplication: the order by 8 bytes comes from the bytes themselves, and the order by longer stretches
    from that of their parts, as many at a time as fit in 64 bits.
    """
    if length < 8:
        raise ValueError("windows have at least 8 bytes")
    padded = np.concatenate([data, np.zeros(length + 8, dtype=np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    ranks = _dense(np.ascontiguousarray(words[: len(data) + length]).view(">u8").ravel().astype(np.uint64))
    bits = len(ranks).bit_length()
    parts, size = 64 // bits, 8
    while parts * size < length:
        count = len(ranks) - (parts - 1) * size
        ranks = _dense(_join([ranks[i * size : i * size + count] for i in range(parts)], bits))
        size *= parts
    offsets = [*range(0, length - size, size), length - size]
    return _dense(_join([ranks[starts + offset] for offset in offsets], bits))


def _join(parts: list[np.ndarray], bits: int) -> np.ndarray:
    keys = parts[0]
    for part in parts[1:]:
        keys = keys << np.uint64(bits) | part
    return keys


def _dense(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), dtype=np.uint64)
    if len(keys):
        ranks[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])]).astype(np.uint64)
    return ranks


class LevelFamily:
    """Suffix arrays of geometrically growing sizes: batches enter at the bottom, equal-sized levels merge.

    Two windows meet in exactly one merge, which reports them if they are equal, so any number of batches costs each
    window a logarithmic number of merges.
    """

    def __init__(self, length: int):
        self.length, self.levels, self.found = length, [], []

    def add(self, data: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> None:
        level, height = Level(data, starts, labels, self.length), 0
        self.found.append(level.repeated())
        while self.levels and self.levels[-1][0] <= height:
            level, height = self.levels.pop()[1].merged(level), height + 1
            self.found.append(level.repeated())
        self.levels.append((height, level))

    def repeated(self) -> np.ndarray:
        """Labels of all windows that occur more than once, after merging what is left."""
        while len(self.levels) > 1:
            (_, last), (height, before) = self.levels.pop(), self.levels.pop()
            self.levels.append((height + 1, before.merged(last)))
            self.found.append(self.levels[-1][1].repeated())
        return np.unique(np.concatenate(self.found)) if self.found else np.zeros(0, dtype=np.int64)
