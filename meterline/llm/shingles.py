"""Word shingle sets of texts as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np

from meterline.llm.rolling import mix, prefix_sums, span_hashes

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text: (hashes, ends), where text i owns hashes[ends[i - 1]:ends[i]], sorted.

    A-Z is lower-cased; words are runs of bytes other than space and 0x09-0x0D. A text with fewer words than a
    shingle has its whole word sequence as one shingle; one without words has none.
    """
    data = _LOWER[np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)]
    text_ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts)))
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]
    values = span_hashes(prefix_sums(data), starts, ends)
    owner = np.searchsorted(text_ends, starts, side="right")
    per_text = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(per_text) - per_text

    size = max(0, len(values) - words + 1)
    hashes = np.zeros(size, dtype=np.uint64)
    for k in range(words):
        hashes = hashes * _STEP + values[k : k + size]
    whole = owner[:size] == owner[words - 1 :] if size else np.zeros(0, dtype=bool)
    hashes, owners = mix(hashes[whole]), owner[:size][whole]

    short = np.flatnonzero((per_text > 0) & (per_text < words))
    if len(short):
        alone = np.zeros(len(short), dtype=np.uint64)
        for k in range(words - 1):
            more = per_text[short] > k
            alone[more] = alone[more] * _STEP + values[first[short[more]] + k] + np.uint64(1)
        hashes, owners = np.concatenate([hashes, mix(alone)]), np.concatenate([owners, short])

    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    if len(hashes):
        new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])])
        hashes, owners = hashes[new], owners[new]
    return hashes, np.cumsum(np.bincount(owners, minlength=len(texts)))
