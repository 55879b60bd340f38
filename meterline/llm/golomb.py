"""Golomb-Rice codes of sorted integers, written and read with array operations."""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray, span: int) -> tuple[int, bytes, bytes]:
    """Code sorted values below ``span`` by their differences: (remainder bits, quotients, remainders).

    Quotients are in unary, ended by a one bit; remainders have a fixed width near the logarithm of the mean
    difference. The two streams are apart so that each can be read at once.
    """
    if not len(values):
        return 0, b"", b""
    width = max(0, int(span // len(values)).bit_length() - 1)
    steps = np.diff(values, prepend=np.uint64(0)).astype(np.uint64)
    ones = np.cumsum((steps >> np.uint64(width)).astype(np.int64) + 1) - 1
    unary = np.zeros(ones[-1] + 1, dtype=np.uint8)
    unary[ones] = 1
    places = np.arange(width, dtype=np.uint64)[::-1]
    rest = ((steps[:, None] >> places) & np.uint64(1)).astype(np.uint8)
    return width, np.packbits(unary).tobytes(), np.packbits(rest).tobytes()


def decode(count: int, width: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    """The ``count`` sorted values behind a code."""
    if not count:
        return np.zeros(0, dtype=np.uint64)
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, dtype=np.uint8)))[:count]
    steps = np.diff(ones, prepend=-1).astype(np.uint64) - np.uint64(1)
    if width:
        bits = np.unpackbits(np.frombuffer(remainders, dtype=np.uint8), count=count * width).reshape(count, width)
        rest = np.zeros(count, dtype=np.uint64)
        for column in bits.T:
            rest = rest << np.uint64(1) | column
        steps = steps << np.uint64(width) | rest
    return np.cumsum(steps, dtype=np.uint64)
