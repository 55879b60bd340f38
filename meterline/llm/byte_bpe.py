"""Byte-level BPE: token ids and character offsets of whole texts, and texts from token ids."""

from __future__ import annotations

import base64
import functools
import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from meterline.llm.common import map_batches, text_slices

# Stretches of text that are encoded apart from each other: contractions, letters, digits, other signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPLIT = regex.compile(SPLIT)
_SPACE_BEFORE_SPACE = re.compile(r"\s ")
# Distinct stretches whose ids a Python worker remembers; beyond that it starts anew.
REMEMBERED = 500_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the characters from 256 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


def tokenizer_from_ranks(lines: bytes) -> str:
    """A tokenizer definition for a rank file (a base64 token and its rank per line).

    Any two neighbours whose join is a token may merge, the join with the lowest rank first, so every split of a
    token into two tokens becomes a merge of that token's rank.
    """
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
    names = byte_characters()
    name = {token: "".join(names[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.get):
        splits = [(token[:i], token[i:]) for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        merges += [[name[a], name[b]] for a, b in sorted(splits, key=lambda s: (ranks[s[0]], ranks[s[1]]))]
    byte_level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": True}
    model = {"type": "BPE", "vocab": {name[t]: r for t, r in ranks.items()}, "merges": merges, "ignore_merges": True,
             "fuse_unk": False, "byte_fallback": False}
    return json.dumps({"version": "1.0", "added_tokens": [], "normalizer": None, "pre_tokenizer": byte_level,
                       "post_processor": None, "decoder": byte_level, "model": model})


def read_tokenizer(path: str) -> str:
    """The definition of a byte-level tokenizer from a rank file (.tiktoken) or a definition file (.json)."""
    with open(path, "rb") as file:
        data = file.read()
    return data.decode() if path.endswith(".json") else tokenizer_from_ranks(data)


class Codec:
    """Encodes texts by a tokenizer definition, each distinct stretch between white space once, and decodes ids."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        values = {c: b for b, c in enumerate(byte_characters())}
        self.token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            if all(c in values for c in token):
                self.token_bytes[number] = bytes(values[c] for c in token)
        self.token_sizes = np.array([len(t) for t in self.token_bytes], dtype=np.int64)
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids, self.used = np.zeros(1 << 20, dtype=np.uint32), 0
        self.starts, self.sizes = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def _learn(self, stretches: list[str]) -> None:
        """Remember the ids of new stretches. Those that start with a space are encoded as one text: no token joins
        over such a border, and the lengths of the tokens tell which stretch they belong to."""
        stretches.sort(key=lambda s: s[:1] == " " and s[1:2].strip() != "")
        alone = next((i for i, s in enumerate(stretches) if s[:1] == " " and s[1:2].strip()), len(stretches))
        joined = stretches[alone:]
        found = self.tokenizer.encode_batch_fast([*stretches[:alone], "".join(joined)], add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), dtype=np.uint32)
        ends = np.cumsum([len(s.encode()) for s in stretches])
        ends = np.searchsorted(np.cumsum(self.token_sizes[ids]), ends, side="right")
        sizes = np.diff(ends, prepend=0)
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(self.used + 2 * len(ids), dtype=np.uint32)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.place.update(zip(stretches, range(len(self.place), len(self.place) + len(stretches)), strict=True))
        self.starts = np.concatenate([self.starts, self.used + ends - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.used += len(ids)

    @staticmethod
    def _stretches(text: str) -> list[str]:
        """Cut before single spaces, where tokens never join; texts with longer white space use the full pattern."""
        if "\0" in text or _SPACE_BEFORE_SPACE.search(text):
            return _SPLIT.findall(text)
        return text.replace(" ", "\0 ").split("\0") if text else []

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, without special tokens."""
        if len(self.place) > REMEMBERED:
            self._forget()
        cut = [self._stretches(t) for t in texts]
        new = set().union(*cut).difference(self.place)
        if new:
            self._learn(list(new))
        found = []
        for stretches in cut:
            at = np.fromiter(map(self.place.__getitem__, stretches), dtype=np.int64, count=len(stretches))
            sizes = self.sizes[at]
            ends = np.cumsum(sizes)
            total = int(ends[-1]) if len(ends) else 0
            found.append(self.ids[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(total)])
        return found

    def offsets(self, text: str, ids: np.ndarray) -> np.ndarray:
        """The character in which each token starts; tokens may start inside a character, which they then share."""
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        characters = np.cumsum((data & 0xC0) != 0x80) - 1
        sizes = self.token_sizes[ids]
        return characters[np.cumsum(sizes) - sizes]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of some tokens; they are joined before any decoding, so that split characters become whole."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    """One codec per definition and Python worker."""
    return Codec(definition)


def encode_texts(documents: DataFrame, definition: str) -> DataFrame:
    """Token ids of whole texts: ``doc_id``, ``ids`` and ``offsets`` (the character in which each token starts).

    A null text counts as empty and has no tokens. Extra columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(definition)
        for part in text_slices(batches, "text", 1 << 20):
            texts = [t or "" for t in part.column("text").to_pylist()]
            ids = coder.encode(texts)
            offsets = [coder.offsets(t, i) for t, i in zip(texts, ids, strict=True)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "ids": pa.array(ids, pa.list_(pa.int32())),
                "offsets": pa.array(offsets, pa.list_(pa.int32()))})

    return map_batches(documents.select("doc_id", "text"), run, "doc_id long, ids array<int>, offsets array<int>")


def round_trips(documents: DataFrame, definition: str) -> DataFrame:
    """Digests of encoding and decoding each whole text, to compare vocabularies, versions and copies of a corpus.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one space) and ``decoded_sha256``
    (of the decoded bytes). A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(definition)
        decimals = [str(i) for i in range(len(coder.token_bytes))]
        for part in text_slices(batches, "text", 1 << 20):
            ids = coder.encode([t or "" for t in part.column("text").to_pylist()])
            written = [" ".join(map(decimals.__getitem__, i.tolist())).encode() for i in ids]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
                "ids_sha256": [hashlib.sha256(w).hexdigest() for w in written],
                "decoded_sha256": [hashlib.sha256(coder.decode(i)).hexdigest() for i in ids]})

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_batches(documents.select("doc_id", "text"), run, schema)
