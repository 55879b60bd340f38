"""Draw the documents of a corpus that resemble a target collection, by importance resampling over hashed n-grams.

Texts are read in batches: a batch is joined into one string with a sentinel after every text, one regular expression
finds all words and sentinels, and the places of the sentinels tell which text a word belongs to and which pairs of words
cross from one text into the next.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.common import map_batches, raw_texts, text_slices
from meterline.operators.sequence import with_rank

BUCKETS = 10_000

_SENTINEL = b"\x00"
# Words are runs of digits, letters a to z and characters beyond ASCII, here as UTF-8 bytes.
_TOKEN = re.compile(rb"[0-9a-z\x80-\xff]+|\x00")
# Lower case for A to Z; a zero byte in a text becomes a space, so that sentinels are unique.
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + _SENTINEL, bytes(range(97, 123)) + b" ")


class Features(NamedTuple):
    """Hash bucket and text of every n-gram of a batch, and the words of each text."""

    bucket: np.ndarray
    text: np.ndarray
    words: np.ndarray


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


_CRC = _crc_table()


def _after_space(crc: np.ndarray) -> np.ndarray:
    """The checksums of strings with a space added, from those of the strings."""
    state = ~crc
    return ~(_CRC[(state ^ np.uint32(32)) & np.uint32(255)] ^ state >> np.uint32(8))


def ngram_features(texts: list[bytes]) -> Features:
    """All single words and pairs of consecutive words of each text, repeats included."""
    tokens = _TOKEN.findall(b"".join([part for t in texts for part in (t.translate(_PLAIN), _SENTINEL)]))
    ends = np.flatnonzero(np.fromiter(map(_SENTINEL.__eq__, tokens), dtype=bool, count=len(tokens)))
    place = np.arange(len(tokens))
    text = np.searchsorted(ends, place)
    is_word = np.ones(len(tokens), dtype=bool)
    is_word[ends] = False
    single = np.fromiter(map(crc32, tokens), dtype=np.uint32, count=len(tokens))
    double = np.fromiter(map(crc32, tokens[1:], _after_space(single).tolist()), dtype=np.uint32, count=max(0, len(tokens) - 1))
    within = is_word[:-1] & is_word[1:]
    return Features(np.concatenate([single[is_word], double[within]]) % BUCKETS, np.concatenate([text[is_word], text[:-1][within]]),
                    np.diff(ends, prepend=-1) - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for part in text_slices(batches, "text"):
        counts += np.bincount(ngram_features(raw_texts(part.column("text"))).bucket, minlength=BUCKETS)
    yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "features": counts})


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features of all texts per bucket. Each task adds up its own texts, so a task costs one row per bucket."""
    counts = np.zeros(BUCKETS)
    summed = map_batches(texts.select("text"), _count, "bucket long, features long").groupBy("bucket").agg(F.sum("features").alias("n"))
    for row in summed.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier a bucket is in the target than in the corpus: thousandths of a natural logarithm, rounded down."""
    ratio = (target + 1) * (corpus.sum() + BUCKETS) / ((corpus + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigh(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = ngram_features(raw_texts(part.column("text")))
            count = np.bincount(found.text, minlength=part.num_rows)
            # Sums of whole numbers, exact in doubles.
            total = np.bincount(found.text, gains[found.bucket], part.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.words), pa.array(count),
                                              pa.array(total // np.maximum(count, 1))], names=["doc_id", "words", "n_features", "weight"])

    return run


def _luck(seed: int) -> Column:
    """A Gumbel-distributed number per document, from a hash of the seed and its id: thousandths, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words`` words, likelier the more they resemble ``target``.

    A document's weight is the mean gain of its features. Adding a Gumbel-distributed number and taking the highest scores
    draws without replacement in proportion to the weights. Returns one row per document: ``doc_id``, ``n_features``,
    ``weight``, ``score`` and ``rank``, the order of drawing from 1, null for documents that are not drawn. Ties go to the
    smaller id. Null and wordless texts have weight 0 and are never drawn; repeated rows take part each.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    weighed = map_batches(documents.select("doc_id", "text"), _weigh(gains), "doc_id long, words long, n_features long, weight long")
    scored = weighed.withColumn("score", F.col("weight") + _luck(seed)).withColumn("short", F.col("words") < least_words)
    ranked, _ = with_rank(scored.withColumn("down", -F.col("score")), [], ["short", "down", "doc_id"], "place")
    drawn = ranked.where("not short").count() * percent // 100
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("place") < drawn, F.col("place") + 1).cast("long").alias("rank"))
