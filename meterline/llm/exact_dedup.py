"""Exact duplicates among texts, white space aside, by an exchange of compressed fingerprints.

Each block of documents sends the owner of every fingerprint range one Golomb-coded list of its distinct
fingerprints. The owner answers with a bitmap of those that more than one document has. Only the documents so
suspected have their texts shuffled, and only equal bytes make them copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm import golomb
from meterline.llm.common import keep, map_batches, raw_texts, small_side, text_slices

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Fingerprints are the first bits of a text's SHA-256.
FINGERPRINT_BITS = 52
# Documents whose fingerprints are sorted and sent together.
BLOCK_DOCUMENTS = 1 << 18

LISTS = ("block string, owner int, size int, width int, quotients binary, remainders binary, again binary, "
         "copies binary, ids binary")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text"):
        digests = [hashlib.sha256(t.translate(None, WHITE_SPACE)).digest() for t in raw_texts(part.column("text"))]
        yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "digest": pa.array(digests, pa.binary())})


def _send(owners: int):
    """Documents to one fingerprint list per block and owner, with the sender's own ids beside it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            marks, ids = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.argsort(marks, kind="stable")
            marks, ids = marks[order], ids[order]
            block = hashlib.blake2b(ids.tobytes(), digest_size=12).hexdigest()
            distinct, copies = np.unique(marks, return_counts=True)
            edges = [(i << FINGERPRINT_BITS) // owners for i in range(owners + 1)]
            cuts = np.searchsorted(distinct, np.array(edges, dtype=np.uint64))
            at = np.concatenate([[0], np.cumsum(copies)])
            rows = []
            for i, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if low < high:
                    code = golomb.encode(distinct[low:high] - np.uint64(edges[i]), edges[i + 1] - edges[i])
                    rows.append((block, i, high - low, *code, np.packbits(copies[low:high] > 1).tobytes(),
                                 copies[low:high].astype(np.uint32).tobytes(), ids[at[low] : at[high]].tobytes()))
            names = [c.split()[0] for c in LISTS.split(", ")]
            types = [pa.string(), pa.int32(), pa.int32(), pa.int32()] + [pa.binary()] * 5
            columns = [pa.array(list(c), t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, names=names)

        size = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            heads = np.frombuffer(b"".join(d[:8] for d in batch.column("digest").to_pylist()), dtype=">u8")
            held.append((heads.astype(np.uint64) >> np.uint64(64 - FINGERPRINT_BITS), batch.column("doc_id").to_numpy(zero_copy_only=False)))
            size += batch.num_rows
            if size >= BLOCK_DOCUMENTS:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    return run


def _answer(lists: pa.Table) -> pa.Table:
    """All lists of one owner to bitmaps of the fingerprints that several documents have."""
    rows = lists.to_pylist()
    values = [golomb.decode(r["size"], r["width"], r["quotients"], r["remainders"]) for r in rows]
    distinct, senders = np.unique(np.concatenate(values), return_counts=True)
    repeated = senders > 1
    bitmaps = []
    for r, v in zip(rows, values, strict=True):
        again = np.unpackbits(np.frombuffer(r["again"], dtype=np.uint8), count=r["size"]).astype(bool)
        bitmaps.append(np.packbits(again | repeated[np.searchsorted(distinct, v)]).tobytes())
    return pa.table({"block": lists["block"], "owner": lists["owner"], "repeated": pa.array(bitmaps, pa.binary())})


def _suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A sender's ids and the owner's bitmap to the ids of suspected documents."""
    for batch in batches:
        for row in batch.to_pylist():
            copies = np.frombuffer(row["copies"], dtype=np.uint32)
            marked = np.unpackbits(np.frombuffer(row["repeated"], dtype=np.uint8), count=len(copies)).astype(bool)
            ids = np.frombuffer(row["ids"], dtype=np.int64)[np.repeat(marked, copies)]
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids)})


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Which documents are copies of another one, white space aside, and which copy stays.

    Texts are equal when they are identical after deleting space and 0x09-0x0D; null counts as empty. Of equal texts
    the one with the most characters stays, then the one with the smallest doc_id. Returns for every document
    ``doc_id``, ``keep_id`` (the one that stays), ``group_size``, ``kept`` and ``text_sha256`` (of the text without
    white space). Extra columns are ignored.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    digests = keep(map_batches(documents, _digests, "doc_id long, digest binary"), "text_digests")
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")), digests.count() // 1_000_000)

    lists = keep(map_batches(digests, _send(owners), LISTS), "fingerprint_lists")
    answers = lists.drop("copies", "ids").groupBy("owner").applyInArrow(_answer, "block string, owner int, repeated binary")
    returned = lists.select("block", "owner", "copies", "ids").join(answers, ["block", "owner"])
    suspects = keep(map_batches(returned, _suspects, "doc_id long"), "suspected_copies")

    texts = documents.join(small_side(suspects), "doc_id", "left_semi")
    body = F.coalesce("text", F.lit(""))
    length = F.char_length(body)
    for character in WHITE_SPACE.decode():
        body = F.replace(body, F.lit(character), F.lit(""))
    # One number orders copies by length, then by smaller id, so that the aggregate stays a hash aggregate.
    scale = F.lit(str(1 << 64)).cast("decimal(20,0)")
    place = length.cast("decimal(10,0)") * scale - F.col("doc_id").cast("decimal(20,0)")
    groups = texts.select(body.alias("body"), length.alias("length"), place.alias("place")).groupBy("body").agg(
        F.count("*").alias("group_size"), F.max("length").alias("length"), F.max("place").alias("place"))
    keep_id = (F.col("length").cast("decimal(10,0)") * scale - F.col("place")).cast("long")
    groups = groups.where("group_size > 1").select(F.unhex(F.sha2("body", 256)).alias("digest"), "group_size", keep_id.alias("keep_id"))
    groups = small_side(keep(groups, "copy_groups"))
    keep_id = F.coalesce("keep_id", "doc_id")
    return digests.join(groups, "digest", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
