"""Long byte strings that occur more than once in a corpus, found by a family of suffix arrays.

Every window of ``length`` bytes names one anchor: the position in it whose short string has the smallest hash.
Equal windows have their anchors at the same place, so only windows with equal anchor strings can match. Starts that
follow each other with one anchor form a run. Runs that are equal as a whole are counted by hash; only those that
share an anchor but differ elsewhere go, with their text, into suffix arrays, which find the windows they share. An
anchor with very many differing runs would fill one task, so its runs are compared by hash, in parts and by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.common import keep, map_batches, passing_tables, raw_texts, text_slices
from meterline.llm.rolling import mix, prefix_sums, span_hashes
from meterline.llm.suffixes import LevelFamily

# Bytes of text that enter a suffix array at once.
LEVEL_BYTES = 2 << 20
# Bytes of text that are looked at together; arrays over them take up to a hundred times as much.
TEXT_BYTES = 1 << 18
# Pieces per task, so that most tasks need a single level.
PARTITION_PIECES = 3000
# Anchors with more differing runs than this are busy: their runs are compared by hash, not in a suffix array.
BUSY_ANCHOR = 2000
# Window starts per part of a run of a busy anchor.
PART_STARTS = 32

_SPACES = np.frombuffer(b" \t\n\x0b\x0c\r", dtype=np.uint8)

RUNS = "kind string, anchor long, content long, copies int, doc_id long, start long, size int, pivot int"
PIECES = "key long, doc_id long, start long, size int, piece binary, content long, windows array<long>"


def anchor_runs(data: np.ndarray, ends: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts with one anchor: (text number, first start, number of starts, anchor position)."""
    width = length - gram + 1
    sums = prefix_sums(data)
    at = np.arange(max(0, len(data) - gram + 1))
    keys = (span_hashes(sums, at, at + gram) >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    blocks = -(-len(keys) // width) + 1
    padded = np.full(blocks * width, np.iinfo(np.uint64).max)
    padded[: len(keys)] = keys
    table = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    begins = np.concatenate([[0], ends[:-1]])
    windows = np.maximum(ends - begins - length + 1, 0)
    owner = np.repeat(np.arange(len(ends)), windows)
    start = np.arange(windows.sum()) + (begins - np.cumsum(windows) + windows)[owner]
    anchor = (np.minimum(behind[start], ahead[start + width - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])]) if len(start) else anchor > 0
    first = np.flatnonzero(new)
    return owner[first], start[first], np.diff(np.concatenate([first, [len(start)]])), anchor[first]


def _find_runs(length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", TEXT_BYTES):
            texts = raw_texts(part.column("text"))
            data = np.frombuffer(b"".join(texts), dtype=np.uint8)
            ends = np.cumsum([len(t) for t in texts])
            text, start, size, anchor = anchor_runs(data, ends, length, gram)
            if not len(text):
                continue
            sums = prefix_sums(data)
            anchors = span_hashes(sums, anchor, anchor + gram)
            contents = span_hashes(sums, start, start + size + length - 1)
            order = np.lexsort((contents, anchors))
            text, start, size, anchor, anchors, contents = (x[order] for x in (text, start, size, anchor, anchors, contents))
            new = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (contents[1:] != contents[:-1])])
            copies = np.diff(np.concatenate([np.flatnonzero(new), [len(new)]]))
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)[text]
            local = start - (ends - [len(t) for t in texts])[text]
            again = np.repeat(copies > 1, copies)
            yield _run_rows("run", anchors[new], contents[new], np.minimum(copies, 2), ids[new], local[new], size[new], (anchor - start)[new])
            if again.any():
                zero = np.zeros(again.sum(), dtype=np.int64)
                yield _run_rows("span", zero.view(np.uint64), zero.view(np.uint64), zero, ids[again], local[again], size[again], zero)

    return run


def _run_rows(kind, anchor, content, copies, doc_id, start, size, pivot) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "kind": pa.array([kind] * len(doc_id)), "anchor": anchor.view(np.int64), "content": content.view(np.int64),
        "copies": copies.astype(np.int32), "doc_id": doc_id, "start": start, "size": size.astype(np.int32),
        "pivot": pivot.astype(np.int32)})


def _cut_pieces(length: int):
    """Runs with their text; those of busy anchors in parts, with hashes of the part and of its windows instead."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", TEXT_BYTES):
            texts, begin, whole, parts = raw_texts(part.column("text")), 0, [], []
            for doc_id, text, runs in zip(part.column("doc_id").to_pylist(), texts, part.column("runs").to_pylist(), strict=True):
                for r in runs:
                    start, end, pivot = r["start"], r["start"] + r["size"], r["start"] + r["pivot"]
                    if not r["busy"]:
                        whole.append((r["anchor"], doc_id, start, r["size"], text[start : end + length - 1]))
                        continue
                    cuts = [start, *range(pivot + 1 - (pivot - start) // PART_STARTS * PART_STARTS, end, PART_STARTS), end]
                    parts += [(r["anchor"], doc_id, low, high - low, begin, pivot) for low, high in zip(cuts[:-1], cuts[1:], strict=True)]
                begin += len(text)
            if whole:
                keys, ids, starts, sizes, pieces = zip(*whole, strict=True)
                yield _piece_rows(keys, ids, starts, sizes, piece=pa.array(pieces, pa.binary()))
            if parts:
                yield _part_rows(np.frombuffer(b"".join(texts), dtype=np.uint8), np.array(parts, dtype=np.int64).T, length)

    return run


def _part_rows(data: np.ndarray, parts: np.ndarray, length: int) -> pa.RecordBatch:
    """Hashes of parts of runs. The key of a part covers the bytes that all windows at such a distance from the anchor have."""
    anchor, ids, starts, sizes, begins, pivots = parts
    sums, low = prefix_sums(data), begins + starts
    distance = (pivots - starts - sizes + 1) // PART_STARTS * PART_STARTS
    top = begins + pivots - distance
    cores = span_hashes(sums, top, top + max(0, length - PART_STARTS + 1))
    keys = mix(cores ^ mix(anchor.view(np.uint64) + distance.astype(np.uint64)))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(low - offsets[:-1], sizes) + np.arange(offsets[-1])
    windows = pa.array(span_hashes(sums, at, at + length).view(np.int64))
    return _piece_rows(keys.view(np.int64), ids, starts, sizes, content=span_hashes(sums, low, low + sizes + length - 1).view(np.int64),
                       windows=pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), windows))


def _piece_rows(key, doc_id, start, size, piece=None, content=None, windows=None) -> pa.RecordBatch:
    kinds = {"piece": pa.binary(), "content": pa.int64(), "windows": pa.list_(pa.int64())}
    rest = {name: pa.nulls(len(key), kind) if column is None else column
            for (name, kind), column in zip(kinds.items(), (piece, content, windows), strict=True)}
    return pa.RecordBatch.from_pydict({
        "key": pa.array(key, pa.int64()), "doc_id": pa.array(doc_id, pa.int64()), "start": pa.array(start, pa.int64()),
        "size": pa.array(size, pa.int32()), **rest})


def _search_parts(parts: DataFrame) -> DataFrame:
    """Parts of runs of busy anchors to spans of window starts that occur more than once among them.

    Parts that are equal as a whole are counted; one of each and all others are compared window by window. All groups
    are by hash and only counted, so no task holds all the texts that quote a passage.
    """
    keys = parts.groupBy("key").agg(F.count("*").alias("total"), F.min("content").alias("low"), F.max("content").alias("high"))
    keys = keys.where("total > 1").select("key", (F.col("low") != F.col("high")).alias("mixed"))
    shared = keep(parts.join(keys, "key"), "shared_parts")
    contents = shared.groupBy("key", "content").agg(
        F.count("*").alias("total"), *(F.first(c).alias(c) for c in ("mixed", "doc_id", "start", "size", "windows")))
    contents = keep(contents, "part_contents")
    equal = contents.where("total > 1").select("key", "content")
    equal = shared.join(equal, ["key", "content"], "left_semi").select("doc_id", "start", "size")

    windows = contents.where("mixed").select("key", "doc_id", "start", F.posexplode("windows").alias("step", "window"))
    again = windows.groupBy("key", "window").count().where("count > 1").select("key", "window")
    again = windows.join(again, ["key", "window"], "left_semi")
    return equal.unionByName(again.select("doc_id", (F.col("start") + F.col("step")).alias("start"), F.lit(1).alias("size")))


def _search_levels(length: int):
    """Pieces of some anchors to spans of window starts that occur more than once among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family, ids, places, count = LevelFamily(length), [], [], 0
        for part in text_slices(batches, "piece", LEVEL_BYTES):
            sizes = part.column("size").to_numpy(zero_copy_only=False).astype(np.int64)
            data = np.frombuffer(b"".join(part.column("piece").to_pylist()), dtype=np.uint8)
            begins = np.cumsum(sizes + length - 1) - (sizes + length - 1)
            step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            family.add(data, np.repeat(begins, sizes) + step, np.arange(count, count + len(step)))
            ids.append(np.repeat(part.column("doc_id").to_numpy(zero_copy_only=False), sizes))
            places.append(np.repeat(part.column("start").to_numpy(zero_copy_only=False), sizes) + step)
            count += len(step)
        if not count:
            return
        found = family.repeated()
        ids, places = np.concatenate(ids)[found], np.concatenate(places)[found]
        if len(found):
            order = np.lexsort((places, ids))
            ids, places = ids[order], places[order]
            first = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (places[1:] != places[:-1] + 1)]))
            size = np.diff(np.concatenate([first, [len(ids)]])).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"doc_id": ids[first], "start": places[first], "size": size})

    return run


def repeated_windows(documents: DataFrame, length: int = 400) -> DataFrame:
    """Where strings of ``length`` UTF-8 bytes start that also start anywhere else in the corpus.

    Returns a written table with one row per document that has any: ``doc_id`` and ``windows``, an array of
    (start, size): ``size`` starts that follow each other. Both occurrences of a repeated string count, also within
    one document and when they overlap. Null and short texts have none.
    """
    with passing_tables():
        return _repeated_windows(documents, length)


def _repeated_windows(documents: DataFrame, length: int) -> DataFrame:
    gram = length // 4
    documents = documents.select("doc_id", "text")
    runs = keep(map_batches(documents, _find_runs(length, gram), RUNS), "anchor_runs")
    whole = runs.where("kind = 'span'").select("doc_id", "start", "size")
    runs = runs.where("kind = 'run'")

    anchors = runs.groupBy("anchor").agg(
        F.sum("copies").alias("total"), F.min("content").alias("low"), F.max("content").alias("high"))
    anchors = anchors.where("total > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed"))
    shared = keep(runs.drop("kind").join(anchors, "anchor"), "shared_runs")
    contents = shared.groupBy("anchor", "content").agg(
        F.sum("copies").alias("total"), F.first("mixed").alias("mixed"),
        *(F.first(c).alias(c) for c in ("doc_id", "start", "size", "pivot")))
    contents = keep(contents, "run_contents")
    equal = contents.where("total > 1").select("anchor", "content")
    equal = shared.where("copies = 1").join(equal, ["anchor", "content"], "left_semi").select("doc_id", "start", "size")

    mixed = contents.where("mixed")
    busy = mixed.groupBy("anchor").count().select("anchor", (F.col("count") > BUSY_ANCHOR).alias("busy"))
    wanted = mixed.join(busy, "anchor").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "size", "pivot", "busy")).alias("runs"))
    texts = documents.join(keep(wanted, "wanted_runs"), "doc_id")
    pieces = keep(map_batches(texts, _cut_pieces(length), PIECES), "pieces")
    busy_parts = _search_parts(pieces.where("windows is not null").drop("piece"))
    pieces = pieces.where("windows is null").drop("content", "windows")
    parts = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), pieces.count() // PARTITION_PIECES)
    partly = map_batches(pieces.repartition(parts, "key"), _search_levels(length), "doc_id long, start long, size int")

    found = whole.unionByName(equal).unionByName(partly).unionByName(busy_parts)
    return keep(found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("windows")), "repeated_windows", lasting=True)


def removed_spans(windows: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Maximal byte spans covered by the windows, in order."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted((w["start"], w["start"] + w["size"] - 1 + length) for w in windows or ()):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def _cut(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    borders = [0, *(x for span in spans for x in span), len(text)]
    return b"".join(text[i:j] for i, j in zip(borders[0::2], borders[1::2], strict=True))


def _strip(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", TEXT_BYTES):
            texts = raw_texts(part.column("text"))
            spans = [removed_spans(w, length) for w in part.column("windows").to_pylist()]
            rest = [_cut(t, s) for t, s in zip(texts, spans, strict=True)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"),
                "n_bytes": pa.array([len(t) for t in texts], pa.int64()),
                "n_removed": pa.array([len(t) - len(r) for t, r in zip(texts, rest, strict=True)], pa.int64()),
                "n_spans": pa.array([len(s) for s in spans], pa.int64()),
                "kept": pa.array(rest, pa.binary())})

    return run


def remove_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """Each document without the bytes that a repeated string of ``length`` bytes covers.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the remaining
    UTF-8 bytes, of which a cut may split a character. Null texts count as empty, extra columns are ignored.
    """
    windows = repeated_windows(documents, length)
    texts = documents.select("doc_id", "text").join(windows, "doc_id", "left")
    return map_batches(texts, _strip(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _strip_characters(length: int):
    """Texts without their repeated spans, which shrink to whole characters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", TEXT_BYTES):
            texts = []
            for text, windows in zip(raw_texts(part.column("text")), part.column("windows").to_pylist(), strict=True):
                whole = []
                for start, end in removed_spans(windows, length):
                    while start < end and text[start] & 0xC0 == 0x80:
                        start += 1
                    while start < end < len(text) and text[end] & 0xC0 == 0x80:
                        end -= 1
                    whole.append((start, end))
                texts.append(_cut(text, whole).decode())
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "rest": pa.array(texts, pa.string())})

    return run


def _word_windows(length: int, words: int):
    """Strings of so many words that can occur twice: those within repeated spans, and those shorter than ``length``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", TEXT_BYTES):
            texts = raw_texts(part.column("text"))
            data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
            sizes = np.array([len(t) for t in texts])
            begins = 1 + np.cumsum(sizes + 1) - (sizes + 1)
            inside, single = ~np.isin(data, _SPACES), (data >= 0xE3) & (data <= 0xE9)
            low = np.flatnonzero(inside[1:] & (~inside[:-1] | single[1:])) + 1
            high = np.flatnonzero(inside[:-1] & (~inside[1:] | single[1:])) + 1
            low, high = low[: max(0, len(low) - words + 1)], high[words - 1 :]
            text = np.searchsorted(begins, low, side="right") - 1
            spans = [(b + i, b + j) for b, w in zip(begins.tolist(), part.column("windows").to_pylist(), strict=True)
                     for i, j in removed_spans(w, length)]
            first, last = np.array([(0, 0), *spans]).T
            repeated = high <= last[np.searchsorted(first, low, side="right") - 1]
            wanted = (high <= (begins + sizes)[text]) & (repeated | (high - low < length))
            low, high, text = low[wanted], high[wanted], text[wanted]
            sums, middle = prefix_sums(data), (low + high) // 2
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id").to_numpy(zero_copy_only=False)[text], "start": low - begins[text],
                "size": (high - low).astype(np.int32), "head": span_hashes(sums, low, middle).view(np.int64),
                "tail": span_hashes(sums, middle, high).view(np.int64)})

    return run


def repeated_word_windows(documents: DataFrame, length: int, words: int) -> DataFrame:
    """Where strings of ``words`` words stand that also stand anywhere else in the corpus, however long they are.

    Words end at white space; each Chinese or Japanese character begins a word. Returns a written table like that of
    ``repeated_windows`` for strings of one byte: ``size`` is the length of the string. Strings of at least ``length``
    bytes are found among the repeated strings of that length, shorter ones are rare and compared directly.
    """
    with passing_tables():
        texts = documents.select("doc_id", "text").join(repeated_windows(documents, length), "doc_id", "left")
        found = map_batches(texts, _word_windows(length, words), "doc_id long, start long, size int, head long, tail long")
        found = keep(found, "word_windows")
        again = found.groupBy("head", "tail").count().where("count > 1").select("head", "tail")
        found = found.join(again, ["head", "tail"], "left_semi").groupBy("doc_id")
        return keep(found.agg(F.collect_list(F.struct("start", "size")).alias("windows")), "repeated_word_windows", lasting=True)


def without_repeats(documents: DataFrame, length: int = 400, words: int = 0) -> DataFrame:
    """The documents with repeated strings of ``length`` bytes cut from their texts, all columns kept.

    With ``words``, repeated strings of so many words are cut instead, and ``length`` only steers the search. A column ``n_chars`` follows the new text. Documents of which nothing but white space is left go; those without
    repeats stay as they are.
    """
    if words:
        windows, length = repeated_word_windows(documents, length, words), 1
    else:
        windows = repeated_windows(documents, length)
    texts = documents.select("doc_id", "text").join(windows, "doc_id")
    rest = keep(map_batches(texts, _strip_characters(length), "doc_id long, rest string"), "stripped_texts")
    joined = documents.join(rest, "doc_id", "left").where(F.col("rest").isNull() | (F.btrim("rest", F.lit(_SPACES.tobytes().decode())) != ""))
    joined = joined.withColumn("text", F.coalesce("rest", "text"))
    if "n_chars" in documents.columns:
        size = F.char_length("text").cast(documents.schema["n_chars"].dataType)
        joined = joined.withColumn("n_chars", F.when(F.col("rest").isNotNull(), size).otherwise(F.col("n_chars")))
    return joined.select(documents.columns)
