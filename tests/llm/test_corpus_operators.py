"""Corpus operators against brute-force versions, exact round trips and held-out accuracy, on small made-up rows."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterline.llm import (byte_bpe, components, exact_dedup, golomb, host_trust, language, ngram_join, packing, repeats,
                           suffixes, token_counts, vectors, warc)

WORDS = "alpha beta gamma delta omega river stone cloud green seven under light table north paper wheel".split()


def texts(seed: int = 1, count: int = 60) -> list[str | None]:
    """Made-up texts with copies, near copies, a shared passage, repetition, other scripts, and odd rows."""
    random = np.random.default_rng(seed)

    def write(n):
        return " ".join(random.choice(WORDS, n))

    passage = write(90)
    rows: list[str | None] = [None, "", " ", "a", "A  b", "a b", "\n\t", "ab" * 300, "x" * 1000, "é漢🙂 " * 150, "it's  12\n\n3 !? "]
    for _ in range(count):
        text = write(int(random.integers(3, 160)))
        rows.append(text)
        kind = random.integers(0, 5)
        if kind == 0:
            rows += [text, text.replace(" ", "\n"), text + " "]
        elif kind == 1:
            words = text.split()
            words[len(words) // 2] = "changed"
            rows += [" ".join(words), text.upper(), text + " more"]
        elif kind == 2:
            rows.append(write(20) + passage + write(15))
    return rows


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(texts(), start=-3))


@pytest.fixture(scope="module")
def documents(spark, rows):
    # Columns that an operator might use itself must not disturb it.
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({"kind": F.lit("x"), "windows": F.lit(1), "length": F.lit(None).cast("int"), "n_chars": F.char_length("text")})


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


@pytest.fixture(scope="module")
def definition():
    return byte_bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_components_follow_long_paths_and_hubs(spark):
    path = [(i, i + 1) for i in range(10, 40)]
    edges = spark.createDataFrame(path + [(100, i) for i in range(101, 130)] + [(5, 5), (7, None)], "a long, b long")
    found = {r["id"]: r["root"] for r in components.components(edges).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 130)}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_ngram_groups_equal_all_pairs(documents, rows, words, percent, monkeypatch):
    monkeypatch.setattr(ngram_join, "CELL_SETS", 14)
    sets = {}
    for doc_id, text in rows:
        cut = (text or "").encode().lower().split()
        grams = {tuple(cut[i : i + words]) for i in range(len(cut) - words + 1)}
        sets[doc_id] = grams or ({tuple(cut)} if cut else set())
    root = {d: d for d in sets}
    for _ in range(len(sets)):
        before = dict(root)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
        if before == root:
            break
    got = by_id(ngram_join.ngram_jaccard_groups(documents, words, percent), "n_shingles", "component_id")
    assert got == {d: (len(s), root[d]) for d, s in sets.items()}


def test_golomb_codes_give_back_their_values():
    random = np.random.default_rng(2)
    for size in (0, 1, 2, 999):
        values = np.sort(random.integers(0, 1 << 45, size, dtype=np.uint64).repeat(2))
        assert (golomb.decode(len(values), *golomb.encode(values, 1 << 45)) == values).all()


def test_exact_copies(documents, rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().translate(None, b" \t\n\x0b\x0c\r")].append((-len(text or ""), doc_id))
    want = {}
    for body, members in groups.items():
        keep = min(members)[1]
        want |= {d: (keep, len(members), d == keep, hashlib.sha256(body).hexdigest()) for _, d in members}
    assert by_id(exact_dedup.exact_duplicates(documents), "keep_id", "group_size", "kept", "text_sha256") == want


def covered(data: bytes, counts: Counter, length: int) -> np.ndarray:
    mark = np.zeros(len(data), dtype=bool)
    for i in range(len(data) - length + 1):
        if counts[data[i : i + length]] > 1:
            mark[i : i + length] = True
    return mark


def without_repeated(data: dict[int, bytes], length: int) -> dict[int, tuple[int, int, int, bytes]]:
    """Size, removed bytes, removed spans and rest of each text, from a count of all windows."""
    counts = Counter(t[i : i + length] for t in data.values() for i in range(len(t) - length + 1))
    want = {}
    for doc_id, text in data.items():
        mark = covered(text, counts, length)
        spans = int(np.count_nonzero(np.diff(mark.astype(int), prepend=0) == 1))
        want[doc_id] = (len(text), int(mark.sum()), spans, bytes(np.frombuffer(text, dtype=np.uint8)[~mark]))
    return want


def removed(df) -> dict[int, tuple[int, int, int, bytes]]:
    got = by_id(repeats.remove_repeats(df), "n_bytes", "n_removed", "n_spans", "kept")
    return {d: (*v[:3], bytes(v[3])) for d, v in got.items()}


@pytest.mark.parametrize("busy", [2000, 2])
def test_repeated_strings_equal_a_count_of_all_windows(documents, rows, busy, monkeypatch):
    monkeypatch.setattr(repeats, "BUSY_ANCHOR", busy)
    monkeypatch.setattr(repeats, "LEVEL_BYTES", 5000)
    want = without_repeated({d: (t or "").encode() for d, t in rows}, 400)
    assert any(n for _, n, _, _ in want.values())
    assert removed(documents) == want


def test_single_repeated_windows_of_busy_anchors(spark, monkeypatch):
    """Passages of exactly the searched length, at each distance from their anchor, in surroundings that all differ."""
    monkeypatch.setattr(repeats, "BUSY_ANCHOR", 2)
    random = np.random.default_rng(8)
    letters = random.integers(97, 123, 60_000).astype(np.uint8)
    _, first, size, anchor = repeats.anchor_runs(letters, np.array([len(letters)]), 400, 100)
    start = {int(a - s): s for f, n, a in zip(first, size, anchor, strict=True) for s in range(f, f + n)}
    assert sorted(start) == list(range(301))
    data = {}
    for at in start.values():
        passage = letters[at : at + 400].tobytes()
        for end in (b"", b"A", b"B", b"C" * 30):
            data[len(data)] = random.integers(97, 123, 40).astype(np.uint8).tobytes() + passage + end
    df = spark.createDataFrame([(d, t.decode()) for d, t in data.items()], "doc_id long, text string")
    want = without_repeated(data, 400)
    assert all(n >= 400 for _, n, _, _ in want.values())
    assert removed(df) == want


def test_suffix_arrays_never_get_a_piece_of_every_quoting_text(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUSY_ANCHOR", 5)
    most, run_batches = [], repeats.map_batches

    def watched(df, run, schema):
        if "piece" in df.columns:
            most.append(df.groupBy("key").count().agg(F.max("count")).first()[0] or 0)
        return run_batches(df, run, schema)

    monkeypatch.setattr(repeats, "map_batches", watched)
    random = np.random.default_rng(9)
    passage, *around = (random.integers(97, 123, n).astype(np.uint8).tobytes() for n in (1500, *[300] * 80))
    data = {i: around[2 * i] + passage + around[2 * i + 1] for i in range(40)}
    df = spark.createDataFrame([(d, t.decode()) for d, t in data.items()], "doc_id long, text string")
    assert removed(df) == without_repeated(data, 400)
    assert len(most) == 1 and most[0] <= 5


def test_texts_without_repeats_keep_whole_characters_and_columns(documents):
    left = repeats.without_repeats(documents, 100)
    assert left.columns == documents.columns
    found = by_id(left, "text", "n_chars")
    assert all(size == len(text) for text, size in found.values() if text is not None)
    assert all(text is None or "�" not in text for text, _ in found.values())


@pytest.mark.parametrize("length", [60, 240])
def test_repeated_passages_are_measured_in_words(spark, documents, rows, length):
    short = " ".join("to the a of it is in we go on"[i % 7 :][: 2 + i % 3].strip() or "x" for i in range(60))
    more = [(1000, "one " + short + " two"), (1001, "three " + short), (1002, "漢字" * 40 + "。"), (1003, "仮" + "漢字" * 40)]
    df = documents.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    data = {d: (t or "").encode() for d, t in rows + more}
    places = {d: [m.span() for m in re.finditer(rb"\S[^\s\xe3-\xe9]*", t)] for d, t in data.items()}
    windows = [(d, a[0], b[1]) for d, p in places.items() for a, b in zip(p, p[50:], strict=False)]
    counts = Counter(data[d][i:j] for d, i, j in windows)
    want = {d: t for d, t in rows + more}
    marks = {d: np.ones(len(t), dtype=bool) for d, t in data.items()}
    for d, i, j in windows:
        if counts[data[d][i:j]] > 1:
            marks[d][i:j] = False
    for d, mark in marks.items():
        if not mark.all():
            want[d] = np.frombuffer(data[d], dtype=np.uint8)[mark].tobytes().decode()
    assert (want[1000], want[1001]) == ("one  two", "three ")
    got = by_id(repeats.without_repeats(df, length, words=51), "text")
    assert got == {d: (t,) for d, t in want.items() if marks[d].all() or t.strip(" ")}


def test_suffix_levels_report_each_repeat_once_merged():
    random = np.random.default_rng(3)
    data = random.integers(97, 99, 4000).astype(np.uint8)
    family, length = suffixes.LevelFamily(11), 11
    for start in range(0, 4000, 500):
        family.add(data[start : start + 500], np.arange(500 - length + 1), np.arange(start, start + 500 - length + 1))
    windows = {i: data[i : i + length].tobytes() for s in range(0, 4000, 500) for i in range(s, s + 500 - length + 1)}
    counts = Counter(windows.values())
    assert family.repeated().tolist() == [i for i, w in windows.items() if counts[w] > 1]
    assert len(family.levels) == 1


def test_token_ids_equal_another_implementation(documents, rows, definition):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    other = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    want = {}
    for doc_id, text in rows:
        ids = other.encode_ordinary(text or "")
        want[doc_id] = (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
    assert by_id(byte_bpe.round_trips(documents, definition), "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_offsets_name_the_character_of_each_token(definition):
    codec = byte_bpe.codec(definition)
    text = "a 漢🙂 it's  x"
    ids = codec.encode([text])[0]
    starts = np.cumsum([0, *(len(codec.token_bytes[i]) for i in ids[:-1])])
    assert codec.offsets(text, ids).tolist() == [len(text.encode()[: s + 1].decode(errors="replace")) - 1 for s in starts]
    assert codec.decode(ids).decode() == text


def test_packing_is_whole_and_close_to_the_lower_bound(documents, rows):
    definition = byte_bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    codec = byte_bpe.codec(definition)
    pieces, places = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(documents, definition, capacity=200).collect():
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    total = 0
    for doc_id, text in rows:
        ids = np.append(codec.encode([text or ""])[0], 2).astype("<u4")
        at = 0
        for number, (piece, start, length, check) in enumerate(sorted(pieces[doc_id])):
            assert (piece, start, check) == (number, at, zlib.crc32(ids[at : at + length].tobytes()))
            assert length == 200 or number == 0
            at += length
        assert at == len(ids)
        total += at
    for place in places.values():
        place.sort()
        assert [o for o, _ in place] == np.cumsum([0, *(n for _, n in place[:-1])]).tolist()
        assert sum(place[-1]) <= 200
    assert len(places) <= 1.05 * total / 200 + 1


def test_plan_uses_every_piece_within_the_bound():
    random = np.random.default_rng(4)
    for size in (0, 1, 50, 5000):
        counts = np.bincount(random.integers(1, 101, size), minlength=101)
        plan = packing.plan_patterns(counts, 100)
        used = Counter()
        for lengths, times in plan:
            assert sum(lengths) <= 100
            for n in lengths:
                used[n] += times
        assert used == Counter({n: int(c) for n, c in enumerate(counts) if c})
        assert packing.lower_bound(counts, 100) <= sum(t for _, t in plan) <= packing.lower_bound(counts, 100) * 1.03 + 1


@pytest.mark.parametrize("pieces", [{1: 500}, {1: 403, 2: 700, 90: 3}, {2: 5000}, {1: 3, 2: 900, 1000: 7, 1024: 2}])
@pytest.mark.parametrize("tries", [packing.SEARCH_FILLINGS, 1])
def test_plan_is_whole_with_many_tiny_pieces(pieces, tries, monkeypatch):
    monkeypatch.setattr(packing, "SEARCH_FILLINGS", tries)
    counts = np.zeros(1025, dtype=np.int64)
    counts[list(pieces)] = list(pieces.values())
    plan, used = packing.plan_patterns(counts, 1024), Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 1024
        for n in lengths:
            used[n] += times
    assert used == pieces
    assert sum(t for _, t in plan) <= packing.lower_bound(counts, 1024) + 1


def test_empty_texts_share_a_sequence(spark):
    df = spark.range(500).selectExpr("id as doc_id", "if(id % 2 = 0, '', null) as text")
    got = packing.pack_documents(df, byte_bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    assert sorted((r["sequence_id"], r["offset"], r["length"]) for r in got.collect()) == [(0, i, 1) for i in range(500)]


def test_token_counts_equal_a_plain_best_path(spark, documents, rows):
    ranks = {p.encode(): i for i, p in enumerate([" a", "al", " al", "pha", "et", "a", "be", " be", "ta", "gam", "ma", "ver", " ri", "on", "ston"])}
    pieces = token_counts.Pieces(ranks)
    score = {p: -np.log(r + 1) - np.log(np.log(len(ranks) + 1)) for p, r in ranks.items()}
    score = {bytes([b]): min(score.values()) - 10 for b in range(256)} | score

    def best(word):
        found = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            found.append(max((found[s][0] + score[word[s:end]], -s, found[s][1] + 1) for s in range(end) if word[s:end] in score)[::2])
        return found[-1][1]

    words = sorted({b" " + w for _, t in rows for w in (t or "").encode().split()} | {b""})
    assert token_counts.count_pieces(words, pieces).tolist() == [best(w) if w else 0 for w in words]
    got = by_id(token_counts.count_tokens(documents, ranks), "n_tokens")
    assert got == {d: (sum(best(b" " + w) for w in (t or "").encode().split()),) for d, t in rows}


@pytest.mark.parametrize("limits", [{}, {"BROADCAST_BYTES": 0, "BLOCK": 10}])
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(vectors, name, value)
    random = np.random.default_rng(5)
    data = random.standard_normal((700, 16)).astype(np.float32)
    data[300:340] = data[300]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    # Made-up unusable vectors take no part.
    odd = [(1000, None), (1100, [0.0] * 16), (1200, [float("nan")] * 16), (1300, [1.0, None] + [0.0] * 14), (1400, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(5)
    index, center = vectors.build_index(df)
    found = defaultdict(list)
    for r in vectors.nearest_neighbours(index, center, index.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 700, 20))
    hits = 0
    for query, near in found.items():
        distance = np.sqrt(((data.astype(float) - data[query].astype(float)) ** 2).sum(axis=1))
        distance[query] = np.inf
        want = np.lexsort((np.arange(700), distance))[:10]
        hits += len({v for v, _ in near} & set(want.tolist()))
        assert all(s == distance[v] for v, s in near)
    assert hits >= 0.99 * 10 * len(found)


@pytest.mark.parametrize("size", [3, 64, 2100])
def test_estimates_from_packed_bits_keep_their_bounds(size):
    data = np.random.default_rng(size).standard_normal((300, size)).astype(np.float32)
    center, bits = data.mean(axis=0).astype(float), -(-size * vectors.BITS_PER_COMPONENT // 64) * 64
    rows = pa.RecordBatch.from_pydict({"vec_id": np.arange(300), "embedding": pa.array(list(data), pa.list_(pa.float32()))})
    coded = next(vectors._encode(center, bits)(iter([rows])))
    block = vectors._Block(coded.serialize().to_pybytes())
    queries = vectors._Queries(coded.slice(0, 50).serialize().to_pybytes(), center, 5)
    about, error = queries.bounds(block, slice(0, 300))
    exact = ((data[:, None].astype(float) - data[:50]) ** 2).sum(axis=2)
    assert (np.abs(about - exact) <= error).mean() > 0.98
    assert np.corrcoef(about.ravel(), exact.ravel())[0, 1] > 0.8


def test_archives_read_back(spark):
    pages = [(5, "http://a/ b\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (9, "http://c", None), (1, "http://d", ""), (7, "u", "\r\n\r\nWARC/1.1")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("refers_to", F.lit(3))
    index, folder = warc.write_archives(df)
    got = {r["page_id"]: r for r in warc.read_records(index, folder).collect()}
    assert {i: (r["record_type"], r["refers_to"], r["html"]) for i, r in got.items()} == {
        5: ("revisit", 2, None), 2: ("response", None, "<p>é</p>"), 9: ("revisit", 1, None), 1: ("response", None, ""),
        7: ("response", None, "\r\n\r\nWARC/1.1")}
    assert all(r["payload_digest"] == warc.digest_of((h or "").encode()) and r["payload_bytes"] == len((h or "").encode())
               and r["url"] == u for i, u, h in pages for r in [got[i]])
    one = warc.read_records(index.where("page_id = 7"), folder).collect()
    assert [r["page_id"] for r in one] == [7]


RULES = [host_trust.Rule("block", "net", "/"), host_trust.Rule("allow", "good.net", "/en/"), host_trust.Rule("block", "bad.com", "/")]


def test_rules_and_host_standing(spark):
    pages = [(1, "http://X.Good.net/en/a?b", ""), (2, "http://good.net/de", ""), (3, "http://xbad.com/", ""), (4, None, None),
             (5, "no url", ""), (6, "https://bad.com/x#y", ""), (7, "http://friend.org", '<a href="http://bad.com/z">'), (8, "http://net", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in host_trust.judge_pages(df, RULES).collect()}
    assert got == {1: ("x.good.net", "/en/a", "good.net/en/", "allow"), 2: ("good.net", "/de", "net/", "block"),
                   3: ("xbad.com", "/", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("bad.com", "/x", "bad.com/", "block"), 7: ("friend.org", "", None, "block"), 8: ("net", "", None, "allow")}


def test_languages_on_held_out_and_mixed_texts(spark):
    random = np.random.default_rng(6)
    vocabulary = {"en": "the of and that was with from they".split(), "de": "der die und nicht mit auch für über".split()}
    rows = [(i, " ".join(random.choice(vocabulary[lang], 40)), lang) for i in range(200) for lang in [("en", "de")[i % 2]]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(df.where("doc_id < 100"))
    got = by_id(language.identify_languages(df.where("doc_id >= 100"), model), "lang_pred")
    assert all(got[i] == (lang,) for i, _, lang in rows[100:])
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 €!"), (4, rows[0][1] + ". " + rows[1][1])], "doc_id long, text string")
    got = by_id(language.identify_languages(odd, model), "lang_pred", "score", "languages")
    assert [got[i][:2] for i in (1, 2, 3)] == [("und", 0.0)] * 3
    assert {r["lang"]: round(r["share"], 1) for r in got[4][2]} == {"en": 0.5, "de": 0.5}


def test_languages_with_short_texts_only_are_learned():
    random = np.random.default_rng(10)
    vocabulary = {"en": "the of and that was with from they".split(), "fr": "le les des est dans pour une avec".split()}
    sample = [(" ".join(random.choice(vocabulary[lang], size)), lang) for _ in range(60) for lang, size in (("en", 80), ("fr", 5))]
    model = language.fit(*zip(*sample, strict=True))
    words = language.word_features([" ".join(vocabulary["fr"]), " ".join(vocabulary["en"])])
    found, _ = language.marginals(language.emissions(words, model), *language.chains(words.text), model.transitions)
    assert [model.languages[k] for k in found.argmax(axis=1)] == ["fr"] * 8 + ["en"] * 8


def test_forward_backward_equals_all_labellings():
    random = np.random.default_rng(7)
    scores, transitions = random.standard_normal((4, 2)), random.standard_normal((2, 2))
    weights = defaultdict(float)
    for path in np.ndindex(2, 2, 2, 2):
        total = sum(scores[i, k] for i, k in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path, path[1:], strict=False))
        for i, k in enumerate(path):
            weights[i, k] += np.exp(total)
    want = np.array([[weights[i, k] for k in range(2)] for i in range(4)])
    got, expected = language.marginals(scores, np.zeros(4, dtype=int), np.arange(4), transitions)
    assert np.allclose(got, want / want.sum(axis=1, keepdims=True))
    assert np.isclose(expected.sum(), 3)


def test_empty_tables(spark, nothing, definition):
    assert ngram_join.ngram_jaccard_groups(nothing).collect() == []
    assert exact_dedup.exact_duplicates(nothing).collect() == []
    assert repeats.remove_repeats(nothing).collect() == []
    assert byte_bpe.round_trips(nothing, definition).collect() == []
    assert packing.pack_documents(nothing, definition).collect() == []
    assert token_counts.count_tokens(nothing, {b"a": 0}).collect() == []
    assert language.identify_languages(nothing, language.train(nothing.withColumn("lang", F.lit("en")))).collect() == []
    index, center = vectors.build_index(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert vectors.nearest_neighbours(index, center, index).collect() == []
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_records(*warc.write_archives(pages)).collect() == []
    assert host_trust.judge_pages(pages, RULES).collect() == []
