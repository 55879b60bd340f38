"""Packing against best fit and the optimum, long words, giant sets and repeated rows. All rows are made up."""

import base64
import os
import random
import time
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import exact_dedup, ngram_join, packing, repeats, token_counts, warc


def plain_best_fit(lengths, capacity):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= n]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - n)
    return len(rooms)


def fewest_sequences(lengths, capacity):
    @cache
    def rest(left, room):
        if not left:
            return 0
        options = [rest(left[:i] + left[i + 1:], room - n) for i, n in enumerate(left) if n <= room and n not in left[:i]]
        return min(options) if options else 1 + rest(left, capacity)

    return 1 + rest(tuple(sorted(lengths, reverse=True)), capacity)


def planned(lengths, capacity):
    plan = packing.plan_patterns(np.bincount(lengths, minlength=capacity + 1), capacity)
    assert all(sum(pattern) <= capacity for pattern, _ in plan)
    assert sorted(n for pattern, number in plan for n in pattern * number) == sorted(lengths)
    return sum(number for _, number in plan)


def test_packing_is_never_worse_than_best_fit():
    draw = random.Random(8)
    for _ in range(60):
        capacity = draw.choice([30, 100, 257])
        lengths = [min(capacity, 1 + int(draw.expovariate(1 / draw.choice([5, 20, 60])))) for _ in range(draw.randint(1, 400))]
        counts = np.bincount(lengths, minlength=capacity + 1)
        assert sum(number for _, number in packing.best_fit_decreasing(counts, capacity)) == plain_best_fit(lengths, capacity)
        assert planned(lengths, capacity) <= plain_best_fit(lengths, capacity)


def test_packing_of_few_pieces_is_optimal():
    draw = random.Random(9)
    for _ in range(60):
        lengths = [draw.randint(2, 14) for _ in range(draw.randint(1, 9))]
        assert planned(lengths, 20) == fewest_sequences(lengths, 20)


@pytest.fixture(scope="module")
def pieces():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return token_counts.Pieces({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})


def test_long_words_are_counted_quickly_and_alike(pieces):
    draw = random.Random(2)
    words = sorted({bytes(draw.choices(b"-=aeinrst\xc3\xa9", k=draw.randint(1, 300))) for _ in range(50)} | {b"-" * 300, b" " + b"=" * 150})
    assert [token_counts.count_alone(w, pieces) for w in words] == token_counts.count_pieces(words, pieces).tolist()
    begun = time.perf_counter()
    assert 0 < token_counts.count_alone(b" " + b"-" * 20_000, pieces) < 2000
    assert time.perf_counter() - begun < 1


def test_links_of_giant_sets_are_exact():
    common, sizes = np.array([[20_000_019, 18_947_386], [18_947_386, 20_000_019]]), np.array([20_000_019, 20_000_019])
    union = 2 * 20_000_019 - 18_947_386
    percent = 90
    assert (ngram_join.linked(common.copy(), sizes, percent)[1] == 0) == (100 * 18_947_386 >= percent * union)
    assert ngram_join.linked(common - 1000, sizes, percent)[1] == 1
    assert ngram_join.overlap_counts([np.arange(5, dtype=np.uint64), np.arange(3, 9, dtype=np.uint64)]).tolist() == [[2, 2], [2, 2]]


def test_repeated_rows_count_once_each(spark):
    documents = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "ab"), (3, "c")], "doc_id long, text string")
    got = sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in exact_dedup.exact_duplicates(documents).collect())
    assert got == [(1, 1, 3), (1, 1, 3), (2, 1, 3), (3, 3, 1)]
    pages = spark.createDataFrame([(1, "u", "x"), (2, "u", "x"), (2, "u", "x")], "page_id long, url string, html string")
    index, _ = warc.write_archives(pages)
    assert sorted((tuple(r) for r in index.select("page_id", "refers_to").collect()), key=lambda r: r[0]) == [(1, None), (2, 1), (2, 1)]


def test_texts_of_white_space_alone_go(spark):
    passage = " ".join(f"word{i}" for i in range(80))
    documents = spark.createDataFrame([(1, passage + "\n"), (2, passage + "\n\t"), (3, "other")], "doc_id long, text string")
    assert [r["doc_id"] for r in repeats.without_repeats(documents, length=100).select(F.col("doc_id")).collect()] == [3]
