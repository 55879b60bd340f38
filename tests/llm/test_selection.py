"""Hard negatives, toxicity and importance resampling against brute force and held-out labels. All rows are made up."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from meterline.llm import hard_negatives, importance, queries, toxicity

VECTORS = "vec_id long, label int, vector array<long>, tree string, score double"


def expected_negatives(rows, is_anchor, positives=5, negatives=5):
    best = {}
    for i, label, vector in rows:
        if i is not None and label is not None and vector is not None and None not in vector:
            best[i] = min(best.get(i, (label, vector)), (label, vector))
    score = lambda a, b: sum(x * y for x, y in zip(best[a][1], best[b][1]))
    out = set()
    for a in filter(is_anchor, best):
        order = sorted((i for i in best if i != a), key=lambda i: (-score(a, i), i))
        for p in [i for i in order if best[i][0] == best[a][0]][:positives]:
            high = score(a, p)
            inside = [i for i in order if best[i][0] != best[a][0] and 80 * high <= 100 * score(a, i) <= 100 * high]
            out |= {(a, p, rank + 1, i, high, score(a, i)) for rank, i in enumerate(inside[:negatives])}
    return out


def test_hard_negatives_equal_brute_force(spark):
    draw = random.Random(3)
    centres = [[draw.randint(-90, 90) for _ in range(5)] for _ in range(12)]
    rows = [(i, i % 3, [x + draw.randint(-3, 3) for x in centres[draw.randrange(12)]]) for i in range(1200)]
    # A third of the rows share one vector; others are repeated, null, short, empty or all zero.
    rows += [(i, i % 2, [50, 50, 0, 0, 1]) for i in range(1200, 1800)]
    rows += [rows[0], rows[40], (40, 9, [1, 2, 3, 4, 5]), (None, 1, [1] * 5), (1801, None, [1] * 5), (1802, 1, None), (1803, 1, [1, None]),
             (1804, 2, [70, 70]), (1840, 0, []), (1880, 1, [0] * 5), (1920, 1, [60, 60])]
    table = spark.createDataFrame([(*row, "x", 0.0) for row in rows], VECTORS)
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 40 == 0).collect()]
    want = expected_negatives(rows, lambda i: i % 40 == 0)
    assert len(got) == len(want) and set(got) == want


def test_hard_negatives_of_an_empty_table(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).collect() == []


def test_cover_tree_reaches_every_vector():
    vectors = np.random.default_rng(5).integers(-40, 40, (300, 3)).astype(float)
    vectors[200:260] = vectors[7]
    order, tree = hard_negatives.grow(vectors)
    squares = (vectors**2).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squares.max() - squares)])[order]
    assert sorted(order) == list(range(300)) and (np.diff(tree.level) >= 0).all() and tree.level[0] == 0
    for i in range(300):
        node = i
        for depth in range(tree.level[-1], -1, -1):
            if tree.level[node] > depth:
                node = tree.parent[node]
            assert tree.level[node] <= depth and np.linalg.norm(points[node] - points[i]) <= tree.reach[node, depth] + 1e-4


def expected_draw(docs, target, percent, least_words=20, seed=7):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = {i: i + 32 for i in range(65, 91)}

    def features(text):
        words = word.findall((text or "").translate(lower))
        return words, [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    corpus, wanted = (Counter(b for t in texts for b in features(t)[1]) for texts in ([t for _, t in docs], target))
    s, t = corpus.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in range(10_000)]
    rows = []
    for i, text in docs:
        words, buckets = features(text)
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((len(words) < least_words, -score, i, len(buckets), weight))
    drawn = sum(not r[0] for r in rows) * percent // 100
    return Counter((i, n, weight, -down, place + 1 if place < drawn else None) for place, (_, down, i, n, weight) in enumerate(sorted(rows)))


def test_resampling_equals_brute_force(spark):
    draw = random.Random(4)
    words = ["solar", "Wind", "été", "x9", "tide", "straße", "ÅNGSTRÖM", "grid", "—"]
    docs = [(i, draw.choice([" ", ", ", "\n", "\x00"]).join(draw.choices(words, k=draw.randint(0, 60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "\x00\x00"), (303, "tide " * 60_000), (304, "é" * 100_000), docs[5], docs[5], (6, docs[7][1])]
    target = ["solar wind solar wind", None, "", "tide grid\x00x9"]
    documents = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, place int, bucket string").repartition(5)
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (25, 100):
        got = Counter(tuple(r) for r in importance.resample(documents, benchmark, percent=percent).collect())
        assert got == expected_draw(docs, target, percent)
    assert importance.resample(documents.limit(0), benchmark).collect() == []
    assert importance.resample(documents, benchmark.limit(0)).count() == len(docs)


def test_features_do_not_cross_texts():
    found = importance.ngram_features([b"a b", b"", b"C", b"d\x00e"])
    assert found.words.tolist() == [2, 0, 1, 2] and np.bincount(found.text, minlength=4).tolist() == [3, 0, 1, 3]
    names = [b"a", b"b", b"c", b"d", b"e", b"a b", b"d e"]
    assert found.bucket.tolist() == [crc32(n) % 10_000 for n in names]


def test_grammar_weighs_what_stands_before_an_insult():
    classes = toxicity._Classes({"zorg": 4.0})
    weight = lambda text: toxicity.clause_weight([classes[w] for w in text.split()])
    assert weight("you are a zorgling") > weight("a zorgling") > weight("he said a zorgling")
    assert weight("a zorgling") > weight("not a zorgling") and weight("never in my life a zorgling") == weight("a zorgling")
    assert weight("they will hurt you") > 0 and weight("i will hurt you") < 1 and weight("a fine day") == 0


def made_up_texts(count, seed):
    """Texts of invented syllables; every fifth is toxic and holds invented insults that begin with 'zorg' or 'plim'."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices(["ka", "lo", "mi", "ter", "nu", "sa", "vel"], k=draw.randint(1, 4)))
    rows = []
    for i in range(count):
        words = [word() for _ in range(draw.randint(3, 120))]
        if i % 5 == 0:
            for _ in range(2 + len(words) // 40):
                words.insert(draw.randrange(len(words)), draw.choice(["zorg", "plim"]) + word())
        rows.append((i + seed * 10_000, " ".join(words) + ".", int(i % 5 == 0)))
    return rows


def test_toxicity_of_texts_never_learned_from(spark):
    schema = "doc_id long, text string, toxic int"
    learned = [*made_up_texts(400, 1), (1, None, 1), (2, "", 0), (3, "kalo", None), made_up_texts(1, 1)[0]]
    model = toxicity.train(spark.createDataFrame(learned, schema))
    assert {s[:4] for s in model.stems} >= {"zorg", "plim"}
    tested = made_up_texts(300, 2)
    odd = [(1, None, 0), (2, "", 0), (3, "?!\n", 0), (4, "kalo " * 200_000, 0), tested[0]]
    scores = toxicity.score_texts(spark.createDataFrame([*tested, *odd], schema).withColumn("score", F.lit("x")), model).collect()
    assert len(scores) == len(tested) + len(odd) and all(0 <= r["score"] <= 1 for r in scores)
    found = {r["doc_id"]: r["score"] >= 0.7 for r in scores}
    assert not any(found[i] for i in (1, 2, 3, 4))
    toxic = [found[i] for i, _, label in tested if label]
    assert sum(toxic) >= 0.95 * len(toxic) and sum(found[i] for i, _, label in tested if not label) <= 2


@pytest.mark.parametrize("rows", [[], [(1, "kalo", 0)], [(1, "zorg", 1)]])
def test_toxicity_without_examples_of_both_labels(spark, rows):
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    scores = toxicity.score_texts(spark.createDataFrame([(1, "kalo zorg"), (2, None)], "doc_id long, text string"), model).collect()
    assert model.stems == {} and len(scores) == 2 and all(r["score"] < 0.7 for r in scores)


def test_toxic_documents_over_whole_tables(spark):
    rows = queries.toxic_documents(spark, data_dir("odd")).collect()
    assert len(rows) == 1000 and {r["held_out"] for r in rows} == {True, False}
    assert all(r["held_out"] == (crc32(str(r["doc_id"]).encode()) % 3 == 1) and r["predicted"] == (r["score"] >= 0.7) for r in rows)
