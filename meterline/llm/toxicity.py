"""Toxic texts by a weighted grammar over clauses.

Words are read as classes: insults, threats, the person spoken to or about, negation and verbs of speech. Small
transducers weigh an insult or threat by what stands before it in its clause: more if it is aimed at someone, less if it is
negated or only reported. Their composition is one machine that reads a clause once. Only clauses with an insult or a
threat get a weight, and the score of a text comes from the weights of its clauses.

Insults are learned from labelled texts as word beginnings, so that inflected and coined forms are found as well.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.common import keep, map_batches, text_slices

# Training sample: so many texts of each label, chosen by hash.
TEXTS_PER_LABEL = 2000
# Word beginnings that are compared between the labels, in characters, and how many of them are looked at closely.
STEM_LENGTHS = range(4, 9)
CANDIDATES = 3000
# A stem is learned if texts with it are toxic so much more often (log odds) and so surely (log likelihood ratio).
LEAST_ODDS, LEAST_RATIO = 2.0, 18.0
# Learned stems that explain a toxic text well enough to learn nothing more from it.
ENOUGH = 4

OTHER, INSULT, THREAT, TARGET, NEGATION, SPEECH = range(6)
CLASSES = range(6)
FUNCTION_WORDS = {
    TARGET: "you your he him she her they them du dich ihr sie er tu te vous il elle ils usted ustedes él ella ellos",
    NEGATION: "not no never nobody isn aren nicht kein keine nie ne pas jamais nunca jamás",
    SPEECH: "said says say called wrote quoted claimed sagte schrieb nannte dit écrit dijo escribió llamó",
    THREAT: "kill hurt destroy murder strangle töten umbringen tuer détruire matar destruir",
}
THREAT_WEIGHT = 4.0

_WORD = regex.compile(r"[\p{L}\p{M}]+")
_CLAUSE_END = regex.compile(r"[.!?;:\n]+")


class Transducer(NamedTuple):
    """A machine whose state weighs the insults and threats it reads. ``moves[state][class]`` is (next state, factor)."""

    moves: list[list[tuple[int, float]]]


def _machine(states: int, move) -> Transducer:
    return Transducer([[move(state, word) for word in CLASSES] for state in range(states)])


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Both machines reading the same words, with their factors multiplied."""
    size = len(second.moves)
    return Transducer([[(a[c][0] * size + b[c][0], a[c][1] * b[c][1]) for c in CLASSES] for a, b in product(first.moves, second.moves)])


# State 1: someone has been named in this clause. An insult counts without one, a threat hardly.
AIMED = _machine(2, lambda state, word: (int(state or word == TARGET), {INSULT: (1.0, 1.5), THREAT: (0.1, 1.0)}.get(word, (1, 1))[state]))
# States 2 and 1: a negation stands at most two words before.
NEGATED = _machine(3, lambda state, word: (2 if word == NEGATION else max(0, state - 1), 0.25 if state and word in (INSULT, THREAT) else 1.0))
# State 1: what follows is somebody's speech.
REPORTED = _machine(2, lambda state, word: (int(state or word == SPEECH), 0.5 if state and word in (INSULT, THREAT) else 1.0))
GRAMMAR = reduce(compose, (AIMED, NEGATED, REPORTED))


class ToxicityModel(NamedTuple):
    """Weights of insulting word beginnings, and the logistic curve from a text's measures to its score."""

    stems: dict[str, float]
    curve: np.ndarray


class _Classes(dict):
    """Class and weight of each word, worked out when it is first met; None for words without a class."""

    def __init__(self, stems: dict[str, float]):
        self.stems = stems
        self.fixed = {word: (kind, THREAT_WEIGHT) for kind, words in FUNCTION_WORDS.items() for word in words.split()}

    def __missing__(self, word: str):
        weight = max((self.stems.get(stem, 0.0) for stem in _stems(word)), default=0.0)
        found = (INSULT, weight) if weight else self.fixed.get(word)
        if len(self) > 500_000:
            self.clear()
        self[word] = found
        return found


def _stems(word: str) -> set[str]:
    return {word[:n] for n in STEM_LENGTHS if n <= len(word)} | ({word} if len(word) < STEM_LENGTHS[0] else set())


def clause_weight(classes: list[tuple[int, float] | None]) -> float:
    """Run the grammar over one clause and add up the weights of its insults and threats."""
    state, total = 0, 0.0
    for found in classes:
        kind, weight = found or (OTHER, 0.0)
        state, factor = GRAMMAR.moves[state][kind]
        if kind in (INSULT, THREAT):
            total += weight * factor
    return total


def measures(text: str, classes: _Classes) -> tuple[float, float, float]:
    """What the score of a text depends on: its clauses' weight in all, per hundred words, and at most (as logarithms)."""
    words, total, most = 0, 0.0, 0.0
    for clause in _CLAUSE_END.split(text.lower()):
        found = [classes[w] for w in _WORD.findall(clause)]
        words += len(found)
        if any(f is not None and f[0] in (INSULT, THREAT) for f in found):
            weight = clause_weight(found)
            total, most = total + weight, max(most, weight)
    return math.log1p(total), math.log1p(100 * total / max(words, 20)), math.log1p(most)


def fit_curve(rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method; a light pull to a cautious default decides where examples are missing."""
    x = np.column_stack([np.ones(len(rows)), rows])
    start = np.array([-6.0, 0.5, 2.0, 0.5])
    curve, pull = start.copy(), np.diag([0.05, 0.5, 0.5, 0.5])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (toxic - p) - pull @ (curve - start)
        curve = curve + np.clip(np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + pull, slope), -2, 2)
    return curve


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = (Counter(), Counter())
    for part in text_slices(batches, "text"):
        for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist(), strict=True):
            counts[toxic].update({s for w in set(_WORD.findall(text.lower())) for s in _stems(w)})
    # A stem that only clean texts have cannot be learned, but another task may know it from a toxic one.
    stems = list(counts[0].keys() | counts[1].keys())
    for at in range(0, len(stems), 10_000):
        some = stems[at : at + 10_000]
        yield pa.RecordBatch.from_pydict({"stem": some, "toxic": [counts[1][s] for s in some], "clean": [counts[0][s] for s in some]})


def _find_stems(candidates: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {stem: i for i, stem in enumerate(candidates)}
        for part in text_slices(batches, "text"):
            found = [sorted({places[s] for w in set(_WORD.findall(text.lower())) for s in _stems(w) if s in places})
                     for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], names=["stems"])

    return run


def _measure(stems: dict[str, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = _Classes(stems)
        for part in text_slices(batches, "text"):
            found = np.array([measures(t or "", classes) for t in part.column("text").to_pylist()]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("toxic"), *map(pa.array, found.T)],
                                             names=["doc_id", "toxic", "a", "b", "c"])

    return run


def _likelihood(hits: np.ndarray, of: int) -> np.ndarray:
    share = np.clip(hits / of, 1e-12, 1 - 1e-12)
    return hits * np.log(share) + (of - hits) * np.log(1 - share)


def choose_stems(candidates: list[str], clean: np.ndarray, found: list[list[int]], clean_texts: int) -> dict[str, float]:
    """Pick stems one after the other, each for the toxic texts that have fewer than ``ENOUGH`` picked ones so far.

    Words that only some widely copied toxic text has are no insults; its real insults are picked first and cover it. Of
    beginnings of the same word one is picked.
    """
    texts = len(found)
    has = np.zeros((texts, len(candidates)), dtype=bool)
    for row, places in enumerate(found):
        has[row, places] = True
    covered, chosen = np.zeros(texts, dtype=np.int64), {}
    odds = np.log((has.sum(axis=0) + 0.5) / (texts + 1)) - np.log((clean + 0.5) / (clean_texts + 1))
    for _ in range(len(candidates)):
        left = covered < ENOUGH
        hits, of = has[left].sum(axis=0), max(1, int(left.sum()))
        ratio = 2 * (_likelihood(hits, of) + _likelihood(clean, clean_texts) - _likelihood(hits + clean, of + clean_texts))
        ratio[(odds < LEAST_ODDS) | (hits * clean_texts <= clean * of)] = 0
        best = int(ratio.argmax())
        if ratio[best] < LEAST_RATIO:
            break
        chosen[candidates[best]] = float(odds[best])
        covered += has[:, best]
        odds[[i for i, stem in enumerate(candidates) if stem.startswith(candidates[best]) or candidates[best].startswith(stem)]] = 0
    return chosen


def train(labelled: DataFrame) -> ToxicityModel:
    """Learn insults and the score curve from ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    The sample has at most ``TEXTS_PER_LABEL`` texts of each label, chosen by hash. Rows without text or label are left out,
    and equal texts count once. Without examples of both labels no insult is learned and every score is low.
    """
    rows = labelled.where("text is not null and toxic in (0, 1)").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    ids = [rows.where(F.col("toxic") == label).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TEXTS_PER_LABEL)
           for label in (0, 1)]
    sample = keep(rows.join(F.broadcast(ids[0].unionByName(ids[1])), "doc_id", "left_semi").dropDuplicates(["text"]), "toxicity_sample")
    texts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    stems = {}
    if len(texts) == 2:
        counts = map_batches(sample.select("text", "toxic"), _count_stems, "stem string, toxic long, clean long")
        counts = counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        odds = F.log((F.col("toxic") + 0.5) / (texts[1] + 1)) - F.log((F.col("clean") + 0.5) / (texts[0] + 1))
        likely = counts.where((F.col("toxic") >= 3) & (odds >= LEAST_ODDS))
        likely = likely.orderBy(F.desc(F.col("toxic") * odds), F.length("stem"), "stem").limit(CANDIDATES).collect()
        candidates = [r["stem"] for r in likely]
        found = map_batches(sample.where("toxic = 1").select("text"), _find_stems(candidates), "stems array<int>").collect()
        stems = choose_stems(candidates, np.array([r["clean"] for r in likely], dtype=np.float64), [r["stems"] for r in found], texts[0])
    measured = map_batches(sample, _measure(stems), _MEASURED).collect()
    table = np.array([(r["a"], r["b"], r["c"], r["toxic"]) for r in measured], dtype=np.float64).reshape(-1, 4)
    return ToxicityModel(stems, fit_curve(table[:, :3], table[:, 3]))


_MEASURED = "doc_id long, toxic int, a double, b double, c double"


def score_texts(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The toxicity of every whole text: ``doc_id`` and ``score`` (0 to 1).

    Null texts count as empty and get the low score of a text without insults. Repeated rows are scored each.
    """
    measured = map_batches(documents.select("doc_id", "text", F.lit(None).cast("int").alias("toxic")), _measure(model.stems), _MEASURED)
    bias, *slopes = (float(c) for c in model.curve)
    line = reduce(lambda x, y: x + y, (F.lit(s) * F.col(c) for s, c in zip(slopes, "abc", strict=True)), F.lit(bias))
    return measured.select("doc_id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-line))).alias("score"))
