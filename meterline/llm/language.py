"""Language identification word by word: a linear-chain conditional random field over code-switched text.

Every word has hashed features: its byte n-grams (those at its ends are its affixes) and the word itself (a learned
lexicon). A chain of words is labelled by forward-backward over the features' weights and learned transitions between
languages. The language of a text is the one with the largest mean probability over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.common import map_batches, text_slices
from meterline.llm.rolling import prefix_sums, span_hashes

# Training sample: texts per language, the most frequent languages, and the longest text that is used, in bytes.
TEXTS_PER_LANGUAGE = 150
LANGUAGES = 100
LONGEST_TRAINING_TEXT = 8000
# Words that are labelled as one chain.
CHAIN = 32
FEATURES = 1 << 16
STEPS = 20

_LETTER = regex.compile(r"\p{L}")
_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


class LanguageModel(NamedTuple):
    """Languages in order, weights of n-grams and whole words per language, and log weights of transitions."""

    languages: list[str]
    grams: np.ndarray
    lexicon: np.ndarray
    transitions: np.ndarray


class Words(NamedTuple):
    """Hashed features of all words of some texts: word i has grams[starts[i]:ends[i]] and lexicon[i]."""

    grams: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    lexicon: np.ndarray
    text: np.ndarray


def word_features(texts: list[str]) -> Words:
    """Features of the words of each text; words are runs of letters, cut at every other ASCII character."""
    parts = [t.lower().encode() for t in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b"   ", dtype=np.uint8)
    inside = _WORD_BYTE[data]
    data = np.where(inside, data, np.uint8(32))
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    wide = data.astype(np.uint32)
    pair = wide[:-1] * np.uint32(0x9E3779B1) + wide[1:] * np.uint32(0x85EBCA77)
    triple = (pair[:-1] ^ wide[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    # An n-gram begins at the space before the word or in it, so prefixes and suffixes have features of their own.
    grams = np.stack([pair[:-1] * np.uint32(0x165667B1) >> np.uint32(16), triple >> np.uint32(16)], axis=1)
    lexicon = span_hashes(prefix_sums(data), starts, ends) >> np.uint64(48)
    text_ends = 1 + np.cumsum([len(p) + 1 for p in parts])
    return Words(grams, starts - 1, ends, lexicon.astype(np.int64), np.searchsorted(text_ends, starts, side="right"))


def emissions(words: Words, model: LanguageModel) -> np.ndarray:
    """Summed feature weights of each word for each language, scaled by the length of the word."""
    sums = np.zeros((len(words.grams) + 1, len(model.languages)))
    np.cumsum(model.grams[words.grams[:, 0]] + model.grams[words.grams[:, 1]], axis=0, out=sums[1:], dtype=np.float64)
    return sums[words.ends] - sums[words.starts] + model.lexicon[words.lexicon]


def chains(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut the words of each text into chains: the chain of each word and its place there."""
    first = np.searchsorted(text, text)
    place = np.arange(len(text)) - first
    new = place % CHAIN == 0
    return np.cumsum(new) - 1, place % CHAIN


def marginals(scores: np.ndarray, chain: np.ndarray, place: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once: probabilities per word, and expected transitions in total."""
    count, size = (int(chain[-1]) + 1 if len(chain) else 0), scores.shape[1]
    weights = np.ones((CHAIN, count, size))
    live = np.zeros((CHAIN, count, 1), dtype=bool)
    weights[place, chain] = np.exp(np.clip(scores - scores.max(axis=1, keepdims=True), -50, 0))
    live[place, chain] = True
    move = np.exp(transitions)
    forward, backward = np.empty_like(weights), np.ones_like(weights)
    forward[0] = weights[0] / weights[0].sum(axis=1, keepdims=True)
    for t in range(1, CHAIN):
        step = forward[t - 1] @ move * weights[t]
        forward[t] = np.where(live[t], step / step.sum(axis=1, keepdims=True), forward[t - 1])
    expected = np.zeros((size, size))
    for t in range(CHAIN - 2, -1, -1):
        ahead = weights[t + 1] * backward[t + 1]
        step = ahead @ move.T
        backward[t] = np.where(live[t + 1], step / step.sum(axis=1, keepdims=True), 1.0)
        both = forward[t] * live[t + 1]
        total = np.einsum("ci,ij,cj->c", both, move, ahead)
        expected += move * (both.T @ (ahead / np.maximum(total, 1e-300)[:, None]))
    found = forward * backward
    found /= found.sum(axis=2, keepdims=True)
    return found[place, chain], expected


def fit(texts: list[str], labels: list[str]) -> LanguageModel:
    """Learn the weights by gradient ascent on the likelihood of the labels.

    Every word of a text has the text's label. So that the model sees languages change, half of the chains take their
    second half from another chain of the sample. Chains of short texts and the ends of long ones have fewer words.
    """
    languages = sorted(set(labels))
    size = max(1, len(languages))
    model = LanguageModel(languages or ["und"], np.zeros((FEATURES, size)), np.zeros((FEATURES, size)), np.zeros((size, size)))
    words = word_features(texts)
    if not len(words.text) or size == 1:
        return model
    label = np.array([languages.index(x) for x in labels])[words.text]
    chain, place = chains(words.text)
    random = np.random.default_rng(11)
    other = np.where(random.random(chain[-1] + 1) < 0.5, random.permutation(chain[-1] + 1), np.arange(chain[-1] + 1))
    at = np.full((chain[-1] + 1, CHAIN), -1)
    at[chain, place] = np.arange(len(chain))
    at[:, CHAIN // 2 :] = at[other, CHAIN // 2 :]
    at = np.take_along_axis(at, np.argsort(at < 0, axis=1, kind="stable"), axis=1)
    chain, place = np.nonzero(at >= 0)
    rows, follows = at[chain, place], at[:, 1:] >= 0
    truth = np.eye(size)[label[rows]]
    seen = np.zeros((size, size))
    np.add.at(seen, (label[at[:, :-1][follows]], label[at[:, 1:][follows]]), 1)
    gram_word = np.repeat(np.arange(len(words.text)), words.ends - words.starts)
    inside = np.concatenate([np.arange(s, e) for s, e in zip(words.starts, words.ends, strict=True)])
    history = [np.full(w.shape, 1e-8) for w in model[1:]]
    for _ in range(STEPS):
        found, expected = marginals(emissions(words, model)[rows], chain, place, model.transitions)
        wrong = np.zeros((len(words.text), size))
        np.add.at(wrong, rows, truth - found)
        slopes = [np.zeros((FEATURES, size)), np.zeros((FEATURES, size)), seen - expected]
        for k in range(size):
            slopes[1][:, k] = np.bincount(words.lexicon, wrong[:, k], FEATURES)
            spread = wrong[gram_word, k]
            for column in words.grams[inside].T:
                slopes[0][:, k] += np.bincount(column, spread, FEATURES)
        for weight, slope, past in zip(model[1:], slopes, history, strict=True):
            slope -= 0.01 * weight
            past += slope**2
            weight += 0.2 * slope / np.sqrt(past)
    return model


def train(labelled: DataFrame) -> LanguageModel:
    """Fit a model on a bounded sample of ``doc_id``, ``text`` and ``lang``; rows without text or language are left out.

    The sample has ``TEXTS_PER_LANGUAGE`` texts, chosen by hash, of each of the ``LANGUAGES`` most frequent languages. Texts
    of more than ``LONGEST_TRAINING_TEXT`` bytes are not learned from, nor is a language that has only such texts.
    """
    rows = labelled.where("lang is not null and text is not null")
    rows = rows.where((F.octet_length("text") <= LONGEST_TRAINING_TEXT) & (F.octet_length("text") > 0)).select("doc_id", "lang", "text")
    frequent = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).select("lang")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = rows.select("doc_id", "lang").join(F.broadcast(frequent), "lang").withColumn("place", place)
    chosen = chosen.where(F.col("place") <= TEXTS_PER_LANGUAGE).select("doc_id")
    sample = sorted(rows.join(F.broadcast(chosen), "doc_id").select("doc_id", "lang", "text").collect())
    return fit([r["text"] for r in sample], [r["lang"] for r in sample])


def _label(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(model.languages)
        for part in text_slices(batches, "text", max(1 << 14, (1 << 19) // size)):
            texts = [t or "" for t in part.column("text").to_pylist()]
            words = word_features(texts)
            shares = np.zeros((len(texts), size))
            if len(words.text):
                found, _ = marginals(emissions(words, model), *chains(words.text), model.transitions)
                for k in range(size):
                    shares[:, k] = np.bincount(words.text, found[:, k], len(texts))
            count = np.bincount(words.text, minlength=len(texts))
            shares /= np.maximum(count, 1)[:, None]
            known = np.array([bool(_LETTER.search(t)) for t in texts]) & (count > 0)
            best = shares.argmax(axis=1)
            mixed = [[{"lang": model.languages[k], "share": float(s[k])} for k in np.flatnonzero(s >= 0.01)] for s in shares]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([model.languages[b] if k else "und" for b, k in zip(best, known, strict=True)]),
                pa.array(np.where(known, np.clip(shares.max(axis=1), 0, 1), 0.0)),
                pa.array([m if k else [] for m, k in zip(mixed, known, strict=True)], pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))],
                names=["doc_id", "lang_pred", "score", "languages"])

    return run


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text: ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``languages``.

    ``languages`` lists the share of words in each language that has at least one in a hundred. Null texts and texts
    without letters are ``und`` with score 0. Only the text is looked at; extra columns are ignored.
    """
    schema = "doc_id long, lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    return map_batches(documents.select("doc_id", "text"), _label(model), schema)
