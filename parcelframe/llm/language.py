"""Language of words and texts by a linear-chain conditional random field.

Every word of a sentence gets a language.  A word's affixes, letter trigrams
and membership of the learned lexicon speak for languages, learned
transitions tie neighbours together, and forward-backward turns both into a
probability of each language for each word, also where a text switches
between them.  A text's language is the one with the largest share of words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.llm.common import fold, hash_order, read_table, staged

#: Folds of the documents; rows of fold 1 are held out of training.
FOLDS = 3
SENTENCE_END = re.compile(r"[.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
#: Up to 2,000 characters before a space or the end, or as many within a longer word.
LONG_PART = r"(?s).{1,2000}(?=\s|$)|.{1,2000}"
#: Characters that are handled at once, and words that a task remembers.
BLOCK_CHARS, REMEMBERED_WORDS = 1_000_000, 500_000


def word_features(word: str) -> list[str]:
    """Prefixes, suffixes, trigrams and the word itself."""
    edged = f"^{word}$"
    return [f"={word}", *(edged[:n] for n in (2, 3, 4)), *(edged[-n:] for n in (2, 3, 4)),
            *(edged[i:i + 3] for i in range(1, len(edged) - 3))]


class Chains:
    """Sentences laid out for forward-backward over all of them at once, one word position at a time."""

    def __init__(self, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        alive = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
        self.steps = [starts[:n] + t for t, n in enumerate(alive)]

    def marginals(self, scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each label for each word, and the expected number of each move between labels."""
        local = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
        step = np.exp(moves)
        forward, backward = np.ones_like(local), np.ones_like(local)
        for t, at in enumerate(self.steps):
            a = local[at] if t == 0 else (forward[at - 1] @ step) * local[at]
            forward[at] = a / a.sum(axis=1, keepdims=True)
        expected = np.zeros_like(step)
        for at in reversed(self.steps[1:]):
            ahead = local[at] * backward[at]
            b = ahead @ step.T
            total = (forward[at - 1] * b).sum(axis=1, keepdims=True)
            expected += step * ((forward[at - 1] / total).T @ ahead)
            backward[at - 1] = b / b.sum(axis=1, keepdims=True)
        both = forward * backward
        return both / both.sum(axis=1, keepdims=True), expected


@dataclass(frozen=True)
class LanguageModel:
    """Weights of features and of moves between neighbouring words' languages."""

    languages: list[str]
    features: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """One row of language scores for each word."""
        at, starts = _indexed(words, self.features)
        return np.add.reduceat(self.weights[at], starts)


def _indexed(words: list[str], features: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Places of all words' features, place 0 for unknown ones, and where each word's begin."""
    each = [word_features(w) for w in words]
    sizes = np.fromiter(map(len, each), np.int64, len(each))
    return np.array([features.get(f, 0) for fs in each for f in fs], np.int64), np.cumsum(sizes) - sizes


def fit(sentences: list[tuple[str, str]], rounds: int = 60, rate: float = 0.15, penalty: float = 1e-4,
        least: int = 3) -> LanguageModel:
    """Learn from (language, sentence) pairs.

    Every two sentences in the given order form one chain, so that switches
    occur; features seen fewer than ``least`` times are left out.
    """
    languages = sorted({lang for lang, _ in sentences})
    rows = [(languages.index(lang), WORD.findall(text.lower())) for lang, text in sentences]
    rows = [r for r in rows if r[1]]
    vocabulary = Counter(w for _, words in rows for w in words)
    seen = Counter()
    for word, n in vocabulary.items():
        seen.update(dict.fromkeys(word_features(word), n))
    features = {f: i for i, f in enumerate((f for f, n in seen.items() if n >= least), 1)}
    model = LanguageModel(languages, features, np.zeros((len(features) + 1, len(languages))), np.zeros((len(languages),) * 2))
    if not rows:
        return model
    place = {w: i for i, w in enumerate(vocabulary)}
    at, starts = _indexed(list(vocabulary), features)
    owner = np.repeat(np.arange(len(place)), np.diff(np.append(starts, len(at))))
    word = np.array([place[w] for _, words in rows for w in words])
    label = np.repeat([lang for lang, _ in rows], [len(words) for _, words in rows])
    sizes = np.array([len(words) for _, words in rows])
    chains = Chains(np.add.reduceat(sizes, np.arange(0, len(sizes), 2)))
    truth = np.eye(len(languages))[label]
    inside = np.concatenate(chains.steps[1:]) if len(chains.steps) > 1 else np.zeros(0, int)
    moved = np.zeros_like(model.moves)
    np.add.at(moved, (label[inside - 1], label[inside]), 1)
    params, memory = (model.weights, model.moves), [[0.0, 0.0], [0.0, 0.0]]
    for t in range(1, rounds + 1):
        scores = np.add.reduceat(model.weights[at], starts)
        found, expected = chains.marginals(scores[word], model.moves)
        gap = truth - found
        by_word = np.stack([np.bincount(word, g, len(place)) for g in gap.T], axis=1)
        slopes = (np.stack([np.bincount(at, g, len(features) + 1) for g in by_word[owner].T], axis=1), moved - expected)
        for p, g, m in zip(params, slopes, memory):  # Adam
            g = g / len(word) - penalty * p
            m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.99 * m[1] + 0.01 * g * g
            p += rate * (m[0] / (1 - 0.9 ** t)) / (np.sqrt(m[1] / (1 - 0.99 ** t)) + 1e-8)
        model.weights[0] = 0
    return model


def label_texts(texts: list[str], model: LanguageModel, known: dict[str, int], table: list[np.ndarray]) -> list[tuple[str, float]]:
    """(language, share of words) of each whole text; ``und`` and 0 without a letter.

    ``known`` and ``table`` keep the scores of words between calls.
    """
    sentences = [[words for part in SENTENCE_END.split(text.lower()) if (words := WORD.findall(part))] for text in texts]
    flat = [w for text in sentences for words in text for w in words]
    if len(known) > REMEMBERED_WORDS:
        known.clear()
        table.clear()
    if new := [w for w in dict.fromkeys(flat) if w not in known]:
        known.update(zip(new, range(len(known), len(known) + len(new))))
        table[:] = [np.concatenate([*table, model.word_scores(new)])]
    if not flat or not model.languages:
        return [("und", 0.0)] * len(texts)
    index = np.fromiter(map(known.__getitem__, flat), np.int64, len(flat))
    lengths = np.array([len(words) for text in sentences for words in text])
    found, _ = Chains(lengths).marginals(table[0][index], model.moves)
    sizes = np.array([sum(map(len, text)) for text in sentences])
    sums = np.diff(np.vstack([np.zeros(len(model.languages)), np.cumsum(found, axis=0)])[np.append(0, np.cumsum(sizes))], axis=0)
    has_letter = [any(ch.isalpha() for words in text for w in words for ch in w) for text in sentences]
    return [(model.languages[int(s.argmax())], min(1.0, float(s.max() / n))) if ok else ("und", 0.0)
            for s, n, ok in zip(sums, sizes, has_letter)]


def drawn(rows: DataFrame, limit: int, *key: str) -> tuple[DataFrame, int]:
    """A fixed random choice of at most an equal part of ``limit`` rows for each ``lang``, and the size of that part.

    ``key`` names the columns that tell rows apart.  Every language keeps at
    least one row, and a language with no more rows than its part keeps all.
    """
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    part = max(1, limit // max(1, len(counts)))
    order = hash_order(F.struct(*key))
    # the first row of each slot: no task has to see a whole language
    slot = F.when(F.col("lang").isin([x for x, n in counts.items() if n > part]), F.pmod(order, F.lit(part))).otherwise(order)
    others = [c for c in rows.columns if c != "lang"]
    return (rows.groupBy("lang", slot.alias("slot")).agg(F.min_by(F.struct(*others), order).alias("row"))
            .select("lang", "row.*")), part


def train_language(docs: DataFrame, max_documents: int = 4_000, max_sentences: int = 16_000) -> LanguageModel:
    """Fit on a fixed random sample of sentences from documents outside the held-out fold.

    Every language has an equal part of the sample.  The sentences of a rare
    one are repeated to fill it; otherwise its features would weigh too little.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (fold("doc_id", FOLDS) != 1))
    sample, _ = drawn(labelled.select("doc_id", "lang"), max_documents, "doc_id")
    # a very long sentence comes in several parts, cut between words where it has any
    parts = F.flatten(F.transform(F.split("text", r"[.!?\n]+"), lambda x: F.regexp_extract_all(x, F.lit(LONG_PART), F.lit(0))))
    sentences = F.filter(parts, lambda x: x.rlike(r"\p{L}"))
    found = staged(labelled.select("doc_id", "lang", "text").join(sample, ["doc_id", "lang"])
                   .select("doc_id", "lang", F.posexplode(sentences).alias("place", "part")), "language_sentences")
    chosen, part = drawn(found, max_sentences, "doc_id", "place")
    by_language: dict[str, list[str]] = {}
    for lang, text in sorted((r["lang"], r["part"]) for r in chosen.select("lang", "part").collect()):
        by_language.setdefault(lang, []).append(text)
    rows = [(lang, texts[i % len(texts)]) for lang, texts in by_language.items() for i in range(part)]
    return fit([rows[i] for i in np.random.default_rng(0).permutation(len(rows))])


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its language and the share of its words in that language."""
    docs = read_table(spark, base, "documents")
    model = spark.sparkContext.broadcast(train_language(docs))

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, table = {}, []
        for batch in batches:
            texts = batch.fillna("")
            block = texts.str.len().cumsum() // BLOCK_CHARS
            rows = [x for _, part in texts.groupby(block) for x in label_texts(list(part), model.value, known, table)]
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    return (docs.select("doc_id", (fold("doc_id", FOLDS) == 1).alias("held_out"), identify("text").alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
