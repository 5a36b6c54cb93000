"""Toxicity by a weighted lexicon, matched at the start of words after undoing disguises."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from daytally.llm.tables import sample_by_id

# Letters of other scripts that look like a Latin one.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "ё": "ë", "і": "i", "ї": "ï", "ј": "j", "к": "k", "м": "m", "н": "h",
    "о": "o", "р": "p", "с": "c", "ѕ": "s", "т": "t", "у": "y", "х": "x", "ԁ": "d", "ԛ": "q", "ԝ": "w",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
# Digits and signs written for a letter.  As 1 stands for i and for l, all three are folded to i.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "l": "i"}
# Signs between words.
SEPARATORS = "\t\n\v\f\r\"#%&'()*+,-./:;<=>?[\\]^_`{|}~«»“”„‘’…–—¿¡ "

_FOLD = str.maketrans({**{c: " " for c in SEPARATORS}, **LOOKALIKES, **SUBSTITUTES})


def fold(text: str | None) -> str:
    """Lower case, with look-alike letters, digits for letters and word separators undone; starts with a blank."""
    text = text or ""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    return " " + text.lower().translate(_FOLD)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word beginnings, harmless phrases that hold one, and the terms of the score."""

    weights: dict[str, float]
    exceptions: frozenset[str]
    per_weight: float = 0.0
    per_word: float = 0.0
    intercept: float = 0.0


class Matcher:
    """Scores texts with a model; holds its Aho-Corasick automaton."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.automaton = ahocorasick.Automaton()
        for pattern, weight in model.weights.items():
            self.automaton.add_word(" " + pattern, (len(pattern) + 1, weight))
        for phrase in model.exceptions:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
        if len(self.automaton):
            self.automaton.make_automaton()

    def measure(self, text: str | None) -> tuple[float, int]:
        """Weight of all matches outside exception phrases, and the number of words."""
        folded = fold(text) + " "
        found, harmless = [], []
        for end, (length, weight) in self.automaton.iter(folded) if len(self.automaton) else ():
            (harmless if weight is None else found).append((end - length + 1, end, weight))
        if harmless:
            found = outside(found, harmless)
        return sum(m[2] for m in found), len(folded.split())

    def score(self, text: str | None) -> float:
        weight, words = self.measure(text)
        x = self.model.per_weight * math.log1p(weight) + self.model.per_word * math.log1p(words)
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, x + self.model.intercept))))


def outside(found: list[tuple], harmless: list[tuple]) -> list[tuple]:
    """The matches (start, end, ...) that lie in none of the harmless ones; both in order of their end."""
    kept, i = [], 0
    for match in found:
        while i < len(harmless) and harmless[i][1] < match[1]:
            i += 1
        # A phrase has two words, so only the next two phrases to end can hold the match.
        if not any(phrase[0] <= match[0] for phrase in harmless[i : i + 2]):
            kept.append(match)
    return kept


def train_toxicity(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_documents: int = 20_000,
    min_count: int = 5,
    min_odds: float = 5.0,
) -> ToxicityModel:
    """Learn the lexicon, its exceptions and the score's curve from labelled texts (1: toxic).

    Of more than ``max_documents`` rows, about that many are used, taken by the
    hash of their id; rows without a label are ignored.  A beginning of three to
    twelve letters enters the lexicon when toxic texts hold it ``min_odds`` times
    as often for each word as others do, at least ``min_count`` times and more
    often than chance explains, however many toxic texts there are; a word
    repeated in a text counts once.  Its weight is the logarithm of these odds.  Of beginnings that extend
    each other, those that explain the most stay.  A match with
    a neighbouring word is an exception when this phrase is found as many times,
    all of them in other texts.

    The score is a logistic curve over the logarithms of the weight found and of
    the number of words: the longer a text, the more it takes.  Without texts of both classes the
    lexicon is empty and every score is near the share of toxic texts.
    """
    sample = sample_by_id(labelled.where(F.col(label_col).isNotNull()), id_col, max_documents).select(
        F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")
    )
    sample = sample.persist()
    try:
        # Distinct words of each text, as these are what is counted below.
        distinct = F.size(F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+")))
        totals = sample.groupBy("toxic").agg(F.sum(distinct).alias("words"))
        totals = {r["toxic"]: r for r in totals.collect()}
        model = ToxicityModel({}, frozenset())
        if 0 in totals and 1 in totals:
            bad, good = totals[1]["words"], totals[0]["words"]
            odds = (F.col("bad") + 0.5) / (bad + 1) / ((F.col("good") + 0.5) / (good + 1))
            counts = _count(sample, lambda text: set(_words(text)), _beginnings).where(F.col("bad") >= min_count).withColumn("odds", odds)
            beyond_chance = _least_share(F.col("bad"), F.col("bad") + F.col("good")) > bad / max(1, bad + good)
            found = counts.where((F.col("odds") >= min_odds) & beyond_chance).collect()
            weights = _lexicon({r["term"]: (r["bad"], r["odds"]) for r in found})
            phrases = _count(sample, _phrases(weights)).where((F.col("good") >= min_count) & (F.col("bad") == 0))
            model = ToxicityModel(weights, frozenset(r["term"] for r in phrases.collect()))
        points = sample.mapInArrow(_measures(model), "weight double, words long, toxic int").toPandas()
    finally:
        sample.unpersist()
    curve = _fit_curve(np.log1p(points[["weight", "words"]].to_numpy(float)), points["toxic"].to_numpy(float))
    return ToxicityModel(model.weights, model.exceptions, *curve)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col``: 0 to 1, higher for a text likelier to be toxic.  Null texts score like empty ones."""
    docs = docs.drop(score_col)
    column = docs.columns.index(text_col)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(model)
        for batch in batches:
            scores = pa.array([matcher.score(text.as_py()) for text in batch.column(column)], pa.float64())
            yield pa.record_batch([*batch.columns, scores], [*batch.schema.names, score_col])

    return docs.mapInArrow(work, StructType([*docs.schema.fields, StructField(score_col, DoubleType())]))


def _least_share(part: Column, whole: Column, deviations: float = 3.0) -> Column:
    """Lower end of Wilson's interval for the share that ``part`` of ``whole`` cases are a sample of."""
    share, square = part / whole, deviations**2
    spread = F.sqrt(share * (1 - share) / whole + square / (4 * whole * whole))
    return (share + square / (2 * whole) - deviations * spread) / (1 + square / whole)


def _words(text: str | None) -> list[str]:
    return fold(text).split()


def _beginnings(word: str) -> list[str]:
    return [word[:n] for n in range(3, min(12, len(word)) + 1)]


def _phrases(weights: dict[str, float]) -> Callable[[str | None], list[str]]:
    """Finds the pairs of neighbouring words of which one starts as the lexicon says."""

    def find(text: str | None) -> list[str]:
        words = _words(text)
        hits = [any(start in weights for start in _beginnings(word)) for word in words]
        return [f"{words[i]} {words[i + 1]}" for i in range(len(words) - 1) if hits[i] or hits[i + 1]]

    return find


def _count(
    sample: DataFrame,
    terms: Callable[[str | None], Iterable[str]],
    parts: Callable[[str], list[str]] = lambda term: [term],
) -> DataFrame:
    """How often toxic (bad) and other (good) texts hold each part of their terms; added up in each task first."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(batch.column(0), batch.column(1)):
                counts[toxic.as_py() == 1].update(terms(text.as_py()))
            by_part: dict[str, list[int]] = {}
            for toxic in (0, 1):
                for term, n in counts[toxic].items():
                    for part in parts(term):
                        by_part.setdefault(part, [0, 0])[toxic] += n
            columns = [pa.array(list(by_part), pa.string())]
            columns += [pa.array([n[toxic] for n in by_part.values()], pa.int64()) for toxic in (1, 0)]
            yield pa.record_batch(columns, ["term", "bad", "good"])

    return sample.mapInArrow(work, "term string, bad long, good long").groupBy("term").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")
    )


def _lexicon(found: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Weights of the beginnings that explain the most; none of them starts with another.

    A beginning explains its matches times its weight.  It gives way to its only
    extension if that explains as much, and to several if they explain clearly
    more, as each of them says less about words not seen yet.
    """
    extensions: dict[str, list[str]] = {}
    for term in found:
        extensions.setdefault(term[:-1], []).append(term)
    best: dict[str, tuple[float, list[str]]] = {}
    for term in sorted(found, key=len, reverse=True):
        own = found[term][0] * math.log(found[term][1])
        longer = extensions.get(term, [])
        theirs = sum(best[t][0] for t in longer)
        split = longer and theirs >= own * (1.0 if len(longer) == 1 else 1.2)
        best[term] = (theirs, [x for t in longer for x in best[t][1]]) if split else (own, [term])
    roots = [term for term in found if term[:-1] not in found]
    return {term: math.log(found[term][1]) for root in roots for term in best[root][1]}


def _measures(model: ToxicityModel):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(model)
        for batch in batches:
            found = [matcher.measure(text.as_py()) for text in batch.column(0)]
            columns = [pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.int64())]
            yield pa.record_batch([*columns, batch.column(1)], ["weight", "words", "toxic"])

    return work


def _fit_curve(x: np.ndarray, y: np.ndarray, penalty: float = 1e-5, steps: int = 100) -> tuple[float, float, float]:
    """Terms per unit of the two columns of ``x``, and the intercept, of a logistic curve through ``y``.

    Newton's method on scaled columns, with a small penalty so that the terms
    stay finite where the classes separate.
    """
    if not len(x):
        return 0.0, 0.0, 0.0
    scale = np.maximum(x.std(axis=0), 1e-9)
    features = np.column_stack([x / scale, np.ones(len(x))])
    ridge = np.diag([penalty * len(x), penalty * len(x), 1e-6 * len(x)])
    w = np.zeros(3)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (y - p) - ridge @ w
        step = np.linalg.solve((features.T * (p * (1 - p))) @ features + ridge, slope)
        w += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0] / scale[0]), float(w[1] / scale[1]), float(w[2])
