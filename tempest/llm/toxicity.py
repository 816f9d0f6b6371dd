"""Toxic terms found through misspellings, weighed by the words around them.

The lexicon is learned from labelled documents: words, and word beginnings,
that set toxic documents apart. Its trie is intersected with Levenshtein
automata, so a text's words find the terms within one edit. Every hit is scored
in its window: terms in quotation marks count for little, terms among others
for more. A logistic regression turns the sums into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempest.llm.common import Remembered, checkpointed
from tempest.llm.words import mix, small_batches, window_hashes, word_hashes
from tempest.session import ship_to_executors

# Labelled documents that the lexicon and the regression are learned from, at most (about).
TRAINING_ROWS = 20_000
# Terms in the lexicon, at most, and how surprising a term's share of toxic documents must be (a G statistic).
LEXICON_TERMS = 500
SURPRISE = 30.0
# Words looked at on each side of a term, and what a quoted term counts.
WINDOW = 6
QUOTED_SHARE = 0.2
# Terms of fewer letters must be spelled right, as must those whose near spellings are in more clean documents than this.
FUZZY_LETTERS = 5
FUZZY_CLEAN_SHARE = 0.001
# What a misspelled term counts.
FUZZY_SHARE = 0.7

_LETTERS = re.compile(r"[^\W\d_]+")
_WORDS = re.compile(r"[^\W_]+")
_OPENING = "\"'“„«‘‚‹»"
_ends_quote = re.compile("[\"'”“»’›«][.,;:!?]*$").search


class FuzzyLexicon:
    """A deterministic automaton for the words within one edit of a lexicon, built as words ask for its states.

    Terms that end in ``*`` are beginnings and match any word that goes on from
    them. A state is the set of (trie node, edits so far) that the letters read
    can have led to.
    """

    def __init__(self, terms: Iterable[str], exact_terms: Iterable[str] = ()):
        self.children: list[dict[str, int]] = [{}]
        self.ends, self.opens, self.terms = [False], [False], {}
        for term in sorted(terms):
            node = 0
            for letter in term.removesuffix("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(False)
                    self.opens.append(False)
                node = self.children[node][letter]
            (self.opens if term.endswith("*") else self.ends)[node] = True
            self.terms[node] = term
        exact = {*exact_terms, *(term for term in self.terms.values() if len(term.rstrip("*")) < FUZZY_LETTERS)}
        self.fuzzy = {node for node, term in self.terms.items() if term not in exact}
        self.start = self._closed({(0, 0)})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}

    def _closed(self, places: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Add the places reached by leaving out a letter of the term; a term's first letter must be there."""
        skipped = {(below, 1) for node, edits in places if not edits and node for below in self.children[node].values()}
        return frozenset(places | skipped)

    def _step(self, state: frozenset[tuple[int, int]], letter: str) -> frozenset[tuple[int, int]]:
        after = set()
        for node, edits in state:
            if self.opens[node]:
                after.add((node, edits))
            for below_letter, below in self.children[node].items():
                if below_letter == letter:
                    after.add((below, edits))
                elif not edits and node:
                    after.add((below, 1))
            if not edits and node:
                after.add((node, 1))
        return self._closed(after)

    def match(self, word: str) -> tuple[int, str] | None:
        """Edits (0 or 1) between the word and the nearest term, and the term; None beyond one."""
        state = self.start
        for letter in word:
            key = (state, letter)
            state = self.steps.get(key)
            if state is None:
                if len(self.steps) > 200_000:
                    self.steps.clear()
                state = self.steps[key] = self._step(*key)
            if not state:
                return None
        found = [(edits, self.terms[node]) for node, edits in state if node in self.terms and (not edits or node in self.fuzzy)]
        return min(found, default=None)


@dataclass(frozen=True)
class ToxicityModel:
    """Terms, those of them that must be spelled right, and the regression over the sums of a text."""

    terms: tuple[str, ...]
    exact_terms: tuple[str, ...]
    coefficients: tuple[float, ...]


class TextScorer:
    """Scores whole texts with a lexicon; remembers what frequent words matched."""

    def __init__(self, terms: Iterable[str], exact_terms: Iterable[str] = ()):
        self.lexicon = FuzzyLexicon(terms, exact_terms)
        self.found = Remembered(self._match)

    def _match(self, run: str) -> tuple[int, str] | None:
        found = map(self.lexicon.match, _WORDS.findall(run.lower()))
        return min((hit for hit in found if hit is not None), default=None)

    def misspelled(self, text: str) -> set[str]:
        """Terms that the text holds with one edit."""
        return {hit[1] for hit in map(self.found.__getitem__, text.split()) if hit and hit[0]}

    def sums(self, text: str) -> list[float]:
        """What the regression reads: the sum of all hits, their share of all words, and 1."""
        runs = text.split()
        hits = [(place, hit[0]) for place, hit in enumerate(map(self.found.__getitem__, runs)) if hit]
        total = 0.0
        for k, (place, edits) in enumerate(hits):
            before, after = runs[max(0, place - WINDOW) : place + 1], runs[place : place + WINDOW + 1]
            quoted = any(run[0] in _OPENING for run in before) and any(map(_ends_quote, after))
            near = sum(0 <= n < len(hits) and abs(hits[n][0] - place) <= WINDOW for n in (k - 1, k + 1))
            total += (FUZZY_SHARE if edits else 1) * (QUOTED_SHARE if quoted else 1 + near / 4)
        return [math.log1p(total), math.log1p(100 * total / max(len(runs), 1)), 1.0]


def _features(text: str) -> set[str]:
    """The words of a text, and their beginnings of three to eight letters."""
    words = set(_LETTERS.findall(text.lower()))
    return words | {f"{word[:size]}*" for word in words for size in range(3, min(len(word), 9))}


def _count_features(sample: DataFrame, features: Callable[[str], set[str]]) -> DataFrame:
    """Documents of the sample that have each of the ``features`` that the function finds in a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen.update(features(text))
        columns = [pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["feature", "docs"])

    counts = sample.select("text").mapInArrow(count, "feature string, docs long")
    return counts.groupBy("feature").agg(F.sum("docs").alias("docs"))


def _docs_by_feature(counts: DataFrame) -> dict[str, int]:
    return {row["feature"]: row["docs"] for row in counts.collect()}


def choose_terms(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int) -> tuple[str, ...]:
    """Features far more common in toxic documents than chance allows, without those that another one covers."""

    def surprise(feature: str) -> float:
        hit, miss = toxic[feature], clean.get(feature, 0)
        expected = (hit + miss) * n_toxic / (n_toxic + n_clean)
        if hit * n_clean < 10 * miss * n_toxic:
            return 0.0
        return 2 * (hit * math.log(hit / expected) + (miss * math.log(miss / (hit + miss - expected)) if miss else 0))

    ranked = sorted(((surprise(f), not f.endswith("*"), len(f), f) for f in toxic), reverse=True)
    kept: list[str] = []
    for value, _, _, feature in ranked:
        if value < SURPRISE or len(kept) >= LEXICON_TERMS:
            break
        stem = feature.removesuffix("*")
        covered = any(stem.startswith(k[:-1]) if k.endswith("*") else False for k in kept)
        covers = feature.endswith("*") and any(k.startswith(stem) for k in kept)
        if not covered and not covers:
            kept.append(feature)
    return tuple(sorted(kept))


def fit_regression(rows: np.ndarray, labels: np.ndarray, steps: int = 25, penalty: float = 0.1) -> np.ndarray:
    """Coefficients of a logistic regression with a small penalty, by Newton's method."""
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - labels) + penalty * weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + penalty * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def _one_of_each_copy(sample: DataFrame, rounds: int = 4) -> DataFrame:
    """Leave near copies out of a sample, as the words of a text copied often would pass for toxic terms.

    Copies share the smallest hash of their five-word runs with a chance of
    their similarity, so few of them pass all rounds.
    """

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = mix(np.arange(1, rounds + 1, dtype=np.uint64))[:, None]
        for batch in small_batches(batches):
            words, firsts = word_hashes(batch.column("text"))
            runs = [window_hashes(words[a:b], 5) for a, b in zip(firsts[:-1], firsts[1:])]
            keys = [mix(r ^ salts).min(axis=1).view(np.int64).tolist() if len(r) else [0] * rounds for r in runs]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], names=[*batch.schema.names, "keys"])

    keyed = sample.mapInArrow(smallest, "text string, toxic int, keys array<long>")
    for k in range(rounds):
        keyed = keyed.withColumn("key", F.get("keys", F.lit(k))).dropDuplicates(["key"])
    return keyed.select("text", "toxic")


def in_test_fold() -> Column:
    """Whether a document is held out of all learning: a fifth, by the CRC of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn terms and weights from at most about ``TRAINING_ROWS`` labelled documents outside the test fold.

    Labels that are null are left out; an id with several labels counts as toxic if one says so.
    Without any toxic label the model has no terms and scores every text near 0.
    """
    ship_to_executors(docs.sparkSession)
    known = F.col("doc_id").isNotNull() & F.col("toxic").cast("double").isin(0.0, 1.0)
    usable = labels.where(known & ~in_test_fold())
    usable = usable.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, TRAINING_ROWS / max(usable.count(), 1))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample's bound is the broadcast's.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
    sample = checkpointed(_one_of_each_copy(sample.select("text", "toxic")))
    toxic, clean = sample.where("toxic = 1"), sample.where("toxic = 0")
    n_toxic, n_clean = toxic.count(), clean.count()
    least = max(4, n_toxic // 500)
    hits = _docs_by_feature(_count_features(toxic, _features).where(F.col("docs") >= least))
    wanted = frozenset(hits)
    terms = choose_terms(hits, _docs_by_feature(_count_features(clean, lambda text: _features(text) & wanted)), n_toxic, n_clean)
    if not terms:
        return ToxicityModel((), (), (0.0, 0.0, -5.0))
    near = _docs_by_feature(_count_features(clean, TextScorer(terms).misspelled))
    exact = tuple(sorted(term for term, docs in near.items() if docs > FUZZY_CLEAN_SHARE * n_clean))
    rows = sample.select("toxic", _sums(F.col("text"), terms, exact).alias("sums")).toPandas()
    features = np.array(rows["sums"].tolist(), dtype=float)
    return ToxicityModel(terms, exact, tuple(fit_regression(features, rows["toxic"].to_numpy(float)).tolist()))


def _sums(text: Column, terms: tuple[str, ...], exact_terms: tuple[str, ...]) -> Column:
    """The sums of :meth:`TextScorer.sums` for each text."""

    @F.pandas_udf("array<double>")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = TextScorer(terms, exact_terms)
        for batch in texts:
            yield pd.Series([scorer.sums(text or "") for text in batch])

    return score(text)


def add_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that each whole text is toxic; a null text counts as empty."""
    ship_to_executors(docs.sparkSession)
    summed = docs.withColumn("sums", _sums(F.col("text"), model.terms, model.exact_terms))
    total = sum((F.get("sums", F.lit(k)) * weight for k, weight in enumerate(model.coefficients)), F.lit(0.0))
    return summed.withColumn("score", 1 / (1 + F.exp(-total))).drop("sums")
