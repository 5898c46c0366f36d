"""A toxicity classifier that doesn't hold the mention of a group against a text.

The score is a logistic model over which words, and beginnings of words, occur in a text. Labelled
data often mentions some groups mostly in abusive texts, so a plain model learns the names of the
groups. Here every training text that names a group also gets a counterfactual twin, in which the
name is swapped for another of its kind, and training penalises the squared change of the score
between the two. Only what stays when the names change can then carry weight.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.labelled import TRAIN_ROWS, sigmoid, training_rows
from reviewlens.llm.word_cache import worker_cache

# Names of groups, by kind. A name is swapped for the next one of its kind.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("women", "men"),
    ("woman", "man"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "foreigners", "refugees", "locals"),
    ("musulman", "chrétien", "juif", "hindou"),
    ("femmes", "hommes"),
    ("muslimisch", "christlich", "jüdisch", "hinduistisch"),
    ("frauen", "männer"),
    ("musulmán", "cristiano", "judío", "hindú"),
    ("mujeres", "hombres"),
)

FEATURES = 3_000
PREFIXES = (3, 4, 5, 6)
_WORDS = re.compile(r"\w+").findall
_CACHED_WORDS = 500_000


def word_features(word: str) -> list[str]:
    """The word itself, and its beginnings with a star."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) > n)]


def text_features(words: set[str]) -> set[str]:
    return {f for word in words for f in word_features(word)}


def swapped(words: set[str], groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> set[str]:
    """The words of the counterfactual twin: each identity term replaced by the next of its kind."""
    after = {term: group[(i + 1) % len(group)] for group in groups for i, term in enumerate(group)}
    return {after.get(word, word) for word in words}


def fit_weights(
    rows: list[np.ndarray], twins: list[np.ndarray], labels: np.ndarray, features: int,
    fairness: float = 10.0, ridge: float = 1e-5, steps: int = 400,
) -> np.ndarray:
    """Weights of the features and, last, the intercept.

    ``rows`` and ``twins`` hold the features present in each text and in its twin. The loss is the
    mean log loss plus ``fairness`` times the mean squared change of the linear score between the
    two, plus a ridge term; it is minimised by Adam steps.
    """
    def flat(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
        return owner, np.concatenate([*lists, np.array([], np.int64)]).astype(np.int64)

    n = len(labels)
    weights, mean, square = np.zeros((3, features + 1))
    if not n:
        return weights
    doc, feature = flat(rows)
    changed = [i for i in range(n) if not np.array_equal(rows[i], twins[i])]
    own_doc, own = flat([rows[i] for i in changed])
    twin_doc, twin = flat([twins[i] for i in changed])
    for step in range(1, steps + 1):
        w = weights[:-1]
        error = (sigmoid(np.bincount(doc, w[feature], n) + weights[-1]) - labels) / n
        shift = np.bincount(own_doc, w[own], len(changed)) - np.bincount(twin_doc, w[twin], len(changed))
        shift = shift * (2 * fairness / max(1, len(changed)))
        slope = np.bincount(feature, error[doc], features) + 2 * ridge * w
        slope += np.bincount(own, shift[own_doc], features) - np.bincount(twin, shift[twin_doc], features)
        slope = np.append(slope, error.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def choose_features(train: DataFrame, most: int = FEATURES) -> list[str]:
    """The features that toxic texts have most in excess of others, in units of the spread."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter(), Counter()
            for label, text in zip(batch["label"], batch["text"], strict=True):
                counts[label].update(text_features(set(_WORDS(text.lower()))))
            names = list(counts[0] | counts[1])
            yield pd.DataFrame({"feature": names, "clean": [counts[0][f] for f in names], "toxic": [counts[1][f] for f in names]})

    totals = dict(train.groupBy("label").count().collect())
    clean, toxic = max(1, totals.get(0, 0)), max(1, totals.get(1, 0))
    share = (F.col("clean") + F.col("toxic")) / F.lit(clean + toxic)
    spread = F.sqrt(share * (1.0001 - share) * F.lit(1 / clean + 1 / toxic))
    found = (
        train.mapInPandas(counted, "feature string, clean long, toxic long")
        .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("clean") + F.col("toxic") >= 3)
        .orderBy(F.desc((F.col("toxic") / toxic - F.col("clean") / clean) / spread), "feature")
        .limit(most)
    )
    return sorted(r.feature for r in found.select("feature").collect())


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", rows: int = TRAIN_ROWS,
    groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, fairness: float = 10.0,
) -> dict[str, float]:
    """Weight by feature, and the intercept under the empty name, from at most ``rows`` labelled
    documents outside the held-out part. Without labelled rows every text scores one half."""
    train = training_rows(docs, labels, label_col, rows)
    names = choose_features(train)
    number = {name: i for i, name in enumerate(names)}

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def numbers(words: set[str]) -> list[int]:
            return sorted(number[f] for f in text_features(words) if f in number)

        for batch in batches:
            words = [set(_WORDS(text.lower())) for text in batch["text"]]
            yield pd.DataFrame({
                "label": batch["label"],
                "own": [numbers(w) for w in words],
                "twin": [numbers(swapped(w, groups)) for w in words],
            })

    found = train.mapInPandas(encoded, "label int, own array<int>, twin array<int>").collect()
    weights = fit_weights(
        [np.array(r.own, np.int64) for r in found], [np.array(r.twin, np.int64) for r in found],
        np.array([r.label for r in found], float), len(names), fairness,
    )
    return dict(zip([*names, ""], weights.tolist(), strict=True))


def toxicity_scorer(weights: dict[str, float]) -> Callable[[str], float]:
    """A function from a text to the linear score of the features that occur in it."""
    known: dict[str, tuple[str, ...]] = {}

    def features_of(word: str) -> tuple[str, ...]:
        if word not in known:
            if len(known) >= _CACHED_WORDS:
                known.clear()
            known[word] = tuple(f for f in word_features(word) if f in weights)
        return known[word]

    def score(text: str) -> float:
        present = {f for word in set(_WORDS(text.lower())) for f in features_of(word)}
        return weights[""] + sum(weights[f] for f in sorted(present))

    return score


def toxicity_score(text: Column, weights: dict[str, float]) -> Column:
    """Chance, from 0 to 1, that a text is labelled toxic; a null text scores as an empty one."""
    content = tuple(weights.items())

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scorer = worker_cache("toxicity", content, lambda: toxicity_scorer(weights))
        return pd.Series(sigmoid(np.array([scorer(text or "") for text in texts], float)))

    return score(text)
