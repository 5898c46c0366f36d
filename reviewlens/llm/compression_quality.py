"""Judge text quality by how well good and bad example texts help to compress it.

One zstandard dictionary is built from texts labelled good and one from texts labelled bad. A text
is compressed with each, in chunks so that the dictionary matters all along. The difference of the
two sizes, normalised by the text's length and by the sizes themselves, and the two ratios it
comes from are calibrated into the chance of a good label by a logistic model. Half of the
training rows build the dictionaries, the other half calibrates.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.labelled import TRAIN_ROWS, fit_logistic, sigmoid, training_rows

CHUNK_BYTES = 4_000
DICTIONARY_BYTES = 32_768
CHUNKS_PER_TEXT = 4


class QualityModel(NamedTuple):
    """Dictionaries of bad and good text, and how size features become a score."""

    bad: bytes
    good: bytes
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray


def _chunks(data: bytes) -> list[bytes]:
    return [data[i : i + CHUNK_BYTES] for i in range(0, len(data), CHUNK_BYTES)]


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where there are too few to train one."""
    chunks = [c for c in texts if len(c) >= 8]
    if len(chunks) >= 100 and sum(map(len, chunks)) >= 10 * DICTIONARY_BYTES:
        return zstandard.train_dictionary(DICTIONARY_BYTES, chunks).as_bytes()
    return b"\n".join(chunks)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary) if len(dictionary) >= 8 else None
    return zstandard.ZstdCompressor(level=3, dict_data=data, write_content_size=False, write_dict_id=False)


def size_features(texts: pd.Series, bad: bytes, good: bytes) -> np.ndarray:
    """A row for each text: normalised size differences and ratios, and their squares."""
    compressors = _compressor(bad), _compressor(good)
    sizes = np.zeros((len(texts), 3))
    for i, text in enumerate(texts):
        data = (text or "").encode()
        chunks = _chunks(data)
        sizes[i] = [len(data), *(sum(len(c.compress(chunk)) for chunk in chunks) for c in compressors)]
    length, by_bad, by_good = np.maximum(sizes.T, 1)
    plain = np.column_stack([
        (by_bad - by_good) / length,
        (by_bad - by_good) / np.maximum(by_bad, by_good),
        by_bad / length,
        by_good / length,
        np.log(length) / 10,
    ])
    rows, columns = np.triu_indices(plain.shape[1])
    return np.column_stack([plain, plain[:, rows] * plain[:, columns]])


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", rows: int = TRAIN_ROWS) -> QualityModel:
    """Fit on at most ``rows`` labelled documents outside the held-out part.

    Without any labelled row every text scores one half; with one label only, all lean to it.
    """
    train = training_rows(docs, labels, label_col, rows)
    builds = F.xxhash64(F.col("doc_id"), F.lit("part")) % 2 == 0

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, text in zip(batch["label"], batch["text"], strict=True):
                chunks = _chunks(text.encode())
                kept = chunks[:: max(1, -(-len(chunks) // CHUNKS_PER_TEXT))]
                yield pd.DataFrame({"label": label, "piece": kept})

    examples = train.where(builds).mapInPandas(pieces, "label int, piece binary").orderBy(F.xxhash64("piece")).collect()
    bad, good = (_dictionary([bytes(r.piece) for r in examples if r.label == label]) for label in (0, 1))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "x": list(size_features(batch["text"], bad, good))})

    found = train.where(~builds).mapInPandas(measured, "label int, x array<double>").collect()
    width = size_features(pd.Series([""]), bad, good).shape[1]
    x = np.array([r.x for r in found], float).reshape(-1, width)
    y = np.array([r.label for r in found], float)
    centre = x.mean(axis=0) if len(x) else np.zeros(width)
    spread = x.std(axis=0) + 1e-6 if len(x) else np.ones(width)
    return QualityModel(bad, good, centre, spread, fit_logistic((x - centre) / spread, y))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Chance, from 0 to 1, that a text is labelled good; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = (size_features(texts, model.bad, model.good) - model.centre) / model.spread
        return pd.Series(sigmoid(x @ model.weights[:-1] + model.weights[-1]))

    return score(text)
