"""Count the tokens of each text without shuffling its words.

Two tiers answer how many tokens a word has. The first is a compact table of the most frequent
words and their token counts, built once from a bounded sample of documents and broadcast. Words
that it lacks are encoded with the tokenizer and kept in the Python worker's own cache. Every
document is counted where it is read.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlens.llm.word_cache import WordCache, encode_joined, texts_or_empty, worker_cache

FREQUENT_WORDS = 50_000
SAMPLE_DOCS = 2_000


class _TwoTierCounter(WordCache):
    """Counts with a table of frequent words below the cache, which outlives its emptying."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int]):
        self._frequent = frequent
        self._tokenizer = tokenizer
        super().__init__(self._lengths, sum)

    def _lengths(self, words: list[str]) -> list[int]:
        rare = [w for w in words if w not in self._frequent]
        lengths = {w: len(ids) // 4 for w, ids in zip(rare, encode_joined(self._tokenizer, rare), strict=True)} if rare else {}
        return [self._frequent[w] if w in self._frequent else lengths[w] for w in words]


def frequent_word_lengths(
    docs: DataFrame, tokenizer: Tokenizer, id_col: str, text_col: str,
    words: int = FREQUENT_WORDS, sample_docs: int = SAMPLE_DOCS,
) -> dict[str, int]:
    """Token counts of at most ``words`` frequent words, seen in at most ``sample_docs`` texts.

    The sample decides only how fast words are found, not what they count.
    """
    texts = docs.select(F.xxhash64(id_col).alias("id"), F.col(text_col).alias("text"))
    drawn = texts.select("id").distinct().orderBy("id").limit(sample_docs)
    sample = texts.join(F.broadcast(drawn), "id")
    counted = (
        sample.select(F.explode(F.split("text", r" (?=\S)")).alias("word"))
        .where(F.length("word").between(1, 64))
        .groupBy("word").count().where("count > 1")
        .orderBy(F.desc("count"), "word").limit(words)
    )
    return {f" {r.word}": len(tokenizer.encode(f" {r.word}", add_special_tokens=False)) for r in counted.collect()}


def count_tokens(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``n_tokens``, the tokens of the whole text without added special tokens.

    A null text counts as empty and has none. Special strings that stand in a text count as the
    tokenizer takes them by default. An input column named ``n_tokens`` is replaced.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    frequent = docs.sparkSession.sparkContext.broadcast(
        frequent_word_lengths(docs, Tokenizer.from_str(tokenizer_json), id_col, text_col)
    )

    def counter() -> Callable[[str], int]:
        return worker_cache(
            "lengths", tokenizer_json,
            lambda: _TwoTierCounter(Tokenizer.from_str(tokenizer_json), frequent.value),
        )

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        count = counter()
        return pd.Series([count(text) for text in texts_or_empty(texts)], dtype="int64")

    return docs.withColumn("n_tokens", tokens(F.col(text_col)))
