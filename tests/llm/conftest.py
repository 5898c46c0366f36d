"""A small table of documents with odd rows, made up for the tests."""

from __future__ import annotations

import os

import pytest

PROSE = "the quick brown fox jumps over the lazy dog while seven wizards mix potions near old stone bridges"
ROWS = [
    (1, PROSE, "a"),
    (2, PROSE.replace(" ", "\t"), "a"),
    (3, PROSE + " ", None),
    (4, None, "b"),
    (5, "", "b"),
    (6, " \n ", "b"),
    (7, "a  b   c \n d\n ", "c"),
    (8, "<|endoftext|> it's 12 <|endoftext|>", "c"),
    (9, "word " * 30_000, "c"),
    (10, "x" * 50_000, "c"),
    (11, "été 日本 🙂 ΑΣ İ \x00 \x1c \x85", "c"),
    (12, PROSE.upper(), "d"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Extra columns carry names that operators add or use themselves."""
    columns = "doc_id long, text string, shard string"
    return spark.createDataFrame(ROWS, columns).selectExpr("*", "1 AS n_tokens", "'x' AS id", "2 AS size", "3 AS digest")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
