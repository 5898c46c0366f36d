"""Byte-level BPE through a sentencepiece model written straight from a rank file.

A rank file lists byte strings in merge order. Each becomes a sentencepiece piece: its bytes are
mapped to visible characters, its id is its rank and its score the negative rank. Sentencepiece
merges the best-scored neighbours first, leftmost first among equals, which is the order that the
ranks define. The model's normalisation is the identity. Text is cut by the split pattern and
every match is encoded by itself; decoding looks each id's bytes up again.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.llm.word_cache import CACHE_BYTES, WordCache, texts_or_empty, worker_cache

# The split pattern that the published rank files were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Values of the published sentencepiece model format: piece types and model type.
_NORMAL, _UNKNOWN, _BPE = 1, 2, 2


def read_ranks(path: str) -> list[bytes]:
    """The byte string of every id, from lines of a base64 string and its rank."""
    pairs = (line.split() for line in Path(path).read_bytes().splitlines() if line.strip())
    ranks = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [ranks[i] for i in range(len(ranks))]


@cache
def byte_characters() -> str:
    """A visible character for every byte: printable Latin-1 as it is, others from 256 upwards."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return "".join(chr(b if b in visible else next(others)) for b in range(256))


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes, whole number or 32-bit float."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + np.float32(value).tobytes()
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose piece ``i`` is token ``i``; the unknown piece comes last."""
    characters = byte_characters()
    pieces = [
        _field(1, "".join(characters[b] for b in token).encode()) + _field(2, -float(rank)) + _field(3, _NORMAL)
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, _UNKNOWN))
    trainer = _field(3, _BPE) + _field(4, len(pieces)) + _field(40, len(tokens))
    # Identity rule; no added leading blank, no removed or escaped white space.
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, normalizer)


def text_encoder(tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids."""
    characters = byte_characters()
    table = {b: characters[b] for b in range(256)}
    processor = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
    pre_tokens = regex.compile(pattern).findall

    def encode(words: Iterable[str]) -> list[bytes]:
        parts = [[m.encode().decode("latin-1").translate(table) for m in pre_tokens(w)] for w in words]
        ids = iter(processor.encode([m for part in parts for m in part], num_threads=1))
        return [np.array([i for _ in part for i in next(ids)], np.int32).tobytes() for part in parts]

    words = WordCache(encode, b"".join, CACHE_BYTES // 4)
    return lambda text: np.frombuffer(words(text), np.int32)


def bpe_encode(text: Column, tokens: list[bytes]) -> Column:
    """Ids of a text column as ``array<int>``; a null or empty text has none."""
    content = b"\n".join(map(base64.b64encode, tokens))

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series(_encoded(texts, content), dtype=object)

    # Spark repeats deterministic calls for each use of their result, and this one is costly.
    return ids.asNondeterministic()(text)


def bpe_encode_and_decode(text: Column, tokens: list[bytes]) -> Column:
    """``ids`` of a text column as by ``bpe_encode``, and ``decoded``, the bytes that these ids stand for.

    One call for both keeps one Python worker busy for each task, where two calls take two.
    """
    content = b"\n".join(map(base64.b64encode, tokens))

    @F.pandas_udf("ids array<int>, decoded binary")
    def bytes_and_ids(texts: pd.Series) -> pd.DataFrame:
        ids = _encoded(texts, content)
        return pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series(_decoded(ids, content), dtype=object)})

    return bytes_and_ids.asNondeterministic()(text)


def bpe_decode(ids: Column, tokens: list[bytes]) -> Column:
    """The bytes that a column of ids stands for; null ids give none."""
    content = b"\n".join(map(base64.b64encode, tokens))

    @F.pandas_udf("binary")
    def decoded(rows: pd.Series) -> pd.Series:
        return pd.Series(_decoded(rows, content), dtype=object)

    return decoded(ids)


def _encoded(texts: Iterable[str | None], content: bytes) -> list[np.ndarray]:
    encode = worker_cache("pieces", content, lambda: text_encoder(_tokens(content)))
    return [encode(text) for text in texts_or_empty(texts)]


def _decoded(rows: Iterable[np.ndarray | None], content: bytes) -> list[bytes]:
    token = _tokens(content).__getitem__
    return [b"" if row is None else b"".join(map(token, row.tolist())) for row in rows]


@cache
def _tokens(content: bytes) -> list[bytes]:
    return [base64.b64decode(line) for line in content.split(b"\n")]
