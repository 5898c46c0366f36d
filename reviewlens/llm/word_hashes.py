"""64-bit hashes of all words of a batch of texts, computed with numpy over their bytes.

A word is a longest run of ASCII letters, digits and non-ASCII characters, or of anything but white
space; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

_random = np.random.default_rng(20)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_WINDOW_FACTORS = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IN_WORD = bytes(b >= 128 or chr(b).isalnum() for b in range(256))
NOT_SPACE = bytes(b != 32 and not 9 <= b <= 13 for b in range(256))

BATCH_BYTES = 500_000


class Words(NamedTuple):
    """Hashes of the words of several texts, one after another; text ``i`` has those from
    ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def _powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of a number, modulo 2^64."""
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, out=powers)


@cache
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, enough for most slices of texts."""
    size = BATCH_BYTES + BATCH_BYTES // 4
    return _powers(_BASE, size), _powers(_INVERSE, size)


def hash_words(texts: Sequence[str | None], in_word: bytes = _IN_WORD) -> Words:
    """Words of whole texts; a null text has none. ``in_word`` tells which bytes belong to words."""
    encoded = [b"" if t is None else t.encode() for t in texts]
    joined = b" ".join([*encoded, b""]).lower()
    text_starts = np.cumsum([0, *(len(t) + 1 for t in encoded)])
    inside = np.frombuffer(b"".join([b"\0", joined.translate(in_word), b"\0"]), bool)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # Prefix sums of byte value times position power; dividing by the first power makes the
    # hash of a word independent of where it stands.
    powers, inverse = _usual_powers()
    if len(joined) > len(powers):
        powers, inverse = _powers(_BASE, len(joined)), _powers(_INVERSE, len(joined))
    sums = np.zeros(len(joined) + 1, np.uint64)
    values = _BYTE_VALUES.take(np.frombuffer(joined, np.uint8))
    np.cumsum(np.multiply(values, powers[: len(joined)], out=values), out=sums[1:])
    return Words(mix((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, text_starts))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` neighbouring words."""
    if len(hashes) < n:
        return hashes[:0]
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        out += hashes[i : len(hashes) - n + 1 + i] * _WINDOW_FACTORS[i % 64]
    return mix(out)


def slices(texts: Sequence[str | None], most: int = BATCH_BYTES) -> Iterator[slice]:
    """Consecutive slices of whole texts of about ``most`` characters, to bound memory."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= most:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
