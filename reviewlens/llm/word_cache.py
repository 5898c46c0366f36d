"""Reuse the encoding of words that were seen before.

Byte-level tokenizers, and those that drop white space, start a new piece at every blank that is
followed by something else: no token reaches across it. The result for a text is therefore the
results for its words one after another. Most words of a corpus repeat, and looking one up is far
cheaper than encoding it.

A cache belongs to the Python worker, so it serves all tasks that the worker runs. It is emptied
when full; that costs time, never correctness.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate, pairwise

import numpy as np
from tokenizers import Tokenizer

# A blank beside other white space, or at the end, may belong to a longer piece.
_UNEVEN = re.compile(r" (?:\s|$)").search
_SPLIT = re.compile(r" (?=\S)").split

CACHE_BYTES = 300_000_000
_ENTRY_BYTES = 200


class WordCache:
    """Combined results of ``encode`` over the words of a text.

    ``encode`` takes texts of which each but the first of a document starts with a blank, and
    returns one result for each. ``combine`` joins the results of a text's words.
    """

    def __init__(self, encode: Callable[[Sequence[str]], list], combine: Callable, cache_bytes: int = CACHE_BYTES):
        self._encode = encode
        self._combine = combine
        self._limit = self._room = cache_bytes
        self._known: dict = {}

    def __call__(self, text: str):
        first, *words = _SPLIT(text) if _UNEVEN(text) else text.split(" ")
        if self._room < 0:
            self._known, self._room = {}, self._limit
        known = self._known
        # No other word starts with a blank here, so the key of the first one is its own.
        words = [" " + first, *words]
        try:
            return self._combine([*map(known.__getitem__, words)])
        except KeyError:
            missing = [w for w in dict.fromkeys(words[1:]) if w not in known]
            head, *found = self._encode([first, *(" " + w for w in missing)])
            known.update(zip(missing, found, strict=True))
            known[words[0]] = head
            self._room -= (len(first) + sum(map(len, missing))) * 2 + (len(missing) + 1) * _ENTRY_BYTES
            return self._combine([*map(known.__getitem__, words)])


def encode_joined(tokenizer: Tokenizer, words: Sequence[str]) -> list[bytes]:
    """Token ids of each word, as 32-bit numbers, from one call over all of them: the words, each but
    the first starting with a blank, are encoded as one text and its tokens dealt out by offset."""
    encoding = tokenizer.encode("".join(words), add_special_tokens=False)
    ids = array("I", encoding.ids).tobytes()
    if len(words) == 1:
        return [ids]
    starts = [start for start, _ in encoding.offsets]
    cuts = [0, *(4 * bisect_left(starts, end) for end in accumulate(map(len, words[:-1]))), len(ids)]
    return [ids[a:b] for a, b in pairwise(cuts)]


_caches: dict[tuple, Callable] = {}


def worker_cache(kind: str, content: object, make: Callable[[], Callable]) -> Callable:
    """The worker's one cache of this kind, made anew when another vocabulary is used."""
    key = (kind, hash(content))
    if key not in _caches:
        _caches.clear()
        _caches[key] = make()
    return _caches[key]


def token_ids(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids (uint32), without added special tokens."""

    def make() -> Callable[[str], bytes]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        return WordCache(lambda words: encode_joined(tokenizer, words), b"".join)

    cache = worker_cache("ids", tokenizer_json, make)
    return lambda text: np.frombuffer(cache(text), np.uint32)


def texts_or_empty(texts: Iterable[str | None]) -> Iterable[str]:
    return ("" if text is None else text for text in texts)
