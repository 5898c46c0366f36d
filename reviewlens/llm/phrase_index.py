"""Find benchmark passages in training documents with a distributed positional index.

The index holds, for slices of whole documents, the positions at which every term of the
benchmark occurs: its postings. Each slice answers all phrases by itself. For a phrase it starts
from the postings of the term that is rarest in the slice, and keeps those places where every
other term has a posting at its own offset from there. With ``slop`` above 0 a term may also stand
that many words away from its offset, which gives proximity matches.

The benchmark is taken in blocks of at most ``BLOCK_TERMS`` words, so what is sent to the tasks is
bounded whatever its size. The stored index is read once for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import stored
from reviewlens.llm.word_hashes import hash_words, slices

WINDOW = 10
BLOCK_TERMS = 500_000
INDEX_SCHEMA = "slice string, doc_ids array<long>, bounds array<long>, terms binary, counts binary, positions binary"
MATCH_SCHEMA = "slice string, place int, doc_id long, n_words long, items array<string>, spans array<struct<start:long,end:long>>"


class Phrases(NamedTuple):
    """Phrases as rows: term hashes (0 beyond a phrase's end), length, number of the item."""

    terms: np.ndarray
    lengths: np.ndarray
    items: np.ndarray


def item_phrases(texts: list[str | None], window: int = WINDOW) -> Phrases:
    """Every run of ``window`` words of each text; a shorter text is one phrase, an empty one none."""
    words = hash_words(texts)
    rows, lengths, items = [], [], []
    for item, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
        length = min(window, b - a)
        for start in range(a, b - length + 1) if length else ():
            rows.append(np.pad(words.hashes[start : start + length], (0, window - length)))
            lengths.append(length)
            items.append(item)
    return Phrases(np.array(rows, np.uint64).reshape(-1, window), np.array(lengths, np.int64), np.array(items, np.int64))


def build_index(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the postings that ``docs`` have for ``terms`` (a table of blocks of sorted hashes)."""
    blocks = [np.frombuffer(row.terms, np.uint64) for row in terms.collect()]
    vocabulary = docs.sparkSession.sparkContext.broadcast(np.unique(np.concatenate([*blocks, np.array([], np.uint64)])))

    def postings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices(texts):
                words = hash_words(texts[part])
                place = np.flatnonzero(np.isin(words.hashes, vocabulary.value))
                found = words.hashes[place]
                order = np.argsort(found, kind="stable")
                terms, counts = np.unique(found, return_counts=True)
                yield pd.DataFrame({
                    "slice": [uuid4().hex],
                    "doc_ids": [batch["id"].iloc[part].to_numpy()],
                    "bounds": [words.bounds],
                    "terms": [terms.tobytes()],
                    "counts": [counts.astype(np.int32).tobytes()],
                    "positions": [place[order].astype(np.int32).tobytes()],
                })

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return stored(rows.mapInPandas(postings, INDEX_SCHEMA), "phrase_index")


def find_phrases(row, phrases: Phrases, slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Number and first word of every phrase occurrence within one slice of the index."""
    terms = np.frombuffer(row.terms, np.uint64)
    counts = np.frombuffer(row.counts, np.int32).astype(np.int64)
    positions = np.frombuffer(row.positions, np.int32).astype(np.int64)
    nothing = np.array([], np.int64)
    if not len(terms) or not len(phrases.terms):
        return nothing, nothing
    bounds = np.asarray(row.bounds, np.int64)
    used = np.arange(phrases.terms.shape[1]) < phrases.lengths[:, None]
    number = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    present = terms[number] == phrases.terms
    alive = np.flatnonzero((present | ~used).all(axis=1))
    number, used = number[alive], used[alive]
    if not len(alive):
        return nothing, nothing
    frequency = np.where(used, counts[number], np.iinfo(np.int64).max)
    by_rarity = np.argsort(frequency, axis=1, kind="stable")
    lists = np.concatenate([[0], np.cumsum(counts)])
    # All postings as one sorted list: the term's number, then the position.
    width = int(bounds[-1]) + 2 * (phrases.terms.shape[1] + slop) + 1
    margin = phrases.terms.shape[1] + slop
    keys = np.repeat(np.arange(len(terms)), counts) * width + positions + margin

    rarest = by_rarity[:, 0]
    first_list = number[np.arange(len(alive)), rarest]
    sizes = counts[first_list]
    phrase = np.repeat(np.arange(len(alive)), sizes)
    within = np.arange(len(phrase)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    start = positions[np.repeat(lists[first_list], sizes) + within] - rarest[phrase]
    for turn in range(1, by_rarity.shape[1]):
        offset = by_rarity[phrase, turn]
        wanted = number[phrase, offset] * width + start + offset + margin
        at = np.searchsorted(keys, wanted - slop)
        close = keys[np.minimum(at, len(keys) - 1)]
        kept = ~used[phrase, offset] | ((at < len(keys)) & (close >= wanted - slop) & (close <= wanted + slop))
        phrase, start = phrase[kept], start[kept]
    # The whole phrase lies in one document.
    doc = np.searchsorted(bounds, np.maximum(start, 0), side="right") - 1
    inside = (start >= 0) & (start + phrases.lengths[alive[phrase]] <= bounds[np.minimum(doc + 1, len(bounds) - 1)])
    return alive[phrase[inside]], start[inside]


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Where benchmark items occur in documents: ``doc_id, n_words, items, spans``, a row per row of
    ``docs``.

    ``items`` are the ids, as text, of items with an occurring window; ``spans`` the matched
    stretches of words, merged where they touch or overlap, numbered from 0 with an open end. An
    item repeated in the benchmark counts once; an item without an id marks spans but is not
    listed. Null and empty texts have no words and match nothing, on either side. Equal and
    null ids don't matter: every row has its own result. Empty tables are allowed.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    blocks = list(_item_blocks(items, window))
    vocabulary = docs.sparkSession.createDataFrame(
        [(np.unique(p.terms[p.terms > 0]).tobytes(),) for _, p in blocks], "terms binary"
    )
    index = build_index(docs, vocabulary, id_col, text_col)
    found = [_search(index, names, phrases, slop) for names, phrases in blocks]
    if len(found) == 1:
        return found[0].drop("slice", "place")
    return (
        reduce(DataFrame.unionByName, found)
        .groupBy("slice", "place", "doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
            merged_spans(F.flatten(F.collect_list("spans"))).alias("spans"),
        )
        .drop("slice", "place")
    )


def _item_blocks(items: DataFrame, window: int) -> Iterator[tuple[list[str | None], Phrases]]:
    """The benchmark in blocks that hold a bounded number of words; at least one block."""
    names, texts, size, any_block = [], [], 0, False
    for row in items.toLocalIterator():
        names.append(row.item)
        texts.append(row.text)
        size += len(row.text or "") // 2 + 1
        if size >= BLOCK_TERMS:
            yield names, item_phrases(texts, window)
            names, texts, size, any_block = [], [], 0, True
    if names or not any_block:
        yield names, item_phrases(texts, window)


def _search(index: DataFrame, names: list[str | None], phrases: Phrases, slop: int) -> DataFrame:
    block = index.sparkSession.sparkContext.broadcast((np.array(names, object), phrases))

    def matches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, phrases = block.value
        for batch in batches:
            for row in batch.itertuples(index=False):
                bounds = np.asarray(row.bounds, np.int64)
                items = [[] for _ in row.doc_ids]
                spans = [[] for _ in row.doc_ids]
                phrase, start = find_phrases(row, phrases, slop)
                order = np.argsort(start, kind="stable")
                phrase, start = phrase[order], start[order]
                doc = np.searchsorted(bounds, start, side="right") - 1
                for d in np.unique(doc):
                    own = doc == d
                    numbers = np.unique(phrases.items[phrase[own]])
                    items[d] = sorted({n for n in names[numbers] if n is not None})
                    a = start[own] - bounds[d]
                    b = np.maximum.accumulate(a + phrases.lengths[phrase[own]])
                    new = np.flatnonzero(np.concatenate([[True], a[1:] > b[:-1]]))
                    last = np.concatenate([new[1:] - 1, [len(a) - 1]])
                    spans[d] = [{"start": int(x), "end": int(y)} for x, y in zip(a[new], b[last], strict=True)]
                yield pd.DataFrame({
                    "slice": row.slice, "place": range(len(items)),
                    "doc_id": pd.array([None if pd.isna(x) else int(x) for x in row.doc_ids], "Int64"),
                    "n_words": np.diff(bounds), "items": items, "spans": spans,
                })

    return index.mapInPandas(matches, MATCH_SCHEMA)


def merged_spans(spans: Column) -> Column:
    """Join spans that touch or overlap."""
    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        touches = (F.size(done) > 0) & (last["end"] >= span["start"])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(
            F.concat(done, F.array(span))
        )

    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), add)
