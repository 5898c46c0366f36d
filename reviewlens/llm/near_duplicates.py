"""Group documents that share most of their five-word shingles, weighted by TF-IDF.

1. Documents with equal shingles are represented by one of them. Copies so neither cost work nor
   make the shingles of a much copied text look common, which would part it from its edits.
2. For every shingle the documents that have it are counted, which gives its weight.
   Improved consistent weighted sampling draws ``BANDS * ROWS`` samples from each document's
   weighted shingles. Two documents draw the same sample with a chance equal to their weighted
   Jaccard similarity.
3. Documents that agree on all samples of a band share a signature. Each is compared with one other
   first, which links most large groups without comparing all pairs.
4. Documents that are still apart under one signature meet in blocks: one that is near only to a
   single member of a large group is found too. There, pairs are told apart by their samples, and
   only likely ones are compared by text.
5. Pairs count as links when their exact weighted Jaccard similarity reaches the threshold.
   Linked documents form a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.blocks import HOT_SHARE, connected, links_around_heads
from reviewlens.llm.membership import among
from reviewlens.llm.storage import leaves_only_result, settled, stored
from reviewlens.llm.word_hashes import hash_windows, hash_words, mix, slices
from reviewlens.operators.ratings import join_splitting_hot_keys

SHINGLE = 5
THRESHOLD = 0.8
SMOOTHING = 0.01
BANDS, ROWS = 14, 5
CHARACTERS_PER_PART = 8_000_000
_TABLE_BITS = 16
_PACKED, _MARKS = np.uint64(2**48 - 1), np.uint64(2**22 - 1)


def shingles(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of each text, ascending, and how often each occurs. A text of fewer
    words than a shingle has one, of all its words; a text without words has none."""
    words = hash_words(texts)
    windows = hash_windows(words.hashes, SHINGLE)
    out = []
    for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        found = np.sort(windows[a : b - SHINGLE + 1] if b - a >= SHINGLE else hash_windows(words.hashes[a:b], max(1, b - a)))
        repeated = (found[1:] == found[:-1]).any()
        out.append(np.unique(found, return_counts=True) if repeated else (found, np.ones(len(found), np.int64)))
    return out


def idf(docs: np.ndarray, total: int) -> np.ndarray:
    """Weights of shingles found in ``docs`` of ``total`` documents, smoothed: ``SMOOTHING`` of all documents
    are added to each count, so that a few rare shingles don't outweigh a whole shared text."""
    return np.log1p(total / (docs + SMOOTHING * total))


@lru_cache(2)
def _draws(usual: float) -> tuple[np.ndarray, tuple[np.ndarray, ...], np.ndarray]:
    """For each sample a hash factor, tables of the random numbers that sampling needs, and ln a of
    elements of the weight ``usual`` for every place in the tables, which it puts in ascending order."""
    rng = np.random.default_rng(5)
    factors = rng.integers(1, 2**31, (BANDS * ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    size = 1 << _TABLE_BITS
    r, c = rng.gamma(2, 1, size).astype(np.float32), rng.gamma(2, 1, size).astype(np.float32)
    tables = r, np.log(c), rng.random(size, np.float32)
    log_a = _draw(tables, np.arange(size), np.float64(usual))[1]
    order = np.argsort(log_a, kind="stable")
    return factors, tuple(table[order] for table in tables), log_a[order]


def _draw(tables: tuple[np.ndarray, ...], at: np.ndarray, weights: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
    """t and ln a of elements, given their places in the tables of random numbers."""
    r, log_c, b = (table[at] for table in tables)
    t = np.floor(np.log(weights).astype(np.float32) / r + b)
    return t, log_c - r * (t - b + 1)


def weighted_samples(hashes: np.ndarray, weights: np.ndarray, usual: float = 1.0) -> np.ndarray:
    """The consistent samples of one weighted set, each as one number.

    For every element k: t = floor(ln S / r + b), ln y = r (t - b), ln a = ln c - ln y - r. The
    sample is the pair (k, t) with the smallest a.

    ln a never falls when a weight S gets smaller. Up to the weight ``usual``, only elements that
    would reach the smallest a found so far with that weight are therefore looked at closely.
    """
    factors, tables, log_a = _draws(usual)
    shift = np.uint32(32 - _TABLE_BITS)
    products = (hashes >> np.uint64(32)).astype(np.uint32) * factors
    samples = np.arange(len(factors))
    first = np.argmin(products, axis=1)
    reached = _draw(tables, products[samples, first] >> shift, weights[first])[1]
    # Subtraction wraps around where all places are to be looked at.
    last = (np.searchsorted(log_a, reached, "right").astype(np.uint32) << shift) - np.uint32(1)
    near = products <= last[:, None]
    if (heavy := weights > usual).any():
        near |= heavy
    at = np.flatnonzero(near)
    sample, element = np.divmod(at, len(hashes))
    t, found = _draw(tables, products.ravel()[at] >> shift, weights[element])
    best = np.lexsort((found, sample))[np.searchsorted(sample, samples)]
    return hashes[element[best]] + t[best].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sets of ascending hashes and weights."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = np.minimum(a[1][i], b[1][j]).sum()
    return float(both / max(a[1].sum() + b[1].sum() - both, 1e-12))


@leaves_only_result
def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """One row per document: ``doc_id, group_id`` (the smallest id of its group), ``group_size,
    n_links`` (verified links of the document that represents it) and ``kept`` (true for the
    document of that smallest id).

    A document without words, null and empty texts included, is a group of its own. Ids must be
    whole numbers; rows without one are left out, and rows that repeat an id count as one document.
    An empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    marked = stored(_contents(docs), "contents")
    distinct, unique = one_of_each(docs, marked)
    total, characters = distinct.count(), docs.agg(F.sum(F.length("text"))).first()[0] or 0
    signs = stored(signatures(unique, total, characters), "signatures")
    links = links_around_heads(
        unique.join(signs.select("doc_id", "samples", "counts"), "doc_id"), _shared_bands(signs),
        lambda block: links_across(block, total, threshold), CHARACTERS_PER_PART,
    )
    groups = connected(links)
    counts = links.select(F.explode(F.array("a", "b")).alias("first")).groupBy("first").agg(F.count(F.lit(1)).alias("n_links"))
    classes = (
        distinct.join(groups.withColumnRenamed("node", "first"), "first", "left").join(counts, "first", "left")
        .select("content", F.coalesce("group", "first").alias("group_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )
    placed = settled(join_splitting_hot_keys(marked.distinct(), classes, "content", HOT_SHARE).drop("content"))
    sizes = placed.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return join_splitting_hot_keys(placed, sizes, "group_id", HOT_SHARE).select(
        "doc_id", "group_id", "group_size", "n_links", (F.col("doc_id") == F.col("group_id")).alias("kept")
    )


def _contents(docs: DataFrame) -> DataFrame:
    """``doc_id, content``: equal for documents that have the same shingles equally often."""
    def contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for part in slices(texts):
                found = []
                for doc_id, (hashes, counts) in zip(ids[part], shingles(texts[part]), strict=True):
                    marks = hashes * (2 * counts.astype(np.uint64) + np.uint64(1))
                    found.append(
                        f"{hashes.sum():x} {np.bitwise_xor.reduce(marks):x} {marks.sum():x}" if len(hashes)
                        else f"without words {doc_id}"
                    )
                yield pd.DataFrame({"doc_id": ids[part], "content": found})

    return docs.mapInPandas(contents, "doc_id long, content string")


def one_of_each(docs: DataFrame, marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``content, first`` (the smallest id of each content), and the documents of these ids."""
    contents = settled(marked.groupBy("content").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows")))
    copied = join_splitting_hot_keys(marked, contents.where("rows > 1"), "content", HOT_SHARE).select("doc_id")
    repeated = marked.groupBy("doc_id").count().where("count > 1").select("doc_id")
    # Only the texts of documents that may have copies are moved to find those that stay.
    may_repeat = among(copied.union(repeated), "doc_id")
    firsts = contents.select(F.col("first").alias("doc_id"))
    again = docs.where(may_repeat).join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return contents.drop("rows"), docs.where(~may_repeat).union(again)


def signatures(docs: DataFrame, total: int, characters: int) -> DataFrame:
    """``doc_id, size, bands, samples, counts`` of documents with distinct ids. ``counts`` holds for each
    shingle of a text, by ascending hash, how many of the ``total`` documents have it.

    Documents are dealt into runs of about ``CHARACTERS_PER_PART``. Each run sends its shingles, dealt by
    hash, to be added up, and gets back the counts of those that several documents have.
    """
    runs = max(1, math.ceil(characters / CHARACTERS_PER_PART))
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(runs)).cast("int").alias("run"))
    schema = "run int, part int, shingles binary, docs binary"

    def outline(run: pd.DataFrame) -> pd.DataFrame:
        texts = run["text"].tolist()
        found = [hashes for some in slices(texts) for hashes, _ in shingles(texts[some])]
        values, docs = np.unique(np.concatenate(found), return_counts=True)
        parts = (values >> np.uint64(32)) * np.uint64(runs) >> np.uint64(32)
        bounds = np.searchsorted(parts, np.arange(runs + 1, dtype=np.uint64))
        return pd.DataFrame([
            (run["run"].iloc[0], part, _packed(values[a:b]), docs[a:b].astype(np.int32).tobytes())
            for part, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if a < b
        ], columns=["run", "part", "shingles", "docs"])

    def add_up(part: pd.DataFrame) -> pd.DataFrame:
        values, docs = _unpacked(part)
        _, at = np.unique(values, return_inverse=True)
        docs = np.bincount(at, docs).astype(np.int32)[at]
        bounds = np.cumsum([0, *(len(d) // 4 for d in part["docs"])])
        several = [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return part.assign(
            shingles=[_packed(values[s][docs[s] > 1]) for s in several], docs=[docs[s][docs[s] > 1].tobytes() for s in several]
        )

    def sign(run: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        values, docs = _unpacked(counted)
        order = np.argsort(values)
        # The last entry stands for all shingles of one document only.
        values, docs = np.append(values[order], np.uint64(2**64 - 1)), np.append(docs[order], np.int32(1))
        # Most shingles are in one document only, which this tells without a search.
        may_be_counted = np.zeros(1 << 22, bool)
        may_be_counted[values & _MARKS] = True
        usual = float(idf(np.ones(1), total)[0])
        texts = run["text"].tolist()
        bands, samples, counts = [], [], []
        for some in slices(texts):
            for hashes, times in shingles(texts[some]):
                n = np.ones(len(hashes), np.int32)
                maybe = np.flatnonzero(may_be_counted[hashes & _MARKS])
                sought = hashes[maybe] & _PACKED
                at = np.searchsorted(values, sought)
                n[maybe] = np.where(values[at] == sought, docs[at], 1)
                counts.append(n)
                drawn = weighted_samples(hashes, times * idf(n, total), usual) if len(hashes) else hashes
                bands.append(hash_windows(drawn, ROWS)[::ROWS].view(np.int64))
                # 16 bits of each sample tell well enough whether two documents drew the same.
                samples.append(mix(drawn).astype(np.uint16).tobytes())
        return pd.DataFrame({
            "doc_id": run["doc_id"], "size": [len(t or "") for t in texts], "bands": bands, "samples": samples,
            "counts": [c.tobytes() for c in counts],
        })

    counted = dealt.groupBy("run").applyInPandas(outline, schema).groupBy("part").applyInPandas(add_up, schema)
    counted = stored(counted, "shingle_counts")
    return dealt.groupBy("run").cogroup(counted.groupBy("run")).applyInPandas(
        sign, "doc_id long, size long, bands array<long>, samples binary, counts binary"
    )


def _packed(hashes: np.ndarray) -> bytes:
    """The lower 48 bits of hashes: enough beside the upper ones, by which they are dealt."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The packed hashes of all rows, and in how many documents each was found."""
    packed = np.frombuffer(b"".join(rows["shingles"]), np.uint8).reshape(-1, 6)
    return np.pad(packed, ((0, 0), (0, 2))).view("<u8").ravel(), np.frombuffer(b"".join(rows["docs"]), np.int32)


def _shared_bands(signs: DataFrame) -> DataFrame:
    """``signature, doc_id, size, head`` for bands on which several documents agree. ``head`` is the one
    of them with the smallest id."""
    bands = signs.select("doc_id", "size", F.posexplode("bands").alias("band", "bucket")).select(
        "doc_id", "size", F.xxhash64("band", "bucket").alias("signature")
    )
    heads = bands.groupBy("signature").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head != last")
    return stored(bands.join(heads.drop("last"), "signature"), "shared_bands")


def links_across(rows: pd.DataFrame, total: int, threshold: float) -> list[tuple[int, int]]:
    """Links of the rows that seek with those sought, one for every two groups that they join."""
    ids, texts, group = rows["doc_id"].to_numpy(), rows["text"].tolist(), rows["group"].to_numpy().copy()
    sought, counts = np.flatnonzero(rows["sought"]), rows["counts"].tolist()
    samples = np.frombuffer(b"".join(rows["samples"]), np.uint16).reshape(len(rows), -1)
    others = np.ascontiguousarray(samples[sought].T)
    # Four standard deviations below the number of equal samples expected at the threshold.
    n = BANDS * ROWS
    likely = n * threshold - 4 * (n * threshold * (1 - threshold)) ** 0.5

    @cache
    def weighted(row: int) -> tuple[np.ndarray, np.ndarray]:
        (hashes, times), = shingles([texts[row]])
        return hashes, times * idf(np.frombuffer(counts[row], np.int32), total)

    found = []
    for row in np.flatnonzero(rows["seeks"]):
        equal = (others == samples[row][:, None]).sum(axis=0, dtype=np.int32)
        near = np.flatnonzero((equal >= likely) & (group[sought] != group[row]))
        for other in sought[near[np.argsort(-equal[near], kind="stable")]]:
            if group[other] != group[row] and similarity(weighted(row), weighted(other)) >= threshold:
                found.append((int(ids[row]), int(ids[other])))
                group[group == group[other]] = group[row]
    return found
