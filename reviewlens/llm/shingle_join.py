"""Find all documents whose sets of four-word shingles overlap enough, and the groups they form.

1. Documents with equal sets are represented by one of them.
2. Two sets that overlap enough differ in a limited number of shingles. So when shingles are dealt
   into more parts than that by their hash, some part is equal in both. Each set gives a signature
   of every part, and no link is lost by comparing only documents that share a signature.
3. The documents of each signature gather around one of them, the same for most signatures of a
   family of texts. First all are compared with that one alone. What this leaves apart is then
   compared with everything around it, in blocks.
4. In a block the sets stand in a prefix tree, in one order for all: shingles that most of them have
   first, so they share long paths. A traversal carries the overlap with every set sought for at
   once, and leaves a subtree when the lengths that remain can't make up for the misses.

The overlap is exact, up to equal 64-bit hashes of different shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.blocks import HOT_SHARE, connected, links_around_heads
from reviewlens.llm.membership import marked_places, may_be_among
from reviewlens.llm.storage import leaves_only_result, settled, stored
from reviewlens.llm.word_hashes import NOT_SPACE, hash_windows, hash_words, mix, slices
from reviewlens.operators.ratings import join_splitting_hot_keys

SHINGLE = 4
PERCENT = 85
CLASS_WIDTH = 1.5
SPARE = 1.15
SEEDS = 8
SHINGLES_PER_PART = 1_000_000
# There are many more signatures than documents.
SIGNATURE_PLACES = 1 << 27
MEMBERSHIP_BYTES = 64_000_000


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Distinct shingles of each text, ascending. A text of fewer words has one shingle of all its
    words; a text without words has none."""
    words = hash_words(texts, NOT_SPACE)
    return [
        np.unique(hash_windows(words.hashes[a:b], max(1, min(SHINGLE, b - a))))
        for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)
    ]


class Signatures:
    """Signatures of sets, of which two sets share at least one if ``percent`` of their union is common.

    Parts must be many enough for the larger sets of a class of sizes, so there is one scheme for each
    class: that of the smaller set of a pair counts. Two sets that can differ in ``n`` parts need give
    only their ``n + 1`` smallest signatures. A part of less than two shingles tells little and gives
    none. A set with too few telling parts is dealt again by another seed, as is every set that it
    could miss.
    """

    def __init__(self, percent: int):
        self._percent = percent
        self._starts = [1]
        while self._starts[-1] < 2**40:
            self._starts.append(int(self._starts[-1] * max(CLASS_WIDTH, 110 / percent)) + 1)

    def _differing(self, a: int, b: int) -> int:
        """In how many elements linked sets of these sizes can differ."""
        return (100 - self._percent) * (a + b) // (100 + self._percent)

    def _class(self, size: int) -> int:
        return int(np.searchsorted(self._starts, size, "right")) - 1

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        size, found = len(hashes), []
        larger = size * 100 // self._percent
        # Sets this small can only be equal, and equal sets have one representative.
        if self._differing(size, larger) == 0:
            return np.array([], np.uint64)
        own = self._class(size)
        for scheme in {own, self._class(-(-size * self._percent // 100))}:
            smaller = self._starts[scheme + 1] - 1
            parts = int(self._differing(smaller, smaller * 100 // self._percent) * SPARE) + 3
            needed = self._differing(size, larger if scheme == own else smaller) + 1
            for seed in range(SEEDS):
                dealt = mix(hashes + np.uint64(seed)) if seed else hashes
                part = ((dealt >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)
                # Sums of 40-bit numbers are exact in floating point.
                sums = np.bincount(part, (hashes & np.uint64(2**40 - 1)).astype(float), parts).astype(np.uint64)
                marks = mix(sums + mix(np.arange(parts, dtype=np.uint64) + np.uint64((scheme << 40) + (seed << 32))))
                telling = marks[np.bincount(part, minlength=parts) > 1]
                if len(telling) >= needed:
                    found.append(np.sort(telling)[:needed])
                    break
                found.append(telling if seed < SEEDS - 1 else marks)
        return np.concatenate(found)


@dataclass(slots=True)
class Node:
    """A stretch of a prefix tree: places ``start`` to ``end`` of the set ``path``."""

    path: np.ndarray
    start: int
    end: int
    sizes: tuple[int, int] = (0, 0)
    sets: list[int] = field(default_factory=list)
    below: list[Node] = field(default_factory=list)


def prefix_tree(sets: list[np.ndarray]) -> Node:
    """A tree of ascending sets: sets with the same first elements share a path."""
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
    root = Node(np.array([], np.int64), 0, 0)
    stack = [root]
    for i in order:
        own, last = sets[i], stack[-1].path
        n = min(len(own), stack[-1].end)
        differ = np.flatnonzero(own[:n] != last[:n])
        common = int(differ[0]) if len(differ) else n
        while stack[-1].start > common or (stack[-1].start == common and len(stack) > 1 and stack[-1].end > common):
            stack.pop()
        top = stack[-1]
        if top.end > common:
            lower = Node(top.path, common, top.end, sets=top.sets, below=top.below)
            top.end, top.sets, top.below = common, [], [lower]
        if len(own) > common:
            stack.append(Node(own, common, len(own)))
            top.below.append(stack[-1])
        stack[-1].sets.append(i)
    nodes = [root]
    for node in nodes:
        nodes.extend(node.below)
    for node in reversed(nodes):
        sizes = [len(sets[i]) for i in node.sets[:1]] + [s for b in node.below for s in b.sizes]
        node.sizes = (min(sizes), max(sizes)) if sizes else (0, 0)
    return root


def overlapping(seeking: list[np.ndarray], sought: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For sets sought, those seeking sets that have ``percent`` of the union in common."""
    elements, counts = np.unique(np.concatenate(sought), return_counts=True)
    rank = np.empty(len(elements), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(elements))
    root = prefix_tree([np.sort(rank[np.searchsorted(elements, s)]) for s in sought])
    step = max(1, MEMBERSHIP_BYTES // len(elements))
    for first in range(0, len(seeking), step):
        some = seeking[first : first + step]
        sizes = np.array([len(s) for s in some])
        has = np.zeros((len(elements), len(some)), bool)
        for column, s in enumerate(some):
            has[rank[np.isin(elements, s, assume_unique=True)], column] = True
        todo = [(root, np.arange(len(some)), np.zeros(len(some), np.int64))]
        while todo:
            node, alive, overlap = todo.pop()
            overlap = overlap + has[node.path[node.start : node.end, None], alive].sum(axis=0)
            least, most = node.sizes
            # At best all further elements of a set below are common, or all of the seeking one.
            own = sizes[alive]
            near = ((100 + percent) * (overlap + most - node.end) >= percent * (own + most)) & (100 * own >= percent * least)
            alive, overlap = alive[near], overlap[near]
            if not len(alive):
                continue
            for i in node.sets:
                common = (100 + percent) * overlap >= percent * (sizes[alive] + node.end)
                if common.any():
                    yield i, alive[common] + first
            todo.extend((b, alive, overlap) for b in node.below)


@leaves_only_result
def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, group_id`` for every row: ``group_id`` is the smallest id that links lead to.

    Documents without words, null texts included, are linked with nothing. Ids must be whole
    numbers; rows without one are left out, and rows that repeat an id share the links of all of
    them. An empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    marked = stored(_marked(docs, Signatures(percent)), "shingle_signatures")
    distinct = settled(marked.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("first")))
    near = _gathered(marked, distinct)
    links = links_around_heads(docs, near, lambda block: _overlaps(block, percent), SHINGLES_PER_PART)
    groups = connected(links)
    classes = distinct.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        "content", F.coalesce("group", "first").alias("group_id")
    )
    rows = marked.select("doc_id", "n_shingles", "content")
    placed = join_splitting_hot_keys(rows.where("content is not null"), classes, "content", HOT_SHARE)
    alone = rows.where("content is null").withColumn("group_id", F.col("doc_id"))
    return placed.select("doc_id", "n_shingles", "group_id").union(alone.select("doc_id", "n_shingles", "group_id"))


def _marked(docs: DataFrame, sign: Signatures) -> DataFrame:
    """``doc_id, n_shingles, content, signatures``. ``content`` is equal for equal sets, null for empty
    ones."""
    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for part in slices(texts):
                sets = shingle_sets(texts[part])
                yield pd.DataFrame({
                    "doc_id": ids[part],
                    "n_shingles": [len(s) for s in sets],
                    "content": [s.sum().tobytes() + mix(s).sum().tobytes() if len(s) else None for s in sets],
                    "signatures": [sign(s).view(np.int64) if len(s) else [] for s in sets],
                })

    return docs.mapInPandas(mark, "doc_id long, n_shingles long, content binary, signatures array<long>")


def _gathered(marked: DataFrame, distinct: DataFrame) -> DataFrame:
    """``signature, doc_id, size, head`` for signatures of several documents. ``head`` is the one with
    the smallest id, so a family of texts gathers around few."""
    ones = marked.join(distinct.select("content", F.col("first").alias("doc_id")), ["doc_id", "content"], "left_semi")
    ones = ones.select("doc_id", F.col("n_shingles").alias("size"), "signatures")
    heads = settled(
        ones.select("doc_id", F.explode("signatures").alias("signature")).groupBy("signature")
        .agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")).where("head != last").drop("last")
    )
    shared = marked_places(heads, F.col("signature"), SIGNATURE_PLACES)

    @F.pandas_udf("array<long>")
    def likely_shared(signatures: pd.Series) -> pd.Series:
        return signatures.map(lambda s: s[may_be_among(shared.value, s)])

    signed = ones.select("doc_id", "size", F.explode(likely_shared("signatures")).alias("signature"))
    return stored(signed.join(heads, "signature"), "shared_signatures")


def _overlaps(block: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links of the rows of a block that seek with those sought, one for every two groups joined."""
    sets, ids, group = shingle_sets(block["text"].tolist()), block["doc_id"].to_numpy(), block["group"].to_numpy().copy()
    seeks, sought, found = np.flatnonzero(block["seeks"]), np.flatnonzero(block["sought"]), []
    for i, near in overlapping([sets[s] for s in seeks], [sets[s] for s in sought], percent):
        for a, b in ((seeks[j], sought[i]) for j in near):
            if group[a] != group[b]:
                found.append((ids[a], ids[b]))
                group[group == group[b]] = group[a]
    return found
