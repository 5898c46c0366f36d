"""Which conversations start alike: a trie of turns, with counts for every shared beginning.

A conversation is a path of turns from the root. Each task puts its conversations, batch by batch,
into a z-fast trie. That trie stores only compacted nodes: stretches of turns that the same
conversations share. A node is found in a hash table under the hash of its path down to its
two-fattest depth, the depth within the stretch that is divisible by the largest power of two. So
a binary search over these depths finds where a conversation leaves the trie in a few lookups,
however long it is. The tasks then expand their stretches into one row per depth, and Spark merges
the rows of all tasks by the hash of the path.

Counts over whole subtrees need no walk over the trie. Conversations are thought of as joining in
ascending order of id: each adds what lies below the depth where it leaves the earlier ones and
shares the rest, which counts for all nodes above.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import md5, sha256
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import stored
from reviewlens.operators.ratings import join_splitting_hot_keys

HOT_SHARE = 0.01
NODES_AT_ONCE = 100_000
ROWS_AT_ONCE = 10_000
ROOT = md5(b"").digest()


@dataclass(slots=True)
class Stretch:
    """A compacted node: the turns from depth ``top`` to ``end`` of ``path``."""

    path: list[bytes]
    top: int
    end: int
    parent: Stretch | None
    ended: int = 0
    first_ended: int | None = None
    below: dict[bytes, Stretch] = field(default_factory=dict)

    @property
    def handle(self) -> bytes:
        return self.path[two_fattest(self.top - 1, self.end)]


def two_fattest(low: int, high: int) -> int:
    """The number above ``low``, up to ``high``, that the largest power of two divides."""
    return high & -(1 << ((low ^ high).bit_length() - 1))


class ZFastTrie:
    """Conversations given by the hashes of their beginnings, the empty one first."""

    def __init__(self):
        self.root = Stretch([ROOT], 0, 0, None)
        self.handles: dict[bytes, Stretch] = {}

    def deepest(self, path: list[bytes]) -> Stretch:
        """The last stretch that lies on ``path`` as a whole."""
        found, low, high = self.root, 0, len(path) - 1
        while low < high:
            depth = two_fattest(low, high)
            node = self.handles.get(path[depth])
            if node is not None and node.end < len(path) and node.path[node.end] == path[node.end]:
                found, low = node, node.end
            else:
                high = depth - 1
        return found

    def insert(self, conv_id: int, path: list[bytes]) -> None:
        last = len(path) - 1
        node = self.deepest(path)
        branch = node.below.get(path[node.end + 1]) if node.end < last else None
        if branch is not None:
            # The path leaves within this stretch, or ends there.
            low, high = branch.top, min(branch.end, last)
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if branch.path[middle] == path[middle] else (low, middle - 1)
            node = self._split(branch, low)
        if node.end < last:
            node = self._add(Stretch(path, node.end + 1, last, node))
        node.ended += 1
        node.first_ended = conv_id if node.first_ended is None else min(node.first_ended, conv_id)

    def _add(self, node: Stretch) -> Stretch:
        node.parent.below[node.path[node.top]] = self.handles[node.handle] = node
        return node

    def _split(self, node: Stretch, depth: int) -> Stretch:
        """Part ``node`` below ``depth``; returns the upper part."""
        del self.handles[node.handle]
        upper = self._add(Stretch(node.path, node.top, depth, node.parent))
        node.top, node.parent = depth + 1, upper
        self._add(node)
        return upper

    def expanded(self) -> Iterator[tuple]:
        """Rows ``node, parent, depth, n_convs, conv_id, first_longer`` for every depth of every
        stretch: conversations that start so, the smallest of them, and the smallest that goes on."""
        order = [self.root]
        for node in order:
            order.extend(node.below.values())
        totals: dict[int, tuple[int, int]] = {}
        for node in reversed(order):
            below = [totals.pop(id(b)) for b in node.below.values()]
            longer = min((first for _, first in below), default=None)
            convs = node.ended + sum(n for n, _ in below)
            if not convs:
                return
            first = min(f for f in (node.first_ended, longer) if f is not None)
            totals[id(node)] = convs, first
            for depth in range(node.top, node.end + 1):
                parent = node.path[depth - 1] if depth else None
                yield node.path[depth], parent, depth, convs, first, longer if depth == node.end else first


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, said``: hashes of a conversation's beginnings of 0, 1, 2... turns, and the
    UTF-8 bytes said in each.

    ``turns`` holds ``conv_id, turn, role, text``. Turns stand in order of ``turn``, nulls first;
    equal ones in an order that their role and text decide, so repeated rows count as turns. Null
    roles and texts are empty. Rows without a ``conv_id`` are left out. ``conversations`` may name
    further ``conv_id``, for conversations without turns. Only hashes and sizes of the turns are
    gathered; those of one conversation must fit in a task's memory.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary")))
    turn = F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("size"))
    told = turns.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    if conversations is not None:
        told = conversations.where("conv_id is not null").select("conv_id").distinct().join(told, "conv_id", "full")

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paths, said = [], []
            for digests, sizes in zip(batch["digests"], batch["sizes"], strict=True):
                path, total = [ROOT], [0]
                for digest, size in zip(digests, sizes, strict=True) if digests is not None else ():
                    path.append(md5(path[-1] + digest).digest())
                    total.append(total[-1] + int(size))
                paths.append(path)
                said.append(total)
            yield pd.DataFrame({"conv_id": batch["conv_id"], "path": paths, "said": said})

    lists = told.select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.size").alias("sizes"))
    return lists.mapInPandas(chain, "conv_id long, path array<binary>, said array<long>")


def conversation_trie(paths: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``paths``: ``node`` (its hash), ``conv_id``
    (the smallest that starts so), ``depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_bytes``.

    ``n_leaves`` counts the beginnings from this one on that no conversation continues.
    ``saved_bytes`` is what storing each turn of the trie once saves, from this node's turn on. No
    conversations give no rows.
    """
    nodes = stored(
        paths.select("conv_id", "path").mapInPandas(
            _grow, "node binary, parent binary, depth long, n_convs long, conv_id long, first_longer long"
        ).groupBy("node", "parent", "depth").agg(
            F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("first_longer").alias("first_longer")
        ),
        "conversation_nodes",
    )
    above = nodes.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("first_longer").alias("first_child")
    )
    below = stored(join_splitting_hot_keys(nodes.where("depth > 0"), above, "parent", HOT_SHARE), "conversation_links")
    root = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))

    # Where a conversation leaves all smaller ones. It adds a leaf there unless it is the first to
    # continue a beginning: then the leaf moves down.
    leaves = below.where("conv_id != parent_conv_id").select("conv_id", "depth", (F.col("conv_id") != F.col("first_child")).alias("adds"))
    leaves = leaves.union(root.select("conv_id", "depth", F.lit(False)))
    shared = paths.join(leaves, "conv_id", "left").select(
        F.slice("path", F.lit(1), F.coalesce("depth", F.size("path")).cast("int")).alias("path"), "said", F.coalesce("adds", F.lit(False)).alias("adds")
    )
    shared = shared.select("said", "adds", F.size("path").alias("n"), F.posexplode("path").alias("at", "node")).groupBy("node").agg(
        F.count_if("adds").alias("added"),
        F.sum(F.get("said", F.col("n") - 1) - F.coalesce(F.get("said", F.col("at") - 1), F.lit(0))).alias("saved"),
    )
    children = below.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("children"))
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs"]
    every = below.select(columns).union(root.select(columns))
    return every.join(children, "node", "left").join(shared, "node", "left").select(
        *columns,
        F.coalesce("children", F.lit(0)).alias("n_children"),
        (1 + F.coalesce("added", F.lit(0))).alias("n_leaves"),
        F.coalesce("saved", F.lit(0)).alias("saved_bytes"),
    )


def _grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The expanded rows of a task's conversations. A trie that grows large is given out, and a new
    one started, to bound memory."""
    trie = ZFastTrie()
    for batch in batches:
        for conv_id, path in zip(batch["conv_id"], batch["path"], strict=True):
            trie.insert(int(conv_id), list(path))
        if len(trie.handles) >= NODES_AT_ONCE:
            yield from _frames(trie.expanded())
            trie = ZFastTrie()
    yield from _frames(trie.expanded())


def _frames(rows: Iterator[tuple]) -> Iterator[pd.DataFrame]:
    columns = ["node", "parent", "depth", "n_convs", "conv_id", "first_longer"]
    for some in batched(rows, ROWS_AT_ONCE):
        yield pd.DataFrame(some, columns=columns, dtype=object)


def ending_digests(paths: DataFrame) -> DataFrame:
    """``node, ends_sha256`` for beginnings that are whole conversations: the digest of their ids,
    ascending, with commas between.

    The ids of a node pass through one digest one after another and are never held together.
    """
    ends = paths.select(F.element_at("path", -1).alias("node"), "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, state = None, sha256()
        for batch in batches:
            done = []
            for node, ids in batch.groupby("node", sort=False)["conv_id"]:
                text = ",".join(map(str, ids)).encode()
                if node == last:
                    state.update(b"," + text)
                    continue
                if last is not None:
                    done.append((last, state.hexdigest()))
                last, state = node, sha256(text)
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if last is not None:
            yield pd.DataFrame([(last, state.hexdigest())], columns=["node", "ends_sha256"])

    return ends.mapInPandas(digest, "node binary, ends_sha256 string")
