"""Finding links between documents that share a signature, without comparing all pairs.

The documents of each signature gather around one of them, its head, which is the same for most
signatures of a family of texts. First each document is compared with one head. Documents that this
leaves in different groups under one signature then meet in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.membership import among
from reviewlens.llm.storage import settled, stored
from reviewlens.operators.ratings import join_splitting_hot_keys

HOT_SHARE = 0.01
DOCUMENTS_PER_PART = 1_000

# Finds links (a, b) in a block: rows with doc_id, group, seeks, sought and the columns of the texts.
Linker = Callable[[pd.DataFrame], list[tuple[int, int]]]


def links_around_heads(texts: DataFrame, near: DataFrame, link: Linker, size_per_part: int) -> DataFrame:
    """Links ``a < b`` that connect all documents which ``link`` would connect under some signature.

    ``near`` holds ``signature, doc_id, size, head`` for signatures of several documents. Parts of a
    block hold documents of at most about ``size_per_part`` together.
    """
    ids = settled(near.select("doc_id").distinct())
    texts = stored(texts.where(among(ids, "doc_id")).join(ids, "doc_id", "left_semi"), "candidates")

    def compared(rows: DataFrame) -> DataFrame:
        def links(block: pd.DataFrame) -> pd.DataFrame:
            found = link(block) if block["seeks"].any() and block["sought"].any() else []
            return pd.DataFrame([(min(p), max(p)) for p in found], columns=["a", "b"], dtype=np.int64)

        most = f"least({DOCUMENTS_PER_PART}, greatest(1, {size_per_part} div size))"
        blocks = deal_into_blocks(rows, "head", most).join(texts, "doc_id")
        return blocks.groupBy("head", "i", "j").applyInPandas(links, "a long, b long").distinct()

    # Each document beside the head that it shares most signatures with.
    met = near.where("doc_id != head").groupBy("doc_id", "size", "head").agg(F.count(F.lit(1)).alias("n"))
    main = met.groupBy("doc_id", "size").agg(F.max_by("head", F.struct("n", "head")).alias("head")).withColumn("seeks", F.lit(False))
    own = near.where("doc_id = head").select("doc_id", "size", "head").distinct().withColumn("seeks", F.lit(True))
    first = settled(compared(main.unionByName(own).withColumn("group", F.col("doc_id"))))

    groups = connected(first)
    grouped = settled(
        near.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    )
    mixed = grouped.groupBy("signature").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least != most")
    apart = grouped.join(mixed, "signature", "left_semi").select("head", "doc_id", "size", "group").distinct()
    heads = groups.select(F.col("node").alias("head"), F.col("group").alias("main"))
    apart = apart.join(heads, "head", "left").withColumn("seeks", F.col("group") != F.coalesce("main", "head")).drop("main")
    return settled(first.union(compared(apart)).distinct())


def deal_into_blocks(rows: DataFrame, key: str, most: str) -> DataFrame:
    """Blocks in which every row of a key that ``seeks`` meets all rows of that key.

    ``most`` is an SQL expression over the key's largest ``size``: how many rows a part may hold. The
    seeking rows and all rows of a key are each dealt into such parts. Block ``(i, j)`` holds part
    ``i`` of the former, marked ``seeks``, and part ``j`` of the latter, marked ``sought``. Keys
    without a seeking row have no blocks.
    """
    rows = settled(rows)
    counts = rows.groupBy(key).agg(
        F.count_if("seeks").alias("seeking"), F.count(F.lit(1)).alias("all"), F.max("size").alias("size")
    ).where("seeking > 0 and all > 1").selectExpr(
        key, f"int(ceil(seeking / ({most}))) AS rows", f"int(ceil(all / ({most}))) AS columns"
    )
    dealt = join_splitting_hot_keys(rows, counts, key, HOT_SHARE).selectExpr(
        "*", "pmod(hash(doc_id, 1), rows) AS own_i", "pmod(hash(doc_id, 2), columns) AS own_j"
    )
    places = """array_union(
        transform(sequence(0, rows - 1), i -> struct(i AS i, own_j AS j)),
        if(seeks, transform(sequence(0, columns - 1), j -> struct(own_i AS i, j AS j)), array()))"""
    return dealt.selectExpr("*", f"inline({places})").withColumns(
        {"seeks": F.expr("seeks AND i = own_i"), "sought": F.expr("j = own_j")}
    ).drop("rows", "columns", "own_i", "own_j")


def connected(links: DataFrame) -> DataFrame:
    """``node, group`` for every linked node: the smallest node it is connected with.

    Every node takes the smallest group among its neighbours', then the group of that group, until
    nothing changes; chains shorten by half each time.
    """
    both = settled(links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a")))
    groups = settled(both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("group")))
    while True:
        near = both.join(groups.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("group").alias("near"))
        moved = groups.join(near, "node").select("node", F.col("group").alias("old"), F.least("group", "near").alias("new"))
        further = groups.select(F.col("node").alias("new"), F.col("group").alias("further"))
        step = settled(moved.join(further, "new", "left").select("node", "old", F.least("new", "further").alias("group")))
        groups = step.select("node", "group")
        if step.where("old != group").isEmpty():
            return groups
