"""Groups of documents whose texts are equal apart from white space.

A few texts may be copied millions of times while most occur once. Grouping all rows by digest
would send each of those texts to one task, so the frequent digests go another way:

1. ``freqItems`` keeps Misra-Gries counters in every task and merges them. Its answer holds
   every digest above the ``support`` share of rows and at most ``1 / support`` digests.
2. One aggregate, combined map-side, counts those digests exactly and picks the document that
   stays. That table has at most ``1 / support`` rows, so it is broadcast.
3. All other digests are grouped through an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = 0.005
) -> DataFrame:
    """One row per row of ``docs``: ``<id_col>, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical without ASCII white space; a null text counts as
    empty, so null, empty and blank texts form one group. In each group the row with the most
    characters stays, and of those the one with the smallest id. An empty table gives no rows;
    other columns of ``docs`` are ignored. If the id that stays is itself repeated, every row
    carrying it counts as kept.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.length(text).alias("chars"),
            F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256).alias("digest"),
        ),
        "exact_duplicates",
    )
    frequent = rows.stat.freqItems(["digest"], support).select(
        F.explode("digest_freqItems").alias("digest")
    )
    winners = F.broadcast(
        stored(_groups(rows.join(F.broadcast(frequent), "digest")), "frequent_texts")
    )
    rest = rows.join(winners, "digest", "left_anti")
    grouped = rows.join(winners, "digest").unionByName(rest.join(_groups(rest), "digest"))
    return grouped.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def _groups(rows: DataFrame) -> DataFrame:
    best = F.min(F.struct((-F.col("chars")).alias("order"), "id"))
    return rows.groupBy("digest").agg(
        best["id"].alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
