"""Judging a recommender by the lists it serves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.training import ITEM_COL, USER_COL, usable_side


def most_rated_items(split: DataFrame, k: int = 10) -> list[int]:
    """The ``k`` items with the most usable training rows, ties by ascending id."""
    counts = usable_side(split, test=False).groupBy(ITEM_COL).agg(F.count(F.lit(1)).alias("n"))
    return [row[ITEM_COL] for row in counts.orderBy(F.desc("n"), ITEM_COL).limit(k).collect()]


def judged_lists(lists: DataFrame, split: DataFrame, k: int = 10) -> DataFrame:
    """Each user's list (``user_id_numeric, recommendations``) beside what the user rated in the held-out
    rows: ``recommended, held_out, hits, recall, first_hit, popular_hits``.

    Users without a held-out rating have no row. ``popular_hits`` is what a list of the ``k``
    most-rated items would have hit.
    """
    held_out = usable_side(split, test=True).groupBy(USER_COL).agg(F.array_sort(F.collect_set(ITEM_COL)).alias("held_out"))
    popular = F.array(*map(F.lit, most_rated_items(split, k))).cast("array<int>")
    rows = lists.select(USER_COL, F.col(f"recommendations.{ITEM_COL}").alias("recommended")).join(held_out, USER_COL)
    hit = F.transform("recommended", lambda item: F.array_contains("held_out", item))
    return rows.select(
        "*",
        F.size(F.array_intersect("recommended", "held_out")).cast("long").alias("hits"),
        F.nullif(F.array_position(hit, True), F.lit(0)).cast("int").alias("first_hit"),
        F.size(F.array_intersect("held_out", popular)).cast("long").alias("popular_hits"),
    ).select(USER_COL, "recommended", "held_out", "hits", (F.col("hits") / F.size("held_out")).alias("recall"), "first_hit", "popular_hits")


def list_quality(judged: DataFrame) -> DataFrame:
    """One row: ``users, mean_recall``, and the share of users with a hit in their own list and in the
    list of most-rated items."""
    return judged.agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("recall").alias("mean_recall"),
        F.avg((F.col("hits") > 0).cast("int")).alias("share_hit"),
        F.avg((F.col("popular_hits") > 0).cast("int")).alias("share_hit_popular"),
    )
