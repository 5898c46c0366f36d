"""Suggestions from what a reviewer's friends reviewed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.ratings import VALID_STARS, join_splitting_hot_keys

HOT_SHARE = 0.01


def friendships(users: DataFrame) -> DataFrame:
    """Distinct ``user_id, friend_id`` over all rows of a user, in the direction stored. Null keys and a
    user's own key are left out."""
    listed = users.where("user_id is not null").select("user_id", F.explode("friends").alias("friend_id"))
    return listed.where("friend_id is not null and friend_id != user_id").distinct()


def friend_recommendations(users: DataFrame, reviews: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, rank, business_id, friend_count, mean_stars``: the ``k`` catalogued businesses that most
    friends reviewed and the user did not.

    ``mean_stars`` covers these friends' rows with stars in 1..5 and is null without any. It breaks
    ties (null last), then the business key does. Reviews are first reduced to one row per reviewer
    and business. Rows of businesses and friends with a large share of them are joined apart.
    """
    usable = F.col("stars").isin(*VALID_STARS)
    visits = reviews.where("user_id is not null and business_id is not null").groupBy("user_id", "business_id").agg(
        F.sum(F.when(usable, F.col("stars"))).alias("stars"), F.count_if(usable).alias("rated")
    )
    catalogue = businesses.where("business_id is not null").select("business_id").distinct()
    reviewed = join_splitting_hot_keys(visits, catalogue, "business_id", HOT_SHARE).withColumnRenamed("user_id", "friend_id")
    seen = join_splitting_hot_keys(friendships(users), reviewed, "friend_id", HOT_SHARE)
    candidates = seen.groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("friend_count"), (F.sum("stars") / F.nullif(F.sum("rated"), F.lit(0))).alias("mean_stars")
    ).join(visits.select("user_id", "business_id"), ["user_id", "business_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.desc("friend_count"), F.desc_nulls_last("mean_stars"), "business_id")
    return candidates.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k).select(
        "user_id", "rank", "business_id", "friend_count", "mean_stars"
    )
