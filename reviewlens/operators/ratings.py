"""Building the ratings table and checking the reviews that feed it.

Keys compare exactly (case, spaces and Unicode all count). Inner joins drop reviews with
null or unknown keys; a key repeated on k reviewer or catalogue rows multiplies its reviews
k times, by design: each catalogue row has its own numeric id.

Hot keys: one business may hold a large share of all reviews. By default the joins are plain
equi-joins so adaptive execution can split skewed partitions (``spark.sql.adaptive.
skewJoin.enabled``); ``hot_key_share`` splits hot keys explicitly instead. The key-presence
lookups are pre-aggregated to distinct keys first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.dates import lenient_timestamp
from reviewlens.schemas import BUSINESS_COLUMNS, RATINGS_COLUMNS

VALID_STARS = (1.0, 2.0, 3.0, 4.0, 5.0)


# Explicit hot-key splitting: the dimension rows of hot keys are broadcast only up to this many.
MAX_HOT_DIMENSION_ROWS = 1_000_000
SALTS = 32


def hot_keys(big: DataFrame, key: str, share: float) -> list:
    """Non-null keys holding at least ``share`` of ``big``'s rows; at most ``1 / share`` of
    them, so the list is small by construction."""
    total = big.count()
    threshold = max(1, math.ceil(share * total))
    counts = big.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return [row[0] for row in counts.where(F.col("_n") >= threshold).select(key).collect()]


def join_splitting_hot_keys(big: DataFrame, small: DataFrame, key: str, share: float) -> DataFrame:
    """Inner equi-join on ``key`` where rows of hot keys (see ``hot_keys``) meet a broadcast
    of the small side's rows for those keys, so a key holding a large share of ``big`` is
    never shuffled to one task; all other rows take the ordinary shuffle join. Where the small side
    has more than ``MAX_HOT_DIMENSION_ROWS`` rows for the hot keys, these are repeated for ``SALTS``
    parts of the big side's rows instead."""
    keys = hot_keys(big, key, share)
    if not keys:
        return big.join(small, key)
    is_hot = F.col(key).isin(keys)
    hot_small = small.where(is_hot)
    if hot_small.count() > MAX_HOT_DIMENSION_ROWS:
        salted = big.where(is_hot).withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int"))
        repeated = hot_small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        hot = salted.join(repeated, [key, "_salt"]).drop("_salt")
    else:
        hot = big.where(is_hot).join(F.broadcast(hot_small), key)
    cold = big.where(~is_hot).join(small.where(~is_hot), key)
    return hot.unionByName(cold)


def attach_numeric_ids(
    reviews: DataFrame, users: DataFrame, businesses: DataFrame, hot_key_share: float | None = None
) -> DataFrame:
    """Ratings: numbered reviews inner-joined to numbered reviewers and businesses.

    With ``hot_key_share`` set (e.g. 0.01), user and business keys holding at least that
    share of the reviews are joined through ``join_splitting_hot_keys``; otherwise skewed keys
    are left to adaptive execution's skew-join splitting.
    """
    review_part = reviews.select("review_id_numeric", "review_id", "user_id", "business_id", "stars")
    user_part = users.select("user_id", "user_id_numeric")
    business_part = businesses.select("business_id", "business_id_numeric")
    if hot_key_share is None:
        with_users = review_part.join(user_part, "user_id")
        joined = with_users.join(business_part, "business_id")
    else:
        with_users = join_splitting_hot_keys(review_part, user_part, "user_id", hot_key_share)
        joined = join_splitting_hot_keys(with_users, business_part, "business_id", hot_key_share)
    return joined.select(*RATINGS_COLUMNS)


def key_presence(table: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct non-null values of ``key`` with a ``flag`` column set to true."""
    return table.where(F.col(key).isNotNull()).select(key).distinct().withColumn(flag, F.lit(True))


def with_key_flags(reviews: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviews with ``_user_known`` and ``_business_known`` (true or null)."""
    return reviews.join(key_presence(users, "user_id", "_user_known"), "user_id", "left").join(
        key_presence(businesses, "business_id", "_business_known"), "business_id", "left"
    )


def orphan_reviews(reviews: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Review rows the ratings joins drop, with the first reason that applies."""
    flagged = with_key_flags(reviews, users, businesses)
    reason = (
        F.when(F.col("user_id").isNull(), "null_user")
        .when(F.col("business_id").isNull(), "null_business")
        .when(F.col("_user_known").isNull(), "unknown_user")
        .when(F.col("_business_known").isNull(), "unknown_business")
    )
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("review_id_numeric", "review_id", "user_id", "business_id", "reason")
    )


def review_rejection(user_known: Column, business_known: Column, stars: Column, date_text: Column) -> Column:
    """First failed validation rule of a review row, or null when it is valid."""
    return (
        F.when(user_known.isNull(), "missing_user")
        .when(business_known.isNull(), "missing_business")
        .when(~F.coalesce(stars.isin(*VALID_STARS), F.lit(False)), "bad_stars")
        .when(lenient_timestamp(date_text).isNull(), "bad_date")
    )


def validate_reviews(reviews: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Every review row with ``valid`` and ``reason`` (null when valid); other columns kept."""
    flagged = with_key_flags(reviews, users, businesses)
    reason = review_rejection(
        F.col("_user_known"), F.col("_business_known"), F.col("stars"), F.col("date")
    )
    return (
        flagged.withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .drop("_user_known", "_business_known")
    )


def duplicate_catalog_keys(businesses: DataFrame) -> DataFrame:
    """Business keys on two or more catalogue rows: their ids and distinct versions."""
    version = F.struct(*[F.col(c) for c in BUSINESS_COLUMNS])
    return (
        businesses.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.array_sort(F.collect_list("business_id_numeric")).alias("numeric_ids"),
            F.count_distinct(version).alias("versions"),
        )
        .where(F.col("row_count") >= 2)
    )


def repeat_ratings(ratings: DataFrame) -> DataFrame:
    """(user, business) pairs with more than one rating row."""
    return (
        ratings.groupBy("user_id", "business_id")
        .agg(
            F.count(F.lit(1)).alias("rating_rows"),
            F.count_distinct("review_id").alias("distinct_reviews"),
            F.avg("stars").alias("mean_stars"),
        )
        .where(F.col("rating_rows") >= 2)
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Ratings per star value; null stars form their own row."""
    return ratings.groupBy("stars").agg(F.count(F.lit(1)).alias("count"))
