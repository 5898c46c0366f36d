"""Descriptive queries over the catalogue and reviews.

Every aggregate here is a hash aggregate with a map-side partial step, so a hot state,
user or business is combined inside each task before the shuffle. Per-user lookups take
the user as a one-row DataFrame and join to it; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.dates import DATE_FORMAT, lenient_date, lenient_timestamp
from reviewlens.functions.geo import bounding_box_area, marker_label
from reviewlens.operators.ratings import join_splitting_hot_keys
from reviewlens.schemas import BUSINESS_COLUMNS

# Relative accuracy of the approximate median: rank error at most n / 10000.
MEDIAN_ACCURACY = 10000


def _geo_aggregates() -> list:
    return [
        F.count("latitude").alias("count"),
        F.min("latitude").alias("min_lat"),
        F.max("latitude").alias("max_lat"),
        F.avg("latitude").alias("avg_lat"),
        F.min("longitude").alias("min_lon"),
        F.max("longitude").alias("max_lon"),
        F.avg("longitude").alias("avg_lon"),
        F.percentile_approx("latitude", 0.5, MEDIAN_ACCURACY).alias("median_lat"),
        F.percentile_approx("longitude", 0.5, MEDIAN_ACCURACY).alias("median_lon"),
    ]


def state_geography(businesses: DataFrame) -> DataFrame:
    """One aggregate per state: coordinate count, range, mean, median and box area."""
    return (
        businesses.groupBy("state")
        .agg(*_geo_aggregates())
        .withColumn("area", bounding_box_area("min_lat", "max_lat", "min_lon", "max_lon"))
    )


def geo_summary(businesses: DataFrame) -> DataFrame:
    """Per state: latitude count, min/max/mean of each coordinate and bounding-box area."""
    return state_geography(businesses).select(
        "state", "count", "min_lat", "max_lat", "avg_lat", "min_lon", "max_lon", "avg_lon", "area"
    )


def geo_median(businesses: DataFrame) -> DataFrame:
    """Per state: approximate lower median of latitude and longitude."""
    return businesses.groupBy("state").agg(
        F.percentile_approx("latitude", 0.5, MEDIAN_ACCURACY).alias("median_lat"),
        F.percentile_approx("longitude", 0.5, MEDIAN_ACCURACY).alias("median_lon"),
    )


def state_markers(businesses: DataFrame) -> DataFrame:
    """Bubble-map markers: median position, box area as size, 'N businesses' label."""
    return state_geography(businesses).select(
        "state",
        F.col("median_lat").alias("lat"),
        F.col("median_lon").alias("lon"),
        F.col("area").alias("size"),
        marker_label("count").alias("label"),
    )


def reviews_per_user(reviews: DataFrame) -> DataFrame:
    """Review rows per non-null user key, before any join."""
    return (
        reviews.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_reviewers(reviews: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with most review rows; ties by ascending key. ``position`` 1..n."""
    top = reviews_per_user(reviews).orderBy(F.desc("count"), F.asc("user_id")).limit(n)
    # At most n rows reach this window.
    order = Window.orderBy(F.desc("count"), F.asc("user_id"))
    return top.select(
        F.row_number().over(order).cast("int").alias("position"), "user_id", "count"
    )


def most_active_reviewer(reviews: DataFrame) -> DataFrame:
    """One row, ``user_id`` of the top reviewer (empty when no review has a user)."""
    return top_reviewers(reviews, 1).select("user_id")


def user_key_frame(spark: SparkSession, user_id: str) -> DataFrame:
    """A one-row DataFrame naming a user, to join lookups to."""
    return spark.createDataFrame([(user_id,)], "user_id string")


def user_profile(users: DataFrame, user_key: DataFrame) -> DataFrame:
    """Numbered reviewer rows with the given key: numeric id, key and name."""
    return users.join(user_key, "user_id", "left_semi").select("user_id_numeric", "user_id", "name")


def user_reviewed_items(reviews: DataFrame, user_key: DataFrame) -> DataFrame:
    """Business keys of every review row of the user, repeats kept."""
    return reviews.join(user_key, "user_id", "left_semi").select("business_id")


def businesses_reviewed_by(businesses: DataFrame, reviews: DataFrame, user_key: DataFrame) -> DataFrame:
    """Catalogue rows the user reviewed at least once, each catalogue row once (semi-join)."""
    reviewed = user_reviewed_items(reviews, user_key)
    return businesses.join(reviewed, "business_id", "left_semi").select("business_id", "name", "state")


def user_state_footprint(businesses: DataFrame, reviews: DataFrame, user_key: DataFrame) -> DataFrame:
    """Per state, how many catalogue rows the user reviewed (a business reviewed twice counts once)."""
    return (
        businesses_reviewed_by(businesses, reviews, user_key)
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def user_state_footprint_all(
    businesses: DataFrame, reviews: DataFrame, hot_key_share: float | None = None
) -> DataFrame:
    """``user_state_footprint`` for every user at once.

    Distinct (user, business) pairs first, so a user's repeat reviews collapse before the
    catalogue join; then one aggregate per (user, state). ``hot_key_share`` splits businesses
    holding at least that share of the pairs out of the shuffle join (see
    ``ratings.join_splitting_hot_keys``).
    """
    pairs = (
        reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
        .select("user_id", "business_id")
        .distinct()
    )
    catalogue = businesses.select("business_id", "state")
    if hot_key_share is None:
        joined = pairs.join(catalogue, "business_id")
    else:
        joined = join_splitting_hot_keys(pairs, catalogue, "business_id", hot_key_share)
    return (
        joined
        .groupBy("user_id", "state")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def best_catalog_row(businesses: DataFrame, position_col: str) -> DataFrame:
    """One catalogue row per non-null key: highest stars, then review count (nulls lowest),
    then earliest input position.

    Written as a ``max_by`` aggregate rather than a ranking window, so a key repeated on
    very many rows is reduced map-side instead of landing in one window partition.
    """
    row = F.struct(*[F.col(c) for c in BUSINESS_COLUMNS])
    rank_key = F.struct(F.col("stars"), F.col("review_count"), -F.col(position_col))
    best = (
        businesses.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.max_by(row, rank_key).alias("_best"))
    )
    return best.select("_best.*")


def parse_review_dates(reviews: DataFrame) -> DataFrame:
    """Each review's date text typed as a day and as a moment, null where it does not parse."""
    return reviews.select(
        "review_id",
        F.col("date").alias("date_text"),
        lenient_date("date", DATE_FORMAT).alias("day"),
        lenient_timestamp("date").alias("moment"),
    )


def checkin_visits_by_month(checkins: DataFrame) -> DataFrame:
    """Visits per business per calendar month from the check-in visit lists.

    Exact copies of a check-in row (re-crawls) count once. Each list is split on ', ' into
    visit times; times that do not parse as ``yyyy-MM-dd HH:mm:ss`` are left out.
    """
    visits = (
        checkins.where(F.col("business_id").isNotNull())
        .distinct()
        .select("business_id", F.explode(F.split("date", ", ")).alias("visit"))
        .select("business_id", lenient_timestamp("visit").alias("moment"))
        .where(F.col("moment").isNotNull())
    )
    return visits.groupBy(
        "business_id", F.date_format("moment", "yyyy-MM").alias("month")
    ).agg(F.count(F.lit(1)).alias("visits"))


def tips_per_business(tips: DataFrame) -> DataFrame:
    """Per business key: tip rows, distinct tipping users and total compliments."""
    return (
        tips.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("tips"),
            F.count_distinct("user_id").alias("users"),
            F.sum("compliment_count").alias("compliments"),
        )
    )


def business_rating_drift(reviews: DataFrame, best_rows: DataFrame) -> DataFrame:
    """Per reviewed business key: review rows, usable ratings and their mean, beside the
    catalogue's own stars and review count (from its best catalogue row), and the gap
    between the two ratings. Keys missing from the catalogue keep null catalogue figures."""
    usable = F.coalesce(F.col("stars").isin(1.0, 2.0, 3.0, 4.0, 5.0), F.lit(False))
    observed = (
        reviews.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("review_rows"),
            F.count(F.when(usable, 1)).alias("usable_ratings"),
            F.avg(F.when(usable, F.col("stars"))).alias("mean_stars"),
        )
    )
    catalogue = best_rows.select(
        "business_id", F.col("stars").alias("catalog_stars"), F.col("review_count").alias("catalog_review_count")
    )
    return observed.join(catalogue, "business_id", "left").withColumn(
        "stars_gap", F.col("mean_stars") - F.col("catalog_stars")
    )


def photo_label_mix(photos: DataFrame) -> DataFrame:
    """Per business key and photo label: photos, and how many carry a non-empty caption.

    Exact copies of a photo row count once (photo ids repeat only on copies).
    """
    captioned = F.col("caption").isNotNull() & (F.trim(F.col("caption")) != "")
    return (
        photos.where(F.col("business_id").isNotNull())
        .distinct()
        .groupBy("business_id", "label")
        .agg(F.count(F.lit(1)).alias("photos"), F.count(F.when(captioned, 1)).alias("captioned"))
    )
