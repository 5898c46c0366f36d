"""Business ratings free of how strict or kind the reviewers are."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.config import checkpoint_dir
from reviewlens.operators.ratings import hot_keys
from reviewlens.operators.training import is_usable

PENALTY = 5.0
TOLERANCE = 1e-6
HOT_SHARE = 0.01
PARTS = 64


def fair_business_stars(reviews: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE) -> DataFrame:
    """``business_id, reviews, mean_stars, fair_stars`` over usable reviews with both keys.

    Every user and every business has an offset from the mean of all stars. Together they minimise the
    squared errors plus ``penalty`` times the squared offsets; ``fair_stars`` is the mean plus the
    business's offset. Users' offsets follow from those of businesses, which conjugate gradients find.
    Each step is two joins and sums over the rated pairs; only a few totals reach Spark's driver. Steps
    end when no offset can be further than ``tolerance`` from the solution.
    """
    checkpoint_dir(reviews.sparkSession)
    rated = reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull() & is_usable())
    pairs = rated.groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total")).checkpoint()
    mean = pairs.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    user_part, user_parts = _dealt(pairs, "user_id", "business_id")
    business_part, business_parts = _dealt(pairs, "business_id", "user_id")
    pairs = pairs.select("*", user_part.alias("user_part"), business_part.alias("business_part")).checkpoint()

    def given_by_users(offsets: DataFrame) -> DataFrame:
        """Sums of users' ``offset`` over each business's reviews, as ``business_id, given``."""
        spread = offsets.withColumn("user_part", F.explode(user_parts))
        return pairs.join(spread, ["user_id", "user_part"]).groupBy("business_id").agg(F.sum(F.col("n") * F.col("offset")).alias("given"))

    def user_offsets(rows: DataFrame, error: Column) -> DataFrame:
        return rows.groupBy("user_id").agg((F.sum(error) / (F.sum("n") + penalty)).alias("offset"))

    businesses = pairs.groupBy("business_id").agg(F.sum("n").alias("reviews"), F.sum("total").alias("total"))
    unexplained = F.col("total") - mean * F.col("reviews") - F.col("given")
    weight = F.col("reviews") + penalty
    state = businesses.join(given_by_users(user_offsets(pairs, F.col("total") - mean * F.col("n"))), "business_id").select(
        "business_id", "reviews", "total", F.lit(0.0).alias("x"), unexplained.alias("r"), (unexplained / weight).alias("p")
    ).checkpoint()
    while True:
        spread = state.select("business_id", "p", F.explode(business_parts).alias("business_part"))
        moved = user_offsets(pairs.join(spread, ["business_id", "business_part"]), F.col("n") * F.col("p"))
        state = state.join(given_by_users(moved), "business_id").withColumn("q", weight * F.col("p") - F.col("given")).drop("given").checkpoint()
        r, q = F.col("r"), F.col("q")
        sums = state.agg(
            F.sum(r * r).alias("error"), F.sum(F.col("p") * q).alias("pq"),
            F.sum(r * r / weight).alias("rr"), F.sum(r * q / weight).alias("rq"), F.sum(q * q / weight).alias("qq"),
        ).first()
        # No eigenvalue of the system is below the penalty.
        if math.sqrt(sums.error or 0.0) <= penalty * tolerance:
            break
        step = sums.rr / sums.pq
        turn = max(0.0, sums.rr - 2 * step * sums.rq + step * step * sums.qq) / sums.rr
        state = state.select(
            "business_id", "reviews", "total", (F.col("x") + step * F.col("p")).alias("x"), (r - step * q).alias("r"),
            ((r - step * q) / weight + turn * F.col("p")).alias("p"),
        )
    return state.select("business_id", "reviews", (F.col("total") / F.col("reviews")).alias("mean_stars"), (mean + F.col("x")).alias("fair_stars"))


def _dealt(pairs: DataFrame, key: str, other: str) -> tuple[Column, Column]:
    """The part of a pair among those that share its ``key``, and all parts of a key: several for keys
    with a large share of the pairs."""
    hot = F.col(key).isin(hot_keys(pairs, key, HOT_SHARE))
    part = F.when(hot, F.pmod(F.xxhash64(other), F.lit(PARTS)).cast("int")).otherwise(0)
    return part, F.when(hot, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
