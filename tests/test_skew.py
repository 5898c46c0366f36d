"""Hot keys in the ratings join: split by adaptive execution, or explicitly on request."""

from __future__ import annotations

from collections import Counter

from reviewlens.operators.insights import user_state_footprint_all
from reviewlens.operators.ratings import attach_numeric_ids, hot_keys, join_splitting_hot_keys
from reviewlens.plans import tables

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


def test_hot_business_is_split(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        # Made up for the test: business "hot" holds 90% of 20,000 reviews.
        reviews = spark.range(20_000).selectExpr(
            "cast(id + 1 as int) as review_id_numeric",
            "concat('r', id) as review_id",
            "concat('u', id % 100) as user_id",
            "case when id % 10 = 0 then concat('b', id % 50) else 'hot' end as business_id",
            "cast(id % 5 + 1 as double) as stars",
        )
        users = spark.range(100).selectExpr("concat('u', id) as user_id", "cast(id + 1 as int) as user_id_numeric")
        businesses = spark.range(50).selectExpr(
            "case when id = 0 then 'hot' else concat('b', id) end as business_id",
            "cast(id + 1 as int) as business_id_numeric",
        )
        ratings = attach_numeric_ids(reviews, users, businesses)
        rows = ratings.collect()
        assert len(rows) == 18_000 + 20_000 // 10 - 20_000 // 50
        plan = ratings._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in plan and "skew=true" in plan
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_explicit_hot_key_split_matches_plain_join(spark, sf001):
    reviews = tables.numbered_reviews(spark, sf001)
    users = tables.numbered_reviewers(spark, sf001)
    businesses = tables.numbered_businesses(spark, sf001)
    plain = attach_numeric_ids(reviews, users, businesses)
    split = attach_numeric_ids(reviews, users, businesses, hot_key_share=0.02)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect()))
    # The busiest business holds about a tenth of the reviews, so it is split off.
    assert hot_keys(reviews, "business_id", 0.05)
    hot = join_splitting_hot_keys(
        reviews.select("business_id", "review_id"), businesses.select("business_id", "business_id_numeric"),
        "business_id", 0.05,
    )
    assert "BroadcastHashJoin" in hot._jdf.queryExecution().executedPlan().toString()


def test_footprint_with_hot_key_split_matches_plain(spark, sf001):
    reviews = tables.source(spark, sf001, "reviews")
    businesses = tables.source(spark, sf001, "businesses")
    plain = user_state_footprint_all(businesses, reviews)
    split = user_state_footprint_all(businesses, reviews, hot_key_share=0.005)
    assert Counter(map(tuple, split.collect())) == Counter(map(tuple, plain.collect()))
