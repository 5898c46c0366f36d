"""Ratings joins, validation and descriptive queries on small hand-made rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from reviewlens.operators import insights as Q
from reviewlens.operators import ratings as R

REVIEWS = "review_id_numeric int, review_id string, user_id string, business_id string, stars double, date string"
BUSINESSES = (
    "business_id string, name string, address string, city string, state string, postal_code string, "
    "latitude double, longitude double, stars double, review_count bigint, is_open bigint, "
    "attributes struct<price_range:bigint,takes_reservations:boolean,wifi:string>, categories string"
)


def _business(spark, rows):
    full = [(k, f"n{k}", None, None, state, None, lat, lon, stars, rc, 1, None, None)
            for k, state, lat, lon, stars, rc in rows]
    return spark.createDataFrame(full, BUSINESSES)


def test_repeated_keys_multiply_and_orphans_drop(spark):
    reviews = spark.createDataFrame(
        [
            (1, "r1", "u1", "b", 4.0, "2020-01-01 00:00:00"),
            (2, "r2", None, "b", 3.0, "2020-01-01 00:00:00"),
            (3, "r3", "u1", None, 3.0, "2020-01-01 00:00:00"),
            (4, "r4", "ghost", "b", 3.0, "2020-01-01 00:00:00"),
            (5, "r5", "u1", "nowhere", 3.0, "2020-01-01 00:00:00"),
            (6, "r6", "u1", "a", 10.0, "2020-02-30 00:00:00"),
        ],
        REVIEWS,
    )
    users = spark.createDataFrame([("u1", 1)], "user_id string, user_id_numeric int")
    # Catalogue keys b, a, b in file order get ids 1, 2, 3; the review of b joins twice.
    businesses = spark.createDataFrame([("b", 1), ("a", 2), ("b", 3)], "business_id string, business_id_numeric int")
    ratings = R.attach_numeric_ids(reviews, users, businesses)
    assert sorted((r.review_id, r.business_id_numeric) for r in ratings.collect()) == [
        ("r1", 1), ("r1", 3), ("r6", 2)
    ]
    orphans = {r.review_id: r.reason for r in R.orphan_reviews(reviews, users, businesses).collect()}
    assert orphans == {"r2": "null_user", "r3": "null_business", "r4": "unknown_user", "r5": "unknown_business"}
    checked = {r.review_id: r.reason for r in R.validate_reviews(reviews, users, businesses).collect()}
    assert checked == {
        "r1": None, "r2": "missing_user", "r3": "missing_business", "r4": "missing_user",
        "r5": "missing_business", "r6": "bad_stars",
    }


def test_geography_counts_means_medians_and_areas(spark):
    businesses = _business(
        spark,
        [
            ("a", "NV", 1.0, 10.0, 3.0, 1), ("b", "NV", 2.0, 11.0, 3.0, 1), ("c", "NV", 3.0, 12.0, 3.0, 1),
            ("d", "NV", 4.0, 13.0, 3.0, 1), ("e", "NV", None, 14.0, 3.0, 1),
            ("f", "SOLO", 5.0, 5.0, 3.0, 1), ("g", "EMPTY", None, None, 3.0, 1), ("h", None, 1.0, 1.0, 3.0, 1),
        ],
    )
    geo = {r.state: r for r in Q.state_geography(businesses).collect()}
    assert (geo["NV"]["count"], geo["NV"].avg_lat, geo["NV"].median_lat) == (4, 2.5, 2.0)
    assert geo["NV"].area == (4.0 - 1.0) * (14.0 - 10.0)
    assert geo["SOLO"].area == 0.1
    assert (geo["EMPTY"]["count"], geo["EMPTY"].area, geo["EMPTY"].median_lat) == (0, None, None)
    assert None in geo
    labels = {r.state: r.label for r in Q.state_markers(businesses).collect()}
    assert labels["NV"] == "4 businesses" and labels["SOLO"] == "1 businesses"


def test_top_reviewers_break_ties_by_key(spark):
    reviews = spark.createDataFrame(
        [(i, f"r{i}", u, "b", 3.0, None) for i, u in enumerate(["z", "y", "y", "z", "x", None, None, None])],
        REVIEWS,
    )
    top = [(r.position, r.user_id, r["count"]) for r in Q.top_reviewers(reviews, 2).collect()]
    assert top == [(1, "y", 2), (2, "z", 2)]


def test_footprint_counts_each_business_once(spark):
    reviews = spark.createDataFrame(
        [(1, "r1", "u", "a", 3.0, None), (2, "r2", "u", "a", 4.0, None), (3, "r3", "u", "b", 4.0, None),
         (4, "r4", "v", "a", 4.0, None)],
        REVIEWS,
    )
    businesses = _business(spark, [("a", "NV", 1.0, 1.0, 3.0, 1), ("b", "NV", 1.0, 1.0, 3.0, 1)])
    key = Q.user_key_frame(spark, "u")
    assert [(r.state, r["count"]) for r in Q.user_state_footprint(businesses, reviews, key).collect()] == [("NV", 2)]
    every = {(r.user_id, r.state): r["count"] for r in Q.user_state_footprint_all(businesses, reviews).collect()}
    assert every == {("u", "NV"): 2, ("v", "NV"): 1}
    assert Q.user_reviewed_items(reviews, key).count() == 3


def test_best_catalog_row_prefers_stars_then_reviews_then_position(spark):
    rows = [("k", "S", None, None, 4.0, 9), ("k", "S", None, None, 5.0, 1), ("k", "S", None, None, 5.0, 7),
            ("k", "S", None, None, 5.0, 7), ("m", "S", None, None, None, None), ("m", "S", None, None, 1.0, None)]
    businesses = _business(spark, rows)
    positioned = businesses.withColumn("pos", F.row_number().over(Window.orderBy(F.monotonically_increasing_id())))
    best = {r.business_id: (r.stars, r.review_count) for r in Q.best_catalog_row(positioned, "pos").collect()}
    assert best == {"k": (5.0, 7), "m": (1.0, None)}


def test_duplicate_keys_count_versions(spark):
    numbered = _business(
        spark, [("k", "S", 1.0, 1.0, 4.0, 9), ("k", "S", 1.0, 1.0, 4.0, 9), ("k", "S", 1.0, 1.0, 5.0, 9),
                ("one", "S", 1.0, 1.0, 4.0, 9), (None, "S", 1.0, 1.0, 4.0, 9), (None, "S", 1.0, 1.0, 4.0, 9)]
    )
    numbered = spark.createDataFrame(
        [tuple(r) + (i + 1,) for i, r in enumerate(numbered.collect())],
        numbered.schema.add("business_id_numeric", IntegerType()),
    )
    got = R.duplicate_catalog_keys(numbered).collect()
    assert [(r.business_id, r.row_count, len(r.numeric_ids), r.versions) for r in got] == [("k", 3, 3, 2)]
