"""Per-user lookups for an explicitly named user, against a pandas brute force."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq

from reviewlens.plans import insights


def _tables(sf_dir):
    reviews = pq.read_table(os.path.join(sf_dir, "reviews.parquet")).to_pandas()
    businesses = pq.read_table(os.path.join(sf_dir, "businesses.parquet")).to_pandas()
    reviewers = pq.read_table(os.path.join(sf_dir, "reviewers.parquet")).to_pandas()
    return reviews, businesses, reviewers


def test_named_user_lookups_match_brute_force(spark, sf001):
    reviews, businesses, reviewers = _tables(sf001)
    counts = reviews["user_id"].value_counts()
    user = sorted(counts[counts == counts.iloc[len(counts) // 2]].index)[0]

    items = reviews.loc[reviews["user_id"] == user, "business_id"].tolist()
    got_items = [r.business_id for r in insights.user_reviewed_items(spark, sf001, user).collect()]
    assert Counter(got_items) == Counter(items)

    reviewed = set(b for b in items if b is not None)
    catalogue = businesses[businesses["business_id"].isin(reviewed)]
    got_rows = insights.businesses_reviewed_by(spark, sf001, user).collect()
    assert len(got_rows) == len(catalogue)
    want_states = Counter(catalogue["state"].where(catalogue["state"].notna(), None).tolist())
    got_states = {r.state: r["count"] for r in insights.user_state_footprint(spark, sf001, user).collect()}
    assert got_states == dict(want_states)

    positions = [i + 1 for i, u in enumerate(reviewers["user_id"].tolist()) if u == user]
    got_profile = sorted(r.user_id_numeric for r in insights.user_profile(spark, sf001, user).collect())
    assert got_profile == positions


def test_unknown_user_gives_no_rows(spark, sf001):
    # Made up for the test: a key no table holds.
    missing = "no-such-user-key-000000"
    assert insights.user_profile(spark, sf001, missing).count() == 0
    assert insights.user_reviewed_items(spark, sf001, missing).count() == 0
    assert insights.user_state_footprint(spark, sf001, missing).count() == 0
