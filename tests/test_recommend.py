"""Top-k scoring and the three ways of answering requests, on a hand-made rank-1 model."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import recommend as REC
from reviewlens.operators import training as TR
from reviewlens.operators.renumber import with_factors

CATALOGUE = (
    "business_id_numeric int, business_id string, name string, stars double, review_count bigint, "
    "address string, city string, state string"
)
REQUESTS = "request_id bigint, user_id string, count bigint, state string"


def _model(spark):
    # User u1 has factor 1; u2 has ratings but no factor. Items 1..5 score 5, 4, 3, 2, 1.
    users = spark.createDataFrame([(1, [1.0])], "id int, features array<float>")
    items = spark.createDataFrame([(i, [float(6 - i)]) for i in range(1, 6)], "id int, features array<float>")
    states = {1: "NV", 2: "NV", 3: "AZ", 4: "AZ", 5: "ON"}
    catalogue = spark.createDataFrame(
        [(i, f"b{i}", f"name{i}", 3.0, 10, None if i == 1 else f"addr{i}", "city", s) for i, s in states.items()],
        CATALOGUE,
    )
    ratings = spark.createDataFrame(
        [("u1", 1), ("u1", 1), ("u2", 2)], "user_id string, user_id_numeric int"
    )
    return users, items, catalogue, ratings


CASES = [
    # request_id, user, count, state, after, widened, before
    (1, "u1", 2, None, [1, 2], [1, 2], [1, 2]),
    (2, "u1", 2, "", [1, 2], [1, 2], [1, 2]),
    (3, "u1", 2, "AZ", [], [3, 4], [3, 4]),
    (4, "u1", 3, "AZ", [3], [3], [3, 4]),
    (5, "u1", 2, "az", [], [], []),
    (6, "u1", 9, None, [1, 2, 3, 4, 5], [1, 2, 3, 4, 5], [1, 2, 3, 4, 5]),
    (7, "u1", 0, None, [], [], []),
    (8, "u2", 2, None, [], [], []),
    (9, "nobody", 2, None, [], [], []),
]


def _answers(df):
    got = {}
    for r in df.orderBy("request_id", "rank").collect():
        got.setdefault(r.request_id, []).append(r.business_id_numeric)
    return got


def test_state_modes(spark):
    users, items, catalogue, ratings = _model(spark)
    requests = spark.createDataFrame([c[:4] for c in CASES], REQUESTS)
    servable = REC.servable_requests(requests, ratings)
    after = _answers(REC.answer_requests_after(servable, users, items, catalogue))
    widened = _answers(REC.answer_requests_widened(servable, users, items, catalogue))
    before = _answers(REC.answer_requests_state_first(servable, users, items, catalogue))
    for rid, _, _, _, want_after, want_widened, want_before in CASES:
        assert after.get(rid, []) == want_after, rid
        assert widened.get(rid, []) == want_widened, rid
        assert before.get(rid, []) == want_before, rid


def test_json_response_keeps_null_fields_and_empty_lists(spark):
    users, items, catalogue, ratings = _model(spark)
    requests = spark.createDataFrame([c[:4] for c in CASES], REQUESTS)
    answer = REC.answer_requests_after(REC.servable_requests(requests, ratings), users, items, catalogue)
    responses = {r.request_id: json.loads(r.response) for r in REC.recommendations_json(requests, answer).collect()}
    assert len(responses) == len(CASES)
    first = responses[1][0]
    assert set(first) == {"name", "stars", "review_count", "address", "city", "state"}
    assert first["address"] is None and first["name"] == "name1"
    assert responses[3] == [] and responses[9] == []


def test_missing_catalogue_item_is_dropped_and_ranks_close_up(spark):
    users, items, catalogue, ratings = _model(spark)
    requests = spark.createDataFrame([(1, "u1", 3, None)], REQUESTS)
    answer = REC.answer_requests_after(
        REC.servable_requests(requests, ratings), users, items, catalogue.where("business_id_numeric != 2")
    )
    assert [(r["rank"], r.business_id_numeric) for r in answer.orderBy("rank").collect()] == [(1, 1), (2, 3)]


def test_user_with_several_ids_uses_the_lowest(spark):
    ratings = spark.createDataFrame([("k", 3), ("k", 1)], "user_id string, user_id_numeric int")
    requests = spark.createDataFrame([(1, "k", 1, None)], REQUESTS)
    assert REC.resolve_user_index(requests, ratings).collect()[0].user_id_numeric == 1


def test_lists_flatten_back_to_ranked_rows(spark):
    users, items, _, _ = _model(spark)
    lists = REC.recommend_top_k(users, items, 3)
    flat = REC.flatten_recommendations(lists).orderBy("rank").collect()
    assert [(r["rank"], r.business_id_numeric, r.score) for r in flat] == [(1, 1, 5.0), (2, 2, 4.0), (3, 3, 3.0)]
    assert lists.select(F.size("recommendations")).first()[0] == 3


def test_dispatcher_and_state_filter(spark):
    users, items, catalogue, ratings = _model(spark)
    requests = spark.createDataFrame([c[:4] for c in CASES], REQUESTS)
    for mode, column in (("after", 4), ("widened", 5), ("before", 6)):
        got = _answers(REC.answer_requests(requests, ratings, users, items, catalogue, state_mode=mode))
        assert all(got.get(c[0], []) == c[column] for c in CASES), mode
    assert REC.filter_by_state(catalogue, "AZ").count() == 2
    assert REC.filter_by_state(catalogue, "").count() == 5
    assert REC.filter_by_state(catalogue, None).count() == 5
    ranked = spark.createDataFrame([(1, 7), (2, 99)], "rank int, business_id_numeric int")
    assert REC.enrich_recommendations(ranked, catalogue).count() == 0


def test_widened_pool_smaller_than_catalogue(spark):
    users, items, catalogue, ratings = _model(spark)
    requests = spark.createDataFrame([(1, "u1", 1, "ON"), (2, "u1", 1, "AZ"), (3, "u1", 2, "AZ")], REQUESTS)
    servable = REC.servable_requests(requests, ratings)
    # A pool of 3 reaches items 1..3 only: ON (item 5) stays empty, AZ finds item 3.
    got = _answers(REC.answer_requests_widened(servable, users, items, catalogue, pool=3))
    assert got == {2: [3], 3: [3]}
    wide = _answers(REC.answer_requests_widened(servable, users, items, catalogue, pool=50))
    assert wide == {1: [5], 2: [3], 3: [3, 4]}


def test_lists_of_a_large_model_are_the_best_by_score(spark):
    """Made-up factors whose scores are exact and often equal."""
    ratings = spark.createDataFrame([(1, 1, 4.0)], "user_id_numeric int, business_id_numeric int, stars double")
    rng = np.random.default_rng(3)
    users, items = rng.integers(-4, 5, (40, 3)) / 2, rng.integers(-8, 9, (3_000, 3)) / 4
    tables = [
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors, 1)], "id int, features array<float>")
        for vectors in (users, items)
    ]
    model = with_factors(TR.fit_als(ratings, rank=3, max_iter=1, num_blocks=1), *tables)
    got = {}
    for r in sorted(REC.rank_for_known_users(model, 10, few_items=2_999).collect()):
        got.setdefault(r.user_id_numeric, []).append((r["rank"], r.business_id_numeric, r.score))
    assert got.keys() == set(range(1, 41))
    for user, vector in enumerate(users, 1):
        scores = items @ vector
        listed = np.argsort(-scores, kind="stable")[:10]
        best = sorted(((scores[i], int(i) + 1) for i in listed), reverse=True)
        assert got[user] == [(n, item, score) for n, (score, item) in enumerate(best, 1)]
