"""The served model changes only for a better one."""

from __future__ import annotations

import math

from reviewlens.operators import training as TR
from reviewlens.plans import retraining, tables
from reviewlens.sources import models as store


def test_both_models_are_judged_on_the_same_rows(spark, sf001, scratch):
    ratings = tables.materialized_ratings(spark, sf001)
    earlier = ratings.where("review_id_numeric <= 3000")
    current, candidate = retraining.retrain(spark, earlier, ratings, scratch).collect()
    models = []
    for row, rows in ((current, earlier), (candidate, ratings)):
        train = TR.usable_side(TR.train_test_split(rows), test=False)
        assert row.train_rows == train.count()
        models.append(TR.fit_als(train, num_blocks=1))
    factors = [[{r.id: r.features for r in f.collect()} for f in (m.userFactors, m.itemFactors)] for m in models]
    errors = [[], []]
    for r in TR.usable_side(TR.train_test_split(ratings), test=True).collect():
        if all(r.user_id_numeric in users and r.business_id_numeric in items for users, items in factors):
            for found, (users, items) in zip(errors, factors, strict=True):
                found.append((r.stars - math.sumprod(users[r.user_id_numeric], items[r.business_id_numeric])) ** 2)
    assert current.scored == candidate.scored == len(errors[0]) > 0
    assert abs(current.rmse - math.sqrt(sum(errors[0]) / len(errors[0]))) < 0.05
    assert candidate.served == (candidate.rmse < current.rmse) != current.served
    path = retraining.served_model_path(spark, scratch)
    assert store.load_model(path).userFactors.count() == len(factors[candidate.served][0])
    assert store.load_id_maps(spark, path).count() > 0


def test_the_first_model_is_served_without_a_comparison(spark, sf001, scratch):
    ratings = tables.materialized_ratings(spark, sf001)
    current, candidate = retraining.retrain(spark, ratings.limit(0), ratings, scratch).collect()
    assert (current.train_rows, current.scored, current.rmse, current.served, candidate.served) == (0, 0, None, False, True)
    assert retraining.served_model_path(spark, scratch)
