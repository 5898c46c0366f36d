"""Split, ALS fit invariants, RMSE report, tuning and model storage."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.operators import training as TR
from reviewlens.plans import tables
from reviewlens.sources import models as store


@pytest.fixture(scope="module")
def split(spark, sf001):
    return TR.train_test_split(tables.ratings(spark, sf001)).cache()


def test_split_is_repeatable_and_partition_independent(spark, split):
    reshuffled = split.repartition(7, "stars")
    a = {(r.review_id_numeric, r.user_id_numeric, r.business_id_numeric): r.in_test for r in split.collect()}
    b = {(r.review_id_numeric, r.user_id_numeric, r.business_id_numeric): r.in_test for r in reshuffled.collect()}
    assert a == b
    sides = split.groupBy("review_id").agg(F.countDistinct("in_test").alias("n")).where("n > 1")
    assert sides.count() == 0
    frac = split.where("in_test").count() / split.count()
    assert 0.05 < frac < 0.15


def test_rmse_report_counts_scored_and_dropped(spark):
    rows = spark.createDataFrame([(3.0, 4.0), (5.0, 4.0), (4.0, None)], "stars double, prediction float")
    r = TR.rmse_report(rows).collect()[0]
    assert (r.rmse, r.scored, r.dropped) == (1.0, 2, 1)
    empty = TR.rmse_report(spark.createDataFrame([(4.0, None)], "stars double, prediction float")).collect()[0]
    assert (empty.rmse, empty.scored, empty.dropped) == (None, 0, 1)


def test_als_solves_the_normal_equations_and_beats_the_mean(split):
    train = TR.usable_side(split, test=False)
    model = TR.fit_als(train, rank=10, max_iter=10, reg_param=0.1, num_blocks=4)
    users = {r.id: np.array(r.features, dtype=np.float64) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features, dtype=np.float64) for r in model.itemFactors.collect()}
    rated = train.select("user_id_numeric", "business_id_numeric", "stars").collect()
    assert set(users) == {r.user_id_numeric for r in rated}
    assert set(items) == {r.business_id_numeric for r in rated}
    assert all(len(f) == 10 and np.isfinite(f).all() for f in list(users.values()) + list(items.values()))
    by_user = {}
    for r in rated:
        by_user.setdefault(r.user_id_numeric, []).append((r.business_id_numeric, r.stars))
    worst = 0.0
    for u, pairs in list(by_user.items())[:50]:
        v = np.stack([items[i] for i, _ in pairs])
        rhs = v.T @ np.array([s for _, s in pairs])
        lhs = v.T @ v + 0.1 * len(pairs) * np.eye(10)
        residual = np.linalg.norm(lhs @ users[u] - rhs) / max(np.linalg.norm(rhs), 1e-12)
        worst = max(worst, residual)
    assert worst < 1e-4
    test = TR.usable_side(split, test=True)
    report = TR.rmse_report(TR.predict_with_model(model, test, keep_cold=True)).collect()[0]
    mean = train.agg(F.avg("stars")).first()[0]
    baseline = test.agg(F.sqrt(F.avg(F.pow(F.col("stars") - F.lit(mean), 2)))).first()[0]
    assert report.rmse < baseline


def test_cross_validation_reports_every_candidate(split):
    grid = TR.param_grid(ranks=(4,), max_iters=(3,), reg_params=(0.05, 0.2))
    _, metrics = TR.cross_validate(TR.usable_side(split, test=False), grid, folds=2, parallelism=2, num_blocks=2)
    got = metrics.orderBy("grid_index").collect()
    assert [r.grid_index for r in got] == [0, 1]
    assert all(0 < r.avg_rmse < 10 for r in got)
    best = TR.best_params(metrics).collect()[0]
    assert best.avg_rmse == min(r.avg_rmse for r in got)


def test_full_grid_has_twelve_points():
    grid = TR.param_grid()
    assert len(grid) == 12
    assert {(p.rank, p.max_iter, p.reg_param) for p in grid} == {
        (r, m, g) for r in (10, 12, 15) for m in (10, 15) for g in (0.01, 0.1)
    }


def test_saved_model_predicts_identically(spark, split, scratch):
    model = TR.fit_als(TR.usable_side(split, test=False), rank=4, max_iter=3, num_blocks=2)
    store.save_model(model, scratch)
    store.save_model(model, scratch)
    loaded = store.load_model(scratch)
    test = TR.usable_side(split, test=True)
    a = {r.review_id_numeric: r.prediction for r in TR.predict_with_model(model, test).collect()}
    b = {r.review_id_numeric: r.prediction for r in TR.predict_with_model(loaded, test).collect()}
    assert a == b and loaded.rank == 4


def test_numeric_id_maps_are_one_key_per_id(spark, sf001):
    maps = TR.numeric_id_maps(tables.ratings(spark, sf001))
    assert maps.groupBy("kind", "numeric_id").count().where("count > 1").count() == 0


def test_als_blocks_stay_few_for_the_largest_table():
    from reviewlens.plans.training import blocks_for

    assert blocks_for(0) == blocks_for(2_000_000) == 1
    assert blocks_for(2**31) ** 2 < 2_000_000


def test_ratings_of_millions_train_in_one_block():
    """With several blocks, training moves most factors once for each of them."""
    from reviewlens.plans.training import blocks_for

    assert blocks_for(5_000_000) == blocks_for(16_000_000) == 1
    assert blocks_for(16_000_001) == 2
