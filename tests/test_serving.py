"""The trained-model jobs: invariants of one training run over the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import training as TR
from reviewlens.plans import tables, training


@pytest.fixture(scope="module")
def run(spark, sf001):
    return training.training_run(spark, sf001)


def test_report_counts_and_error(spark, sf001, run):
    report = training.train_recommender(spark, sf001).collect()[0]
    split = training.train_test_split(spark, sf001)
    usable = split.where(TR.is_usable())
    assert report.train_rows == usable.where(~F.col("in_test")).count()
    assert report.test_rows == usable.where("in_test").count()
    cold = training.cold_start_test_rows(spark, sf001).count()
    assert (report.test_scored, report.test_dropped) == (report.test_rows - cold, cold)
    train_mean = usable.where(~F.col("in_test")).agg(F.avg("stars")).first()[0]
    baseline = usable.where("in_test").agg(F.sqrt(F.avg(F.pow(F.col("stars") - train_mean, 2)))).first()[0]
    assert report.test_rmse < baseline
    best = training.best_params(spark, sf001).collect()[0]
    metrics = training.cross_validate(spark, sf001).collect()
    assert len(metrics) == 12 and best.avg_rmse == min(m.avg_rmse for m in metrics)
    assert (report["rank"], report.max_iter, report.reg_param) == (best["rank"], best.max_iter, best.reg_param)


def test_reloaded_model_scores_bit_for_bit(spark, sf001, run):
    rows = training.model_round_trip(spark, sf001).collect()
    assert rows and all(r.prediction_saved == r.prediction_loaded for r in rows)
    assert run.loaded.rank == run.fitted.rank
