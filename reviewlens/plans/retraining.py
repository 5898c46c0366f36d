"""Retraining after new reviews: the served model is replaced only by one that predicts better.

Every model stays in a folder of its own, with its id maps. Which one is served is said by the last
row of a small table, which only ever grows, so readers never see half a switch.
"""

from __future__ import annotations

import logging

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.config import new_run_dir
from reviewlens.operators import training as TR
from reviewlens.plans.training import als_blocks
from reviewlens.sources import models as store
from reviewlens.sources.tables import read_if_stored

log = logging.getLogger(__name__)

SERVED = "version long, path string"


def served_model_path(spark: SparkSession, shelf: str) -> str | None:
    """Folder of the model in service, or None before the first."""
    served = read_if_stored(spark, f"{shelf}/served", SERVED)
    last = served.agg(F.max_by("path", "version")).first() if served is not None else None
    return last[0] if last else None


def serve(spark: SparkSession, shelf: str, path: str) -> None:
    """Put the model at ``path`` in service."""
    served = read_if_stored(spark, f"{shelf}/served", SERVED)
    version = (served.agg(F.max("version")).first()[0] or 0) + 1 if served is not None else 1
    spark.createDataFrame([(version, path)], SERVED).coalesce(1).write.mode("append").parquet(f"{shelf}/served")


def train_version(spark: SparkSession, ratings: DataFrame) -> tuple[str | None, int]:
    """Fit a model to the usable training rows and save it with its id maps; returns its folder, None
    without such rows, and their number."""
    train = TR.usable_side(TR.train_test_split(ratings), test=False).persist()
    rows = train.count()
    path = new_run_dir(spark, "model_version") if rows else None
    if path:
        store.save_model(TR.fit_als(train, num_blocks=als_blocks(spark, train)), path)
        store.save_id_maps(TR.numeric_id_maps(ratings), path)
    train.unpersist()
    return path, rows


def compared_rmse(current: ALSModel, candidate: ALSModel, test: DataFrame) -> tuple[int, float | None, float | None]:
    """Rows that both models can score, and the error of each on these same rows."""
    first = TR.predict_with_model(current, test, keep_cold=True).withColumnRenamed("prediction", "before")
    both = TR.predict_with_model(candidate, first, keep_cold=True).where("before is not null and prediction is not null")
    error = lambda column: F.sqrt(F.avg(F.pow(F.col(TR.RATING_COL) - F.col(column), 2)))
    return tuple(both.agg(F.count(F.lit(1)), error("before"), error("prediction")).first())


def retrain(spark: SparkSession, earlier: DataFrame, ratings: DataFrame, shelf: str) -> DataFrame:
    """Compare a model of the ``earlier`` ratings with one of all ``ratings`` and serve the better one.

    One row each for ``current`` and ``candidate``: ``train_rows, scored, rmse, served``. Both are judged
    on the usable held-out rows whose user and business both know. The candidate is served if its
    error is lower, or if there is no current model.
    """
    current, current_rows = train_version(spark, earlier)
    if current and served_model_path(spark, shelf) is None:
        serve(spark, shelf, current)
    candidate, candidate_rows = train_version(spark, ratings)
    scored, before, after = 0, None, None
    if current and candidate:
        test = TR.usable_side(TR.train_test_split(ratings), test=True)
        scored, before, after = compared_rmse(store.load_model(current), store.load_model(candidate), test)
    better = current is None or (scored > 0 and after < before)
    if better and candidate:
        serve(spark, shelf, candidate)
    log.info("retraining: %s of %d rows: %s before, %s after", "candidate serves" if better else "current model stays", scored, before, after)
    return spark.createDataFrame(
        [("current", current_rows, scored, before, not better), ("candidate", candidate_rows, scored, after, better)],
        "model string, train_rows bigint, scored bigint, rmse double, served boolean",
    )
