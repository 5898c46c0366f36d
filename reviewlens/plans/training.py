"""Training job: split, tune by cross-validation, refit, save, reload and test.

``train_recommender_job`` runs the whole training pipeline: split ratings about 90/10
by a seeded hash of ``review_id``; set aside rows with unusable stars; search the
12-candidate grid by 3-fold cross-validation; refit the winner on all usable training rows;
save it with its id maps and parameters; reload it and report held-out RMSE with the counts
of scored and cold-start test rows.

Within one Spark application the job's result is kept per source folder, so the queries
that describe one training run (cross-validation metrics, the winner, the report, the
round trip) all see the same run instead of each tuning again.
"""

from __future__ import annotations

import logging
import math
import threading
from dataclasses import dataclass

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.config import new_run_dir
from reviewlens.operators import training as TR
from reviewlens.plans import tables
from reviewlens.sources import models as store

log = logging.getLogger(__name__)


@dataclass
class TrainingRun:
    """What one training run produced."""

    model_path: str
    fitted: ALSModel
    loaded: ALSModel
    metrics: DataFrame
    best: DataFrame
    report: DataFrame
    split: DataFrame


_RUNS: dict[tuple, TrainingRun] = {}
_LOCK = threading.Lock()


# ALS rating blocks hold about this many ratings each, whatever the cluster. In every iteration the
# factors of a user go to each block with one of the user's ratings, so small blocks multiply what is
# moved. A full block takes some 600 MB for each fit: twelve bytes for a rating, in three layouts.
RATINGS_PER_BLOCK = 16_000_000


def default_parallelism(spark: SparkSession) -> int:
    return max(1, spark.sparkContext.defaultParallelism)


def als_blocks(spark: SparkSession, ratings: DataFrame) -> int:
    """User and item block count for ALS, sized to the usable ratings (one count action).

    The count depends on the data alone: the factors depend on it, so the same ratings and seed
    give the same model on every cluster, and blocks stay of one size as the data grow.
    """
    return blocks_for(ratings.where(TR.is_usable()).count())


def blocks_for(usable_ratings: int) -> int:
    return max(1, math.ceil(usable_ratings / RATINGS_PER_BLOCK))


def train_recommender_job(
    spark: SparkSession,
    ratings: DataFrame,
    output_path: str,
    seed: int = TR.SEED,
    folds: int = 3,
    grid: list[TR.GridPoint] | None = None,
    parallelism: int | None = None,
) -> TrainingRun:
    """Run the whole training job over a ratings table; the model goes to ``output_path``."""
    grid = grid or TR.param_grid()
    split = TR.train_test_split(ratings, seed).persist()
    train = TR.usable_side(split, test=False)
    num_blocks = als_blocks(spark, train)
    unusable = split.where(~TR.is_usable()).count()
    log.info("training: %d rows with unusable stars set aside", unusable)

    if parallelism is None:
        # A one-block fit uses one core per stage: fit every candidate of a fold at once.
        # Larger data: only as many concurrent fits as leave each fit a core per block, since
        # every fit caches its own rating blocks.
        if num_blocks == 1:
            parallelism = len(grid)
        else:
            parallelism = max(1, min(len(grid), default_parallelism(spark) // num_blocks))
    cv_model, metrics = TR.cross_validate(train, grid, folds, seed, parallelism, num_blocks)
    best = TR.best_params(metrics)
    fitted: ALSModel = cv_model.bestModel

    store.save_model(fitted, output_path)
    store.save_id_maps(TR.numeric_id_maps(ratings), output_path)
    store.save_params(best, output_path)
    loaded = store.load_model(output_path)

    test = TR.usable_side(split, test=True).select(
        "review_id_numeric", TR.USER_COL, TR.ITEM_COL, TR.RATING_COL
    )
    evaluation = TR.rmse_report(TR.predict_with_model(loaded, test, keep_cold=True)).first()
    counts = split.groupBy("in_test").agg(F.count(F.when(TR.is_usable(), 1)).alias("n")).collect()
    usable_rows = {row["in_test"]: row["n"] for row in counts}
    winner = best.first()
    report = spark.createDataFrame(
        [(
            winner["rank"], winner["max_iter"], winner["reg_param"],
            usable_rows.get(False, 0), usable_rows.get(True, 0),
            evaluation["scored"], evaluation["dropped"], evaluation["rmse"],
        )],
        "rank int, max_iter int, reg_param double, train_rows bigint, test_rows bigint, "
        "test_scored bigint, test_dropped bigint, test_rmse double",
    )
    split.unpersist()
    return TrainingRun(output_path, fitted, loaded, metrics, best, report, TR.train_test_split(ratings, seed))


def training_run(spark: SparkSession, source_dir: str) -> TrainingRun:
    """The training run for a source folder in this application, trained on first use and again
    after the folder's tables have changed."""
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), tables.source_version(spark, source_dir))
    with _LOCK:
        run = _RUNS.get(key)
        if run is None:
            path = new_run_dir(spark, "model")
            run = train_recommender_job(spark, tables.materialized_ratings(spark, source_dir), path)
            _RUNS[key] = run
    return run


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings rows with ``in_test`` (seed 48)."""
    return TR.train_test_split(tables.ratings(spark, source_dir))


def split_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, usable rows, users and businesses on each side of the split."""
    return TR.split_summary(train_test_split(spark, source_dir))


def cold_start_test_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usable test rows whose user or business never trains."""
    return TR.cold_start_rows(train_test_split(spark, source_dir))


def fit_als(spark: SparkSession, source_dir: str) -> DataFrame:
    """One seeded fit (rank 10, 10 iterations, penalty 0.1) on usable training rows;
    the factor tables as ``side, id, features``."""
    train = TR.usable_side(train_test_split(spark, source_dir), test=False)
    model = TR.fit_als(train, num_blocks=als_blocks(spark, train))
    return TR.factor_rows(model)


def cross_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean 3-fold RMSE of every grid candidate."""
    return training_run(spark, source_dir).metrics


def param_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """The candidates that the training run searched, stored beside its model.

    Raises unless every candidate has exactly one metric.
    """
    run = training_run(spark, source_dir)
    path = f"{new_run_dir(spark, 'param_grid')}/grid"
    TR.grid_frame(spark, TR.param_grid()).coalesce(1).write.parquet(path)
    grid = spark.read.parquet(path)
    measured = run.metrics.where("avg_rmse is not null").groupBy(*grid.columns).count()
    unmatched = grid.join(measured, grid.columns, "full").where("count is null or count != 1")
    if not unmatched.isEmpty():
        raise ValueError("the grid and the metrics of the training run don't match")
    return grid


def best_params(spark: SparkSession, source_dir: str) -> DataFrame:
    """The winning candidate of the same run's cross-validation."""
    return training_run(spark, source_dir).best


def train_recommender(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training job's one-row report."""
    return training_run(spark, source_dir).report


def numeric_id_maps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The id maps stored beside the trained model."""
    return store.load_id_maps(spark, training_run(spark, source_dir).model_path)


def model_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out predictions of the model before saving and after reloading, side by side."""
    run = training_run(spark, source_dir)
    test = TR.usable_side(run.split, test=True).select(
        "review_id_numeric", TR.USER_COL, TR.ITEM_COL
    )
    saved = run.fitted.copy().setColdStartStrategy("drop").setPredictionCol("prediction_saved")
    loaded = run.loaded.copy().setColdStartStrategy("drop").setPredictionCol("prediction_loaded")
    return loaded.transform(saved.transform(test))


# Reference SQL (DuckDB dialect). The split bucket: first 8 hex digits of md5('48:' || review_id).
SPLIT_SQL = f"""{tables.NUMBERED_TABLES_SQL},
split AS (
    SELECT review_id_numeric, user_id_numeric, business_id_numeric, review_id, stars,
           CAST(concat('0x', substr(md5(concat('48:', review_id)), 1, 8)) AS BIGINT) % 10 = 9 AS in_test
    FROM ratings),
usable AS (SELECT * FROM split WHERE stars IN (1, 2, 3, 4, 5))"""

TRAIN_TEST_SPLIT_SQL = f"WITH {SPLIT_SQL} SELECT * FROM split"

SPLIT_SUMMARY_SQL = f"""WITH {SPLIT_SQL}
SELECT CASE WHEN in_test THEN 'test' ELSE 'train' END AS side, count(*) AS rows,
       count(*) FILTER (WHERE stars IN (1, 2, 3, 4, 5)) AS usable,
       count(DISTINCT user_id_numeric) FILTER (WHERE stars IN (1, 2, 3, 4, 5)) AS users,
       count(DISTINCT business_id_numeric) FILTER (WHERE stars IN (1, 2, 3, 4, 5)) AS businesses
FROM split GROUP BY 1"""

COLD_START_TEST_ROWS_SQL = f"""WITH {SPLIT_SQL},
train_users AS (SELECT DISTINCT user_id_numeric FROM usable WHERE NOT in_test),
train_items AS (SELECT DISTINCT business_id_numeric FROM usable WHERE NOT in_test),
flagged AS (
    SELECT t.review_id_numeric, t.user_id_numeric, t.business_id_numeric,
           t.user_id_numeric NOT IN (SELECT user_id_numeric FROM train_users) AS cold_user,
           t.business_id_numeric NOT IN (SELECT business_id_numeric FROM train_items) AS cold_item
    FROM usable t WHERE t.in_test)
SELECT * FROM flagged WHERE cold_user OR cold_item"""

NUMERIC_ID_MAPS_SQL = f"""WITH {tables.NUMBERED_TABLES_SQL}
SELECT DISTINCT 'user' AS kind, user_id_numeric AS numeric_id, user_id AS natural_key FROM ratings
UNION
SELECT DISTINCT 'business', business_id_numeric, business_id FROM ratings"""
