"""Splitting ratings, fitting and tuning ALS, scoring and evaluating.

* The train/test split and the cross-validation folds are seeded MD5 buckets of
  ``review_id``: repeatable, independent of partitioning, and rows sharing a review id
  (copies, edits, join multiples) always fall together.
* Only usable rows (stars one of 1..5) train or evaluate; the rest are counted and set
  aside. ALS would otherwise learn from out-of-range labels or fail on nulls.
* Fitting is ``pyspark.ml.recommendation.ALS`` (explicit feedback, penalty scaled by each
  entity's rating count); one seed reaches the split, the folds and ALS itself.
* Scoring with factor tables is a JVM-side float dot product; with a fitted model it is
  ``ALSModel.transform``. Pairs with an unknown user or item are dropped (cold start).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.hashing import seeded_bucket
from reviewlens.functions.vectors import dot
from reviewlens.operators.ratings import VALID_STARS

SEED = 48
FOLD_SALT = "fold:"
USER_COL = "user_id_numeric"
ITEM_COL = "business_id_numeric"
RATING_COL = "stars"

# The tuning grid: every combination of these ranks, iteration counts and penalties.
GRID_RANKS = (10, 12, 15)
GRID_MAX_ITERS = (10, 15)
GRID_REG_PARAMS = (0.01, 0.1)


def is_usable(stars: str = RATING_COL):
    """Stars one of 1, 2, 3, 4, 5."""
    return F.coalesce(F.col(stars).isin(*VALID_STARS), F.lit(False))


def train_test_split(
    ratings: DataFrame, seed: int = SEED, buckets: int = 10, test_bucket: int = 9, method: str = "hash"
) -> DataFrame:
    """Ratings ids, key and stars with ``in_test``.

    ``hash`` (default): ``md5('<seed>:' || review_id)`` bucket, repeatable whatever the
    partitioning. ``random``: Spark's seeded ``rand``, about one row in ``buckets`` to test,
    as ``randomSplit`` does; it depends on partitioning and splits rows sharing a review id.
    """
    if method == "hash":
        in_test = seeded_bucket("review_id", seed, buckets) == test_bucket
    elif method == "random":
        in_test = F.rand(seed) < F.lit(1.0 / buckets)
    else:
        raise ValueError(f"method must be 'hash' or 'random', not {method!r}")
    return ratings.select(
        "review_id_numeric", USER_COL, ITEM_COL, "review_id", RATING_COL, in_test.alias("in_test")
    )


def split_summary(split: DataFrame) -> DataFrame:
    """Per side: rows, usable rows, distinct users and businesses among usable rows."""
    usable = is_usable()
    return split.groupBy(F.when(F.col("in_test"), "test").otherwise("train").alias("side")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(usable, 1)).alias("usable"),
        F.count_distinct(F.when(usable, F.col(USER_COL))).alias("users"),
        F.count_distinct(F.when(usable, F.col(ITEM_COL))).alias("businesses"),
    )


def usable_side(split: DataFrame, test: bool) -> DataFrame:
    side = F.col("in_test") if test else ~F.col("in_test")
    return split.where(side & is_usable())


def with_folds(train: DataFrame, folds: int = 3, seed: int = SEED) -> DataFrame:
    """Adds an int ``fold`` column: ``md5('<seed>:fold:' || review_id)`` bucket."""
    return train.withColumn("fold", seeded_bucket("review_id", seed, folds, FOLD_SALT).cast("int"))


def als_estimator(
    rank: int = 10, max_iter: int = 10, reg_param: float = 0.1, seed: int = SEED,
    num_blocks: int | None = None, cold_start: str = "drop",
) -> ALS:
    """Explicit-feedback ALS over (user, business, stars); unconstrained factors, no bias."""
    als = ALS(
        rank=rank, maxIter=max_iter, regParam=reg_param, seed=seed,
        userCol=USER_COL, itemCol=ITEM_COL, ratingCol=RATING_COL,
        implicitPrefs=False, nonnegative=False, coldStartStrategy=cold_start,
    )
    if num_blocks is not None:
        als.setNumBlocks(num_blocks)
    return als


def fit_als(train: DataFrame, rank: int = 10, max_iter: int = 10, reg_param: float = 0.1,
            seed: int = SEED, num_blocks: int | None = None) -> ALSModel:
    """Fit on usable rows; ALS checkpoints its lineage when a checkpoint directory is set."""
    return als_estimator(rank, max_iter, reg_param, seed, num_blocks).fit(train.where(is_usable()))


def factor_rows(model_or_user: ALSModel | DataFrame, item_factors: DataFrame | None = None) -> DataFrame:
    """User and item factors as ``side, id, features`` rows."""
    if isinstance(model_or_user, ALSModel):
        users, items = model_or_user.userFactors, model_or_user.itemFactors
    else:
        users, items = model_or_user, item_factors
    return users.select(F.lit("user").alias("side"), "id", "features").unionByName(
        items.select(F.lit("item").alias("side"), "id", "features")
    )


@dataclass(frozen=True)
class GridPoint:
    grid_index: int
    rank: int
    max_iter: int
    reg_param: float


def param_grid(ranks=GRID_RANKS, max_iters=GRID_MAX_ITERS, reg_params=GRID_REG_PARAMS) -> list[GridPoint]:
    """Every (rank, max_iter, reg_param) combination, the last varying fastest."""
    points = [(r, m, g) for r in ranks for m in max_iters for g in reg_params]
    return [GridPoint(i, r, m, float(g)) for i, (r, m, g) in enumerate(points)]


def grid_frame(spark: SparkSession, grid: list[GridPoint]) -> DataFrame:
    return spark.createDataFrame(
        [(p.grid_index, p.rank, p.max_iter, p.reg_param) for p in grid],
        "grid_index int, rank int, max_iter int, reg_param double",
    )


def cross_validate(
    train: DataFrame,
    grid: list[GridPoint],
    folds: int = 3,
    seed: int = SEED,
    parallelism: int = 1,
    num_blocks: int | None = None,
):
    """k-fold search over ``grid`` on usable rows; returns (fitted CrossValidatorModel,
    metrics DataFrame ``grid_index, rank, max_iter, reg_param, avg_rmse``).

    Folds come from ``with_folds`` (``foldCol``), so they do not depend on partitioning.
    RMSE in each fold covers rows whose user and business both have factors. The search
    refits the best candidate on all usable rows. The input is persisted for the search
    and released afterwards.
    """
    als = als_estimator(seed=seed, num_blocks=num_blocks)
    builder = ParamGridBuilder()
    maps = [
        builder.baseOn({als.rank: p.rank, als.maxIter: p.max_iter, als.regParam: p.reg_param}).build()[0]
        for p in grid
    ]
    evaluator = RegressionEvaluator(metricName="rmse", labelCol=RATING_COL, predictionCol="prediction")
    cv = CrossValidator(
        estimator=als, estimatorParamMaps=maps, evaluator=evaluator, numFolds=folds,
        foldCol="fold", seed=seed, parallelism=parallelism,
    )
    data = with_folds(train.where(is_usable()), folds, seed).select(
        USER_COL, ITEM_COL, RATING_COL, "fold"
    ).persist()
    try:
        model = cv.fit(data)
    finally:
        data.unpersist()
    spark = train.sparkSession
    metrics = spark.createDataFrame(
        [(p.grid_index, p.rank, p.max_iter, p.reg_param, float(m)) for p, m in zip(grid, model.avgMetrics)],
        "grid_index int, rank int, max_iter int, reg_param double, avg_rmse double",
    )
    return model, metrics


def best_params(metrics: DataFrame) -> DataFrame:
    """The candidate with the lowest ``avg_rmse``; exact ties go to the lowest index."""
    return metrics.orderBy(F.asc("avg_rmse"), F.asc("grid_index")).limit(1)


def predict_with_factors(
    pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame, keep_cold: bool = False
) -> DataFrame:
    """``pairs`` + float ``prediction`` = user . item factors.

    Pairs missing either factor are dropped, or kept with a null prediction when
    ``keep_cold`` is set.
    """
    how = "left" if keep_cold else "inner"
    users = user_factors.select(F.col("id").alias(USER_COL), F.col("features").alias("_uf"))
    items = item_factors.select(F.col("id").alias(ITEM_COL), F.col("features").alias("_if"))
    return (
        pairs.join(users, USER_COL, how).join(items, ITEM_COL, how)
        .withColumn("prediction", dot("_uf", "_if"))
        .drop("_uf", "_if")
    )


def predict_with_model(model: ALSModel, pairs: DataFrame, keep_cold: bool = False) -> DataFrame:
    """``ALSModel.transform``. Cold-start pairs are dropped, or kept with a null
    prediction when ``keep_cold`` is set."""
    if not keep_cold:
        return model.copy().setColdStartStrategy("drop").transform(pairs)
    scored = model.copy().setColdStartStrategy("nan").transform(pairs)
    return scored.withColumn(
        "prediction", F.when(~F.isnan("prediction"), F.col("prediction"))
    )


def rmse_report(predicted: DataFrame) -> DataFrame:
    """One row over usable test rows with a nullable ``prediction``: RMSE over the scored
    rows (null when none), and the scored and dropped (cold-start) counts."""
    scored = F.col("prediction").isNotNull()
    squared = F.pow(F.col(RATING_COL) - F.col("prediction").cast("double"), 2)
    return predicted.agg(
        F.sqrt(F.avg(F.when(scored, squared))).alias("rmse"),
        F.count(F.when(scored, 1)).alias("scored"),
        F.count(F.when(~scored, 1)).alias("dropped"),
    )


def cold_start_rows(split: DataFrame) -> DataFrame:
    """Usable test rows whose user or business has no usable training row."""
    train = usable_side(split, test=False)
    users = train.select(USER_COL).distinct().withColumn("_warm_user", F.lit(True))
    items = train.select(ITEM_COL).distinct().withColumn("_warm_item", F.lit(True))
    test = usable_side(split, test=True)
    flagged = test.join(users, USER_COL, "left").join(items, ITEM_COL, "left")
    return flagged.select(
        "review_id_numeric", USER_COL, ITEM_COL,
        F.col("_warm_user").isNull().alias("cold_user"),
        F.col("_warm_item").isNull().alias("cold_item"),
    ).where(F.col("cold_user") | F.col("cold_item"))


def numeric_id_maps(ratings: DataFrame) -> DataFrame:
    """Natural key <-> numeric id pairs known to a model trained on ``ratings``."""
    users = ratings.select(
        F.lit("user").alias("kind"), F.col(USER_COL).alias("numeric_id"), F.col("user_id").alias("natural_key")
    )
    items = ratings.select(
        F.lit("business").alias("kind"), F.col(ITEM_COL).alias("numeric_id"),
        F.col("business_id").alias("natural_key"),
    )
    return users.unionByName(items).distinct()
