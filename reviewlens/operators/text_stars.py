"""How many stars a text stands for, learned from reviews."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.training import with_folds

# Words, and runs of other signs such as emoji; white space only parts them.
TOKENS = r"[\p{L}\p{N}\p{M}]+|[^\s\p{Z}\p{C}\p{L}\p{N}\p{M}]+"
FEATURES = 1 << 18
# The strongest leaves little but the mean, for texts that don't tell the stars.
PENALTIES = (0.0003, 0.003, 0.03, 0.3, 3.0)
LOWEST, HIGHEST = 1.0, 5.0


def fit_text_stars(reviews: DataFrame, penalties: tuple[float, ...] = PENALTIES) -> PipelineModel:
    """A linear model of ``stars`` by the words that ``text`` holds, in lower case.

    The penalty is the one with the least error on a third of the reviews, chosen by ``review_id``,
    after training on the others. Long texts weigh no more than short ones: a word counts once.
    """
    words = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=TOKENS, gaps=False),
        HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True),
    ]).fit(reviews)
    rows = words.transform(with_folds(reviews)).select("features", "stars", "fold").persist()
    try:
        def fitted(part: DataFrame, penalty: float):
            # Without standardisation, rare words are held back most.
            return LinearRegression(labelCol="stars", regParam=penalty, standardization=False, maxIter=50).fit(part)

        judged, trained = rows.where("fold = 0"), rows.where("fold != 0")
        errors = {}
        if len(penalties) > 1 and not trained.isEmpty():
            for penalty in penalties:
                errors[penalty] = star_errors(estimated(judged, fitted(trained, penalty))).first().rmse or math.inf
        best = min(errors, key=errors.get) if errors else max(penalties)
        return PipelineModel([*words.stages, fitted(rows, best)])
    finally:
        rows.unpersist()


def estimated(texts: DataFrame, model) -> DataFrame:
    """``texts`` with ``estimated_stars``, within the range of stars."""
    out = model.transform(texts)
    stars = F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), "prediction"))
    return out.select(*(out[c] for c in texts.columns), stars.alias("estimated_stars"))


def star_errors(judged: DataFrame, mean: float = 0.0) -> DataFrame:
    """One row: the judged rows, the error of their estimates, and that of always saying ``mean``."""
    def rmse(guess: Column) -> Column:
        return F.sqrt(F.avg((F.col("stars") - guess) ** 2))

    return judged.agg(F.count(F.lit(1)).alias("reviews"), rmse(F.col("estimated_stars")).alias("rmse"), rmse(F.lit(mean)).alias("mean_rmse"))
