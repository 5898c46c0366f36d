"""Carrying a trained model over to tables whose rows got new numeric ids."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FACTORS = {"user": "userFactors", "business": "itemFactors"}


def renumbering(model: ALSModel, id_maps: DataFrame, new_id_maps: DataFrame) -> DataFrame:
    """``kind, old_id, natural_key, new_id`` for every factor row of the model.

    Both maps hold ``kind, numeric_id, natural_key``. A key with several ids keeps their order: its
    lowest old id gets its lowest new one, and so on. ``new_id`` is null where the new tables lack
    the key, or have it on fewer rows.
    """
    known = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").alias("numeric_id")).union(
        model.itemFactors.select(F.lit("business"), "id")
    )
    turn = F.row_number().over(Window.partitionBy("kind", "natural_key").orderBy("numeric_id"))
    old = known.join(id_maps, ["kind", "numeric_id"]).withColumn("turn", turn).withColumnRenamed("numeric_id", "old_id")
    new = new_id_maps.where("natural_key is not null").withColumn("turn", turn).withColumnRenamed("numeric_id", "new_id")
    return old.join(new, ["kind", "natural_key", "turn"], "left").select("kind", "old_id", "natural_key", "new_id")


def renumbered_model(model: ALSModel, numbers: DataFrame) -> ALSModel:
    """A model with the same factors under the new ids. Rows without a new id are left out."""
    def factors(kind: str) -> DataFrame:
        ids = numbers.where((F.col("kind") == kind) & F.col("new_id").isNotNull()).select(F.col("old_id").alias("id"), "new_id")
        return getattr(model, FACTORS[kind]).join(ids, "id").select(F.col("new_id").cast("int").alias("id"), "features")

    return with_factors(model, factors("user"), factors("business"))


def with_factors(model: ALSModel, users: DataFrame, businesses: DataFrame) -> ALSModel:
    """A model like ``model`` with other factor tables."""
    jvm = users.sparkSession._jvm
    moved = ALSModel(jvm.org.apache.spark.ml.recommendation.ALSModel(model.uid, model.rank, users._jdf, businesses._jdf))
    return (
        moved.setUserCol(model.getUserCol()).setItemCol(model.getItemCol())
        .setPredictionCol(model.getPredictionCol()).setColdStartStrategy(model.getColdStartStrategy())
    )
