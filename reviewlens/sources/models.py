"""Model storage: the ALS model with its id maps and winning parameters beside it.

A saved model is only meaningful together with the natural-key <-> numeric-id maps of the
ratings it was trained on (numeric ids follow input order, so a re-ingest can change them)
and the tuned parameters, which a loaded ``ALSModel`` does not expose. All three are
written under one folder:

    <path>/model        the ALSModel (metadata, userFactors, itemFactors)
    <path>/id_maps      kind, numeric_id, natural_key
    <path>/params       one row: grid_index, rank, max_iter, reg_param, avg_rmse
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession

from reviewlens.sources.tables import write_table


def save_model(model: ALSModel, path: str) -> None:
    """Persist the model, replacing earlier output."""
    model.write().overwrite().save(f"{path}/model")


def load_model(path: str) -> ALSModel:
    return ALSModel.load(f"{path}/model")


def save_id_maps(id_maps: DataFrame, path: str) -> None:
    write_table(id_maps, f"{path}/id_maps")


def load_id_maps(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/id_maps")


def save_params(params: DataFrame, path: str) -> None:
    write_table(params, f"{path}/params", num_partitions=1, shuffle=False)


def load_params(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/params")
