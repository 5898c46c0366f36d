"""Erase reviewers who ask for it from every stored table and from the saved model."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reviewlens.config import new_run_dir
from reviewlens.operators.insights import top_reviewers
from reviewlens.operators.renumber import with_factors
from reviewlens.plans import dataset, ingest, tables
from reviewlens.plans.training import training_run
from reviewlens.sources import models as store
from reviewlens.sources.tables import read_if_stored, write_table

log = logging.getLogger(__name__)

REPORT_SCHEMA = "table_name string, removed bigint, changed bigint, kept bigint"


def without_reviewers(rows: DataFrame, keys: DataFrame, key: str = "user_id") -> DataFrame:
    """Rows whose ``key`` is not among ``keys.user_id``. Rows without a key stay."""
    return rows.join(keys.select(F.col("user_id").alias(key)), key, "left_anti").select(rows.columns)


def without_friends(users: DataFrame, keys: DataFrame) -> DataFrame:
    """Users with every listed key taken out of ``friends``, and what was taken out as ``_unfriended``,
    else null. The other friends keep their order."""
    met = users.select("user_id", F.explode("friends").alias("friend")).join(keys.select(F.col("user_id").alias("friend")), "friend", "left_semi")
    listed = met.groupBy("user_id").agg(F.collect_set("friend").alias("_unfriended"))
    left = F.filter("friends", lambda friend: ~F.coalesce(F.array_contains("_unfriended", friend), F.lit(False)))
    friends = F.when(F.col("_unfriended").isNull(), F.col("friends")).otherwise(left)
    return users.join(listed, "user_id", "left").select(
        *(friends.alias(c) if c == "friends" else F.col(c) for c in users.columns), "_unfriended"
    )


def erase_reviewers_job(spark: SparkSession, paths: dict[str, str], model_path: str, keys: DataFrame, work_path: str) -> DataFrame:
    """Erase the reviewers in ``keys.user_id`` from the Parquet tables ``paths`` (name to path, all with a
    ``user_id``), and from the model and id maps under ``model_path``; returns a row of counts per table.

    ``work_path`` stands for one erasure. What is left of each table is first written there, and only
    then replaces the stored tables. If the job is interrupted, run it again with the same
    ``work_path``: it starts anew while nothing has been replaced, and else ends the replacing. A
    finished erasure only returns its counts again. Other jobs must not write to the tables meanwhile.
    """
    report = _counts(spark, f"{work_path}/report")
    if report is None:
        _prepare(spark, paths, model_path, keys.where("user_id is not null").select("user_id").distinct(), work_path)
        report = _counts(spark, f"{work_path}/report")
    if _counts(spark, f"{work_path}/finished") is None:
        for name, path in paths.items():
            write_table(spark.read.parquet(f"{work_path}/tables/{name}"), path)
        store.save_id_maps(store.load_id_maps(spark, work_path), model_path)
        store.save_model(store.load_model(work_path), model_path)
        write_table(report, f"{work_path}/finished")
    for row in report.collect():
        log.info("erased reviewers: %s", row.asDict())
    return report


def _counts(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored counts, or None unless they were written to the end."""
    counts = read_if_stored(spark, path, REPORT_SCHEMA)
    return None if counts is None or counts.isEmpty() else counts


def _prepare(spark: SparkSession, paths: dict[str, str], model_path: str, keys: DataFrame, work_path: str) -> None:
    """Write what is left of all tables and of the model, then the counts."""
    keys = keys.persist()
    counts = []

    def left(name: str, before: DataFrame, after: DataFrame, path: str) -> None:
        seen = Observation(name)
        changed = F.col("_unfriended").isNotNull() if "_unfriended" in after.columns else F.lit(False)
        observed = after.observe(seen, F.count(F.lit(1)).alias("kept"), F.count_if(changed).alias("changed"))
        write_table(observed.drop("_unfriended"), path)
        counts.append((name, before.count() - seen.get["kept"], seen.get["changed"], seen.get["kept"]))

    for name, path in paths.items():
        rows = spark.read.parquet(path)
        kept = without_reviewers(rows, keys)
        left(name, rows, without_friends(kept, keys) if "friends" in rows.columns else kept, f"{work_path}/tables/{name}")

    maps = store.load_id_maps(spark, model_path)
    erased = maps.where("kind = 'user'").join(keys.withColumnRenamed("user_id", "natural_key"), "natural_key", "left_semi")
    left("id_maps", maps, maps.join(erased.select("kind", "numeric_id"), ["kind", "numeric_id"], "left_anti").select(maps.columns), f"{work_path}/id_maps")
    model = store.load_model(model_path)
    factors = model.userFactors.join(erased.select(F.col("numeric_id").alias("id")), "id", "left_anti")
    store.save_model(with_factors(model, factors, model.itemFactors), work_path)
    kept = store.load_model(work_path).userFactors.count()
    counts.append(("user_factors", model.userFactors.count() - kept, 0, kept))
    write_table(spark.createDataFrame(counts, REPORT_SCHEMA).coalesce(1), f"{work_path}/report")
    keys.unpersist()


def erase_reviewers(spark: SparkSession, source_dir: str, user_ids: Iterable[str] | None = None) -> DataFrame:
    """Store the site's tables, ratings and trained model afresh, and erase reviewers from them: those
    with the given keys, or the ten with the most reviews."""
    out = new_run_dir(spark, "erasure")
    specs = [s for s in ingest.site_specs(source_dir, out) if s.source in ("review", "tip", "user")]
    ingest.ingest_all(spark, specs)
    paths = {s.source: s.output_path for s in specs} | {"request": f"{out}/requests", "ratings": f"{out}/ratings"}
    write_table(tables.source(spark, source_dir, "reco_requests"), paths["request"])
    dataset.write_ratings(tables.ratings(spark, source_dir), paths["ratings"])
    run = training_run(spark, source_dir)
    store.save_model(run.loaded, out)
    store.save_id_maps(store.load_id_maps(spark, run.model_path), out)
    if user_ids is None:
        keys = top_reviewers(tables.source(spark, source_dir, "reviews")).select("user_id")
    else:
        keys = spark.createDataFrame([(u,) for u in user_ids], "user_id string")
    return erase_reviewers_job(spark, paths, out, keys, f"{out}/erased")
