"""Keeping the latest version of each review.

A review can arrive again with the same ``review_id`` and a later date (an edit). The
latest typed date wins; versions without a date lose to any dated one; remaining ties go
to the version that came later in input order. Input order is carried as a sequence
column (``_seq``) stored with the table, so merging batch by batch in input order gives
the same table as merging everything at once.

The choice is a ``max_by`` aggregate, so a key with very many versions is reduced map-side.
Without a transactional table format, a merge rewrites the target: the merged rows are
checkpointed first (cutting their lineage from the target files) and then replace it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.config import checkpoint_dir
from reviewlens.sources.tables import read_if_stored, write_counted

SEQ = "_seq"


def latest_versions(rows: DataFrame, key: str, date_col: str, seq_col: str = SEQ) -> DataFrame:
    """One row per non-null key: latest date, dated before undated, then latest sequence."""
    data_cols = [c for c in rows.columns]
    winner_key = F.struct(F.col(date_col).isNotNull(), F.col(date_col), F.col(seq_col))
    best = (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in data_cols]), winner_key).alias("_best"))
    )
    return best.select("_best.*")


def _sequence_base(spark: SparkSession, target: str, batch_id: str | None, rows: int) -> int:
    """Where the sequence of a batch starts: after every earlier batch, or where it started when
    the same batch was merged before. The starts are stored beside the table."""
    path = f"{target.rstrip('/')}_batches"
    batches = read_if_stored(spark, path, "batch string, base bigint, rows bigint")
    if batches is None:
        base = 0
    else:
        known = batches.where(F.col("batch") == batch_id).agg(F.min("base")).first()[0]
        if known is not None:
            return known
        base = batches.agg(F.max(F.col("base") + F.col("rows"))).first()[0] or 0
    spark.createDataFrame([(batch_id, base, rows)], "batch string, base bigint, rows bigint").coalesce(1).write.mode(
        "append"
    ).parquet(path)
    return base


def merge_latest(
    spark: SparkSession, batch: DataFrame, target: str, key: str, date_col: str, position_col: str,
    batch_id: str | None = None,
) -> int:
    """Merge ``batch`` (with its input position) into ``target`` keyed by ``key``; returns
    the number of rows in the merged table. With a ``batch_id``, rerunning any earlier batch
    leaves the table's rows unchanged, also where versions tie in date."""
    checkpoint_dir(spark)
    incoming = batch.withColumnRenamed(position_col, "_pos")
    schema = incoming.drop("_pos").withColumn(SEQ, F.lit(0).cast("bigint")).schema
    current = read_if_stored(spark, target, schema)
    if current is None:
        current = spark.createDataFrame([], schema)
    last = incoming.agg(F.max("_pos")).first()[0] or 0
    base = _sequence_base(spark, target, batch_id, last)
    sequenced = incoming.withColumn(SEQ, (F.lit(base) + F.col("_pos")).cast("bigint")).drop("_pos")
    merged = latest_versions(current.unionByName(sequenced), key, date_col).checkpoint(eager=True)
    return write_counted(merged, target)


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """The merged table without its sequence column."""
    return spark.read.parquet(target).drop(SEQ)
