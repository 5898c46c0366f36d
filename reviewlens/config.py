"""Where jobs write, read from the caller's session.

Jobs that write tables (ingest, ratings, models, streaming sinks) need a folder every
executor can reach. It is taken from the session:

* ``reviewlens.output.dir`` when set, else
* the SparkContext checkpoint directory (``spark.checkpoint.dir``), under ``reviewlens/``.

Nothing falls back to a machine-local temporary folder: on a cluster that would silently
write to one node's disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "reviewlens.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint directory; raises when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    raise ValueError(
        "no checkpoint directory: set spark.checkpoint.dir to a folder shared by all executors"
    )


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs (tables, models, streaming checkpoints)."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/reviewlens"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; each call returns a new path."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def cluster_settings() -> dict[str, str]:
    """Session settings the jobs are designed for, to pass to ``SparkSession.builder.config``.

    * Adaptive execution re-plans joins at runtime and splits skewed partitions (one
      business or reviewer can hold a large share of all reviews).
    * The RocksDB state store keeps streaming counting and deduplication state off the JVM
      heap, since that state grows with the number of keys.
    * Smaller Arrow batches bound the memory of the Python scoring tasks.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
        "spark.sql.session.timeZone": "UTC",
    }
