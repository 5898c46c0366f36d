"""Continuous review processing with Structured Streaming.

Reviews arrive as Parquet files in a folder and are read with a fixed schema. Every job
keeps its progress (and, for counts, its aggregation state) in a checkpoint folder, so a
stopped job restarts where it left off: no file is read twice and no row counted twice.

Sinks are written per micro-batch with ``foreachBatch`` into an ``epoch=<batch id>``
partition using dynamic partition overwrite. A micro-batch that is replayed after a crash
rewrites its own partition instead of appending a second copy, which makes the sinks
exactly-once. Running counts are emitted in update mode (only the groups a batch changed);
``read_running_counts`` takes each group's value from its latest epoch.

Counting state grows with the number of groups (no watermark: a review counts in the day
it names however late it arrives). For very many groups, run these jobs with the RocksDB
state store provider (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.config import checkpoint_dir
from reviewlens.functions.dates import lenient_timestamp
from reviewlens.operators.ratings import key_presence, review_rejection
from reviewlens.schemas import REVIEW_COLUMNS, REVIEWS_SCHEMA

EPOCH = "epoch"


def review_stream(
    spark: SparkSession, directory: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Review files of ``directory`` matching ``file_glob``, as a stream with a fixed schema."""
    reader = spark.readStream.schema(REVIEWS_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def write_epoch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Replace the ``epoch=<batch_id>`` partition of ``path`` with ``batch``."""
    (
        batch.withColumn(EPOCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EPOCH)
        .parquet(path)
    )


def _start(stream: DataFrame, checkpoint: str, mode: str, handler, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_running_counts(
    stream: DataFrame, keys: list, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running row counts per ``keys`` (columns or expressions with aliases)."""
    counts = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    return _start(counts, checkpoint, "update", lambda df, i: write_epoch(df, i, sink), available_now)


def read_running_counts(spark: SparkSession, sink: str, keys: list[str], schema: str) -> DataFrame:
    """Current totals: each group's row from its latest epoch."""
    epochs = spark.read.schema(f"{schema}, count bigint, {EPOCH} bigint").parquet(sink)
    latest = epochs.groupBy(*keys).agg(F.max_by("count", EPOCH).alias("count"))
    return latest.select(*keys, "count")


def start_rating_histogram(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running count of review rows per star value (null stars included)."""
    return start_running_counts(stream, ["stars"], sink, checkpoint, available_now)


def start_reviews_per_user(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running count of review rows per non-null reviewer key."""
    return start_running_counts(
        stream.where(F.col("user_id").isNotNull()), ["user_id"], sink, checkpoint, available_now
    )


def start_daily_business_counts(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running reviews per (business, calendar day named by the review, UTC)."""
    dated = stream.select(
        "business_id", F.to_date(lenient_timestamp("date")).alias("day")
    ).where(F.col("business_id").isNotNull() & F.col("day").isNotNull())
    return start_running_counts(dated, ["business_id", "day"], sink, checkpoint, available_now)


def start_dedupe(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass each distinct review record on once (all columns compared, nulls equal).

    The seen records live in the checkpoint's state store, keyed by the short columns plus
    the text's length and SHA-256 digest rather than the text itself (texts run to tens of
    KB), so state stays small per record. The file sink's own commit log makes the output
    exactly-once.
    """
    keyed = stream.withColumn("_text_len", F.length("text")).withColumn("_text_sha", F.sha2("text", 256))
    key = [c for c in REVIEW_COLUMNS if c != "text"] + ["_text_len", "_text_sha"]
    distinct = keyed.dropDuplicates(key).drop("_text_len", "_text_sha")
    writer = distinct.writeStream.outputMode("append").format("parquet").option(
        "checkpointLocation", checkpoint
    ).option("path", sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_validated_ingest(
    stream: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    clean_sink: str,
    quarantine_sink: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Validate each review row against the reviewer and business tables: valid rows go to
    ``clean_sink`` with ``date`` typed as a timestamp, the rest to ``quarantine_sink`` with
    the first failed rule as ``reason``.

    The known keys are taken once when the job starts (checkpointed), not re-aggregated from
    the lookup tables in every micro-batch; a restart picks up newly added reviewers and
    businesses.
    """
    checkpoint_dir(stream.sparkSession)
    known_users = key_presence(users, "user_id", "_user_known").checkpoint(eager=True)
    known_businesses = key_presence(businesses, "business_id", "_business_known").checkpoint(eager=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = (
            batch.join(known_users, "user_id", "left")
            .join(known_businesses, "business_id", "left")
            .withColumn(
                "reason",
                review_rejection(F.col("_user_known"), F.col("_business_known"), F.col("stars"), F.col("date")),
            )
            .select(*REVIEW_COLUMNS, "reason")
            .persist()
        )
        try:
            clean = checked.where(F.col("reason").isNull()).select(
                *[lenient_timestamp("date").alias("date") if c == "date" else F.col(c) for c in REVIEW_COLUMNS]
            )
            write_epoch(clean, batch_id, clean_sink)
            write_epoch(checked.where(F.col("reason").isNotNull()), batch_id, quarantine_sink)
        finally:
            checked.unpersist()

    return _start(stream, checkpoint, "append", handle, available_now)


def read_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """Rows of an epoch sink without the epoch column."""
    return spark.read.schema(f"{schema}, {EPOCH} bigint").parquet(sink).drop(EPOCH)
