"""Streaming jobs run over a source folder until every file present has been processed
(``availableNow`` trigger), then read back from their sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.config import new_run_dir
from reviewlens.plans import tables
from reviewlens.schemas import REVIEWS_SCHEMA, table_path
from reviewlens.streaming import reviews as S

CLEAN_SCHEMA = REVIEWS_SCHEMA.replace("date string", "date timestamp")


FILES_PER_BATCH = 100


def _reviews(spark: SparkSession, source_dir: str):
    """The reviews table as a stream, whether it is one file or a folder of part files."""
    path = table_path(source_dir, "reviews")
    is_file = spark.read.schema(REVIEWS_SCHEMA).parquet(path).inputFiles()[0].endswith("/reviews.parquet")
    folder, files = (source_dir, "reviews.parquet") if is_file else (path, "*.parquet")
    return S.review_stream(spark, folder, files, FILES_PER_BATCH)


def _run(query) -> None:
    query.awaitTermination()


def stream_rating_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running review rows per star value (null stars included), read back from the sink."""
    out = new_run_dir(spark, "stream_rating_histogram")
    _run(S.start_rating_histogram(_reviews(spark, source_dir), f"{out}/sink", f"{out}/checkpoint"))
    return S.read_running_counts(spark, f"{out}/sink", ["stars"], "stars double")


def stream_reviews_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running review rows per non-null reviewer key."""
    out = new_run_dir(spark, "stream_reviews_per_user")
    _run(S.start_reviews_per_user(_reviews(spark, source_dir), f"{out}/sink", f"{out}/checkpoint"))
    return S.read_running_counts(spark, f"{out}/sink", ["user_id"], "user_id string")


def stream_daily_business_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews per business per day named by the review, late rows included."""
    out = new_run_dir(spark, "stream_daily_business_counts")
    _run(S.start_daily_business_counts(_reviews(spark, source_dir), f"{out}/sink", f"{out}/checkpoint"))
    counts = S.read_running_counts(spark, f"{out}/sink", ["business_id", "day"], "business_id string, day date")
    return counts.withColumnRenamed("count", "reviews")


def stream_dedupe_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct review record passed on once."""
    out = new_run_dir(spark, "stream_dedupe_reviews")
    _run(S.start_dedupe(_reviews(spark, source_dir), f"{out}/sink", f"{out}/checkpoint"))
    return spark.read.schema(REVIEWS_SCHEMA).parquet(f"{out}/sink")


def stream_ingest_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid review rows (date typed) from the validated streaming ingest; failed rows go to
    the quarantine sink beside it."""
    out = new_run_dir(spark, "stream_ingest_reviews")
    _run(
        S.start_validated_ingest(
            _reviews(spark, source_dir),
            tables.source(spark, source_dir, "reviewers"),
            tables.source(spark, source_dir, "businesses"),
            f"{out}/clean", f"{out}/quarantine", f"{out}/checkpoint",
        )
    )
    return S.read_sink(spark, f"{out}/clean", CLEAN_SCHEMA)


# Reference SQL (DuckDB dialect): what each stream holds once every row has arrived.
STREAM_RATING_HISTOGRAM_SQL = "SELECT stars, count(*) AS count FROM reviews GROUP BY stars"

STREAM_REVIEWS_PER_USER_SQL = (
    "SELECT user_id, count(*) AS count FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id"
)

STREAM_DEDUPE_REVIEWS_SQL = "SELECT DISTINCT * FROM reviews"

STREAM_DAILY_BUSINESS_COUNTS_SQL = f"""
SELECT business_id, CAST(moment AS DATE) AS day, count(*) AS reviews
FROM (SELECT business_id, {tables.TYPED_DATE_SQL} AS moment FROM reviews)
WHERE business_id IS NOT NULL AND moment IS NOT NULL
GROUP BY business_id, CAST(moment AS DATE)"""
