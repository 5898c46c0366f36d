"""Ratings dataset job and the checks around it.

``build_ratings`` joins numbered reviews to numbered reviewers and businesses, writes the
ratings table (replacing earlier output) and logs a repeatable five-row preview. The side
outputs explain what the joins drop or multiply: orphan reviews, repeated catalogue keys,
repeated (user, business) ratings, and a validation pass that splits reviews into a clean
table and a quarantine table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.config import new_run_dir
from reviewlens.functions.dates import lenient_timestamp
from reviewlens.operators import ratings as R
from reviewlens.operators.numbering import number_by_key, number_by_order
from reviewlens.operators.upsert import merge_latest, read_merged
from reviewlens.plans import tables
from reviewlens.plans.tables import NUMBERED_TABLES_SQL, TYPED_DATE_SQL
from reviewlens.schemas import REVIEW_COLUMNS
from reviewlens.sources.tables import preview_rows, read_if_stored, write_table

log = logging.getLogger(__name__)

PREVIEW_ORDER = ("review_id_numeric", "user_id_numeric", "business_id_numeric")



def write_ratings(ratings: DataFrame, output_path: str, num_output_partitions: int | None = None) -> None:
    """Write the ratings table (merging partitions without a shuffle when a count is given)."""
    write_table(ratings, output_path, num_output_partitions, shuffle=False)


def build_ratings_job(
    spark: SparkSession,
    reviews: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    output_path: str,
    num_output_partitions: int | None = None,
    hot_key_share: float | None = None,
) -> DataFrame:
    """Join, write, preview; returns the written table. ``hot_key_share`` splits keys holding
    at least that share of the reviews out of the shuffle (see ``attach_numeric_ids``)."""
    ratings = R.attach_numeric_ids(reviews, users, businesses, hot_key_share)
    write_ratings(ratings, output_path, num_output_partitions)
    written = spark.read.parquet(output_path)
    for row in preview_rows(written, PREVIEW_ORDER).collect():
        log.info("ratings preview: %s", row.asDict())
    return written


def build_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings of a source folder, written to a fresh output folder and read back."""
    return build_ratings_job(
        spark,
        tables.numbered_reviews(spark, source_dir),
        tables.numbered_reviewers(spark, source_dir),
        tables.numbered_businesses(spark, source_dir),
        new_run_dir(spark, "ratings") + "/ratings",
    )


def preview_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five ratings rows first in (review, user, business) id order."""
    return preview_rows(tables.ratings(spark, source_dir), PREVIEW_ORDER)


def rating_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings per star value, the data behind the rating bar chart."""
    return R.rating_histogram(tables.ratings(spark, source_dir))


def orphan_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review rows the ratings joins drop, with the reason."""
    return R.orphan_reviews(
        tables.numbered_reviews(spark, source_dir),
        tables.source(spark, source_dir, "reviewers"),
        tables.source(spark, source_dir, "businesses"),
    )


def duplicate_catalog_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business keys on several catalogue rows."""
    return R.duplicate_catalog_keys(tables.numbered_businesses(spark, source_dir))


def repeat_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """(user, business) pairs carrying more than one rating."""
    return R.repeat_ratings(tables.ratings(spark, source_dir))


def validated_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every numbered review row with ``valid`` and the first failed rule."""
    return R.validate_reviews(
        tables.numbered_reviews(spark, source_dir),
        tables.source(spark, source_dir, "reviewers"),
        tables.source(spark, source_dir, "businesses"),
    )


def quarantine_reviews_job(checked: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write valid rows (date typed) to ``clean_path`` and failed rows with their reason to
    ``quarantine_path``; returns the count per reason (null for valid rows).

    The checked rows are written once to the quarantine side of the split and once to the
    clean side; both writes read the same persisted input.
    """
    checked = checked.persist()
    try:
        clean = checked.where("valid").select(
            *[lenient_timestamp("date").alias("date") if c == "date" else F.col(c)
              for c in REVIEW_COLUMNS],
            "review_id_numeric",
        )
        write_table(clean, clean_path)
        write_table(checked.where(~F.col("valid")), quarantine_path)
        counts = checked.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).collect()
    finally:
        checked.unpersist()
    for row in counts:
        log.info("review validation: %s -> %d rows", row["reason"] or "valid", row["rows"])
    spark = clean.sparkSession
    return spark.createDataFrame([(r["reason"], r["rows"]) for r in counts], "reason string, rows bigint")


def quarantine_bad_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mark each review row valid or quarantined with the first failed rule; the split is
    written to a clean and a quarantine table, and the verdicts are read back from them."""
    checked = validated_reviews(spark, source_dir)
    out = new_run_dir(spark, "review_validation")
    quarantine_reviews_job(checked, f"{out}/clean", f"{out}/quarantine")
    clean = spark.read.parquet(f"{out}/clean").select(
        "review_id_numeric", "review_id", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason")
    )
    rejected = spark.read.parquet(f"{out}/quarantine").select("review_id_numeric", "review_id", "valid", "reason")
    return clean.unionByName(rejected)


def assign_numeric_id_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue numbered by key order (nulls last, equal keys in input order), so ids
    survive a reordered input."""
    scan = tables.numbered(spark, source_dir, "businesses", "_input_position", long_ids=True)
    return number_by_key(scan, "business_id", "business_id_numeric", ["_input_position"]).drop(
        "_input_position"
    )



def upsert_reviews_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews merged by ``review_id`` into a fresh table, keeping each review's latest
    version (date typed as at ingest)."""
    reviews = tables.numbered(spark, source_dir, "reviews", "_input_position", long_ids=True).withColumn(
        "date", lenient_timestamp("date")
    )
    target = new_run_dir(spark, "reviews_latest") + "/reviews"
    merge_latest(spark, reviews, target, "review_id", "date", "_input_position")
    return read_merged(spark, target)


def append_review_batch(
    spark: SparkSession,
    batch: DataFrame,
    order_cols: list,
    users: DataFrame,
    businesses: DataFrame,
    reviews_table: str,
    ratings_table: str,
    batch_id: str,
) -> None:
    """Add one batch of newly arrived reviews to the numbered reviews table and the ratings
    table, without renumbering earlier rows.

    Review ids continue after the largest stored id (orphan reviews included, so ids match a full
    re-ingest); a batch that is already stored keeps its own ids, and raises if its rows changed. Both tables are partitioned by ``batch`` and
    written with dynamic partition overwrite, so a rerun of the same batch replaces its own
    rows with identical ones and adds nothing.
    """
    stored = read_if_stored(spark, reviews_table)
    own = stored.where(F.col("batch") == batch_id).drop("batch") if stored is not None else None
    first = own.agg(F.min("review_id_numeric")).first()[0] if own is not None else None
    if first is not None:
        start = first - 1
    elif stored is not None:
        start = stored.agg(F.coalesce(F.max("review_id_numeric"), F.lit(0))).first()[0]
    else:
        start = 0
    numbered = number_by_order(batch, order_cols, "review_id_numeric", start=int(start))
    numbered = numbered.drop(*[c for c in order_cols if isinstance(c, str)])
    if first is not None:
        again = numbered.select(own.columns)
        if not again.exceptAll(own).isEmpty() or not own.exceptAll(again).isEmpty():
            raise ValueError(f"batch {batch_id} is stored with other rows; give changed rows a new batch id")

    def write_partition(df: DataFrame, path: str) -> None:
        (
            df.withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(path)
        )

    write_partition(numbered, reviews_table)
    new_reviews = spark.read.parquet(reviews_table).where(F.col("batch") == batch_id)
    write_partition(R.attach_numeric_ids(new_reviews, users, businesses), ratings_table)


# Reference SQL (DuckDB dialect) for the jobs above.
BUILD_RATINGS_SQL = f"WITH {NUMBERED_TABLES_SQL} SELECT * FROM ratings"

PREVIEW_RATINGS_SQL = f"""WITH {NUMBERED_TABLES_SQL}
SELECT * FROM ratings ORDER BY review_id_numeric, user_id_numeric, business_id_numeric LIMIT 5"""

RATING_HISTOGRAM_SQL = f"WITH {NUMBERED_TABLES_SQL} SELECT stars, count(*) AS count FROM ratings GROUP BY stars"

ORPHAN_REVIEWS_SQL = f"""WITH {NUMBERED_TABLES_SQL},
flagged AS (
    SELECT r.review_id_numeric, r.review_id, r.user_id, r.business_id,
           EXISTS (SELECT 1 FROM reviewers u WHERE u.user_id = r.user_id) AS user_known,
           EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = r.business_id) AS business_known
    FROM numbered_reviews r)
SELECT review_id_numeric, review_id, user_id, business_id,
       CASE WHEN user_id IS NULL THEN 'null_user'
            WHEN business_id IS NULL THEN 'null_business'
            WHEN NOT user_known THEN 'unknown_user'
            WHEN NOT business_known THEN 'unknown_business' END AS reason
FROM flagged WHERE user_id IS NULL OR business_id IS NULL OR NOT user_known OR NOT business_known"""

DUPLICATE_CATALOG_KEYS_SQL = f"""WITH {NUMBERED_TABLES_SQL},
versions AS (
    SELECT business_id, count(*) AS n, list(business_id_numeric) AS ids
    FROM numbered_businesses WHERE business_id IS NOT NULL
    GROUP BY business_id, name, address, city, state, postal_code, latitude, longitude, stars,
             review_count, is_open, attributes, categories)
SELECT business_id, CAST(sum(n) AS BIGINT) AS row_count,
       list_sort(flatten(list(ids))) AS numeric_ids, count(*) AS versions
FROM versions GROUP BY business_id HAVING sum(n) >= 2"""

REPEAT_RATINGS_SQL = f"""WITH {NUMBERED_TABLES_SQL}
SELECT user_id, business_id, count(*) AS rating_rows, count(DISTINCT review_id) AS distinct_reviews,
       avg(stars) AS mean_stars
FROM ratings GROUP BY user_id, business_id HAVING count(*) >= 2"""

_REVIEW_REASON_SQL = f"""CASE
    WHEN r.user_id IS NULL OR NOT EXISTS (SELECT 1 FROM reviewers u WHERE u.user_id = r.user_id)
        THEN 'missing_user'
    WHEN r.business_id IS NULL OR NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = r.business_id)
        THEN 'missing_business'
    WHEN r.stars IS NULL OR r.stars NOT IN (1, 2, 3, 4, 5) THEN 'bad_stars'
    WHEN ({TYPED_DATE_SQL}) IS NULL THEN 'bad_date' END"""

QUARANTINE_BAD_REVIEWS_SQL = f"""WITH {NUMBERED_TABLES_SQL},
checked AS (SELECT r.review_id_numeric, r.review_id, {_REVIEW_REASON_SQL} AS reason FROM numbered_reviews r)
SELECT review_id_numeric, review_id, reason IS NULL AS valid, reason FROM checked"""

VALID_REVIEWS_SQL = f"""
SELECT * REPLACE ({TYPED_DATE_SQL} AS date) FROM reviews r WHERE ({_REVIEW_REASON_SQL}) IS NULL"""

ASSIGN_NUMERIC_ID_ORDERED_SQL = """
SELECT * EXCLUDE (pos),
       CAST(row_number() OVER (ORDER BY business_id ASC NULLS LAST, pos) AS INTEGER) AS business_id_numeric
FROM (SELECT *, row_number() OVER () AS pos FROM businesses)"""

UPSERT_REVIEWS_LATEST_SQL = f"""
SELECT * EXCLUDE (pos, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id
        ORDER BY date IS NOT NULL DESC, date DESC, pos DESC) AS rn
    FROM (SELECT * REPLACE ({TYPED_DATE_SQL} AS date), row_number() OVER () AS pos FROM reviews)
    WHERE review_id IS NOT NULL)
WHERE rn = 1"""
