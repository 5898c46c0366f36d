"""Source tables of a folder, scanned lazily, and their numbered forms.

Numbered tables are the ingest's output computed on the fly: every row kept, with its
1-based input position as ``<key>_numeric``. Jobs that only need ratings or ids use these
lazy forms, so Catalyst prunes the columns they do not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.config import checkpoint_dir
from reviewlens.operators.numbering import number_in_input_order
from reviewlens.operators.ratings import attach_numeric_ids
from reviewlens.schemas import table_path
from reviewlens.sources.tables import read_table, read_with_input_position


def source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Lazy scan of ``<source_dir>/<table>.parquet``."""
    return read_table(spark, table_path(source_dir, table))


def numbered(spark: SparkSession, source_dir: str, table: str, id_col: str, long_ids: bool = False) -> DataFrame:
    """``table`` with ``id_col``, each row's 1-based input position."""
    scan = read_with_input_position(spark, table_path(source_dir, table))
    return number_in_input_order(scan, id_col, long_ids=long_ids)


def source_version(spark: SparkSession, source_dir: str) -> tuple:
    """Changes whenever a file behind the ratings is added, removed or rewritten.

    Only the file listing is read.
    """
    version = []
    for table in ("reviews", "reviewers", "businesses"):
        files = spark.read.format("binaryFile").load(table_path(source_dir, table))
        seen = F.bit_xor(F.xxhash64("path", "modificationTime", "length"))
        version.append(tuple(files.agg(F.count(F.lit(1)), seen).first()))
    return tuple(version)


def numbered_businesses(spark: SparkSession, source_dir: str) -> DataFrame:
    return numbered(spark, source_dir, "businesses", "business_id_numeric")


def numbered_reviewers(spark: SparkSession, source_dir: str) -> DataFrame:
    return numbered(spark, source_dir, "reviewers", "user_id_numeric")


def numbered_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return numbered(spark, source_dir, "reviews", "review_id_numeric")


def ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ratings table of a source folder, computed lazily (not written)."""
    return attach_numeric_ids(
        numbered_reviews(spark, source_dir),
        numbered_reviewers(spark, source_dir),
        numbered_businesses(spark, source_dir),
    )


def materialized_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ratings table written once to the session's checkpoint directory.

    Jobs that read ratings several times (user resolution, factors, training) use this, just
    as the dataset job hands its written ratings table to training and serving: later reads
    scan the stored rows instead of repeating the joins.
    """
    checkpoint_dir(spark)
    return ratings(spark, source_dir).checkpoint(eager=True)



# Reference SQL (DuckDB dialect, tables as views under their names) for the numbered tables
# and the ratings join: ids are 1-based positions in table order.
NUMBERED_TABLES_SQL = """
numbered_reviews AS (
    SELECT *, CAST(row_number() OVER () AS INTEGER) AS review_id_numeric FROM reviews),
numbered_reviewers AS (
    SELECT *, CAST(row_number() OVER () AS INTEGER) AS user_id_numeric FROM reviewers),
numbered_businesses AS (
    SELECT *, CAST(row_number() OVER () AS INTEGER) AS business_id_numeric FROM businesses),
ratings AS (
    SELECT r.business_id, r.user_id, r.review_id_numeric, r.review_id, r.stars,
           u.user_id_numeric, b.business_id_numeric
    FROM numbered_reviews r
    JOIN numbered_reviewers u ON r.user_id = u.user_id
    JOIN numbered_businesses b ON r.business_id = b.business_id)
"""

# Reference SQL fragment: a review date typed as at ingest (whole-text match, real moment).
TYPED_DATE_SQL = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END"
)
