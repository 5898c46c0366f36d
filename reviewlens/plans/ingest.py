"""Ingest job: source records to Parquet tables with typed dates and consecutive ids.

One ``IngestSpec`` per table says what to do: which format to read, which column to number
(adding ``<column>_numeric``, the row's 1-based input position), which text columns to type
as dates or timestamps (leniently: bad text becomes null and never fails the job), and how
many output files to write. The written table replaces earlier output and the job reports
the number of records, observed while writing.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewlens.config import new_run_dir
from reviewlens.functions.dates import DATE_FORMAT, TIMESTAMP_FORMAT, parse_date, parse_timestamp
from reviewlens.operators.numbering import number_by_split, number_in_input_order
from reviewlens.schemas import SOURCE_TABLES, table_path
from reviewlens.sources import json_lines
from reviewlens.sources.tables import read_table, read_with_input_position, write_counted

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestSpec:
    """How to ingest one table."""

    source: str
    input_path: str
    output_path: str
    input_format: str = "parquet"
    id_over: str | None = None
    date_column: str | None = None
    date_format: str = DATE_FORMAT
    timestamp_column: str | None = None
    timestamp_format: str = TIMESTAMP_FORMAT
    num_output_partitions: int | None = None
    schema: StructType | str | None = None
    strict: bool = False  # Unreadable dates fail the ingest instead of becoming null.
    min_splits: int = json_lines.MIN_SPLITS  # JSON input is cut into this many parts at least.

    @property
    def id_column(self) -> str | None:
        return None if self.id_over is None else f"{self.id_over}_numeric"


def prepare(spark: SparkSession, spec: IngestSpec) -> DataFrame:
    """The rows an ingest writes, as a lazy DataFrame."""
    if spec.input_format == "parquet":
        if spec.id_column:
            df = number_in_input_order(
                read_with_input_position(spark, spec.input_path, spec.schema), spec.id_column
            )
        else:
            df = read_table(spark, spec.input_path, "parquet", spec.schema)
    elif spec.input_format == "json":
        df = json_lines.read_json_lines(spark, spec.input_path, spec.schema, keep_split=spec.id_column is not None)
        if spec.id_column:
            df = number_by_split(df, spec.id_column, json_lines.JSON_SPLIT)
    else:
        raise ValueError(f"unsupported input format {spec.input_format!r}")
    if spec.date_column:
        df = parse_date(df, spec.date_column, spec.date_format, spec.strict)
    if spec.timestamp_column:
        df = parse_timestamp(df, spec.timestamp_column, spec.timestamp_format, spec.strict)
    return df


def ingest(spark: SparkSession, spec: IngestSpec) -> int:
    """Run one ingest; returns the number of records written (equal to records read)."""
    with json_lines.at_least_splits(spark, spec.min_splits) if spec.input_format == "json" else nullcontext():
        records = write_counted(prepare(spark, spec), spec.output_path, spec.num_output_partitions)
    log.info("ingested %s: %d records -> %s", spec.source, records, spec.output_path)
    return records


def site_specs(source_dir: str, output_dir: str, input_format: str = "parquet") -> list[IngestSpec]:
    """The six tables of the review site and their rules.

    Numeric ids for business, user, review and photo; review dates become timestamps;
    tips and check-ins are copied unchanged.
    """
    def spec(source: str, **rules) -> IngestSpec:
        name = SOURCE_TABLES[source]
        path = table_path(source_dir, name) if input_format == "parquet" else f"{source_dir}/{name}"
        return IngestSpec(source, path, f"{output_dir}/{name}", input_format, **rules)

    return [
        spec("business", id_over="business_id"),
        spec("user", id_over="user_id"),
        spec("review", id_over="review_id", timestamp_column="date"),
        spec("tip"),
        spec("checkin"),
        spec("photo", id_over="photo_id"),
    ]


def ingest_all(spark: SparkSession, specs: list[IngestSpec], concurrency: int | None = None) -> DataFrame:
    """Run every spec; one row per source with its record count.

    The ingests are independent Spark jobs, submitted from a small pool of driver threads
    so small tables do not wait behind large ones and the cluster stays busy.
    """
    workers = concurrency or len(specs) or 1
    with ThreadPoolExecutor(max_workers=workers) as pool:
        counts = list(pool.map(lambda s: (s.source, ingest(spark, s)), specs))
    return spark.createDataFrame(counts, "source string, records bigint")


def _ingest_one(spark: SparkSession, source_dir: str, source: str) -> DataFrame:
    out = new_run_dir(spark, "ingest")
    spec = next(s for s in site_specs(source_dir, out) if s.source == source)
    ingest(spark, spec)
    return spark.read.parquet(spec.output_path)


def ingest_businesses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue ingest: every row kept, numbered 1..N in input order."""
    return _ingest_one(spark, source_dir, "business")


def ingest_reviewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviewer ingest: every row kept, numbered 1..N in input order."""
    return _ingest_one(spark, source_dir, "user")


def ingest_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review ingest: numbered in input order, ``date`` typed as a timestamp."""
    return _ingest_one(spark, source_dir, "review")


def ingest_tips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tip ingest: rows copied unchanged."""
    return _ingest_one(spark, source_dir, "tip")


def ingest_checkins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check-in ingest: rows copied unchanged."""
    return _ingest_one(spark, source_dir, "checkin")


def ingest_photos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Photo ingest: numbered 1..N in input order."""
    return _ingest_one(spark, source_dir, "photo")


def ingest_all_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ingest entry job over all six tables: one record count per source."""
    return ingest_all(spark, site_specs(source_dir, new_run_dir(spark, "ingest")))


# Reference SQL (DuckDB dialect) for the ingests of the site's Parquet tables.
INGEST_BUSINESSES_SQL = (
    "SELECT *, CAST(row_number() OVER () AS INTEGER) AS business_id_numeric FROM businesses"
)
INGEST_REVIEWERS_SQL = "SELECT *, CAST(row_number() OVER () AS INTEGER) AS user_id_numeric FROM reviewers"
INGEST_REVIEWS_SQL = (
    "SELECT * REPLACE ("
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS date), "
    "CAST(row_number() OVER () AS INTEGER) AS review_id_numeric FROM reviews"
)
INGEST_TIPS_SQL = "SELECT * FROM tips"
INGEST_CHECKINS_SQL = "SELECT * FROM checkins"
INGEST_PHOTOS_SQL = "SELECT *, CAST(row_number() OVER () AS INTEGER) AS photo_id_numeric FROM photos"
INGEST_ALL_SOURCES_SQL = """
SELECT 'business' AS source, count(*) AS records FROM businesses
UNION ALL SELECT 'user', count(*) FROM reviewers
UNION ALL SELECT 'review', count(*) FROM reviews
UNION ALL SELECT 'tip', count(*) FROM tips
UNION ALL SELECT 'checkin', count(*) FROM checkins
UNION ALL SELECT 'photo', count(*) FROM photos"""
