"""Prepare the documents of a folder for training, stage by stage.

Good documents stay, one of each group of equal or nearly equal texts stays, documents that hold
benchmark passages go, and what is left is encoded. Every stage is written and read again, so a
lost executor costs no earlier work.

Documents without an id are never dropped as copies or for leaks. Rows that repeat an id stay if one
of them may. Null and empty texts count as texts. Empty tables give empty results, and further
columns pass through up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import compression_quality, exact_duplicates, near_duplicates, queries
from reviewlens.llm.membership import without
from reviewlens.llm.storage import read_table, settled, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = compression_quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(compression_quality.quality_score(F.col("text"), model) >= queries.GOOD_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _without(docs, exact_duplicates.duplicate_groups(docs), ~F.col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of nearly equal texts."""
    return _without(docs, near_duplicates.near_duplicate_groups(docs), ~F.col("kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return _without(docs, queries.leaks(docs, read_table(spark, sf_dir, "benchmark")), F.col("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents: their token ids, and digests of the ids and of what they decode to."""
    return queries.encode_and_decode(docs, queries.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs


def _without(docs: DataFrame, judged: DataFrame, rejected: Column) -> DataFrame:
    """The documents but for those that are rejected."""
    going = judged.groupBy("doc_id").agg(F.bool_and(rejected).alias("going")).where("going").select("doc_id")
    return without(docs, settled(going), "doc_id")
