"""The corpus operators applied to whole tables of a folder, reduced to compact results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.config import new_run_dir
from reviewlens.llm import (
    compression_quality,
    exact_duplicates,
    labelled,
    near_duplicates,
    packed_tokens,
    phrase_index,
    piece_bpe,
    shingle_join,
    size_shards,
    token_counts,
    toxicity,
    whitening,
)
from reviewlens.llm.storage import limit_batches, read_table, stored

END_OF_DOCUMENT = 2
CONTEXT_TOKENS = 512
TOXIC_FROM, GOOD_FROM = 0.5, 0.3
WHITE_COMPONENTS = 8


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as bit-packed token ids; describe each one as read back."""
    path = new_run_dir(spark, "packed_tokens")
    packed_tokens.write_packed(
        read_table(spark, source_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT
    )
    return packed_tokens.packed_summary(spark, path)


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents for toxicity."""
    docs = read_table(spark, source_dir, "documents")
    weights = toxicity.fit_toxicity(docs, read_table(spark, source_dir, "labels"))
    return _scored(docs, toxicity.toxicity_score(F.col("text"), weights), TOXIC_FROM)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents by near-equal text."""
    return near_duplicates.near_duplicate_groups(read_table(spark, source_dir, "documents"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the tokens of all documents and mark those longer than a context of 512."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal all documents into eight shards of nearly equal bytes."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return size_shards.shard_records(docs, shards=8).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents for quality."""
    docs = read_table(spark, source_dir, "documents")
    model = compression_quality.fit_quality(docs, read_table(spark, source_dir, "labels"))
    return _scored(docs, compression_quality.quality_score(F.col("text"), model), GOOD_FROM)


def exact_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents by equal text."""
    return exact_duplicates.duplicate_groups(read_table(spark, source_dir, "documents"))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode all documents with byte-level BPE and digest both."""
    docs = read_table(spark, source_dir, "documents")
    return encode_and_decode(docs, tokenizer_file("byte_bpe_50k.tiktoken")).drop("ids")


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids, n_tokens`` and digests of a document's ids and of the bytes they decode to."""
    limit_batches(docs.sparkSession)
    tokens = piece_bpe.read_ranks(ranks_path)
    encoded = docs.select("doc_id", piece_bpe.bpe_encode_and_decode(F.col("text"), tokens).alias("both")).select("doc_id", "both.*")
    return encoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the benchmark's ten-word passages in all documents."""
    return leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How many words of each document lie in benchmark passages, and in those of how many items."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return phrase_index.benchmark_matches(docs, benchmark).select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whiten all embeddings: one row per vector and component, with measures of the fit."""
    usable = whitening.usable_vectors(read_table(spark, source_dir, "embeddings"))
    fit = whitening.fit_whitening(usable, WHITE_COMPONENTS)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fit is None:
        return spark.createDataFrame([], schema)
    rows = stored(whitening.whiten(usable, fit), "whitened")
    error = whitening.identity_error(rows, len(fit.explained))
    return rows.select("id", "deviation", F.posexplode("whitened").alias("place", "white")).select(
        F.col("id").alias("vec_id"),
        (F.col("place") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        # Null beyond 64 bits, which takes tens of millions of vectors.
        F.col("deviation").try_cast("long").alias("deviation"),
        F.col("white").alias("whitened"),
        F.element_at(F.array(*[F.lit(float(e)) for e in fit.explained]), F.col("place") + 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents that share at least 85% of their four-word shingles."""
    return shingle_join.similar_groups(read_table(spark, source_dir, "documents")).withColumnRenamed("group_id", "component_id")


def _scored(docs: DataFrame, score, positive_from: float) -> DataFrame:
    held_out = labelled.held_out(F.col("doc_id"))
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).select(
        "*", (F.col("score") >= positive_from).cast("int").alias("predicted")
    )
