"""The whole pipeline, and the corpus queries, over small made-up tables."""

import random
from zlib import crc32

import pytest

import corpus_pipeline
from reviewlens.llm import queries


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good documents are prose, bad ones repeat themselves. Some rows are odd."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 9))) for _ in range(4_000)]
    prose = lambda: " ".join(rng.choice(vocabulary) for _ in range(150))
    docs = [(i, prose() if i % 3 else "BUY NOW!!! " * rng.randrange(40, 90)) for i in range(300)]
    benchmark = prose()
    leak = prose() + " " + benchmark
    odd = [(1001, docs[1][1]), (1002, docs[2][1] + " more"), (1003, leak), (None, prose()), (None, leak), (1004, None), (1005, "")]
    path = str(tmp_path_factory.mktemp("tables"))
    table = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    table([(i, t, "x") for i, t in docs + odd], "doc_id long, text string, size string", "documents")
    table([(i, int(i % 3 > 0), 0) for i, _ in docs], "doc_id long, quality int, toxic int", "labels")
    table([("b1", benchmark), ("b2", None)], "item_id string, text string", "benchmark")
    return path


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, folder):
    kept = [r.doc_id for r in corpus_pipeline.run(spark, folder).collect()]
    good = {i for i in range(300) if i % 3}
    assert good <= set(kept)
    assert not set(kept) & ({i for i in range(300) if i % 3 == 0} | {1001, 1002, 1003})
    assert kept.count(None) == 2


def test_exact_copies_go_without_python_workers(spark):
    rows = [(i, f"text {i // 2}", "x") for i in range(2_000)] + [(None, "text 0", "y"), (5_000, "alone", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string").repartition(3)
    left = corpus_pipeline.drop_copies(spark, docs, "")
    assert "Python" not in left._jdf.queryExecution().executedPlan().toString()
    assert left.columns == docs.columns
    # The row without an id comes first in its group, so both others with its text go.
    assert set(map(tuple, left.collect())) == {r for r in rows if r[0] is None or r[0] and r[0] % 2 == 0}
    assert left.count() == 1_001


def test_corpus_queries_describe_every_document(spark, folder):
    text = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect() if r.doc_id is not None}
    encoded = queries.encoded_documents(spark, folder)
    plan = encoded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ids(") == 1
    assert {r.doc_id for r in encoded.collect()} == {*text, None}
    shards = {r.doc_id: r for r in queries.document_shards(spark, folder).collect()}
    counts = {r.doc_id: r for r in queries.document_token_counts(spark, folder).collect()}
    for i, t in text.items():
        assert shards[i].text_crc32 == crc32(t.encode()) and counts[i].n_bytes == len(t.encode())
    assert {r.doc_id for r in queries.packed_token_ids(spark, folder).collect()} == {*text, None}
