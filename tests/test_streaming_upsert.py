"""Streaming jobs survive restarts; upserts give the same table at once or in batches."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reviewlens.plans import streaming
from reviewlens.operators.upsert import merge_latest, read_merged
from reviewlens.schemas import REVIEW_COLUMNS
from reviewlens.streaming import reviews as S

FIELDS = [
    ("review_id", pa.string()), ("user_id", pa.string()), ("business_id", pa.string()),
    ("stars", pa.float64()), ("useful", pa.int64()), ("funny", pa.int64()), ("cool", pa.int64()),
    ("text", pa.string()), ("date", pa.string()),
]


def _write(folder, name, rows):
    table = pa.Table.from_pylist([dict(zip(REVIEW_COLUMNS, r)) for r in rows], schema=pa.schema(FIELDS))
    pq.write_table(table, os.path.join(folder, name))


def _rows():
    # Made up for the test: a copy, an edit, an impossible date and out-of-range stars.
    base = ("r", "u1", "b1", 4.0, 0, 0, 0, "text", "2020-01-02 10:00:00")
    return [
        base,
        base,  # an exact copy
        ("r", "u1", "b1", 5.0, 0, 0, 0, "edited", "2020-01-03 10:00:00"),
        ("s", None, "b1", None, 0, 0, 0, "t", "2016-02-30 10:00:00"),
        ("t", "u2", None, 10.0, 0, 0, 0, "t", None),
    ]


def test_running_counts_survive_restart(spark, scratch):
    incoming, sink, ckpt = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ckpt"
    os.makedirs(incoming)
    rows = _rows()
    _write(incoming, "part1.parquet", rows[:3])
    S.start_rating_histogram(S.review_stream(spark, incoming), sink, ckpt).awaitTermination()
    _write(incoming, "part2.parquet", rows[3:])
    S.start_rating_histogram(S.review_stream(spark, incoming), sink, ckpt).awaitTermination()
    # A restart with no new files changes nothing.
    S.start_rating_histogram(S.review_stream(spark, incoming), sink, ckpt).awaitTermination()
    got = {r.stars: r["count"] for r in S.read_running_counts(spark, sink, ["stars"], "stars double").collect()}
    assert got == {4.0: 2, 5.0: 1, None: 1, 10.0: 1}


def test_dedupe_and_validated_ingest_are_exactly_once(spark, scratch):
    incoming = f"{scratch}/in"
    os.makedirs(incoming)
    rows = _rows()
    _write(incoming, "part1.parquet", rows[:2])
    users = spark.createDataFrame([("u1",), ("u2",)], "user_id string")
    businesses = spark.createDataFrame([("b1",)], "business_id string")
    for _ in range(2):
        S.start_dedupe(S.review_stream(spark, incoming), f"{scratch}/dd", f"{scratch}/dd_ckpt").awaitTermination()
        S.start_validated_ingest(
            S.review_stream(spark, incoming), users, businesses, f"{scratch}/clean", f"{scratch}/bad", f"{scratch}/v_ckpt"
        ).awaitTermination()
        _write(incoming, "part2.parquet", rows[2:])
    deduped = spark.read.parquet(f"{scratch}/dd")
    assert deduped.count() == 4
    clean = S.read_sink(spark, f"{scratch}/clean", "review_id string")
    bad = spark.read.parquet(f"{scratch}/bad")
    assert clean.count() == 3
    assert {r.reason for r in bad.collect()} == {"missing_user", "missing_business"}


def test_daily_counts_use_the_named_day(spark, scratch):
    incoming = f"{scratch}/in"
    os.makedirs(incoming)
    _write(incoming, "p.parquet", _rows())
    S.start_daily_business_counts(S.review_stream(spark, incoming), f"{scratch}/s", f"{scratch}/c").awaitTermination()
    got = S.read_running_counts(spark, f"{scratch}/s", ["business_id", "day"], "business_id string, day date")
    assert sorted((r.day.isoformat(), r["count"]) for r in got.collect()) == [("2020-01-02", 2), ("2020-01-03", 1)]


def _typed(spark, rows, start):
    df = spark.createDataFrame(rows, ", ".join(f"{n} {'string' if t == pa.string() else 'double' if t == pa.float64() else 'bigint'}" for n, t in FIELDS))
    return df.withColumn("date", F.try_to_timestamp("date", F.lit("yyyy-MM-dd HH:mm:ss"))).withColumn(
        "pos", F.monotonically_increasing_id() + start
    )


def test_upsert_batches_equal_one_merge_and_rerun_is_stable(spark, scratch):
    rows = _rows() + [
        ("t", "u2", "b2", 3.0, 1, 1, 1, "dated later", "2019-01-01 00:00:00"),
        ("q", "u3", "b3", 2.0, 0, 0, 0, "same date first", "2018-01-01 00:00:00"),
        ("q", "u3", "b3", 3.0, 0, 0, 0, "same date second", "2018-01-01 00:00:00"),
    ]
    once = f"{scratch}/once"
    merge_latest(spark, _typed(spark, rows, 1).coalesce(1), once, "review_id", "date", "pos")
    batched = f"{scratch}/batched"
    merge_latest(spark, _typed(spark, rows[:4], 1).coalesce(1), batched, "review_id", "date", "pos")
    merge_latest(spark, _typed(spark, rows[4:], 1).coalesce(1), batched, "review_id", "date", "pos")
    a = sorted(tuple(r) for r in read_merged(spark, once).collect())
    b = sorted(tuple(r) for r in read_merged(spark, batched).collect())
    assert a == b
    texts = {r.review_id: r.text for r in read_merged(spark, once).collect()}
    assert texts == {"r": "edited", "s": "t", "t": "dated later", "q": "same date second"}
    merge_latest(spark, _typed(spark, rows[4:], 1).coalesce(1), batched, "review_id", "date", "pos")
    assert sorted(tuple(r) for r in read_merged(spark, batched).collect()) == b


def test_rerunning_an_earlier_batch_changes_nothing(spark, scratch):
    target = f"{scratch}/reviews"
    version = lambda text: [("r", "u", "b", 1.0, 0, 0, 0, text, "2018-01-01 00:00:00")]
    seen = []
    for batch_id, text in (("1", "first"), ("2", "second"), ("1", "first")):
        batch = _typed(spark, version(text), 1).coalesce(1)
        merge_latest(spark, batch, target, "review_id", "date", "pos", batch_id)
        seen.append([r.text for r in read_merged(spark, target).collect()])
    assert seen == [["first"], ["second"], ["second"]]


def test_streams_read_one_file_and_a_folder_of_files_alike(spark, scratch, monkeypatch):
    monkeypatch.setattr(streaming, "FILES_PER_BATCH", 1)
    rows = _rows()
    os.makedirs(f"{scratch}/one")
    _write(f"{scratch}/one", "reviews.parquet", rows)
    os.makedirs(f"{scratch}/many/reviews.parquet")
    for i, row in enumerate(rows):
        _write(f"{scratch}/many/reviews.parquet", f"part-{i}.parquet", [row])
    for job in (streaming.stream_rating_histogram, streaming.stream_reviews_per_user, streaming.stream_dedupe_reviews):
        one, many = (sorted(map(str, job(spark, f"{scratch}/{d}").collect())) for d in ("one", "many"))
        assert one == many != []


def test_running_counts_with_rocksdb_state(spark, scratch):
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        incoming, sink, ckpt = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ckpt"
        os.makedirs(incoming)
        rows = _rows()
        _write(incoming, "part1.parquet", rows[:3])
        S.start_reviews_per_user(S.review_stream(spark, incoming), sink, ckpt).awaitTermination()
        _write(incoming, "part2.parquet", rows[3:])
        S.start_reviews_per_user(S.review_stream(spark, incoming), sink, ckpt).awaitTermination()
        got = {r.user_id: r["count"] for r in S.read_running_counts(spark, sink, ["user_id"], "user_id string").collect()}
        assert got == {"u1": 3, "u2": 1}
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
