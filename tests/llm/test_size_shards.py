from collections import defaultdict

from reviewlens.llm.size_shards import shard_records


def by_shard(rows):
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    return shards


def test_shards_are_gapless_and_nearly_equal(spark):
    # A third of the rows share one text, more than a shard can hold.
    rows = [(i, "copy " * 20 if i % 3 == 0 else f"text {i} " * (i % 40)) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = shard_records(docs, shards=8).collect()
    assert sorted((r.doc_id, r.text) for r in got) == sorted(rows)
    assert all(r["size"] == len(r.text.encode()) + 1 for r in got)
    shards = by_shard(got)
    assert sorted(shards) == list(range(8))
    sizes = [sum(r["size"] for r in members) for members in shards.values()]
    assert max(sizes) < 1.01 * min(sizes)
    for members in shards.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
    # Equal texts stay together unless their shard is full.
    homes = defaultdict(set)
    for r in got:
        homes[r.text].add(r.shard)
    assert sum(len(found) > 1 for found in homes.values()) <= 8


def test_odd_rows(odd_docs, no_docs):
    got = shard_records(odd_docs, shards=3).collect()
    assert sorted(r.doc_id for r in got) == sorted(r.doc_id for r in odd_docs.collect())
    assert {r.doc_id: r["size"] for r in got}[4] == 1
    for members in by_shard(got).values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
    assert shard_records(no_docs).collect() == []


def test_repeated_rows_are_kept(spark):
    docs = spark.createDataFrame([(1, "a")] * 50 + [(None, None)] * 3, "doc_id long, text string")
    got = shard_records(docs, shards=2).collect()
    assert len(got) == 53
    for members in by_shard(got).values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
