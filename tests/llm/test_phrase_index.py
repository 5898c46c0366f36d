import random
import re

import pytest

from reviewlens.llm import phrase_index
from reviewlens.llm import phrase_index
from reviewlens.llm.phrase_index import benchmark_matches
from reviewlens.llm.queries import leaks


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(docs, items, window=10):
    out = {}
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item, item_text in items:
            asked = words(item_text)
            n = min(window, len(asked))
            for i in range(len(asked) - n + 1 if n else 0):
                for j in range(len(own) - n + 1):
                    if own[j : j + n] == asked[i : i + n]:
                        hit.update(range(j, j + n))
                        found.add(str(item))
        out[doc_id] = (len(own), len(hit), sorted(found))
    return out


@pytest.mark.parametrize("block", [500_000, 20])
def test_matches_agree_with_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(phrase_index, "BLOCK_TERMS", block)
    rng = random.Random(3)
    # Few different words, so that parts of phrases occur everywhere.
    say = lambda n: " ".join(rng.choice(["a", "b", "É", "d1"]) for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate([14, 12, 10, 3, 5, 1])] + [(7, None), (8, " - "), (9, say(11))]
    docs = [(i, say(rng.randrange(60))) for i in range(60)] + [(100, None), (101, ""), (102, items[0][1].upper() + "!"), (103, items[1][1] + " " + items[2][1])]
    found = benchmark_matches(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    got = {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.spans), sorted(r["items"])) for r in found}
    assert got == expected(docs, items)


def test_proximity_allows_words_between(spark):
    items = spark.createDataFrame([(1, "red green blue")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "red green blue"), (2, "red green x blue"), (3, "red x y green blue")], "doc_id long, text string")
    hits = lambda slop: {r.doc_id for r in benchmark_matches(docs, items, slop=slop).collect() if r["items"]}
    assert hits(0) == {1}
    assert hits(1) == {1, 2}


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "the quick brown fox jumps over the lazy dog while"), (None, "word")], "item_id long, text string")
    got = {r.doc_id: (r.n_hit, r.n_items, r.contaminated) for r in leaks(odd_docs, items).collect()}
    assert len(got) == 12
    assert got[1] == got[2] == got[12] == (10, 1, True)
    assert got[9] == (30_000, 0, True)
    assert got[4] == (0, 0, False)
    assert leaks(no_docs, items).collect() == []
    assert not any(r.contaminated for r in leaks(odd_docs, items.limit(0)).collect())


def test_rows_keep_their_own_results_for_benchmarks_of_any_size(spark, monkeypatch):
    say = " ".join("abcdefghij")
    docs = spark.createDataFrame([(1, say), (1, "no"), (None, say), (None, "no"), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, say), (2, say + " k"), (3, "no")], "item_id long, text string")
    results = lambda: sorted((str(r.doc_id), r.n_words, r.n_hit, r.n_items) for r in leaks(docs, items).collect())
    one = results()
    monkeypatch.setattr(phrase_index, "BLOCK_TERMS", 1)
    assert one == results() == [("1", 1, 1, 1), ("1", 10, 10, 2), ("None", 0, 0, 0), ("None", 1, 1, 1), ("None", 10, 10, 2)]
