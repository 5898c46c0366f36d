import re
from collections import defaultdict
from hashlib import sha256

from reviewlens.llm.exact_duplicates import duplicate_groups


def expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", r.text or "")].append(r)
    out = []
    for text, members in groups.items():
        best = min(members, key=lambda r: (-len(r.text or ""), r.doc_id)).doc_id
        digest = sha256(text.encode()).hexdigest()
        out += [(r.doc_id, best, len(members), r.doc_id == best, digest) for r in members]
    return sorted(out)


def test_groups_of_odd_texts(odd_docs, no_docs):
    assert sorted(map(tuple, duplicate_groups(odd_docs).collect())) == expected(odd_docs.collect())
    assert duplicate_groups(no_docs).collect() == []


def test_frequent_and_rare_texts_agree_with_brute_force(spark):
    # Half of all rows are copies of one text, which the counters must find.
    rows = [(i, "same text" + " " * (i % 5) if i % 2 else f"text {i % 300}") for i in range(2_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    assert sorted(map(tuple, duplicate_groups(docs).collect())) == expected(docs.collect())


def test_repeated_rows_are_all_returned(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a")], "doc_id long, text string")
    got = sorted(r[:4] for r in map(tuple, duplicate_groups(docs).collect()))
    assert got == [(1, 1, 3, True), (1, 1, 3, True), (2, 1, 3, False)]
