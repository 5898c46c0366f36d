import random
from collections import defaultdict
from hashlib import sha256

from reviewlens.llm import conversation_trie as ct

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def counted(conversations):
    """Every distinct beginning by brute force: depth, smallest id and counts."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = []
    for node, ids in members.items():
        under = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n)
        parents = {n[:-1] for n in members if n}
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(n) == len(node) + 1 for n in under), sum(n not in parents for n in under), saved,
            sorted(i for i in ids if len(conversations[i]) == len(node)),
        ))
    return sorted(rows, key=str)


def built(spark, conversations, parts=3):
    """The same rows from the trie."""
    rows = [(c, n, role, text, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    paths = ct.conversation_paths(spark.createDataFrame(rows, SCHEMA), ids).repartition(parts).cache()
    digests = {bytes(r.node): r.ends_sha256 for r in ct.ending_digests(paths).collect()}
    found = []
    for r in ct.conversation_trie(paths).collect():
        found.append((*r[1:], digests.get(bytes(r.node))))
    paths.unpersist()
    return found


def check(spark, conversations, parts=3):
    expected = [
        (*row[:-1], sha256(",".join(map(str, row[-1])).encode()).hexdigest() if row[-1] else None)
        for row in counted(conversations)
    ]
    assert sorted(built(spark, conversations, parts), key=str) == sorted(expected, key=str)


def test_random_conversations_agree_with_brute_force(spark):
    rng = random.Random(5)
    told = {}
    for conv_id in rng.sample(range(1000), 150):
        start = list(told[rng.choice(list(told))]) if told and rng.random() < 0.7 else []
        start = start[: rng.randrange(len(start) + 1)]
        told[conv_id] = start + [(rng.choice("ua"), rng.choice(["", "é", "hello"])) for _ in range(rng.randrange(6))]
    check(spark, told)
    check(spark, told, parts=1)


def test_a_hot_first_turn_and_long_conversations(spark, monkeypatch):
    monkeypatch.setattr(ct, "NODES_AT_ONCE", 20)
    first = ("user", "hi")
    told = {i: [first] * (i % 3) + [("assistant", str(i))] for i in range(90)}
    told |= {200: [first] * 300, 201: [first] * 299 + [("user", "bye")], 202: [first] * 300, 203: []}
    check(spark, told)


def test_odd_rows(spark):
    """Made-up turns: without id, number, role or text, and repeated."""
    rows = [(1, 0, "user", "b", "x"), (1, None, None, None, "x"), (2, 5, "user", "b", "x"), (2, -1, "", "", "x"),
            (None, 0, "user", "b", "x"), (3, 0, "user", "b", "x"), (3, 0, "user", "b", "x")]
    got = ct.conversation_trie(ct.conversation_paths(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs, r.saved_bytes) for r in got) == [
        (0, 1, 3, 1), (1, 1, 2, 1), (1, 3, 1, 0), (2, 1, 2, 1), (2, 3, 1, 0)
    ]


def test_no_conversations(spark):
    paths = ct.conversation_paths(spark.createDataFrame([], SCHEMA))
    assert ct.conversation_trie(paths).collect() == ct.ending_digests(paths).collect() == []
