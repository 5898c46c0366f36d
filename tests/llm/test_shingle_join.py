import random
import re

import numpy as np

from reviewlens.llm import shingle_join as sj


def brute_force(rows):
    """Set size and smallest connected id of each document, from Python sets of words."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = {i: i for i, _ in rows}
    for n, (i, _) in enumerate(rows):
        for m, (j, _) in enumerate(rows[:n]):
            if group[i] != group[j] and 100 * len(sets[n] & sets[m]) >= 85 * len(sets[n] | sets[m]) > 0:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(s), group[i]) for (i, _), s in zip(rows, sets, strict=True)}


def made_up_rows(rng):
    """Families of texts with edits of edits, of all lengths; many share a passage."""
    passage = " ".join(f"common{i}" for i in range(30))
    rows = []
    for family in range(60):
        texts = [[f"w{rng.randrange(3_000)}" for _ in range(rng.choice([5, 9, 12, 30, 80, 300]))]]
        for _ in range(rng.choice([0, 1, 3, 12])):
            text = list(rng.choice(texts))
            for _ in range(rng.choice([0, 1, 1, 2])):
                text[rng.choice([0, len(text) - 1, rng.randrange(len(text))])] = f"new{rng.randrange(9_000)}"
            texts.append(text)
        rows += [" ".join(t) + (" " + passage if family % 3 == 0 else "") for t in texts]
    rng.shuffle(rows)
    return list(enumerate(rows, 1))


def grouped(spark, rows, parts=4):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("head", sj.F.lit("x")).repartition(parts)
    return {r.doc_id: (r.n_shingles, r.group_id) for r in sj.similar_groups(docs).collect()}


def test_groups_agree_with_brute_force(spark):
    rows = made_up_rows(random.Random(11))
    rows += [(9000, None), (9001, ""), (9002, " \t\x0b"), (9003, "Two words"), (9004, "two  WORDS"), (9005, "two, words"),
             (9006, "É a b\x1cc d"), (9007, "é a b\x1cc d"), (9008, "x " * 60_000)]
    assert grouped(spark, rows) == brute_force(rows)


def test_small_blocks_give_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(sj, "SHINGLES_PER_PART", 300)
    rows = made_up_rows(random.Random(12))
    assert grouped(spark, rows, 1) == brute_force(rows)


def test_no_documents(spark, no_docs):
    assert sj.similar_groups(no_docs).collect() == []


def test_linked_sets_share_a_signature():
    rng = np.random.default_rng(2)
    sign = sj.Signatures(85)
    for _ in range(3_000):
        a = rng.integers(0, 2**63, int(np.exp(rng.uniform(1.8, 6))), dtype=np.uint64)
        kept = -(-len(a) * 85 // 100)
        b = a[:kept] if rng.random() < 0.5 else np.concatenate([a[: -(-len(a) * 37 // 40)], rng.integers(0, 2**63, 1, dtype=np.uint64)])
        common = len(np.intersect1d(a, b))
        if len(b) != common and 100 * common < 85 * (len(a) + len(b) - common):
            continue
        assert len(a) == common == len(b) or len(np.intersect1d(sign(np.sort(a)), sign(np.sort(b))))
