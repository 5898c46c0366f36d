import random
from collections import Counter, defaultdict

import numpy as np

from reviewlens.llm import near_duplicates as nd
from reviewlens.llm.near_duplicates import near_duplicate_groups


def brute_force(spark, rows):
    """Connected groups over all pairs that reach the threshold."""
    found = nd.shingles([t for _, t in rows])
    # Texts of equal shingles count as one document, texts without any as one each.
    distinct = {(h.tobytes(), c.tobytes()) if len(h) else i: h for i, (h, c) in enumerate(found)}
    docs = Counter(x for h in distinct.values() for x in h.tolist())
    weigh = lambda h, c: c * nd.idf(np.array([docs[x] for x in h.tolist()]), len(distinct))
    sets = [(i, (h, weigh(h, c))) for (i, _), (h, c) in zip(rows, found, strict=True)]
    group = {i: i for i, _ in sets}
    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if group[i] != group[j] and len(a[0]) and nd.similarity(a, b) >= nd.THRESHOLD:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_groups_agree_with_brute_force(spark):
    rng = random.Random(7)
    line = " ".join(f"common{i}" for i in range(15))
    rows = []
    for family in range(40):
        base = [f"w{rng.randrange(5_000)}" for _ in range(200)]
        for _ in range(rng.choice([1, 1, 2, 6])):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2])):
                text[rng.randrange(200)] = "changed"
            # A third of all documents also hold the same long line.
            rows.append((len(rows) + 1, " ".join(text) + (" " + line if family % 3 == 0 else "")))
    rows += [(900, None), (901, ""), (902, "two words"), (903, "two words"), (904, "Two, words!"), (905, "x " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("a", nd.F.lit(1)).repartition(4)
    got = near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.group_id for r in got} == brute_force(spark, rows)
    sizes = defaultdict(int)
    for r in got:
        sizes[r.group_id] += 1
    assert all(r.group_size == sizes[r.group_id] and r.kept == (r.doc_id == r.group_id) for r in got)


def test_empty_tables_and_tables_without_links(spark, no_docs):
    assert near_duplicate_groups(no_docs).collect() == []
    one = spark.createDataFrame([(3, "alone")], "doc_id long, text string")
    assert [tuple(r) for r in near_duplicate_groups(one).collect()] == [(3, 3, 1, 0, True)]


def test_samples_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(1)
    agree = []
    for _ in range(40):
        hashes = np.sort(rng.integers(0, 2**63, 300, dtype=np.uint64))
        weights = rng.uniform(0.5, 5, 300)
        a, b = (hashes[:250], weights[:250]), (hashes[30:], weights[30:])
        agree.append((nd.weighted_samples(*a) == nd.weighted_samples(*b)).mean() - nd.similarity(a, b))
    assert abs(np.mean(agree)) < 0.03


def test_chains_connect_to_their_smallest_node(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (50, 61)], "a long, b long")
    got = {r.node: r.group for r in nd.connected(links).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50, 61: 50}


def test_an_edit_of_one_member_of_a_large_family_is_found(spark):
    """Made-up families: every member is near the base, and one text is near to one member only."""
    rng = random.Random(3)
    rows, edits = [], []
    for _ in range(8):
        base = [f"w{rng.randrange(100_000)}" for _ in range(300)]
        family = []
        for _ in range(60):
            family.append(list(base))
            for place in rng.sample(range(0, 300, 6), 2):
                family[-1][place] = f"w{rng.randrange(100_000)}"
        edit = list(family[30])
        for place in rng.sample(range(0, 300, 6), 4):
            edit[place] = f"w{rng.randrange(100_000)}"
        first = len(rows) + 1
        rows += [(first + i, " ".join(text)) for i, text in enumerate([*family, edit])]
        edits.append((rows[-1][0], first))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    group = {r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()}
    expected = brute_force(spark, rows)
    assert any(expected[edit] == expected[first] for edit, first in edits)
    assert group == expected


def test_an_edit_of_a_much_copied_text_is_found(spark):
    """Made-up texts: a third of all rows are copies of the text that document 1000 changes."""
    rng = random.Random(4)
    text = [f"w{rng.randrange(100_000)}" for _ in range(200)]
    edit = [*text[:50], "changed", *text[51:100], "changed", *text[101:150], "changed", *text[151:]]
    rows = [(i, " ".join(text)) for i in range(1, 101)] + [(1000, " ".join(edit))]
    rows += [(2000 + i, " ".join(f"w{rng.randrange(100_000)}" for _ in range(50))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    assert (got[1000].group_id, got[1000].group_size, got[2000].group_size) == (1, 101, 1)


def test_weights_do_not_depend_on_partitions(spark):
    """Two made-up texts that differ in one word, among ten, in one partition and in several."""
    words = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:30], "changed", *words[31:]]))]
    rows += [(i, " ".join(f"d{i}x{j}" for j in range(60))) for i in range(3, 11)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one, several = (
        sorted(nd.signatures(d, 10, characters).collect())
        for d, characters in ((docs.coalesce(1), 1), (docs.repartition(10, "doc_id"), 5 * nd.CHARACTERS_PER_PART))
    )
    assert one == several


def test_rare_shingles_have_weights_of_their_own(spark):
    """Made-up texts: of 400, three share a passage and two another one, far less than a hundredth."""
    shared = {1: "a b c d e", 2: "a b c d e", 3: "a b c d e", 4: "f g h i j", 5: "f g h i j"}
    rows = [(i, shared.get(i, f"only{i}") + f" {i}") for i in range(1, 401)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    signs = nd.signatures(docs, 400, 5 * nd.CHARACTERS_PER_PART).collect()
    counts = {r.doc_id: sorted(np.frombuffer(r.counts, np.int32).tolist()) for r in signs}
    assert counts == {i: [1, 3] if i < 4 else [1, 2] if i < 6 else [1] for i in range(1, 401)}
    assert nd.idf(np.array([1, 2, 3]), 400).tolist() == sorted(set(nd.idf(np.array([1, 2, 3]), 400)), reverse=True)


def test_samples_are_the_smallest_of_all_elements():
    rng = np.random.default_rng(2)
    factors, tables, _ = nd._draws(1.0)
    for heaviest in (0.5, 1.0, 3.0):
        hashes = np.sort(rng.integers(0, 2**63, 200, dtype=np.uint64))
        weights = rng.choice([0.1, 0.4, 1.0, 2.5, 3.0], 200).clip(max=heaviest)
        places = (hashes >> np.uint64(32)).astype(np.uint32) * factors >> np.uint32(16)
        t, log_a = nd._draw(tables, places, weights)
        best = log_a.argmin(axis=1)
        expected = hashes[best] + t[np.arange(len(best)), best].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        assert nd.weighted_samples(hashes, weights).tolist() == expected.tolist()
