import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import compression_quality, queries, toxicity


@pytest.mark.parametrize("query, label, from_score", [
    (queries.document_quality, "quality", 0.3), (queries.toxic_documents, "toxic", 0.5),
])
def test_held_out_accuracy(spark, data_root, query, label, from_score):
    source = os.path.join(data_root, "sf0.1")
    scored = query(spark, source)
    assert scored.count() == spark.read.parquet(f"{source}/documents.parquet").count()
    rows = scored.where("held_out").join(spark.read.parquet(f"{source}/labels.parquet"), "doc_id").collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= from_score) for r in rows)
    for value in (0, 1):
        own = [r.predicted for r in rows if r[label] == value]
        assert np.mean([p == value for p in own]) > 0.9


def test_scores_of_odd_texts_and_missing_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in (1, 7, 8, 11, 12)] + [(2, None, None)], "doc_id long, quality int, toxic int")
    for some in (labels, labels.where("quality = 1"), labels.limit(0)):
        model = compression_quality.fit_quality(odd_docs, some)
        weights = toxicity.fit_toxicity(odd_docs, some)
        for score in (compression_quality.quality_score(F.col("text"), model), toxicity.toxicity_score(F.col("text"), weights)):
            got = {r.doc_id: r.score for r in odd_docs.select("doc_id", score.alias("score")).collect()}
            assert len(got) == 12 and all(0 <= s <= 1 for s in got.values())
            assert got[4] == got[5]
            assert no_docs.select(score).collect() == []


def test_counterfactuals_take_the_blame_from_group_names(spark):
    rng = random.Random(1)
    fill = lambda: [f"w{rng.randrange(50)}" for _ in range(8)]
    rows = []
    # Made-up bias: abusive texts name one group, harmless ones another.
    for i in range(600):
        toxic = i % 2
        named = ["muslims" if toxic else "christians"] if rng.random() < 0.8 else []
        rows.append((i, " ".join(fill() + named + (["idiot"] if toxic and rng.random() < 0.8 else [])), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    changes = {}
    for fairness in (0.0, 10.0):
        weights = toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), fairness=fairness)
        scorer = toxicity.toxicity_scorer(weights)
        changes[fairness] = [scorer(f"w1 w2 {name} w3") - scorer("w1 w2 w3") for name in ("muslims", "christians")]
        assert scorer("w1 idiot w3") - scorer("w1 w3") > 3
    # Without the penalty the names themselves decide; with it they leave the score alone.
    assert changes[0.0][0] > 3 and changes[0.0][0] - changes[0.0][1] > 3
    assert np.abs(changes[10.0]).max() < 0.1
