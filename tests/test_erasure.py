"""Erasing reviewers from stored tables and from a saved model."""

from __future__ import annotations

import pytest

from reviewlens.operators import training as TR
from reviewlens.plans import erasure
from reviewlens.sources import models as store


@pytest.fixture()
def stored(spark, scratch):
    """Made-up reviewers: c asks to be erased, twice, and so does someone unknown."""
    ratings = spark.createDataFrame(
        [(u + 1, "abcd"[u], i, float(1 + (u + i) % 5)) for u in range(4) for i in range(5)],
        "user_id_numeric int, user_id string, business_id_numeric int, stars double",
    )
    tables = {
        "ratings": ratings,
        "tip": spark.createDataFrame([("c", "x"), ("c", "x"), (None, "y"), ("C", "z")], "user_id string, text string"),
        "user": spark.createDataFrame(
            [("a", ["d", "c", None, "b", "d"]), ("b", ["a"]), ("c", ["a"]), ("d", ["c", "c"]), ("e", []), ("f", None), ("a", ["d", "c", None, "b", "d"])],
            "user_id string, friends array<string>",
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}")
    store.save_model(TR.fit_als(ratings, rank=2, max_iter=2), scratch)
    maps = [("user", n, k) for n, k in enumerate("abcd", 1)] + [("business", n, "c") for n in range(5)]
    store.save_id_maps(spark.createDataFrame(maps, "kind string, numeric_id int, natural_key string"), scratch)
    return {name: f"{scratch}/{name}" for name in tables}


def contents(spark, paths, model_path):
    rows = {name: sorted(map(repr, spark.read.parquet(path).collect())) for name, path in paths.items()}
    rows["id_maps"] = sorted(map(repr, store.load_id_maps(spark, model_path).collect()))
    model = store.load_model(model_path)
    return rows | {"users": sorted(map(repr, model.userFactors.collect())), "items": sorted(map(repr, model.itemFactors.collect()))}


def test_an_interrupted_erasure_is_finished(spark, scratch, stored, monkeypatch):
    before = contents(spark, stored, scratch)
    keys = spark.createDataFrame([("c",), ("c",), ("nobody",), (None,)], "user_id string")
    erase = lambda: {r.table_name: tuple(r)[1:] for r in erasure.erase_reviewers_job(spark, stored, scratch, keys, f"{scratch}/work").collect()}
    write, calls = erasure.write_table, []

    def failing(*args, at, **kwargs):
        calls.append(args[1])
        if len(calls) == at:
            raise OSError("made up for the test")
        return write(*args, **kwargs)

    # First while preparing, when nothing may have changed yet, then between two replaced tables.
    for at in (3, 7):
        calls.clear()
        monkeypatch.setattr(erasure, "write_table", lambda *a, at=at, **k: failing(*a, at=at, **k))
        with pytest.raises(OSError):
            erase()
        if at == 3:
            assert contents(spark, stored, scratch) == before
    assert calls[-1] == stored["tip"]
    monkeypatch.setattr(erasure, "write_table", write)
    counts = {"ratings": (5, 0, 15), "tip": (2, 0, 2), "user": (1, 3, 6), "id_maps": (1, 0, 8), "user_factors": (1, 0, 3)}
    assert erase() == counts
    after = contents(spark, stored, scratch)
    assert after["items"] == before["items"] and after["users"] == [r for r in before["users"] if "id=3," not in r]
    assert after["ratings"] == [r for r in before["ratings"] if "user_id='c'" not in r]
    users = sorted((r.user_id, r.friends) for r in spark.read.parquet(stored["user"]).collect() if r.user_id != "a")
    assert users == [("b", ["a"]), ("d", []), ("e", []), ("f", None)]
    assert [r.friends for r in spark.read.parquet(stored["user"]).where("user_id = 'a'").collect()] == [["d", None, "b", "d"]] * 2
    # A finished erasure leaves later rows alone.
    spark.createDataFrame([("new", "row")], "user_id string, text string").write.mode("append").parquet(stored["tip"])
    assert erase() == counts and spark.read.parquet(stored["tip"]).count() == 3
