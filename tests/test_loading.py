"""Loading JSON-lines review files: whole objects only, fixed types, each file once."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from reviewlens.plans.ingest import IngestSpec, ingest
from reviewlens.sources import json_lines

# Made up for the test: lines with text after a complete value, and other malformed ones.
MALFORMED = ['{"a":1} xyz', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}] x', '{"a":1}} x', '[{"a":1}] x', '[{"a":1}]] x',
             '[1,{"a":1}]', "5", "null", '"x"', '{"a":1,', "{'a':1}", '{"a":NaN}', "word"]
WELL_FORMED = ['{"a":1}', ' {"a":2}\t', '{"a":3,"a":4}', '{"a":5,"b":[{"a":6}]}', "{}", '[{"a":7},{"a":8}]']


def test_only_whole_objects_are_well_formed(spark, tmp_path):
    (tmp_path / "x.json").write_text("\n".join([*MALFORMED, "", "  ", *WELL_FORMED]) + "\n")
    got = json_lines.read_json_lines(spark, str(tmp_path), "a long").collect()
    assert [r._corrupt_record for r in got if r._corrupt_record is not None] == MALFORMED
    assert [r.a for r in got if r._corrupt_record is None] == [1, 2, 4, 5, None, 7, 8]


def test_json_ids_follow_input_order_over_many_splits(spark, tmp_path, monkeypatch):
    spark.conf.set("spark.sql.files.openCostInBytes", "100")
    try:
        for name, first in (("a", 0), ("b", 700)):
            (tmp_path / f"{name}.json").write_text("".join(f'{{"k":{first + i}}}\n' + "\n" * (i % 3) for i in range(700)))
        out = str(tmp_path / "out")
        assert ingest(spark, IngestSpec("k", f"{tmp_path}/*.json", out, "json", id_over="k", min_splits=9)) == 1400
        assert {r.k_numeric - r.k for r in spark.read.parquet(out).collect()} == {1}
        lines = json_lines.numbered_lines(spark, f"{tmp_path}/b.json")
        assert lines.rdd.getNumPartitions() > 1
        numbers = sorted(r.line_no for r in lines.where("line != ''").collect())
        assert numbers[:4] == [1, 2, 4, 7] and lines.count() == max(lines.toPandas()["line_no"]) == 1399
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")


def review(**fields) -> str:
    return json.dumps({"review_id": "r", "stars": 4.5, "useful": 1, "date": "2020-01-02 03:04:05", **fields})
