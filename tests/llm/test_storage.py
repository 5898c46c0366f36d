import os

import numpy as np

from reviewlens.llm.membership import marked_places, may_be_among, without
from reviewlens.llm.storage import leaves_only_result, stored


def test_marked_numbers_are_found(spark):
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 3_000)
    table = spark.createDataFrame([(int(k),) for k in keys[:1_000]], "key long")
    marked = marked_places(table, table["key"]).value
    assert may_be_among(marked, keys[:1_000]).all() and may_be_among(marked, keys[1_000:]).sum() < 10


def test_rows_with_a_listed_key_are_left_out(spark):
    rows = spark.range(50_000).selectExpr("if(id % 7 = 0, null, id) AS key", "id AS _n", "'a' AS bucket")
    going = spark.range(0, 60_000, 3).selectExpr("id AS key")
    expected = [n for n in range(50_000) if n % 7 == 0 or n % 3]
    assert sorted(r._n for r in without(rows, going, "key").collect()) == expected
    assert without(rows, going.limit(0), "key").count() == 50_000


def test_only_the_result_of_an_operator_stays(spark):
    folders = []

    @leaves_only_result
    def operator(n):
        table = stored(spark.range(n), "numbers")
        folders.extend(os.path.dirname(f).removeprefix("file:") for f in table.inputFiles())
        return table.selectExpr("id + 1 AS next")

    assert sorted(r.next for r in operator(3).collect()) == [1, 2, 3]
    assert folders and not any(map(os.path.exists, folders))
