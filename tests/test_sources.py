"""JSON-lines reading, lenient dates, sinks."""

from __future__ import annotations

import datetime as dt
import json
import os

from reviewlens.functions.dates import lenient_date, lenient_timestamp, parse_timestamp
from reviewlens.sources import json_lines
from reviewlens.sources.tables import write_counted, write_table

# Made up for the test: deliberately malformed JSON lines.
DIRTY_JSON = (
    '{"z":1,"a":{"y":"x","b":null},"m":1,"n":null,"d":"2016-03-04 05:06:07","l":[1,2]}\n'
    "\n"
    '{"z":2.5,"m":"q","big":123456789012345678901234}\n'
    "{broken\n"
)


def test_dirty_json_schema_and_corrupt_rows(spark, scratch):
    path = os.path.join(scratch, "dirty.json")
    with open(path, "w") as f:
        f.write(DIRTY_JSON)
    df = json_lines.read_json_lines(spark, path).cache()
    assert df.schema.simpleString() == (
        "struct<_corrupt_record:string,a:struct<b:string,y:string>,big:decimal(24,0),d:string,"
        "l:array<bigint>,m:string,n:string,z:double>"
    )
    assert df.count() == 3
    assert df.where("_corrupt_record is not null").count() == 1


def test_record_counts_follow_line_rules(spark, scratch):
    # Made up for the test: blank, truncated, scalar and bare-word lines among valid objects.
    lines = [
        '{"a": 1}',
        "   ",
        "",
        '[{"a": 2}, {"a": 3}]',
        '{"a": 4',
        "42",
        "word",
        '{"a": "5"}',
    ]
    os.makedirs(os.path.join(scratch, "in", "file=x.json"))
    with open(os.path.join(scratch, "in", "file=x.json", "part.txt"), "w") as f:
        f.write("\n".join(lines) + "\n")
    stored = os.path.join(scratch, "stored")
    json_lines.read_json_lines(spark, os.path.join(scratch, "in")).write.parquet(stored)
    row = json_lines.json_record_counts(spark.read.parquet(stored), "file").collect()[0]
    # Well-formed objects: a=1, a=2, a=3, a="5"; malformed: truncated, scalar, bare word.
    assert (row.file, row.records, row.malformed) == ("x.json", 7, 3)
    valid = [json.loads(x) for x in lines if x.strip().startswith("{") and x.strip().endswith("}")]
    assert len(valid) == 2


def test_lenient_dates(spark):
    df = spark.createDataFrame(
        [("2016-03-04",), ("2016-03-04 05:06:07",), ("2016-02-30",), ("junk",), ("",), (None,),
         ("2016-03-04T05:06:07",), (" 2016-03-04 05:06:07",)],
        "s string",
    )
    got = df.select("s", lenient_date("s").alias("d"), lenient_timestamp("s").alias("t")).collect()
    by_text = {r.s: (r.d, r.t) for r in got}
    assert by_text["2016-03-04"] == (dt.date(2016, 3, 4), None)
    assert by_text["2016-03-04 05:06:07"] == (None, dt.datetime(2016, 3, 4, 5, 6, 7))
    for bad in ["2016-02-30", "junk", "", None, "2016-03-04T05:06:07", " 2016-03-04 05:06:07"]:
        assert by_text[bad] == (None, None)


def test_strict_timestamp_raises(spark):
    df = spark.createDataFrame([("junk",)], "date string")
    try:
        parse_timestamp(df, "date", strict=True).collect()
    except Exception as err:
        assert "CANNOT_PARSE_TIMESTAMP" in str(err)
    else:
        raise AssertionError("strict parsing accepted bad text")


def test_write_counted_replaces_output(spark, scratch):
    target = os.path.join(scratch, "t")
    assert write_counted(spark.range(10), target, num_partitions=3) == 10
    assert write_counted(spark.range(4), target) == 4
    assert spark.read.parquet(target).count() == 4
    write_table(spark.range(6), target, num_partitions=2, shuffle=False)
    assert spark.read.parquet(target).count() == 6
