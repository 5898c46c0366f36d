"""JSON-lines ingest: schema inference over every line, malformed lines kept.

One schema is inferred from all lines of the input (fields sorted by name, integer with real gives
double, number with string gives string, oversized integers give decimals). Blank lines are
skipped, a line that is an array of objects gives one record per object, and every other line that
isn't a single complete object is one record whose ``_corrupt_record`` holds the text. Everything
stays on the JVM: no Python row hop.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from reviewlens.operators.numbering import number_by_split

CORRUPT_RECORD = "_corrupt_record"
JSON_SPLIT = "_input_split"
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
MIN_SPLITS = 100
_SPLIT_CONF = "spark.sql.files.minPartitionNum"


@contextmanager
def at_least_splits(spark: SparkSession, splits: int) -> Iterator[None]:
    """Let scans that run inside cut their files into at least this many parts, if large enough."""
    before = spark.conf.get(_SPLIT_CONF, None)
    spark.conf.set(_SPLIT_CONF, str(splits))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_SPLIT_CONF)
        else:
            spark.conf.set(_SPLIT_CONF, before)


def line_records(line: Column, schema: StructType) -> Column:
    """The objects of a line as an array, or null if the line is malformed.

    A parser stops after the first complete value. Inside brackets, text that follows it is an error.
    """
    def within(before: str, after: str, kind: ArrayType | str) -> Column:
        return F.from_json(F.concat(F.lit(before), line, F.lit(after)), kind, JSON_OPTIONS)

    alone = within("[", "]", ArrayType(schema))
    listed = F.get(within("[", "]", ArrayType(ArrayType(schema))), F.lit(0))
    # Only a line that closes the bracket itself needs a second look.
    whole = ~line.rlike(r"[}\]]\s*\]") | within('{"r":', "}", "map<string,string>").isNotNull()
    found = F.when(line.rlike(r"^\s*\["), listed).when(F.size(alone) == 1, alone)
    return F.when(whole & F.forall(found, lambda record: record.isNotNull()), found)


def _located_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines of text files with where their part of the input starts."""
    split = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    return spark.read.text(path).select("*", split.alias(JSON_SPLIT))


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str | None = None, keep_split: bool = False
) -> DataFrame:
    """Records of JSON-lines files, with malformed lines in ``_corrupt_record``.

    Folders named ``column=value`` add columns. A value that doesn't fit the type that ``schema``
    gives its field becomes null. ``keep_split`` adds where the part of the input that a record came
    from starts, for ``number_by_split``.
    """
    lines = _located_lines(spark, path)
    folders = [c for c in lines.columns if c not in ("value", JSON_SPLIT)]
    if schema is None:
        schema = spark.read.options(columnNameOfCorruptRecord=CORRUPT_RECORD, **JSON_OPTIONS).json(path).schema
    elif isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    fields = [f for f in schema if f.name not in (CORRUPT_RECORD, *folders)]
    # A parser needs one field at least.
    parsed = StructType(fields or [StructField(CORRUPT_RECORD, StringType())])
    found = lines.where(F.col("value").rlike(r"\S")).withColumn("_records", line_records(F.col("value"), parsed))
    each = found.select("*", F.explode(F.coalesce("_records", F.array(F.lit(None).cast(parsed)))).alias("_record"))
    return each.select(
        F.when(F.col("_record").isNull(), F.col("value")).alias(CORRUPT_RECORD),
        *[F.col("_record")[f.name].alias(f.name) for f in fields], *folders, *([JSON_SPLIT] if keep_split else []),
    )


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, line_no, line``: all lines of text files, numbered from 1 within their file.

    ``file`` is the file's name, or the value of a folder named ``file=...`` that holds its text.
    """
    lines = _located_lines(spark, path)
    name = F.col("file") if "file" in lines.columns else F.regexp_extract(F.col(JSON_SPLIT)["file"], r"[^/]+$", 0)
    located = lines.select(name.alias("file"), F.col("value").alias("line"), JSON_SPLIT)
    return number_by_split(located, "line_no", JSON_SPLIT, within="file", long_ids=True).select("file", "line_no", "line")


def json_record_counts(ingested: DataFrame, file_col: str) -> DataFrame:
    """Per source file: records ingested (malformed included) and how many are malformed."""
    return ingested.groupBy(F.col(file_col).alias("file")).agg(
        F.count(F.lit(1)).alias("records"), F.count(CORRUPT_RECORD).alias("malformed")
    )
