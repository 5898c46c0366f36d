"""Consecutive 1-based row ids without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Instead:

* Input order (``number_in_input_order``): the id of a row is the number of rows in the
  files before its file (a running sum over a one-row-per-file table) plus its row index
  within the file. The big table is never shuffled.
* Any other order (``number_by_order``): range-partition and sort by the order (Spark's
  distributed sort), tag each row with its partition and ``monotonically_increasing_id``,
  checkpoint once so the sampled range boundaries cannot change between evaluations, then
  add each partition's offset (a running sum over a one-row-per-partition table).

Ids are ``int`` as the ALS model requires; a table too large for 32-bit ids raises. Positions that
only sort rows are ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.config import checkpoint_dir
from reviewlens.sources.tables import INPUT_FILE, INPUT_ROW

INT_MAX = 2**31 - 1
_PART = "_part"
_MONO = "_mono"


def _checked_int(value: Column, id_col: str) -> Column:
    return F.when(
        value > F.lit(INT_MAX),
        F.raise_error(F.lit(f"{id_col} exceeds the 32-bit range the model ids allow")),
    ).otherwise(value).cast("int")


def _running_offsets(sizes: DataFrame, order_col: str, size_col: str, offset_col: str) -> DataFrame:
    """Rows before each group, over a small table with one row per group."""
    before = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(
        order_col, F.coalesce(F.sum(size_col).over(before), F.lit(0)).alias(offset_col)
    )


def number_in_input_order(
    df: DataFrame, id_col: str, start: int = 0, keep_position: bool = False, long_ids: bool = False
) -> DataFrame:
    """Add ``id_col`` = ``start`` + 1-based position in input order (files by name, rows in file).

    ``df`` must be a whole, unfiltered scan from ``read_with_input_position``. The offsets hold
    two numbers per file, whose path is known by its hash, so they are broadcast for any number
    of files and the table itself is never shuffled. ``long_ids`` lifts the 32-bit limit, for
    positions that no model needs to hold.
    """
    sizes = df.groupBy(INPUT_FILE).agg(F.count(F.lit(1)).alias("_file_rows"))
    offsets = _running_offsets(sizes, INPUT_FILE, "_file_rows", "_file_offset")
    offsets = offsets.select(F.xxhash64(INPUT_FILE).alias("_file"), "_file_offset")
    position = F.lit(start) + F.col("_file_offset") + F.col(INPUT_ROW) + F.lit(1)
    value = position.cast("bigint") if long_ids else _checked_int(position, id_col)
    located = df.withColumn("_file", F.xxhash64(INPUT_FILE))
    numbered = located.join(F.broadcast(offsets), "_file").withColumn(id_col, value)
    dropped = ["_file", "_file_offset"] + ([] if keep_position else [INPUT_FILE, INPUT_ROW])
    return numbered.drop(*dropped)


def number_by_split(
    df: DataFrame, id_col: str, split_col: str, within: str | None = None, long_ids: bool = False
) -> DataFrame:
    """Add ``id_col``: the 1-based position in input order, or within each value of ``within``.

    For text input, whose rows don't know their place in the file. ``split_col`` orders the parts of
    the input; each is read by one task, in order. So counting the rows of every part once gives
    the offsets of all, and no row is sorted. ``df`` must come straight from the scan.
    """
    tagged = df.withColumn(_MONO, F.monotonically_increasing_id())
    keys = [split_col] if within is None else [within, split_col]
    sizes = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.min(_MONO).alias("_first"))
    before = (Window.partitionBy(within) if within else Window).orderBy(split_col).rowsBetween(Window.unboundedPreceding, -1)
    # Three numbers per part of the input, whose place is known by its hash.
    offsets = F.broadcast(sizes.select(
        F.xxhash64(split_col).alias("_split"), "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    ))
    position = F.col("_offset") + F.col(_MONO) - F.col("_first") + 1
    return tagged.withColumn("_split", F.xxhash64(split_col)).join(offsets, "_split").withColumn(
        id_col, position.cast("bigint") if long_ids else _checked_int(position, id_col)
    ).drop("_split", "_first", "_offset", _MONO, split_col)


def number_by_order(df: DataFrame, order_cols: list[Column | str], id_col: str, start: int = 0) -> DataFrame:
    """Add ``id_col`` = ``start`` + 1-based position of each row in ``order_cols`` order.

    The order should be total (end it with a unique column) so ids are repeatable.
    The sorted, tagged rows are checkpointed into the session's checkpoint directory.
    """
    checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order_cols).select(
        "*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_MONO)
    )
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_part_rows"))
    # One row per partition of the sorted data: bounded by the shuffle partition count.
    offsets = F.broadcast(_running_offsets(sizes, _PART, "_part_rows", "_part_offset"))
    local = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    position = F.lit(start) + F.col("_part_offset") + local + F.lit(1)
    return (
        tagged.join(offsets, _PART)
        .withColumn(id_col, _checked_int(position, id_col))
        .drop(_PART, _MONO, "_part_offset")
    )


def number_by_key(df: DataFrame, key: str, id_col: str, tie_breakers: list[str]) -> DataFrame:
    """Ids in ascending ``key`` order (binary, i.e. code-point order; nulls last),
    rows with equal keys in ``tie_breakers`` order."""
    order = [F.col(key).asc_nulls_last()] + [F.col(c).asc() for c in tie_breakers]
    return number_by_order(df, order, id_col)
