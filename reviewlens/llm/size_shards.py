"""Range-partition records into shards of nearly equal bytes.

Records are ordered by a key: the digest of their text, then their id. Equal texts so stand side
by side and mostly share a shard. A boundary can fall between copies of one text, as the id makes
keys distinct; so a text copied more often than one shard can hold divides too. Shard boundaries
are chosen in two steps:

1. A sample of keys, drawn with chances in proportion to record size, gives quantile splitters;
   the exact bytes between each two of them are then summed.
2. A range in which a shard would grow overfull is subdivided with splitters sampled from inside
   it, summed exactly again, and the shard ends at the splitter nearest to its fair share.

The records are then dealt out by Spark's own range partitioning, which splits a shard over as
many tasks as its size needs, and written in shard order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.storage import stored

SPLITTERS = 64
SAMPLE_PER_SPLITTER = 100


def shard_records(
    records: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``records`` with ``shard`` (0 to ``shards`` - 1), ``slot`` (gapless from 0 within the
    shard) and ``size`` (UTF-8 bytes of the text plus 1; a null text has none).

    Every record is kept, repeated rows and null ids included. Input columns named like an added
    one are replaced. Sizes of shards differ by well under one percent unless single records are
    larger than that. An empty table gives no rows.
    """
    records = records.drop("shard", "slot", "size")
    keyed = records.select(
        "*",
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
        _key(id_col, text_col).alias("_key"),
    )
    bounds = shard_bounds(keyed.select("_key", "size"), shards)
    ordered = (
        keyed.withColumn("shard", _range_of(F.col("_key"), bounds))
        .repartitionByRange("_key")
        .sortWithinPartitions("_key")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_place", F.monotonically_increasing_id())
        .drop("_key")
    )
    written = stored(ordered, "shards")
    pieces = written.groupBy("shard", "_part").agg(
        F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each shard and write task.
    starts = pieces.select(
        "shard", "_part", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")
    )
    return (
        written.join(F.broadcast(starts), ["shard", "_part"])
        .withColumn("slot", F.col("_before") + F.col("_place") - F.col("_first"))
        .drop("_part", "_place", "_first", "_before")
    )


def shard_bounds(keyed: DataFrame, shards: int) -> list[str]:
    """The first key of every shard but the first, from rows of ``_key`` and ``size``."""
    keyed = stored(keyed, "shard_keys")
    total = keyed.agg(F.sum("size")).first()[0] or 0
    ranges = _measured(keyed, total)
    goals = [total * k / shards for k in range(1, shards)]
    bounds = []
    for goal in goals:
        low, high, start = next(
            ((a, b, s) for a, b, s, size in ranges if s <= goal <= s + size), (None, None, 0)
        )
        inside = keyed
        if low is not None:
            inside = inside.where(F.col("_key") >= low)
        if high is not None:
            inside = inside.where(F.col("_key") < high)
        inner = _measured(inside, inside.agg(F.sum("size")).first()[0] or 0)
        ends = [(abs(start + s + size - goal), b) for _, b, s, size in inner if b is not None]
        ends += [(abs(start - goal), low)] if low is not None else []
        ends += [(abs(start + inner[-1][2] + inner[-1][3] - goal), high)] if high is not None and inner else []
        if ends:
            bounds.append(min(ends)[1])
    return sorted(bounds)


def _measured(keyed: DataFrame, total: int) -> list[tuple[str | None, str | None, int, int]]:
    """Ranges between sampled splitters: first key, end key, bytes before the range, its bytes."""
    wanted = SPLITTERS * SAMPLE_PER_SPLITTER
    chance = F.col("size") * wanted / F.lit(max(total, 1))
    # The draw depends on the key alone, so a repeated task draws the same sample.
    draw = F.pmod(F.xxhash64("_key", F.lit(total)), F.lit(1 << 30)) / F.lit(1 << 30)
    sample = keyed.where(draw < chance).select("_key")
    quantile = F.ntile(SPLITTERS).over(Window.orderBy("_key"))
    splitters = [
        r[0]
        for r in sample.select("_key", quantile.alias("q"))
        .groupBy("q").agg(F.min("_key").alias("first")).where("q > 1")
        .select("first").distinct().orderBy("first").collect()
    ]
    sums = dict(
        keyed.groupBy(_range_of(F.col("_key"), splitters).alias("r")).agg(F.sum("size")).collect()
    )
    out, before = [], 0
    for r, (low, high) in enumerate(zip([None, *splitters], [*splitters, None], strict=True)):
        out.append((low, high, before, sums.get(r, 0)))
        before += sums.get(r, 0)
    return out


def _range_of(key: Column, splitters: list[str]) -> Column:
    """How many of the splitters, at most a few dozen, are not above the key."""
    if not splitters:
        return F.lit(0)
    return F.size(F.filter(F.lit(splitters), lambda s: s <= key))


def _key(id_col: str, text_col: str) -> Column:
    text = F.lpad(F.hex(F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))), 16, "0")
    return F.concat(text, F.lpad(F.hex(F.xxhash64(F.col(id_col))), 16, "0"))
