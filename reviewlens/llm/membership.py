"""A test of fixed size for whether a number may be among many: keeps most other rows out of a
shuffle. The join that follows decides exactly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACES = 1 << 24
_BUCKET_BYTES = 4096


def marked_places(keys: DataFrame, key: Column, places: int = PLACES) -> Broadcast:
    """A bit for each of ``places`` remainders (a power of two), set where some ``key`` has it: 2 MB for
    any number of keys. With very many keys most bits are set, and the test lets most rows pass."""
    bits = np.zeros(places // 8, np.uint8)
    # At most 2 MB in all. One job fetches them, where a local iterator would take one per partition.
    for row in _bitmaps(keys, _place(key, places)).collect():
        start = (row.bucket - 1) * _BUCKET_BYTES
        bits[start : start + _BUCKET_BYTES] = np.frombuffer(row.bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bits)


def _place(key: Column, places: int) -> Column:
    return F.pmod(key, F.lit(places)) + 1


def _bitmaps(keys: DataFrame, place: Column) -> DataFrame:
    """``bucket, bits``: the marked places, 32,768 to a row."""
    return keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    )


def may_be_among(marked: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys that certainly weren't marked."""
    place = keys & (8 * len(marked) - 1)
    return (marked[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def among(keys: DataFrame, key: str) -> Column:
    """A condition on rows with the same column: false only if their ``key`` is certainly not in
    ``keys``."""
    marked = marked_places(keys, F.xxhash64(key))

    @F.pandas_udf("boolean")
    def likely(hashes: pd.Series) -> pd.Series:
        return pd.Series(may_be_among(marked.value, hashes.to_numpy()))

    return likely(F.xxhash64(key))


def without(rows: DataFrame, going: DataFrame, key: str) -> DataFrame:
    """``rows`` but for those whose ``key`` is in ``going``, a table with that one column.

    Only rows that may have to go are shuffled. The test is a join with the bitmaps, so no row leaves
    the JVM.
    """
    place = _place(F.xxhash64(key), PLACES)
    marked = _bitmaps(going, place).select(F.col("bucket").alias("_bucket"), F.col("bits").alias("_bits"))
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(position, 3) + 1).cast("int"), F.lit(1))), 16, 10)
    may_go = F.coalesce(F.getbit(byte.cast("long"), (position % 8).cast("int")) == 1, F.lit(False))
    tested = rows.join(F.broadcast(marked), F.bitmap_bucket_number(place) == F.col("_bucket"), "left")
    stay = tested.where(~may_go).select(rows.columns)
    return stay.union(tested.where(may_go).join(going, key, "left_anti").select(rows.columns))
