"""Seeded, partition-independent hash buckets for splitting rows.

A row's bucket depends only on its key text and the seed, so the same review lands on the
same side of a split however the data is partitioned or ordered, and rows sharing a key
(copies, edits, rows multiplied by joins) always fall together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_number(text: Column) -> Column:
    """First 8 hex digits of the lower-case MD5 of ``text``, as an unsigned 32-bit number."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_bucket(key: str | Column, seed: int, buckets: int, salt: str = "") -> Column:
    """``md5_prefix_number('<seed>:<salt><key>') mod buckets``."""
    key_col = F.col(key) if isinstance(key, str) else key
    return F.pmod(md5_prefix_number(F.concat(F.lit(f"{seed}:{salt}"), key_col)), F.lit(buckets))
