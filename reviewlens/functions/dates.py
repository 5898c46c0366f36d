"""Lenient and strict parsing of date and timestamp text.

Lenient parsing returns null for any text that does not match the whole pattern or names
an impossible day (``2016-02-30``); it never fails a job. Strict parsing raises on such
text, as ``to_date`` / ``to_timestamp`` do under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def lenient_date(col: str | Column, fmt: str = DATE_FORMAT) -> Column:
    """Date named by the whole text under ``fmt``, else null."""
    return F.try_to_date(F.col(col) if isinstance(col, str) else col, fmt)


def lenient_timestamp(col: str | Column, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Timestamp (session time zone) named by the whole text under ``fmt``, else null."""
    return F.try_to_timestamp(F.col(col) if isinstance(col, str) else col, F.lit(fmt))


def parse_date(df: DataFrame, column: str, fmt: str = DATE_FORMAT, strict: bool = False) -> DataFrame:
    """Replace a text column with a date column in place."""
    parsed = F.to_date(column, fmt) if strict else lenient_date(column, fmt)
    return df.withColumn(column, parsed)


def parse_timestamp(
    df: DataFrame, column: str, fmt: str = TIMESTAMP_FORMAT, strict: bool = False
) -> DataFrame:
    """Replace a text column with a timestamp column in place."""
    parsed = F.to_timestamp(column, fmt) if strict else lenient_timestamp(column, fmt)
    return df.withColumn(column, parsed)
