"""Vector arithmetic on ``array<float>`` factor columns, kept JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str | Column, right: str | Column) -> Column:
    """Float dot product of two equal-length float arrays, summed left to right."""
    lcol = F.col(left) if isinstance(left, str) else left
    rcol = F.col(right) if isinstance(right, str) else right
    products = F.zip_with(lcol, rcol, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0).cast("float"), lambda acc, x: acc + x)
