"""Geometry of a state's businesses for the bubble map."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size given to a bounding box of exactly zero area, so a one-business state still shows.
ZERO_AREA_SIZE = 0.1


def bounding_box_area(min_lat: str, max_lat: str, min_lon: str, max_lon: str) -> Column:
    """Latitude span times longitude span in square degrees; 0.0 becomes 0.1, null stays null."""
    area = (F.col(max_lat) - F.col(min_lat)) * (F.col(max_lon) - F.col(min_lon))
    return F.when(area == 0.0, F.lit(ZERO_AREA_SIZE)).otherwise(area)


def marker_label(count: str) -> Column:
    """'<count> businesses' with a plain decimal integer."""
    return F.format_string("%d businesses", F.col(count))
