"""The nearest businesses of every business, exactly and without comparing all pairs.

Places are points on a unit sphere inside a cube, which is halved along each axis level by level. So
neither the date line nor the poles need care. A place seeks within a distance that is certain to
hold enough businesses: the diagonal of the smallest cube around it that does. The smaller cubes
around it hold few, so only a limited number of places seek in any one cube, however many it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.config import checkpoint_dir
from reviewlens.operators.ratings import join_splitting_hot_keys

EARTH_RADIUS_M = 6_371_000
# Sides of the smallest cubes are 12 m. Distances are whole metres, so finer ones would not order more.
LEVELS = 20
HOT_SHARE = 0.001


def nearby_businesses(catalogue: DataFrame, count: int = 10) -> DataFrame:
    """``business_id, rank, nearby_business_id, distance_m``: the ``count`` nearest others, by whole
    metres along the sphere, then key.

    ``catalogue`` holds one row per business key. Businesses without valid coordinates, or with both
    0.0, neither have a list nor stand in one.
    """
    checkpoint_dir(catalogue.sparkSession)
    located = catalogue.where(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)"
    ).selectExpr("business_id", "concat_ws(' ', latitude + 0D, longitude + 0D) AS spot", "latitude", "longitude").checkpoint()
    # Of businesses at one spot, only the first few can stand in a list.
    listed = _first(located, count + 1, "business_id").checkpoint()
    spots = listed.groupBy("spot").agg(
        F.min("business_id").alias("least"), F.count(F.lit(1)).alias("n"),
        F.radians(F.first("latitude")).alias("lat"), F.radians(F.first("longitude")).alias("lon"),
    ).selectExpr("spot", "least", "n", "cos(lat) * cos(lon) AS x", "cos(lat) * sin(lon) AS y", "sin(lat) AS z").checkpoint()

    cubes = spots.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))).withColumn(
        "cube", _cube(*(_index(F.col(axis)) for axis in "xyz"))
    )
    full = cubes.groupBy("cube").agg(F.sum("n").alias("held")).where(F.col("held") > count).select("cube")
    smallest = join_splitting_hot_keys(cubes.select("spot", "level", "cube"), full, "cube", HOT_SHARE).groupBy("spot").agg(
        F.max("level").alias("level")
    )
    # A metre more, as rounding can make a place beyond the diagonal a tie.
    reach = F.when(F.col("level") > 0, F.sqrt(F.lit(3.0)) * 2 / F.pow(F.lit(2.0), "level") + 1 / EARTH_RADIUS_M).otherwise(3.0)
    seeking = spots.join(smallest, "spot", "left").withColumn("reach", reach).withColumn(
        "level", F.greatest(F.col("level") - 1, F.lit(0))
    )
    for axis in "xyz":
        ends = (_index(F.col(axis) - F.col("reach")), _index(F.col(axis) + F.col("reach")))
        seeking = seeking.withColumn(f"{axis}_index", F.explode(F.sequence(*ends)))
    seeking = seeking.select(
        _cube(*(F.col(f"{axis}_index") for axis in "xyz")).alias("cube"), "spot", "reach", *(F.col(a).alias(f"own_{a}") for a in "xyz")
    ).checkpoint()

    chord, opposite = (F.sqrt(sum((F.col(a) + sign * F.col(f"own_{a}")) ** 2 for a in "xyz")) for sign in (-1, 1))
    met = join_splitting_hot_keys(cubes.select("cube", "least", F.col("spot").alias("other"), *"xyz"), seeking, "cube", HOT_SHARE)
    near = met.where(chord <= F.col("reach")).select(
        "spot", "other", "least", F.round(2 * EARTH_RADIUS_M * F.atan2(chord, opposite)).cast("long").alias("distance_m")
    )
    nearest = _first(near, count + 1, "distance_m", "least").join(
        listed.select(F.col("spot").alias("other"), F.col("business_id").alias("nearby_business_id")), "other"
    )
    lists = _first(nearest, count + 1, "distance_m", "nearby_business_id").groupBy("spot").agg(
        F.array_sort(F.collect_list(F.struct("distance_m", "nearby_business_id"))).alias("near")
    )
    others = F.slice(F.filter("near", lambda n: n["nearby_business_id"] != F.col("business_id")), 1, count)
    return join_splitting_hot_keys(located.select("business_id", "spot"), lists, "spot", HOT_SHARE).select(
        "business_id", F.posexplode(others).alias("place", "other")
    ).selectExpr("business_id", "place + 1 AS rank", "other.nearby_business_id", "other.distance_m")


def _first(rows: DataFrame, count: int, *order: str) -> DataFrame:
    """The first rows of each spot. Every task keeps no more than these before the shuffle."""
    place = F.row_number().over(Window.partitionBy("spot").orderBy(*order))
    return rows.withColumn("_place", place).where(F.col("_place") <= count).drop("_place")


def _index(coordinate: Column) -> Column:
    """Where a coordinate lies among the cubes of the row's level along one axis."""
    cubes = F.expr("shiftleft(1L, level)")
    return F.greatest(F.lit(0), F.least(cubes - 1, F.floor((coordinate + 1) / 2 * cubes)))


def _cube(x: Column, y: Column, z: Column) -> Column:
    """One number for a cube of the row's level, unlike those of other levels."""
    cubes = F.expr("shiftleft(1L, level)")
    return ((cubes + x) * cubes + y) * cubes + z
