"""Places on the earth: distances, and pairs of near places without comparing all with all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0
#: No two places are further apart than half the way around.
FARTHEST_KM = 20016.0


def located(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Whether a place has coordinates that can be right; null coordinates cannot."""
    return F.coalesce(F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180), F.lit(False))


def distance_km(latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str) -> Column:
    """Great-circle distance in kilometres, to the metre."""
    a, b = F.radians(latitude_a), F.radians(latitude_b)
    across = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(
        F.sin((F.radians(longitude_b) - F.radians(longitude_a)) / 2), 2
    )
    return F.round(2 * EARTH_KM * F.asin(F.sqrt(F.least(across, F.lit(1.0)))), 3)


def _cell(km: float) -> list[Column]:
    """The cube with edges of ``km`` in which a place lies, seen from the middle of the earth."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    flat = F.cos(latitude)
    return [F.floor(x * EARTH_KM / km) for x in (flat * F.cos(longitude), flat * F.sin(longitude), F.sin(latitude))]


def near_pairs(places: DataFrame, others: DataFrame, km: float) -> DataFrame:
    """``id``, ``other_id`` and ``distance_km`` of all pairs at most ``km`` apart.

    Both frames hold ``id``, ``latitude`` and ``longitude``.  The straight line
    between two places is never longer than the way over ground, so places that
    near lie in the same cube or in cubes that touch: the join is by cube.
    """
    steps = F.array(*(F.lit(step) for step in (-1, 0, 1)))
    cube = ["x", "y", "z"]
    here = places.where(located()).select("id", "latitude", "longitude", *(c.alias(n) for c, n in zip(_cell(km), cube)))
    there = others.where(located()).select(
        F.col("id").alias("other_id"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
        *(c.alias(n) for c, n in zip(_cell(km), cube)),
    )
    for axis in cube:
        there = there.withColumn("_step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
    away = distance_km("latitude", "longitude", "_lat", "_lon")
    return here.join(there, cube).select("id", "other_id", away.alias("distance_km")).where(F.col("distance_km") <= km)


def place_blocks(places: DataFrame, km: float, most: int) -> DataFrame:
    """``id`` and ``block`` of all located places: a block holds up to ``most`` places of one cube with edges of ``km``."""
    cube = F.concat_ws("/", *_cell(km))
    number = F.row_number().over(Window.partitionBy("cube").orderBy("id")) - 1
    cubes = places.where(located()).select("id", cube.alias("cube"))
    return cubes.select("id", F.concat_ws("/", "cube", F.floor(number / most)).alias("block"))
