"""Pairs of places near each other, without all pairs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmix.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector


def places_within(places: DataFrame, key: str, value: str, max_km: float) -> DataFrame:
    """``key, near_value`` for each place and every place within ``max_km`` of it, itself
    included. ``places`` holds ``key, value, lat, lon``.

    The unit sphere lies in cubes as wide as the reach. A place is looked up in its own cube
    and has copies in the cubes around it, across poles and the date line alike.
    """
    side = max_km / EARTH_RADIUS_KM * (1 + 1e-6)  # a chord is no longer than its arc
    width = 2 * math.ceil(1 / side) + 4
    rows = places.select(key, value, "lat", "lon", *[F.floor(v / side).alias(a) for a, v in zip("xyz", unit_vector("lat", "lon"), strict=True)])
    cube = lambda x, y, z: ((x * width + y) * width + z).alias("cube")
    home = rows.select(cube(*map(F.col, "xyz")), key, "lat", "lon")
    around = rows
    for a in "xyz":
        around = around.withColumn(a, F.explode(F.sequence(F.col(a) - 1, F.col(a) + 1)))
    around = around.select(cube(*map(F.col, "xyz")), F.col(value).alias("near_value"), F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"))
    return home.join(around, "cube").filter(haversine_km("lat", "lon", "near_lat", "near_lon") <= max_km).select(key, "near_value")
