"""The city gazetteer: validation and 3-D coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmix.functions.geo import EARTH_RADIUS_KM, unit_vector, valid_position

CITY_COLUMNS = ["city_id", "name", "lat", "lon", "country_code", "country_name", "type"]


def valid_cities(cities: DataFrame) -> DataFrame:
    """Cities whose position is present and in range; all other values unchanged."""
    return cities.filter(valid_position("lat", "lon")).select(*CITY_COLUMNS)


def rejected_cities(cities: DataFrame) -> DataFrame:
    """Cities failing the position rule, with a reason."""
    reason = F.when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("no_position")).otherwise(F.lit("bad_position"))
    return cities.filter(~F.coalesce(valid_position("lat", "lon"), F.lit(False))).select(*CITY_COLUMNS, reason.alias("reason"))


def city_vectors(cities: DataFrame, radius: float = EARTH_RADIUS_KM) -> DataFrame:
    """``city_id, x, y, z`` on a sphere of the given radius, for valid cities."""
    x, y, z = unit_vector("lat", "lon", radius)
    return valid_cities(cities).select("city_id", x.alias("x"), y.alias("y"), z.alias("z"))
