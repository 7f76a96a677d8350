"""Spherical geometry as Spark column expressions.

All distances are great-circle distances on a sphere. The haversine term is
clamped to 1 with ``when`` (not ``least``, which would silently skip nulls and
turn a missing point into half the globe).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
EARTH_RADIUS_MILES = 3956.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_term(lat1, lon1, lat2, lon2) -> Column:
    """The haversine ``a`` of two points given in degrees, clamped to [0, 1]."""
    p1 = F.radians(_col(lat1))
    p2 = F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.when(a > 1.0, F.lit(1.0)).otherwise(a)


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance between two points in degrees; null if any input is null."""
    return F.lit(2.0 * radius) * F.asin(F.sqrt(haversine_term(lat1, lon1, lat2, lon2)))


def unit_vector(lat, lon, radius: float = 1.0) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a point on a sphere: r(cos lat cos lon, cos lat sin lon, sin lat).

    On this embedding chord length grows with great-circle distance, so the
    nearest point by chord is the nearest point on the sphere.
    """
    la = F.radians(_col(lat))
    lo = F.radians(_col(lon))
    r = F.lit(float(radius))
    return r * F.cos(la) * F.cos(lo), r * F.cos(la) * F.sin(lo), r * F.sin(la)


def chord_of_km(km: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    """Chord length on the unit sphere that spans ``km`` of great-circle distance."""
    half = km / F.lit(2.0 * radius)
    return F.lit(2.0) * F.sin(F.when(half > math.pi / 2, F.lit(math.pi / 2)).otherwise(half))


def valid_position(lat, lon) -> Column:
    """True when both coordinates are present and in range (NaN is out of range)."""
    la, lo = _col(lat), _col(lon)
    return (
        la.isNotNull()
        & lo.isNotNull()
        & la.between(-90.0, 90.0)
        & lo.between(-180.0, 180.0)
    )
