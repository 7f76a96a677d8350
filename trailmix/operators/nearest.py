"""Exact nearest-city join without a Cartesian product.

Every point gets the one city at the least great-circle distance, with no
distance cap. Ties (distances within ``1e-9`` relative of the least) go to the
lowest ``city_id``.

How it works. Points and cities are placed on the unit sphere in 3-D, where
chord order equals great-circle order, and space is cut into cubes. Each cube
that the sphere passes lists the cities that are nearest to some position in it:
a city is left out when another one is nearer to every position of the cube. The
cubes are halved where lists are long, so a list holds a few cities in dense
areas and far out at sea alike. All cubes of a region have one size; a point looks
up its region's size, then its cube, and compares itself with the cities listed.

The lists depend on the gazetteer alone. They are built by region on all
executors, written once, and broadcast for a gazetteer of moderate size, so the
(large) point side is not shuffled. Above the size limit points are shuffled once, by
cube, to lists that hold the cities' names too; adaptive execution then splits cubes
made hot by dense areas.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmix.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector
from trailmix.operators.cities import valid_cities
from trailmix.session import write_table

# Distances within this relative margin of the least one count as ties.
TIE_RELATIVE = 1e-9

# Above this many cities the lists of cities are not broadcast.
DEFAULT_BROADCAST_LIMIT = 60_000

OUTPUT_COLUMNS = ["city_id", "city_name", "country_code", "country_name", "dist_km"]

# A cube of level n is 2**-n wide. Lists are built apart for each cube of a top level,
# at most 2; regions are no smaller than level 6, which bounds their number.
LAST_TOP_LEVEL, LAST_REGION_LEVEL, LAST_LEVEL = 2, 6, 16
# Cubes are halved until a city shares its list with no more than this many on average.
LIST_LENGTH = 4

_CITY = "city_id long, lat double, lon double, cos double, x double, y double, z double"
_CORNERS = np.array([(a, b, c) for a in (0, 1) for b in (0, 1) for c in (0, 1)])


def _cube_key(level, i, j, k):
    """One number per cube; works on columns and arrays alike."""
    width = 1 << (LAST_LEVEL + 2)
    return ((level * width + i) * width + j) * width + k


def _cube_at(level: Column) -> Column:
    """The cube of ``level`` that holds the current point."""
    return _cube_key(level.cast("long"), *[F.floor((F.col(a) + 1.0) * F.pow(F.lit(2.0), level)) for a in ("_px", "_py", "_pz")])


def _on_sphere(cubes: np.ndarray, level: int) -> np.ndarray:
    """Whether the unit sphere passes each cube."""
    low = cubes * 2.0**-level - 1
    high = low + 2.0**-level
    near = np.maximum(np.maximum(low, -high), 0)
    far = np.maximum(np.abs(low), np.abs(high))
    return ((near**2).sum(1) <= 1 + 1e-9) & ((far**2).sum(1) >= 1 - 1e-9)


def _contenders(cubes: np.ndarray, level: int, cube: np.ndarray, city: np.ndarray, at: np.ndarray, tie: float) -> np.ndarray:
    """Which pairs of a cube and a city to keep: those where the city may be nearest, or
    tied, for a position in the cube. Pairs come sorted by cube, each cube with some.

    Cities have unit length, so a position p is nearer to a city c than to b where
    p(c - b) > 0, and the largest value in a cube lies at one of its corners.
    """
    side = 2.0**-level
    centre = (cubes + 0.5) * side - 1
    d2 = ((at[city] - centre[cube]) ** 2).sum(1)
    least = np.minimum.reduceat(d2, np.flatnonzero(np.diff(cube, prepend=-1)))
    hit = np.flatnonzero(d2 == least[cube])
    best = np.zeros(len(cubes), np.int64)
    best[cube[hit]] = city[hit]
    apart = at[city] - at[best[cube]]
    reach = np.sqrt(least[cube]) + side
    margin = 4 * (reach + tie) * (reach * TIE_RELATIVE + tie) + 1e-14
    return (centre[cube] * apart).sum(1) + side / 2 * np.abs(apart).sum(1) >= -margin


def _spread(top_level: int, tie: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Copies cities to the top cubes where they may be nearest to some position."""
    steps = np.arange(2 * 2**top_level + 1)
    cubes = np.stack(np.meshgrid(steps, steps, steps, indexing="ij"), -1).reshape(-1, 3)
    cubes = cubes[_on_sphere(cubes, top_level)]

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cities in batches:
            for start in range(0, len(cities), 2000):
                some = cities.iloc[start : start + 2000]
                cube, city = np.repeat(np.arange(len(cubes)), len(some)), np.tile(np.arange(len(some)), len(cubes))
                keep = _contenders(cubes, top_level, cube, city, some[["x", "y", "z"]].to_numpy(), tie)
                i, j, k = cubes[cube[keep]].T
                yield some.iloc[city[keep]].assign(i=i, j=j, k=k)

    return spread


def _halved(cubes: np.ndarray, level: int, cube: np.ndarray, city: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cubes of ``level`` inside those of the level above, each with its parent's cities."""
    parent = np.repeat(np.arange(len(cubes)), 8)
    inner = (2 * cubes[:, None, :] + _CORNERS).reshape(-1, 3)
    kept = _on_sphere(inner, level)
    parent, inner = parent[kept], inner[kept]
    size = np.bincount(cube, minlength=len(cubes))
    first, n = np.cumsum(size) - size, size[parent]
    places = np.arange(n.sum()) + np.repeat(first[parent] - (np.cumsum(n) - n), n)
    return inner, np.repeat(np.arange(len(inner)), n), city[places]


def _lists(top_level: int, region_level: int, last_level: int, tie: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Cuts one top cube into regions and these into cubes with short lists of cities."""

    def lists(cities: pd.DataFrame) -> pd.DataFrame:
        # Of cities at one position, the lowest id always wins.
        cities = cities.sort_values("city_id").drop_duplicates(["lat", "lon"])
        at = cities[["x", "y", "z"]].to_numpy()
        cubes, cube, city = cities[["i", "j", "k"]].to_numpy()[:1], np.zeros(len(cities), np.int64), np.arange(len(cities))
        found, allowed = [], {}
        for level in range(top_level, last_level + 1):
            if level > top_level:
                cubes, cube, city = _halved(cubes, level, cube, city)
            keep = _contenders(cubes, level, cube, city, at, tie)
            cube, city = cube[keep], city[keep]
            if level < region_level:
                continue
            regions, region = np.unique(_cube_key(region_level, *(cubes >> (level - region_level)).T), return_inverse=True)
            size = np.bincount(cube, minlength=len(cubes))
            total = np.bincount(region, size)
            if level == region_level:
                allowed = dict(zip(regions.tolist(), (4 * total + 16).tolist(), strict=True))
            # A region of few cities at nearly one position is not cut for ever.
            full = np.bincount(region) >= np.array([allowed[r] for r in regions.tolist()])
            done = ((np.bincount(region, size**2) <= LIST_LENGTH * total) | full | (level == last_level))[region]
            out = done[cube]
            listed = cities.iloc[city[out]][["city_id", "lat", "lon", "cos"]]
            keys = _cube_key(level, *cubes.T)
            found.append(listed.assign(region=regions[region[cube[out]]], level=level, cube=keys[cube[out]]))
            if done.all():
                break
            number = np.cumsum(~done) - 1
            cubes, cube, city = cubes[~done], number[cube[~out]], city[~out]
        return pd.concat(found)

    return lists


def _description() -> list[Column]:
    """What the result says of a city, and its position."""
    return [F.col("name").alias("city_name"), F.col("country_code"), F.col("country_name"), F.col("lat").alias("_clat"), F.col("lon").alias("_clon")]


def city_lists(valid: DataFrame, region_level: int, last_level: int, tie: float = 0.0, described: bool = False) -> DataFrame:
    """``region, level, cube, _cands``: every cube with the cities that may be nearest in it,
    with ``described`` each with its rows of the gazetteer as ``_rows``."""
    x, y, z = unit_vector("lat", "lon")
    lat_r, lon_r = F.radians("lat"), F.radians("lon")
    cities_r = valid.select("city_id", lat_r.alias("lat"), lon_r.alias("lon"), F.cos(lat_r).alias("cos"), x.alias("x"), y.alias("y"), z.alias("z"))
    top_level = min(max(region_level - 2, 0), LAST_TOP_LEVEL)
    copies = cities_r.mapInPandas(_spread(top_level, tie), _CITY + ", i long, j long, k long")
    # Small tables, but much work for each row: they are not put together into one task.
    tasks = 2 * cities_r.sparkSession.sparkContext.defaultParallelism
    pairs = copies.repartition(tasks, "i", "j", "k").groupBy("i", "j", "k").applyInPandas(
        _lists(top_level, region_level, last_level, tie), "city_id long, lat double, lon double, cos double, region long, level int, cube long"
    )
    city = ["city_id", F.col("lat").alias("_lat_r"), F.col("lon").alias("_lon_r"), F.col("cos").alias("_cos")]
    if described:
        pairs = pairs.join(valid.groupBy("city_id").agg(F.collect_list(F.struct(*_description())).alias("_rows")), "city_id", "left")
        city.append("_rows")
    return write_table(pairs.groupBy("region", "level", "cube").agg(F.collect_list(F.struct(*city)).alias("_cands")), "city_lists")


def _scored(cands: str):
    """Array of (distance km, city_id) for every candidate of the current row."""
    plat, plon, pcos = F.col("_plat"), F.col("_plon"), F.col("_pcos")

    def score(c):
        a = F.pow(F.sin((c["_lat_r"] - plat) / 2), 2) + c["_cos"] * pcos * F.pow(F.sin((c["_lon_r"] - plon) / 2), 2)
        a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
        d = F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))
        return F.struct(d.alias("d"), c["city_id"].alias("id"))

    return F.transform(F.col(cands), score)


def _best(scored: str, tie_km: float):
    """Struct (d, id): least distance and the lowest city_id within the tie margin.

    A fold from the least (distance, id) looks for lower ids within the margin.
    Nothing derived from the array is referenced inside a lambda, which would
    re-evaluate it for every element.
    """
    first = F.array_min(F.col(scored))
    init = F.struct(first["d"].alias("d"), first["id"].alias("id"))

    def step(acc, e):
        within = e["d"] <= acc["d"] * F.lit(1.0 + TIE_RELATIVE) + F.lit(tie_km)
        return F.struct(acc["d"].alias("d"), F.when(within & (e["id"] < acc["id"]), e["id"]).otherwise(acc["id"]).alias("id"))

    return F.aggregate(F.col(scored), init, step)


def nearest_city(
    points: DataFrame,
    cities: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
    coarse_factors: tuple[float, ...] = (0.01, 2.0),
    tie_km: float = 0.0,
) -> DataFrame:
    """Adds ``city_id, city_name, country_code, country_name, dist_km`` to ``points``.

    ``points`` may be any DataFrame with latitude and longitude columns in
    degrees; rows without a position get nulls. Only cities with a valid
    position take part. The least and greatest of ``coarse_factors`` set the width
    of the smallest cubes and of the regions as multiples of the mean city spacing.
    The factors affect speed only, never the result. Distances within ``tie_km`` of
    the least one count as ties too.
    """
    vc = valid_cities(cities)
    n_cities = vc.count()
    if n_cities == 0:
        return points.select(
            "*",
            F.lit(None).cast("long").alias("city_id"),
            F.lit(None).cast("string").alias("city_name"),
            F.lit(None).cast("string").alias("country_code"),
            F.lit(None).cast("string").alias("country_name"),
            F.lit(None).cast("double").alias("dist_km"),
        )

    small = n_cities <= broadcast_limit
    spacing = math.sqrt(4.0 * math.pi / n_cities)
    region_level = min(max(round(-math.log2(max(coarse_factors) * spacing)), 0), LAST_REGION_LEVEL)
    last_level = min(max(round(-math.log2(min(coarse_factors) * spacing)), region_level), LAST_LEVEL)
    lists = city_lists(vc, region_level, last_level, tie_km / EARTH_RADIUS_KM, described=not small)
    levels = lists.select(F.col("region").alias("_region"), F.col("level").alias("_level")).distinct()

    base_cols = points.columns
    px, py, pz = unit_vector(F.col(lat), F.col(lon))
    df = points.select(
        "*",
        F.radians(F.col(lat)).alias("_plat"),
        F.radians(F.col(lon)).alias("_plon"),
        F.cos(F.radians(F.col(lat))).alias("_pcos"),
        px.alias("_px"),
        py.alias("_py"),
        pz.alias("_pz"),
    )
    df = df.withColumn("_region", _cube_at(F.lit(region_level))).join(F.broadcast(levels), "_region", "left")
    df = df.withColumn("_cube", _cube_at(F.col("_level"))).drop("_px", "_py", "_pz", "_region", "_level")
    cubes = lists.select(F.col("cube").alias("_cube"), "_cands")
    df = df.join(F.broadcast(cubes) if small else cubes, "_cube", "left")
    df = df.withColumn("_scores", _scored("_cands"))
    df = df.withColumn("_chosen", _best("_scores", tie_km)["id"])

    found = [*base_cols, "_chosen", F.col(lat).alias("_qlat"), F.col(lon).alias("_qlon")]
    if small:
        out = df.select(*found).join(F.broadcast(vc.select(F.col("city_id").alias("_chosen"), *_description())), on="_chosen", how="left")
    else:
        chosen = F.get(F.filter("_cands", lambda c: c["city_id"] == F.col("_chosen")), F.lit(0))
        out = df.select(*found, F.inline_outer(chosen["_rows"]))
    return out.select(
        *base_cols,
        F.col("_chosen").alias("city_id"),
        "city_name",
        "country_code",
        "country_name",
        haversine_km("_qlat", "_qlon", "_clat", "_clon").alias("dist_km"),
    )


def nearest_city_brute_force(points: DataFrame, cities: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Reference implementation comparing every point with every city.

    Quadratic; meant for tests on small inputs. Points need a unique ``_pid``.
    """
    vc = valid_cities(cities).select(
        "city_id", F.col("name").alias("city_name"), "country_code", "country_name", F.col("lat").alias("_clat"), F.col("lon").alias("_clon")
    )
    pairs = points.crossJoin(vc).withColumn("_d", haversine_km(F.col(lat), F.col(lon), F.col("_clat"), F.col("_clon")))
    from pyspark.sql import Window

    w = Window.partitionBy("_pid")
    pairs = pairs.withColumn("_dmin", F.min("_d").over(w)).filter(F.col("_d") <= F.col("_dmin") * (1 + TIE_RELATIVE))
    w2 = Window.partitionBy("_pid").orderBy("city_id")
    return pairs.withColumn("_rn", F.row_number().over(w2)).filter("_rn = 1").drop("_rn", "_dmin", "_clat", "_clon").withColumnRenamed("_d", "dist_km")
