"""Distinct counts per web-map tile at every zoom level, from one small row per tile.

Tiles of the finest zoom are numbered so that the tiles inside any coarser one follow each
other. Of the tiles that one member (a user, say) reaches, each one is compared with the
member's previous one: it is the member's first in all coarser tiles that the two don't
share. Counting these firsts by tile and depth says how many members each tile of each
zoom has, and only these counts are passed on to the coarser tiles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Where the square web map ends.
MOST_LATITUDE = 85.0511287


def _spread(c: Column) -> Column:
    """The low 16 bits of a number with a zero between each two."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        c = c.bitwiseOR(F.shiftleft(c, shift)).bitwiseAND(F.lit(mask))
    return c


def _gathered(c: Column) -> Column:
    """The way back from ``_spread``."""
    c = c.bitwiseAND(F.lit(0x55555555))
    for shift, mask in ((1, 0x33333333), (2, 0x0F0F0F0F), (4, 0x00FF00FF), (8, 0x0000FFFF)):
        c = c.bitwiseOR(F.shiftright(c, shift)).bitwiseAND(F.lit(mask))
    return c


def tile_number(lat: str, lon: str, zoom: int) -> Column:
    """Number of the tile that holds a point, at up to zoom 15."""
    size = 1 << zoom
    angle = F.radians(F.greatest(F.least(F.col(lat), F.lit(MOST_LATITUDE)), F.lit(-MOST_LATITUDE)))
    x = F.least(F.floor(size * (F.col(lon) + 180) / 360), F.lit(size - 1)).cast("long")
    y = F.floor(size * (1 - F.log(F.tan(angle) + 1 / F.cos(angle)) / math.pi) / 2).cast("long")
    return _spread(x).bitwiseOR(F.shiftleft(_spread(y), 1))


def members_per_tile(rows: DataFrame, member: str, zooms: int, name: str) -> DataFrame:
    """``zoom, tile, <name>``: distinct values of ``member`` in each tile of the zooms 0 to
    ``zooms``, for ``rows`` with a column ``tile`` of that finest zoom."""
    last = F.lag("tile").over(Window.partitionBy(member).orderBy("tile"))
    differs = F.length(F.bin(F.col("tile").bitwiseXOR(last)))
    firsts = rows.select(member, "tile").distinct().select("tile", F.coalesce(zooms + 1 - F.ceil(differs / 2), F.lit(0)).cast("int").alias("from_zoom"))
    counts = firsts.groupBy("tile", "from_zoom").agg(F.count(F.lit(1)).alias("n"))
    coarser = counts.select("tile", "n", F.explode(F.sequence("from_zoom", F.lit(zooms))).alias("zoom"))
    up = F.expr(f"shiftright(tile, 2 * ({zooms} - zoom))")
    return coarser.groupBy("zoom", up.alias("tile")).agg(F.sum("n").alias(name))


def tile_column(tile: str = "tile") -> Column:
    return _gathered(F.col(tile)).cast("int")


def tile_row(tile: str = "tile") -> Column:
    """Rows are counted from the north."""
    return _gathered(F.shiftright(F.col(tile), 1)).cast("int")
