"""Session geometry: anchors, steps, distances, lengths and rankings.

A session is the set of check-ins sharing a ``session_id``; its rows are ordered
by ``utc_time`` then ``checkin_id``. Two distances are offered:

- anchor distance: the sum of great-circle distances from the session's first
  point to every later point;
- path distance: the sum of distances between consecutive points.

Sessions are heavily skewed (a single session may hold a large share of all
rows), so no step sends a whole session to one task. Rows are cut into
contiguous pieces by hour of ``utc_time`` (``time_chunk``). Per piece, a small
summary (first and last point, row count) is aggregated with map-side
combining; windows run over these summaries, whose number per session is
bounded by its time span in hours, and the anchor and the previous piece's last
point then join back to the rows on ``(session_id, piece)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmix.functions.geo import EARTH_RADIUS_KM, haversine_km
from trailmix.functions.timefmt import ntz_epoch_seconds
from trailmix.operators.checkins import time_chunk

DEFAULT_CHUNK_SECONDS = 3600


def _point():
    return F.struct(
        F.col("utc_time").alias("t"),
        F.col("checkin_id").alias("id"),
        F.col("_glat").alias("lat"),
        F.col("_glon").alias("lon"),
    )


def _piece_summaries(rows: DataFrame) -> DataFrame:
    """Per (session, piece): first and last point, with the anchor of the whole
    session and the last point of the previous piece."""
    pieces = rows.groupBy("session_id", "_chunk").agg(
        F.min(_point()).alias("_first"),
        F.max(_point()).alias("_last"),
    )
    whole = Window.partitionBy("session_id")
    ordered = Window.partitionBy("session_id").orderBy("_chunk")
    return pieces.select(
        "session_id",
        "_chunk",
        F.min("_first").over(whole).alias("_anchor"),
        F.lag("_last").over(ordered).alias("_prev_last"),
    )


def session_geometry(
    rows: DataFrame,
    path: bool = True,
    lat: str = "lat",
    lon: str = "lon",
    radius: float = EARTH_RADIUS_KM,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Each row with its session's anchor and, with ``path=True``, its previous row.

    Adds ``anchor_lat, anchor_lon, km_from_anchor`` and, for paths, ``step_km``
    and ``step_s`` (null on a session's first row). ``lat``/``lon`` name the
    coordinate columns; passing them swapped reproduces a computation that read
    the axes the other way round.
    """
    base = rows.columns
    work = rows.withColumn("_chunk", time_chunk("utc_time", chunk_seconds))
    work = work.withColumn("_glat", F.col(lat)).withColumn("_glon", F.col(lon))
    pieces = _piece_summaries(work)
    joined = work.join(pieces, on=["session_id", "_chunk"], how="inner")
    out = joined.withColumn("anchor_lat", F.col("_anchor.lat")).withColumn("anchor_lon", F.col("_anchor.lon"))
    out = out.withColumn("km_from_anchor", haversine_km("_glat", "_glon", "anchor_lat", "anchor_lon", radius))
    cols = [*base, "anchor_lat", "anchor_lon", "km_from_anchor"]
    if path:
        # Rows tied on (utc_time, checkin_id) are taken in position order, the
        # same order as the piece summaries' structs, so results are reproducible.
        w = Window.partitionBy("session_id", "_chunk").orderBy("utc_time", "checkin_id", "_glat", "_glon")
        prev = F.lag(_point()).over(w)
        out = out.withColumn("_prev", F.coalesce(prev, F.col("_prev_last")))
        out = out.withColumn("step_km", haversine_km("_prev.lat", "_prev.lon", "_glat", "_glon", radius))
        out = out.withColumn("step_s", (ntz_epoch_seconds("utc_time") - ntz_epoch_seconds("_prev.t")).cast("long"))
        cols += ["step_km", "step_s"]
    return out.select(*cols)


def session_stats(
    rows: DataFrame,
    path: bool = False,
    lat: str = "lat",
    lon: str = "lon",
    radius: float = EARTH_RADIUS_KM,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """One row per session: ``session_id, user_id`` (smallest), ``n_checkins``,
    ``anchor_km``, ``path_km`` (with ``path=True``), ``first_utc, last_utc``,
    and ``first_local, last_local`` when rows carry ``local_time``."""
    geo = session_geometry(rows, path=path, lat=lat, lon=lon, radius=radius, chunk_seconds=chunk_seconds)
    has_local = "local_time" in rows.columns
    aggs = [
        F.min("user_id").alias("user_id"),
        F.count(F.lit(1)).alias("n_checkins"),
        F.coalesce(F.sum("km_from_anchor"), F.lit(0.0)).alias("anchor_km"),
        F.min("utc_time").alias("first_utc"),
        F.max("utc_time").alias("last_utc"),
    ]
    if path:
        aggs.append(F.coalesce(F.sum("step_km"), F.lit(0.0)).alias("path_km"))
    if has_local:
        order_key = F.struct("utc_time", "checkin_id", "local_time")
        aggs += [F.min(order_key).alias("_fl"), F.max(order_key).alias("_ll")]
    out = geo.groupBy("session_id").agg(*aggs)
    if has_local:
        out = out.withColumn("first_local", F.col("_fl.local_time")).withColumn("last_local", F.col("_ll.local_time")).drop("_fl", "_ll")
    return out


def session_lengths(rows: DataFrame) -> DataFrame:
    """``session_id, user_id`` (smallest), ``n_checkins`` (rows, repeats included)."""
    return rows.groupBy("session_id").agg(F.min("user_id").alias("user_id"), F.count(F.lit(1)).alias("n_checkins"))


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Sessions per length with the natural log of that count; empty bins are absent."""
    return (
        lengths.groupBy("n_checkins")
        .agg(F.count(F.lit(1)).alias("n_sessions"))
        .withColumn("log_sessions", F.log(F.col("n_sessions").cast("double")))
    )


def top_k(stats: DataFrame, distance: str, k: int = 100, min_km: float = 50.0, extra: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` sessions of greatest ``distance`` among those of at least ``min_km``,
    ranked by distance descending, then ``session_id``; adds ``session_rank``.

    Uses a top-k without a global sort (each task keeps its best ``k``).
    """
    order = [F.col(distance).desc(), F.col("session_id").asc()]
    best = stats.filter(F.col(distance) >= F.lit(min_km)).orderBy(*order).limit(k)
    ranked = best.withColumn("session_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("session_rank", "session_id", *extra, "n_checkins", F.col(distance).alias("distance_km"))


def session_members(rows: DataFrame) -> DataFrame:
    """Each session's rows gathered into one list ordered by (utc_time, checkin_id)."""
    member = F.struct("utc_time", "checkin_id", "local_time", "lat", "lon", "category", "subcategory")
    grouped = rows.groupBy("session_id").agg(F.count(F.lit(1)).alias("n_checkins"), F.sort_array(F.collect_list(member)).alias("_m"))
    members = F.transform(
        "_m",
        lambda m: F.struct(
            m["checkin_id"].alias("checkin_id"),
            m["utc_time"].alias("utc_time"),
            m["local_time"].alias("local_time"),
            m["lat"].alias("lat"),
            m["lon"].alias("lon"),
            m["category"].alias("category"),
            m["subcategory"].alias("subcategory"),
        ),
    )
    return grouped.select("session_id", "n_checkins", members.alias("members"))
