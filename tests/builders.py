"""Small invented inputs built in the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmix.sources.schemas import CHECKINS_RAW, CITIES, POSTS, WORD_LIST


def checkins(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (checkin_id, user_id, session_id, utc_time, tz_offset_min, lat, lon[, category, subcategory])."""
    full = [tuple(r) + (None,) * (9 - len(r)) for r in rows]
    return spark.createDataFrame(full, CHECKINS_RAW)


def session_points(spark: SparkSession, session: str, points: list[tuple[float, float]], start_minute: int = 0) -> list[tuple]:
    """Check-in rows of one session, one minute apart, in the given order."""
    out = []
    for i, (la, lo) in enumerate(points):
        m = start_minute + i
        out.append((sum(map(ord, session)) * 1000 + i, 1, session, f"2012-05-01 10:{m // 60:02d}:{m % 60:02d}", 0, float(la), float(lo)))
    return out


def cities(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (city_id, name, lat, lon, country_code[, country_name, type])."""
    full = [tuple(r) + (None,) * (7 - len(r)) for r in rows]
    return spark.createDataFrame(full, CITIES)


def words(spark: SparkSession, entries: list[str]) -> DataFrame:
    return spark.createDataFrame([(i + 1, w) for i, w in enumerate(entries)], WORD_LIST)


def posts(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.name for f in POSTS.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], POSTS)
