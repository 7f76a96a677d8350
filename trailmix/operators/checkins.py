"""Validation, typing and de-duplication of raw check-ins.

A raw row is valid when its ``utc_time`` is a real date-time written
``y-M-d H:m:s``, its offset is present and its position is present and in
range. Valid rows get ``utc_time`` as TIMESTAMP_NTZ and ``local_time`` (UTC
plus the offset in minutes). Strings are never trimmed or re-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmix.functions.geo import valid_position
from trailmix.functions.timefmt import add_minutes, parse_checkin_time
from trailmix.sources.schemas import CHECKIN_COLUMNS

CLEAN_COLUMNS = [
    "checkin_id",
    "user_id",
    "session_id",
    "utc_time",
    "tz_offset_min",
    "local_time",
    "lat",
    "lon",
    "category",
    "subcategory",
]

# Rejection reasons, in the order the rules are checked.
REASONS = ["bad_time", "no_offset", "no_position", "bad_position"]


def with_rejection_reason(raw: DataFrame) -> DataFrame:
    """Adds ``_utc`` (parsed time) and ``reason`` (first failed rule, null when valid)."""
    utc = parse_checkin_time("utc_time")
    df = raw.withColumn("_utc", utc)
    reason = (
        F.when(F.col("_utc").isNull(), F.lit("bad_time"))
        .when(F.col("tz_offset_min").isNull(), F.lit("no_offset"))
        .when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("no_position"))
        .when(~valid_position("lat", "lon"), F.lit("bad_position"))
    )
    return df.withColumn("reason", reason)


def valid_filter() -> F.Column:
    """The validity rule as one predicate over raw columns."""
    return (
        parse_checkin_time("utc_time").isNotNull()
        & F.col("tz_offset_min").isNotNull()
        & valid_position("lat", "lon")
    )


def valid_checkins(raw: DataFrame) -> DataFrame:
    """Valid rows, typed, with local time; repeated rows are kept."""
    return (
        raw.filter(valid_filter())
        .withColumn("utc_time", parse_checkin_time("utc_time"))
        .withColumn("local_time", add_minutes("utc_time", "tz_offset_min"))
        .select(*CLEAN_COLUMNS)
    )


def clean_checkins(raw: DataFrame) -> DataFrame:
    """Valid rows with exact repeats collapsed. Rows sharing an id but differing in
    any column are all kept (they are conflicting versions, not copies)."""
    return valid_checkins(raw).dropDuplicates(CLEAN_COLUMNS)


def rejected_checkins(raw: DataFrame) -> DataFrame:
    """Rows failing validation, unchanged, each with its first failed rule."""
    return with_rejection_reason(raw).filter(F.col("reason").isNotNull()).select(*CHECKIN_COLUMNS, "reason")


def time_chunk(ts_col: str = "utc_time", seconds: int = 3600) -> F.Column:
    """A coarse, order-preserving bucket of a time column (hour by default).

    Used to split very large sessions into contiguous pieces so no single task
    holds a whole session.
    """
    from trailmix.functions.timefmt import ntz_epoch_seconds

    return F.floor(ntz_epoch_seconds(F.col(ts_col)) / F.lit(seconds)).cast("long")
