"""Time parsing and calendar arithmetic as Spark column expressions.

Check-in times arrive as text ``y-M-d H:m:s`` in UTC with a separate offset in
minutes; post times arrive as epoch milliseconds with an offset in seconds.
Everything stays in ``TIMESTAMP_NTZ`` (wall-clock, no zone) so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A four-digit year, then one- or two-digit month, day, hour, minute and second,
# one space between date and time, and nothing else.
CHECKIN_TIME_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"

# English day names, Monday first (weekday 0) to Sunday (weekday 6).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_checkin_time(text) -> Column:
    """Strictly parse ``y-M-d H:m:s`` into TIMESTAMP_NTZ; null for anything else.

    One pattern match guards the shape. The text is then parsed as an instant
    with an explicit ``+0000`` offset (the strict parser rejects month 13,
    30 February, hour 24 and second 60 by returning null), and its epoch
    seconds become a wall-clock value, so neither the session time zone nor
    its daylight-saving gaps can shift the result.
    """
    s = _col(text)
    instant = F.try_to_timestamp(F.concat(s, F.lit(" +0000")), F.lit("yyyy-M-d H:m:s Z"))
    wall = F.timestamp_add("SECOND", F.unix_seconds(instant), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.when(s.rlike(CHECKIN_TIME_PATTERN), wall)


def add_minutes(ts, minutes) -> Column:
    """Wall-clock time shifted by a signed number of minutes."""
    return F.timestamp_add("MINUTE", _col(minutes), _col(ts))


def local_epoch_ms(epoch_ms, offset_s) -> Column:
    """Local wall-clock milliseconds: epoch milliseconds plus an offset in seconds."""
    return _col(epoch_ms) + F.lit(1000) * _col(offset_s).cast("long")


def epoch_day(ms, unit: str = "ms") -> Column:
    """Whole days since 1970-01-01, rounding down (also for negative values).

    ``unit="s"`` treats the value as seconds, for inputs recorded that way.
    """
    per_day = MS_PER_DAY if unit == "ms" else 86_400
    return F.floor(_col(ms) / F.lit(per_day)).cast("long")


def weekday_of_epoch(ms, unit: str = "ms") -> Column:
    """Weekday Monday=0..Sunday=6 of an epoch value; 1970-01-01 was a Thursday (3)."""
    return F.pmod(epoch_day(ms, unit) + F.lit(3), F.lit(7)).cast("int")


def weekday_name(weekday) -> Column:
    """English day name of a Monday-first weekday number."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    wd = _col(weekday)
    return F.when(wd.isNotNull(), F.element_at(names, wd + F.lit(1)))


def local_date_of_ms(ms) -> Column:
    """Calendar date of a wall-clock millisecond value."""
    return F.date_from_unix_date(epoch_day(ms).cast("int"))


def local_hour_of_ms(ms) -> Column:
    """Hour of day (0-23) of a wall-clock millisecond value."""
    return F.floor(F.pmod(_col(ms), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")


def ms_to_ntz(ms) -> Column:
    """Wall-clock TIMESTAMP_NTZ of a millisecond value, independent of the session zone."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def ntz_epoch_seconds(ts) -> Column:
    """Seconds since 1970-01-01 of a TIMESTAMP_NTZ value, independent of the session zone."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts))
