"""Calendar parts of timestamps in UTC, whatever the session time zone.

Load months, load hours and event times are defined in UTC. Spark renders
timestamps in the session time zone, so these helpers shift by the session's
offset where a calendar field is needed; with a UTC session they change
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(c: str | Column) -> Column:
    """A timestamp moved so that, in the session time zone, it reads as the
    UTC wall-clock time of the original; for extracting UTC fields."""
    return F.to_utc_timestamp(_col(c), F.current_timezone())


def utc_year_month(c: str | Column) -> Column:
    """Year times 100 plus month, in UTC, as an int (202602)."""
    wall = utc_wall_clock(c)
    return (F.year(wall) * 100 + F.month(wall)).cast("int")


def utc_hour(c: str | Column) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(c)) / F.lit(3600)) * F.lit(3600))


def parse_utc(text: str | Column, pattern: str) -> Column:
    """Parse zone-less text as a UTC time; null when it does not match."""
    local = F.try_to_timestamp(_col(text), F.lit(pattern))
    return F.from_utc_timestamp(local, F.current_timezone())
