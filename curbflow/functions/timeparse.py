"""Parsing of creation times and the calendar parts derived from them.

All derived parts are computed from epoch arithmetic, so they do not depend on the
session time zone: an hour bucket is a UTC hour and a date is a UTC date.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, space or T, hh:mm:ss, optional fraction, optional Z or +00:00.
ISO_UTC_PATTERN = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|\+00:00)?$"

PEAK_HOURS = (8, 9, 10, 17, 18, 19, 20)


def parse_utc_timestamp(col: Column | str) -> Column:
    """Text -> UTC timestamp; anything that is not an ISO date-time, or is an impossible date, gives null."""
    c = F.col(col) if isinstance(col, str) else col

    def parsed(text: Column) -> Column:
        zoned = F.when(text.endswith("Z") | text.endswith("+00:00"), text).otherwise(F.concat(text, F.lit("+00:00")))
        return zoned.try_cast("timestamp")

    # The pattern allows a line end, which few texts have.
    without_line_end = F.rtrim(c, F.lit("\r\n\u0085\u2028\u2029"))
    return F.when(c.rlike(ISO_UTC_PATTERN), F.coalesce(parsed(c), parsed(without_line_end)))


def utc_hour_bucket(ts: Column) -> Column:
    """Timestamp truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def iso_week(d: Column) -> Column:
    """ISO-8601 week number of a date."""
    return F.weekofyear(d)


def iso_year(d: Column) -> Column:
    """ISO-8601 week-numbering year of a date: the year of the Thursday of its week."""
    thursday = F.date_add(d, (F.lit(3) - ((F.dayofweek(d) + 5) % 7)).cast("int"))
    return F.year(thursday)


def peak_flag(hour: Column) -> Column:
    return F.when(hour.isin(*PEAK_HOURS), F.lit(1)).otherwise(F.lit(0))


def hour_sin(hour: Column) -> Column:
    return F.sin(F.lit(2 * math.pi) * hour / F.lit(24.0))


def hour_cos(hour: Column) -> Column:
    return F.cos(F.lit(2 * math.pi) * hour / F.lit(24.0))
