"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_MINUTE = 60 * 1_000_000
_OFFSET = re.compile(r"^([+-])(\d{2}):(\d{2})$")


def offset_minutes(offset: str) -> int:
    """Minutes east of UTC for an offset written ``+HH:MM`` or ``-HH:MM``."""
    match = _OFFSET.match(offset)
    if not match:
        raise ValueError(f"offset must look like +05:30, got {offset!r}")
    sign = 1 if match.group(1) == "+" else -1
    return sign * (int(match.group(2)) * 60 + int(match.group(3)))


def wall_clock(ts: Column, offset: str = "+05:30") -> Column:
    """Wall-clock time (``timestamp_ntz``) of an instant at a fixed UTC offset.

    Works on the instant's epoch microseconds, so the result is the same whatever the
    session time zone is.
    """
    shift = offset_minutes(offset) * _US_PER_MINUTE
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts) + F.lit(shift), epoch)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to the start of its UTC hour (a ``timestamp``)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))
