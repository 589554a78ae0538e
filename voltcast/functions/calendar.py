"""Local (Europe/Berlin) calendar of UTC instants, as JVM column expressions.

Instants stay in UTC everywhere; only these derived columns use local wall-clock time,
so 23- and 25-hour days at the clock changes are handled by the time-zone rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltcast.session import LOCAL_TZ


def local_time(ts: str | Column = "ts") -> Column:
    """Berlin wall-clock time of a UTC instant (rendered by a UTC session clock)."""
    return F.from_utc_timestamp(F.col(ts) if isinstance(ts, str) else ts, LOCAL_TZ)


def local_date(ts: str | Column = "ts") -> Column:
    """Berlin calendar date of a UTC instant."""
    return F.to_date(local_time(ts))


def local_hour(ts: str | Column = "ts") -> Column:
    return F.hour(local_time(ts))


def local_weekday(ts: str | Column = "ts") -> Column:
    """Monday 0 .. Sunday 6."""
    return F.weekday(local_time(ts))


def local_hhmm(ts: str | Column = "ts") -> Column:
    """Berlin wall-clock time as ``HH:MM``."""
    return F.date_format(local_time(ts), "HH:mm")


def local_midnight_utc(date_col: Column) -> Column:
    """UTC instant of Berlin midnight starting a local date."""
    return F.to_utc_timestamp(F.to_timestamp(date_col), LOCAL_TZ)


def local_day_seconds(date_col: Column) -> Column:
    """Length of a Berlin local day in seconds (82 800 / 86 400 / 90 000)."""
    return (F.unix_seconds(local_midnight_utc(F.date_add(date_col, 1)))
            - F.unix_seconds(local_midnight_utc(date_col)))


def cyclic(x: Column, period: float) -> tuple[Column, Column]:
    """``(sin, cos)`` of ``2*pi*x/period``."""
    angle = F.lit(2 * math.pi) * x / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


#: DuckDB expression of the Berlin wall-clock time of a naive UTC ``ts``.
DUCK_LOCAL = "((ts AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Berlin')"
