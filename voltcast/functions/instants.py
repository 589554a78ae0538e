"""Parsing of delivered timestamp text into UTC instants.

Accepted layouts (after trimming spaces):

* ``YYYY-MM-DDTHH:MM:SSZ``      UTC
* ``YYYY-MM-DD HH:MM:SS``       UTC, no zone written
* ``YYYY-MM-DDTHH:MM:SS+HH:MM`` or ``-HH:MM``: local time with its offset; the
  offset is subtracted to get UTC.

Everything else, including impossible calendar dates or clock times, is invalid.
All work is done by JVM expressions, so parsing stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: All accepted layouts; only those with an offset have ``OFFSET_LENGTH`` characters or more.
LAYOUT_PATTERN = r"^\d{4}-\d{2}-\d{2}(?: \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(?:Z|[+-]\d{2}:\d{2}))$"
OFFSET_LENGTH = 25
#: Largest offset accepted, in hours (the ISO-8601 / java.time range).
MAX_OFFSET_HOURS = 18


def offset_seconds(text: Column) -> Column:
    """Signed UTC offset in seconds of a trimmed text in an accepted layout; 0 for UTC forms, null when out of range."""
    sign = F.when(F.substring(text, 20, 1) == "+", F.lit(1)).otherwise(F.lit(-1))
    hh = F.substring(text, 21, 2).cast("int")
    mm = F.substring(text, 24, 2).cast("int")
    offset = F.when((hh <= MAX_OFFSET_HOURS) & (mm <= 59), sign * (hh * 3600 + mm * 60))
    return F.when(F.length(text) < OFFSET_LENGTH, F.lit(0)).otherwise(offset)


def wall_clock(text: Column) -> Column:
    """The date and clock time of a text in an accepted layout as a timestamp, null when impossible."""
    body = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8))
    return body.try_cast("timestamp")


def parse_instant(raw: Column) -> tuple[Column, Column]:
    """Return ``(instant, reject_reason)`` for a raw timestamp text column.

    ``instant`` is a UTC TIMESTAMP or null; ``reject_reason`` is null for valid text,
    else one of ``missing``, ``empty``, ``bad_layout``, ``bad_offset``, ``impossible_time``.
    The session clock must be UTC (see :func:`voltcast.session.ensure_utc`).
    """
    text = F.trim(raw)
    off = offset_seconds(text)
    wall = wall_clock(text)
    # The layout is looked at once for each use, and most texts are UTC, whose clock time is the instant.
    instant = F.when(text.rlike(LAYOUT_PATTERN), F.when(F.length(text) < OFFSET_LENGTH, wall)
                     .otherwise(F.timestamp_seconds(F.unix_seconds(wall) - off)))
    reason = (
        F.when(raw.isNull(), F.lit("missing"))
        .when(text == "", F.lit("empty"))
        .when(~text.rlike(LAYOUT_PATTERN), F.lit("bad_layout"))
        .when(off.isNull(), F.lit("bad_offset"))
        .when(wall.isNull(), F.lit("impossible_time"))
    )
    return instant, reason
