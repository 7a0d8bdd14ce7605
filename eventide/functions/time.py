"""Event-time arithmetic on epoch milliseconds, and strict parsing of local wall-clock text.

Everything works on ``long`` epoch milliseconds so results do not depend on the session time zone and the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
# A one-day window shifted by -8 hours starts at 16:00 UTC, which is midnight in UTC+8.
UTC8_DAY_OFFSET_MS = 16 * HOUR_MS
UTC8 = "+08:00"

# Strict text layouts for wall-clock date-times: the regular expression pins the exact shape (padding, separator,
# no trailing text) and the Spark pattern checks the calendar (no February 30, no hour 24).
DASHED_FORMAT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z", "yyyy-MM-dd HH:mm:ss")
COMPACT_FORMAT = (r"^[0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}\z", "yyyyMMdd HH:mm:ss")


def col_of(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def window_start(ms: str | Column, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the tumbling window ``[start, start + size)`` holding ``ms``, aligned to ``offset`` past epoch 0."""
    m = col_of(ms)
    return m - F.pmod(m - F.lit(offset_ms), F.lit(size_ms))


def with_window(df, ms: str | Column, size_ms: int, offset_ms: int = 0,
                start: str = "window_start", end: str = "window_end"):
    """Add the tumbling window bounds of ``ms`` as epoch-millisecond columns."""
    return df.withColumn(start, window_start(ms, size_ms, offset_ms)).withColumn(end, F.col(start) + F.lit(size_ms))


def parse_wall_time_ms(text: str | Column, formats=(DASHED_FORMAT,), zone: str = UTC8) -> Column:
    """Epoch ms of a wall-clock text read in ``zone``; null when the text is null or matches no format strictly.

    No trimming and no lenient rollover: day 32, February 30, hour 24, unpadded fields and trailing text all fail.
    """
    t = col_of(text)
    result = None
    for regex, pattern in formats:
        parsed = F.when(
            t.rlike(regex),
            F.unix_millis(F.try_to_timestamp(F.concat(t, F.lit(" " + zone)), F.lit(pattern + " XXX"))),
        )
        result = parsed if result is None else F.coalesce(result, parsed)
    return result


def millis_of_timestamp(ts: str | Column) -> Column:
    """Epoch ms of an instant (``timestamp``) column."""
    return F.unix_millis(col_of(ts))


def utc_day_start_ms_of_wall_time(ts_ntz: str | Column) -> Column:
    """Epoch ms of the UTC midnight of a wall-clock ``timestamp_ntz`` that is read as UTC."""
    return F.unix_date(F.to_date(col_of(ts_ntz))).cast("long") * F.lit(DAY_MS)
