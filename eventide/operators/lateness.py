"""Bounded-delay watermarks and late-row handling, defined deterministically in arrival order.

A stream's watermark before a row is the largest event time of all rows that arrived earlier, minus the allowed
delay. An event-time window closes when the watermark reaches its end, after which rows for it are late and are
dropped (the default of an event-time window job with no allowed lateness). The batch form here applies that rule
row by row in ``order``, so backfills, replays and tests give one exact answer; the live stream forms in
:mod:`eventide.streaming` move the watermark once per micro-batch instead.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import with_window
from eventide.operators.scan import Running, running


def with_watermark(df: DataFrame, event_ms: str | Column, *, order: Sequence[str | Column], delay_ms: int,
                   out: str = "watermark", **scan_options) -> DataFrame:
    """Add ``out``: max event time over all strictly earlier rows (any key) minus ``delay_ms``; null for the first."""
    ev = F.col(event_ms) if isinstance(event_ms, str) else event_ms
    scanned = running(df, keys=[], order=order, outputs={"_max_before": Running("max", ev)}, inclusive=False,
                      **scan_options)
    return scanned.withColumn(out, F.col("_max_before") - F.lit(delay_ms)).drop("_max_before")


def late_flag(window_end: str | Column = "window_end", watermark: str | Column = "watermark") -> Column:
    """True when the row's window already closed: ``window_end <= watermark`` (false before any watermark)."""
    we = F.col(window_end) if isinstance(window_end, str) else window_end
    wm = F.col(watermark) if isinstance(watermark, str) else watermark
    return F.coalesce(we <= wm, F.lit(False))


def flag_late_rows(df: DataFrame, event_ms: str, *, size_ms: int, delay_ms: int, offset_ms: int = 0,
                   order: Sequence[str | Column] = ("seq",), **scan_options) -> DataFrame:
    """Add ``window_start``, ``window_end``, ``watermark`` and ``late`` for tumbling windows on ``event_ms``.

    ``scan_options`` go to :func:`eventide.operators.scan.running` (e.g. ``ranges_from``).
    """
    windowed = with_window(df, event_ms, size_ms, offset_ms)
    marked = with_watermark(windowed, event_ms, order=order, delay_ms=delay_ms, **scan_options)
    return marked.withColumn("late", late_flag())


def drop_late_rows(df: DataFrame, event_ms: str, *, size_ms: int, delay_ms: int, offset_ms: int = 0,
                   order: Sequence[str | Column] = ("seq",), **scan_options) -> DataFrame:
    """Keep only rows whose window was still open when they arrived; adds the window bounds."""
    flagged = flag_late_rows(df, event_ms, size_ms=size_ms, delay_ms=delay_ms, offset_ms=offset_ms, order=order,
                             **scan_options)
    return flagged.where(~F.col("late")).drop("late", "watermark")
