"""Shared constants of the transaction jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import DAY_MS, UTC8_DAY_OFFSET_MS
from eventide.sources.tables import read_table

# Baseline window job: 5 s tumbling event-time windows, watermark 1 s behind the largest event time seen.
BASELINE_WINDOW_MS = 5_000
BASELINE_DELAY_MS = 1_000
# Local business day: one day starting at midnight UTC+8 (16:00 UTC).
LOCAL_DAY = dict(size_ms=DAY_MS, offset_ms=UTC8_DAY_OFFSET_MS)


def transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parsed transaction stream as a table."""
    return read_table(spark, base_dir, "txn_events")


def keyed(df: DataFrame, key: str = "account_key") -> DataFrame:
    """Rows that have a key; keys compare exactly (no trimming or case folding)."""
    return df.where(F.col(key).isNotNull())
