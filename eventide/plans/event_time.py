"""Event-time window jobs on transactions: baselines, watermarks, late rows and window aggregates.

All lateness follows one rule: in ``seq`` (arrival) order, the watermark before a row is the largest event time of
all earlier rows (any account) minus the delay, and a row whose window already ended at the watermark is late.
"""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import SECOND_MS, window_start, with_window
from eventide.operators.baseline import first_windows, split_baseline
from eventide.operators.custom import Mergeable, aggregate, window_apply
from eventide.operators.keyed import first_per_key
from eventide.operators.lateness import drop_late_rows, flag_late_rows
from eventide.operators.windows import (rows_at_window_extreme, window_count_sum, window_mean, window_median)
from eventide.plans.common import BASELINE_DELAY_MS, BASELINE_WINDOW_MS, LOCAL_DAY, keyed, transactions
from eventide.session import ensure_checkpoint_dir


def _kept_baseline_windows(txn: DataFrame, ranges_from: DataFrame | None = None) -> DataFrame:
    """Per (account, 5 s window): n kept rows and their total, late rows dropped by the 1 s watermark."""
    kept = keyed(drop_late_rows(txn, "event_ms", size_ms=BASELINE_WINDOW_MS, delay_ms=BASELINE_DELAY_MS,
                                ranges_from=ranges_from))
    return kept.groupBy("account_key", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast("long")).alias("total"))


def baseline_window_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Later windows of each account beside its first window's total (the baseline), late rows dropped."""
    windows = _kept_baseline_windows(transactions(spark, base_dir))
    return split_baseline(windows, keys=["account_key"]).select(
        "account_key", "window_start", "window_end", "n", "total", "baseline")


BASELINE_WINDOW_ALERTS_SQL = """
WITH m AS (
  SELECT *, event_ms - event_ms % 5000 AS ws,
         max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm
  FROM txn_events),
k AS (SELECT * FROM m WHERE NOT coalesce(ws + 5000 <= wm, false) AND account_key IS NOT NULL),
w AS (SELECT account_key, ws AS window_start, ws + 5000 AS window_end, count(*) AS n,
             CAST(sum(amount) AS BIGINT) AS total FROM k GROUP BY 1, 2, 3)
SELECT account_key, window_start, window_end, n, total,
       first_value(total) OVER (PARTITION BY account_key ORDER BY window_start) AS baseline
FROM w QUALIFY row_number() OVER (PARTITION BY account_key ORDER BY window_start) > 1
"""


def account_baselines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The baseline state: each account's first kept 5 s window, its row count and total."""
    windows = _kept_baseline_windows(transactions(spark, base_dir))
    firsts = first_windows(windows, keys=["account_key"])
    return firsts.select("account_key", "window_start", "n", F.col("total").alias("baseline"))


ACCOUNT_BASELINES_SQL = """
WITH m AS (
  SELECT *, event_ms - event_ms % 5000 AS ws,
         max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm
  FROM txn_events),
k AS (SELECT * FROM m WHERE NOT coalesce(ws + 5000 <= wm, false) AND account_key IS NOT NULL),
w AS (SELECT account_key, ws AS window_start, count(*) AS n, CAST(sum(amount) AS BIGINT) AS baseline
      FROM k GROUP BY 1, 2)
SELECT account_key, window_start, n, baseline FROM w
QUALIFY row_number() OVER (PARTITION BY account_key ORDER BY window_start) = 1
"""


def deduped_baseline_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The baseline job after first-seen deduplication by txn_id, so redeliveries do not inflate sums."""
    txn = transactions(spark, base_dir).select("seq", "txn_id", "account_key", "amount", "event_ms")
    deduped = first_per_key(txn, keys=["txn_id"], order="seq")
    # Range boundaries come from the raw seq column; the deduplicated rows are computed once, in the scan itself.
    windows = _kept_baseline_windows(deduped, ranges_from=txn.select("seq"))
    return split_baseline(windows, keys=["account_key"]).select(
        "account_key", "window_start", "n", "total", "baseline")


DEDUPED_BASELINE_ALERTS_SQL = """
WITH d AS (SELECT * FROM txn_events QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY seq) = 1),
m AS (
  SELECT *, event_ms - event_ms % 5000 AS ws,
         max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm
  FROM d),
k AS (SELECT * FROM m WHERE NOT coalesce(ws + 5000 <= wm, false) AND account_key IS NOT NULL),
w AS (SELECT account_key, ws AS window_start, count(*) AS n, CAST(sum(amount) AS BIGINT) AS total
      FROM k GROUP BY 1, 2)
SELECT account_key, window_start, n, total,
       first_value(total) OVER (PARTITION BY account_key ORDER BY window_start) AS baseline
FROM w QUALIFY row_number() OVER (PARTITION BY account_key ORDER BY window_start) > 1
"""


def late_row_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transaction with its 5 s window, the 1 s watermark before it, and whether it is late."""
    flagged = flag_late_rows(transactions(spark, base_dir), "event_ms", size_ms=BASELINE_WINDOW_MS,
                             delay_ms=BASELINE_DELAY_MS)
    return flagged.select("seq", "event_ms", "window_start", "watermark", "late")


LATE_ROW_FLAGS_SQL = """
WITH m AS (
  SELECT seq, event_ms, event_ms - event_ms % 5000 AS window_start,
         max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS watermark
  FROM txn_events)
SELECT seq, event_ms, window_start, watermark, coalesce(window_start + 5000 <= watermark, false) AS late FROM m
"""


def late_rows_side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """The late rows routed to a side table, with how far behind the watermark they were."""
    flagged = flag_late_rows(transactions(spark, base_dir), "event_ms", size_ms=BASELINE_WINDOW_MS,
                             delay_ms=BASELINE_DELAY_MS)
    return flagged.where(F.col("late")).select(
        "seq", "account_key", "amount", "event_ms", "watermark",
        (F.col("watermark") - F.col("event_ms")).alias("lateness_ms"))


LATE_ROWS_SIDE_OUTPUT_SQL = """
WITH m AS (
  SELECT seq, account_key, amount, event_ms, event_ms - event_ms % 5000 AS ws,
         max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS watermark
  FROM txn_events)
SELECT seq, account_key, amount, event_ms, watermark, watermark - event_ms AS lateness_ms
FROM m WHERE ws + 5000 <= watermark
"""


def late_row_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC+8 event day: rows, rows a 1 s watermark on 5 s windows would drop, and their share."""
    flagged = flag_late_rows(transactions(spark, base_dir), "event_ms", size_ms=BASELINE_WINDOW_MS,
                             delay_ms=BASELINE_DELAY_MS)
    daily = flagged.withColumn("day_start", window_start("event_ms", **LOCAL_DAY)).groupBy("day_start").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("late"), 1)).alias("n_late"))
    return daily.withColumn("late_share", F.col("n_late") / F.col("n"))


LATE_ROW_DAILY_SUMMARY_SQL = """
WITH m AS (
  SELECT event_ms, event_ms - event_ms % 5000 AS ws,
         max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm
  FROM txn_events)
SELECT event_ms - (event_ms - 57600000) % 86400000 AS day_start, count(*) AS n,
       count(*) FILTER (WHERE ws + 5000 <= wm) AS n_late,
       CAST(count(*) FILTER (WHERE ws + 5000 <= wm) AS DOUBLE) / count(*) AS late_share
FROM m GROUP BY 1
"""


def late_window_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restated live results: every 5 s account window that missed late rows, as published and complete.

    ``n_live`` and ``total_live`` leave the late rows out, ``n_full`` and ``total_full`` count them. A total is null
    where no row has an amount.
    """
    flagged = keyed(flag_late_rows(transactions(spark, base_dir), "event_ms", size_ms=BASELINE_WINDOW_MS,
                                   delay_ms=BASELINE_DELAY_MS))
    amount, on_time = F.col("amount").cast("long"), ~F.col("late")
    windows = flagged.groupBy("account_key", "window_start").agg(
        F.count(F.when(on_time, 1)).alias("n_live"), F.sum(F.when(on_time, amount)).alias("total_live"),
        F.count(F.lit(1)).alias("n_full"), F.sum(amount).alias("total_full"))
    return windows.where(F.col("n_live") < F.col("n_full"))


LATE_WINDOW_CORRECTIONS_SQL = """
WITH m AS (
  SELECT account_key, amount, event_ms - event_ms % 5000 AS window_start,
         max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm
  FROM txn_events),
f AS (SELECT *, coalesce(window_start + 5000 <= wm, false) AS late FROM m WHERE account_key IS NOT NULL)
SELECT account_key, window_start, count(*) FILTER (WHERE NOT late) AS n_live,
       CAST(sum(amount) FILTER (WHERE NOT late) AS BIGINT) AS total_live, count(*) AS n_full,
       CAST(sum(amount) AS BIGINT) AS total_full
FROM f GROUP BY 1, 2 HAVING bool_or(late)
"""


def account_local_day_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and UTC+8 day, rows kept by a zero-delay watermark (rows for a closed day are dropped)."""
    kept = keyed(drop_late_rows(transactions(spark, base_dir), "event_ms", delay_ms=0, **LOCAL_DAY))
    return kept.groupBy("account_key", "window_start", "window_end").agg(F.count(F.lit(1)).alias("n"))


ACCOUNT_LOCAL_DAY_COUNTS_SQL = """
WITH m AS (
  SELECT *, event_ms - (event_ms - 57600000) % 86400000 AS ws,
         max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM txn_events)
SELECT account_key, ws AS window_start, ws + 86400000 AS window_end, count(*) AS n
FROM m WHERE NOT coalesce(ws + 86400000 <= wm, false) AND account_key IS NOT NULL GROUP BY 1, 2, 3
"""


def event_window_count_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill: per account 5 s event-time windows over the whole table, every row counted, late or not."""
    out = window_count_sum(keyed(transactions(spark, base_dir)), keys=["account_key"], time_ms="event_ms",
                           size_ms=BASELINE_WINDOW_MS)
    return out.withColumn("total_double", F.col("total").cast("double"))


EVENT_WINDOW_COUNT_SUM_SQL = """
SELECT account_key, event_ms - event_ms % 5000 AS window_start, event_ms - event_ms % 5000 + 5000 AS window_end,
       count(*) AS n, CAST(sum(amount) AS BIGINT) AS total, CAST(sum(amount) AS DOUBLE) AS total_double
FROM txn_events WHERE account_key IS NOT NULL GROUP BY 1, 2, 3
"""


def arrival_second_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account 1 s processing-time sums, with the supplied arrival time as the clock (no row is late)."""
    out = window_count_sum(keyed(transactions(spark, base_dir)), keys=["account_key"], time_ms="arrival_ms",
                           size_ms=SECOND_MS)
    return out.select("account_key", "window_start", "window_end", "total")


ARRIVAL_SECOND_SUMS_SQL = """
SELECT account_key, arrival_ms - arrival_ms % 1000 AS window_start, arrival_ms - arrival_ms % 1000 + 1000 AS window_end,
       CAST(sum(amount) AS BIGINT) AS total
FROM txn_events WHERE account_key IS NOT NULL GROUP BY 1, 2, 3
"""


def daily_totals_after_first_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's total on every active UTC+8 day after its first, beside the first day's total."""
    days = window_count_sum(keyed(transactions(spark, base_dir)), keys=["account_key"], time_ms="event_ms",
                            **LOCAL_DAY)
    return split_baseline(days, keys=["account_key"]).select("account_key", "window_start", "n", "total",
                                                             "baseline")


DAILY_TOTALS_AFTER_FIRST_DAY_SQL = """
WITH w AS (
  SELECT account_key, event_ms - (event_ms - 57600000) % 86400000 AS window_start, count(*) AS n,
         CAST(sum(amount) AS BIGINT) AS total
  FROM txn_events WHERE account_key IS NOT NULL GROUP BY 1, 2)
SELECT account_key, window_start, n, total,
       first_value(total) OVER (PARTITION BY account_key ORDER BY window_start) AS baseline
FROM w QUALIFY row_number() OVER (PARTITION BY account_key ORDER BY window_start) > 1
"""


def window_mean_amount(spark: SparkSession, base_dir: str, by: Mergeable | None = None) -> DataFrame:
    """Mean amount per account and UTC+8 day, finished from a mergeable (count, sum) accumulator.

    ``by`` may be another mergeable aggregate; its result is the column ``result``.
    """
    rows = keyed(transactions(spark, base_dir))
    if by is not None:
        return aggregate(with_window(rows, "event_ms", **LOCAL_DAY), by, keys=["account_key", "window_start"], value="amount")
    return window_mean(rows, keys=["account_key"], time_ms="event_ms", **LOCAL_DAY).select("account_key", "window_start", "n", "mean")


WINDOW_MEAN_AMOUNT_SQL = """
SELECT account_key, event_ms - (event_ms - 57600000) % 86400000 AS window_start, count(amount) AS n,
       CASE WHEN count(amount) > 0 THEN CAST(sum(amount) AS DOUBLE) / count(amount) END AS mean
FROM txn_events WHERE account_key IS NOT NULL GROUP BY 1, 2
"""


def window_median_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median amount per account and UTC+8 day."""
    return window_median(keyed(transactions(spark, base_dir)), keys=["account_key"], time_ms="event_ms",
                         **LOCAL_DAY).select("account_key", "window_start", "median")


WINDOW_MEDIAN_AMOUNT_SQL = """
SELECT account_key, event_ms - (event_ms - 57600000) % 86400000 AS window_start,
       CAST(quantile_cont(amount, 0.5) AS DOUBLE) AS median
FROM txn_events WHERE account_key IS NOT NULL GROUP BY 1, 2
"""


def window_largest_txn(spark: SparkSession, base_dir: str, pick: Callable[[str], Column] = F.max,
                       function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]] | None = None) -> DataFrame:
    """Per account and UTC+8 day, every transaction at the day's largest amount (ties kept).

    ``pick`` may be another aggregate function, such as ``F.min`` or ``F.mode``, that names the day's amount. For what none
    can say, ``function`` gets the day's rows in batches and returns any of them, with the columns of the result; see
    :func:`eventide.operators.custom.window_apply`.
    """
    rows = keyed(transactions(spark, base_dir)).where(F.col("amount").isNotNull())
    if function is not None:
        return window_apply(rows, function, keys=["account_key"], time_ms="event_ms", **LOCAL_DAY,
                            schema="seq long, account_key string, window_start long, amount int")
    out = rows_at_window_extreme(rows, keys=["account_key"], time_ms="event_ms", value="amount", pick=pick,
                                 **LOCAL_DAY)
    return out.select("seq", "account_key", "window_start", "amount")


WINDOW_LARGEST_TXN_SQL = """
WITH t AS (SELECT seq, account_key, event_ms - (event_ms - 57600000) % 86400000 AS window_start, amount
           FROM txn_events WHERE account_key IS NOT NULL AND amount IS NOT NULL)
SELECT seq, account_key, window_start, amount FROM t
QUALIFY amount = max(amount) OVER (PARTITION BY account_key, window_start)
"""


def write_late_rows(spark: SparkSession, base_dir: str, windows_path: str, late_path: str) -> None:
    """On-time 5 s window sums to ``windows_path`` and the late rows to the side table ``late_path``.

    Both come from one flagged pass; the late side is a filter of it, so on-time results are unaffected.
    """
    ensure_checkpoint_dir(spark)
    flagged = flag_late_rows(transactions(spark, base_dir), "event_ms", size_ms=BASELINE_WINDOW_MS,
                             delay_ms=BASELINE_DELAY_MS).checkpoint()
    on_time = keyed(flagged.where(~F.col("late")))
    (on_time.groupBy("account_key", "window_start", "window_end")
     .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast("long")).alias("total"))
     .write.mode("errorifexists").parquet(windows_path))
    (flagged.where(F.col("late")).select("seq", "account_key", "amount", "event_ms", "watermark",
                                         (F.col("watermark") - F.col("event_ms")).alias("lateness_ms"))
     .write.mode("errorifexists").parquet(late_path))
