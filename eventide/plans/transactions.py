"""Keyed state and reports on the transaction stream: running totals, deduplication, validation, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import tuple_line
from eventide.functions.time import DAY_MS, HOUR_MS, window_start
from eventide.operators.custom import Combine, running_apply
from eventide.operators.keyed import Fold, first_per_key, previous_row, running_fold, running_reduce
from eventide.operators.quarantine import with_reason
from eventide.operators.scan import Running, running
from eventide.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from eventide.operators.topk import top_k
from eventide.operators.keyed import deviations
from eventide.plans.common import LOCAL_DAY, keyed, transactions

# UTC+8 is 8 hours ahead of UTC.
UTC8_OFFSET_MS = 8 * HOUR_MS
# Dedup horizon: a copy arriving within this many ms of an earlier copy is a redelivery.
REDELIVERY_HORIZON_MS = 600_000
# Validation: account keys are 'AC' and 12 digits; an event more than a day before its arrival is stale.
ACCOUNT_KEY_PATTERN = r"^AC[0-9]{12}\z"
STALE_AFTER_MS = 86_400_000


def _amount_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that carry state: a key and an amount (others neither emit nor change state)."""
    return keyed(transactions(spark, base_dir)).where(F.col("amount").isNotNull())


def running_reduce_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account running reduce in arrival order: each later amount adds itself plus one."""
    out = running_reduce(_amount_rows(spark, base_dir), keys=["account_key"], value="amount", step=1)
    return out.select("seq", "account_key", "amount", "running")


RUNNING_REDUCE_TOTALS_SQL = """
SELECT seq, account_key, amount,
       CAST(sum(amount) OVER w + count(*) OVER w - 1 AS BIGINT) AS running
FROM txn_events WHERE account_key IS NOT NULL AND amount IS NOT NULL
WINDOW w AS (PARTITION BY account_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_sum_per_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running balance per account: the running reduce with step 0."""
    out = running_reduce(_amount_rows(spark, base_dir), keys=["account_key"], value="amount", step=0)
    return out.select("seq", "account_key", "running")


RUNNING_SUM_PER_ACCOUNT_SQL = """
SELECT seq, account_key,
       CAST(sum(amount) OVER (PARTITION BY account_key ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running
FROM txn_events WHERE account_key IS NOT NULL AND amount IS NOT NULL
"""


def keyed_running_max(spark: SparkSession, base_dir: str, fold: Fold | Combine | None = None) -> DataFrame:
    """Largest single amount so far per account, or what the caller's ``fold`` makes of the amounts so far.

    ``fold`` is a built-in :class:`Fold` or any associative function of two NumPy arrays.
    """
    fold, rows = fold or Fold.max("amount"), _amount_rows(spark, base_dir)
    if isinstance(fold, Fold):
        out = running_fold(rows, fold, keys=["account_key"], out="running_max")
    else:
        out = running_apply(rows, fold, keys=["account_key"], value="amount", out="running_max")
    return out.select("seq", "account_key", F.col("running_max").cast("int").alias("running_max"))


KEYED_RUNNING_MAX_SQL = """
SELECT seq, account_key,
       max(amount) OVER (PARTITION BY account_key ORDER BY seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_max
FROM txn_events WHERE account_key IS NOT NULL AND amount IS NOT NULL
"""


def previous_txn_per_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transaction beside its account's previous one (read from state before it is overwritten)."""
    rows = keyed(transactions(spark, base_dir))
    out = previous_row(rows, keys=["account_key"], columns=["seq", "amount", "arrival_ms"])
    return out.select("seq", "account_key", "prev_seq", "prev_amount",
                      (F.col("arrival_ms") - F.col("prev_arrival_ms")).alias("gap_ms"))


PREVIOUS_TXN_PER_ACCOUNT_SQL = """
SELECT seq, account_key, lag(seq) OVER w AS prev_seq, lag(amount) OVER w AS prev_amount,
       arrival_ms - lag(arrival_ms) OVER w AS gap_ms
FROM txn_events WHERE account_key IS NOT NULL
WINDOW w AS (PARTITION BY account_key ORDER BY seq)
"""


def txn_first_seen_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Redeliveries removed: the first arrival (smallest seq) of each txn_id, all columns unchanged."""
    txn = transactions(spark, base_dir)
    return first_per_key(txn, keys=["txn_id"], order="seq").select(*txn.columns)


TXN_FIRST_SEEN_DEDUP_SQL = """
SELECT * FROM txn_events QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY seq) = 1
"""


def txn_dedup_recent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop copies arriving within ten minutes of an earlier copy of the same txn_id; later copies pass again."""
    txn = transactions(spark, base_dir)
    scanned = running(txn, keys=["txn_id"], order=["seq"],
                      outputs={"_last_arrival": Running("max", F.col("arrival_ms"))}, inclusive=False)
    kept = scanned.where(F.col("_last_arrival").isNull()
                         | (F.col("_last_arrival") < F.col("arrival_ms") - F.lit(REDELIVERY_HORIZON_MS)))
    return kept.select("seq", "txn_id", "account_key", "amount", "arrival_ms")


TXN_DEDUP_RECENT_SQL = """
WITH m AS (
  SELECT *, max(arrival_ms) OVER (PARTITION BY txn_id ORDER BY seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_arrival
  FROM txn_events)
SELECT seq, txn_id, account_key, amount, arrival_ms FROM m
WHERE prev_arrival IS NULL OR prev_arrival < arrival_ms - 600000
"""


def txn_validation(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing check of a transaction, null when it is clean."""
    key, amount = F.col("account_key"), F.col("amount")
    return with_reason(df, [
        ("null_account", key.isNull()),
        ("bad_account", ~key.rlike(ACCOUNT_KEY_PATTERN)),
        ("null_amount", amount.isNull()),
        ("future_event", F.col("event_ms") > F.col("arrival_ms")),
        ("stale_event", F.col("arrival_ms") - F.col("event_ms") > F.lit(STALE_AFTER_MS)),
    ])


def txn_validation_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transaction's seq with the reason it is quarantined, or null when clean."""
    return txn_validation(transactions(spark, base_dir)).select("seq", "reason")


TXN_VALIDATION_QUARANTINE_SQL = """
SELECT seq, CASE
  WHEN account_key IS NULL THEN 'null_account'
  WHEN NOT regexp_full_match(account_key, 'AC[0-9]{12}') THEN 'bad_account'
  WHEN amount IS NULL THEN 'null_amount'
  WHEN event_ms > arrival_ms THEN 'future_event'
  WHEN arrival_ms - event_ms > 86400000 THEN 'stale_event' END AS reason
FROM txn_events
"""


def tuple_text_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transaction as a tuple line ``(account,amount)``; write it with :func:`eventide.sources.text.write_lines`."""
    txn = transactions(spark, base_dir)
    return txn.select("seq", tuple_line("account_key", "amount").alias("line"))


TUPLE_TEXT_EXPORT_SQL = """
SELECT seq, '(' || coalesce(account_key, 'null') || ',' || coalesce(CAST(amount AS VARCHAR), 'null') || ')' AS line
FROM txn_events
"""


def account_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per account: rows, distinct transactions, net of first arrivals, event-time span."""
    txn = keyed(transactions(spark, base_dir))
    # Two-level aggregate: per (account, txn_id) first, so the distinct count and the first-arrival amount need
    # no per-account buffer, and a hot account is spread over the first level.
    per_txn = txn.groupBy("account_key", "txn_id").agg(
        F.count(F.lit(1)).alias("c"), F.min_by("amount", "seq").alias("first_amount"),
        F.min("event_ms").alias("mn"), F.max("event_ms").alias("mx"))
    return per_txn.groupBy("account_key").agg(
        F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_txn"),
        F.sum(F.col("first_amount").cast("long")).alias("net"),
        F.min("mn").alias("first_event_ms"), F.max("mx").alias("last_event_ms"))


ACCOUNT_ACTIVITY_SUMMARY_SQL = """
WITH t AS (SELECT * FROM txn_events WHERE account_key IS NOT NULL),
f AS (SELECT account_key, amount FROM t
      QUALIFY row_number() OVER (PARTITION BY account_key, txn_id ORDER BY seq) = 1),
a AS (SELECT account_key, count(*) AS n_rows, count(DISTINCT txn_id) AS n_txn, min(event_ms) AS first_event_ms,
             max(event_ms) AS last_event_ms FROM t GROUP BY 1),
b AS (SELECT account_key, CAST(sum(amount) AS BIGINT) AS net FROM f GROUP BY 1)
SELECT a.account_key, n_rows, n_txn, net, first_event_ms, last_event_ms FROM a JOIN b USING (account_key)
"""


def hourly_channel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions and their total per normalized channel and event hour."""
    txn = transactions(spark, base_dir)
    norm = F.lower(F.regexp_replace(F.col("channel"), r"^\s+|\s+$", ""))
    return (txn.withColumn("channel_norm", norm).withColumn("hour_start", window_start("event_ms", HOUR_MS))
            .groupBy("channel_norm", "hour_start")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast("long")).alias("total")))


HOURLY_CHANNEL_COUNTS_SQL = """
SELECT lower(trim(channel)) AS channel_norm, event_ms - event_ms % 3600000 AS hour_start, count(*) AS n,
       CAST(sum(amount) AS BIGINT) AS total
FROM txn_events GROUP BY 1, 2
"""


def redelivery_rate_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC+8 arrival day: rows, rows that repeat an earlier txn_id, and the rate.

    Redeliveries per day = rows per day minus first arrivals per day; both sides are map-side-combined
    aggregates, so a txn_id with a huge number of copies never gathers in one task and no join is needed.
    """
    txn = transactions(spark, base_dir)
    rows = (txn.withColumn("day_start", window_start("arrival_ms", **LOCAL_DAY))
            .groupBy("day_start").agg(F.count(F.lit(1)).alias("n")))
    firsts = (txn.groupBy("txn_id").agg(F.min_by("arrival_ms", "seq").alias("first_arrival"))
              .withColumn("day_start", window_start("first_arrival", **LOCAL_DAY))
              .groupBy("day_start").agg(F.count(F.lit(1)).alias("n_first")))
    out = rows.join(firsts, "day_start", "left")
    out = out.withColumn("n_redelivered", F.col("n") - F.coalesce(F.col("n_first"), F.lit(0)))
    return out.select("day_start", "n", "n_redelivered", (F.col("n_redelivered") / F.col("n")).alias("rate"))


REDELIVERY_RATE_DAILY_SQL = """
WITH m AS (SELECT arrival_ms - (arrival_ms - 57600000) % 86400000 AS day_start,
                  row_number() OVER (PARTITION BY txn_id ORDER BY seq) > 1 AS again FROM txn_events)
SELECT day_start, count(*) AS n, count(*) FILTER (WHERE again) AS n_redelivered,
       CAST(count(*) FILTER (WHERE again) AS DOUBLE) / count(*) AS rate
FROM m GROUP BY 1
"""


def top_accounts_daily(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the largest total amount per UTC+8 event day (ties by account key)."""
    rows = _amount_rows(spark, base_dir).withColumn("window_start", window_start("event_ms", **LOCAL_DAY))
    totals = rows.groupBy("window_start", "account_key").agg(F.sum(F.col("amount").cast("long")).alias("total"))
    ranked = top_k(totals, groups=["window_start"], order=[F.col("total").desc(), F.col("account_key").asc()],
                   k=k, salt_on="account_key")
    return ranked.select("window_start", F.col("rank").cast("int").alias("rank"), "account_key", "total")


TOP_ACCOUNTS_DAILY_SQL = """
WITH t AS (SELECT event_ms - (event_ms - 57600000) % 86400000 AS window_start, account_key,
                  CAST(sum(amount) AS BIGINT) AS total
           FROM txn_events WHERE account_key IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2)
SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY total DESC, account_key) AS INTEGER)
       AS rank, account_key, total
FROM t QUALIFY rank <= 10
"""


def heavy_hitter_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts carrying at least 1% of all keyed transactions, from bounded-memory summaries in one pass."""
    return heavy_hitters(transactions(spark, base_dir), key="account_key", share=0.01, error=0.001)


def approx_distinct_accounts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct active accounts per UTC+8 event day (HyperLogLog sketches, bounded state)."""
    rows = keyed(transactions(spark, base_dir)).withColumn("window_start", window_start("event_ms", **LOCAL_DAY))
    return approx_distinct(rows, keys=["window_start"], value="account_key", out="n_accounts_est")


def approx_amount_quantiles_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per UTC+8 event day, from mergeable sketches."""
    rows = (transactions(spark, base_dir).where(F.col("amount").isNotNull())
            .withColumn("window_start", window_start("event_ms", **LOCAL_DAY)))
    out = approx_quantiles(rows, keys=["window_start"], value=F.col("amount").cast("long"),
                           probs={"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return out.select("window_start", "n", "p50", "p90", "p99")


def approx_arrival_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate arrival-delay quantiles per stored channel, to size watermark delays."""
    rows = transactions(spark, base_dir).withColumn("delay_ms", F.col("arrival_ms") - F.col("event_ms"))
    out = approx_quantiles(rows, keys=["channel"], value="delay_ms",
                           probs={"p50": 0.5, "p99": 0.99, "p999": 0.999})
    return out.select("channel", "n", "p50", "p99", "p999")


# Anomaly model: a transaction is unusual for its account when it lies more than this many standard deviations
# from the mean of that account's earlier amounts, once at least MIN_HISTORY earlier amounts are known.
ANOMALY_Z = 4.0
ANOMALY_MIN_HISTORY = 20


def amount_anomaly_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts for transactions far from their account's learned normal amount.

    The model for each account is the running mean and standard deviation of its earlier amounts in arrival order
    (count, sum and sum of squares as distributed running aggregates), so every score only uses the past, and the
    model keeps learning as transactions arrive. Rows with too little history are not scored. Where all earlier amounts
    were equal, any other amount is infinitely far from them.
    """
    rows = _amount_rows(spark, base_dir)
    # Sums of whole numbers are exact, so scores don't depend on how the scan was split.
    a = F.col("amount").cast("decimal(10,0)")
    scanned = running(rows, keys=["account_key"], order=["seq"], inclusive=False, outputs={
        "n_prior": Running("count", a), "_s": Running("sum", a), "_ss": Running("sum", a * a)})
    n = F.col("n_prior").cast("decimal(19,0)")
    spread = (n * F.col("_ss") - F.col("_s") * F.col("_s")).cast("double")
    scored = (scanned.withColumn("mean_prior", F.try_divide(F.col("_s").cast("double"), F.col("n_prior")))
              .withColumn("std_prior", F.try_divide(F.sqrt(spread), F.col("n_prior")))
              .withColumn("z", deviations(F.col("amount"), F.col("mean_prior"), F.col("std_prior"))))
    alerts = scored.where((F.col("n_prior") >= ANOMALY_MIN_HISTORY) & (F.abs(F.col("z")) > ANOMALY_Z))
    return alerts.select("seq", "account_key", "amount", "n_prior", "mean_prior", "std_prior", "z")


def write_validated(spark: SparkSession, base_dir: str, clean_path: str, quarantine_path: str) -> None:
    """Clean transactions onward to ``clean_path``; failing ones with their reason to ``quarantine_path``."""
    from eventide.operators.quarantine import split

    checked = txn_validation(transactions(spark, base_dir))
    clean, quarantined = split(checked)
    clean.write.mode("errorifexists").parquet(clean_path)
    quarantined.write.mode("errorifexists").parquet(quarantine_path)


def export_tuple_lines(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write every transaction as a ``(account,amount)`` text line to the folder ``path``."""
    from eventide.sources.text import write_lines

    write_lines(tuple_text_export(spark, base_dir), path, "line")


def daily_account_sketches(spark: SparkSession, base_dir: str) -> DataFrame:
    """One HyperLogLog sketch of active accounts per UTC+8 event day, to store and merge later."""
    from eventide.operators.sketches import distinct_sketch

    rows = keyed(transactions(spark, base_dir)).withColumn("window_start", window_start("event_ms", **LOCAL_DAY))
    return rows.groupBy("window_start").agg(distinct_sketch("account_key").alias("sketch"))


def monthly_active_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct active accounts per UTC+8 calendar month, merged from the daily sketches.

    The month comes from the day's local date; merging sketches needs no second pass over the transactions.
    """
    daily = daily_account_sketches(spark, base_dir)
    # window_start is midnight UTC+8 in epoch ms; shifting by 8 h gives the local calendar day, independent of the
    # session time zone.
    local_day = F.date_from_unix_date(
        F.floor((F.col("window_start") + F.lit(UTC8_OFFSET_MS)) / F.lit(DAY_MS)).cast("int"))
    months = daily.withColumn("month", F.date_format(local_day, "yyyy-MM"))
    return months.groupBy("month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("n_accounts_est"),
        F.count(F.lit(1)).alias("n_days"))
