"""Alert rules: the current rule table, threshold history, as-of enrichment and threshold alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import DAY_MS, window_start
from eventide.operators.enrich import as_of_latest
from eventide.operators.keyed import first_per_key, latest_per_key
from eventide.operators.scan import Running, running
from eventide.plans.common import LOCAL_DAY, keyed, transactions
from eventide.session import ensure_checkpoint_dir, scratch_path
from eventide.sources.keyed_table import KeyedTable
from eventide.sources.tables import read_table


def rule_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-account threshold updates, in arrival order by seq."""
    return read_table(spark, base_dir, "rule_updates")


def upsert_rules(target: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into a keyed rule table (rule_key, threshold, seq): the largest seq per key wins.

    Idempotent: applying the same updates again, or in several batches in seq order, gives the same table.
    Updates with a null key are not merged (see :func:`null_key_updates`).
    """
    incoming = keyed(updates, "rule_key").select("rule_key", "threshold", "seq")
    merged = incoming if target is None else target.select("rule_key", "threshold", "seq").unionByName(incoming)
    return latest_per_key(merged, keys=["rule_key"], order="seq", columns=["threshold", "seq"])


def null_key_updates(updates: DataFrame) -> DataFrame:
    """The updates set aside because they name no account."""
    return updates.where(F.col("rule_key").isNull())


def rule_table_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current rule table after upserting every rule update, one row per account."""
    return upsert_rules(None, rule_updates(spark, base_dir))


RULE_TABLE_UPSERT_SQL = """
SELECT rule_key, threshold, seq FROM rule_updates WHERE rule_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rule_key ORDER BY seq DESC) = 1
"""


def stored_rules(spark: SparkSession, path: str) -> KeyedTable:
    """The stored rule table in the folder ``path``."""
    return KeyedTable(spark, path, "rule_key string, threshold int, seq long", "rule_key", buckets=8)


def merge_rule_batch(table: KeyedTable, batch: str, updates: DataFrame) -> bool:
    """Merge a batch of updates into the stored rule table; False if this batch was merged before.

    An update replaces a stored one only if its seq is larger, so batches may come in any order. Updates without a key are
    set aside among the table's results.
    """
    return table.merge(batch, updates, combine=upsert_rules, emitted=null_key_updates(updates))


def rule_table_upsert_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored rule table after merging the updates of each UTC day in turn."""
    updates, day = rule_updates(spark, base_dir), window_start("arrival_ms", DAY_MS)
    table = stored_rules(spark, scratch_path(spark, "rule-table"))
    for row in updates.select(day.alias("day")).distinct().orderBy("day").collect():  # one row for each day
        batch = updates.where((F.col("arrival_ms") >= row["day"]) & (F.col("arrival_ms") < row["day"] + DAY_MS))
        merge_rule_batch(table, str(row["day"]), batch)
    return table.rows()


def rule_validity_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each threshold update as an interval [valid_from_seq, valid_to_seq) per account; open when still current."""
    upd = keyed(rule_updates(spark, base_dir), "rule_key")
    # The next update of the same key is a running minimum over later rows: scan in descending seq.
    scanned = running(upd, keys=["rule_key"], order=[-F.col("seq")],
                      outputs={"valid_to_seq": Running("min", F.col("seq"))}, inclusive=False)
    return scanned.select("rule_key", "threshold", F.col("seq").alias("valid_from_seq"), "valid_to_seq")


RULE_VALIDITY_INTERVALS_SQL = """
SELECT rule_key, threshold, seq AS valid_from_seq, lead(seq) OVER (PARTITION BY rule_key ORDER BY seq) AS valid_to_seq
FROM rule_updates WHERE rule_key IS NOT NULL
"""


def rule_broadcast_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each keyed transaction with the threshold in force for its account when it arrived."""
    txn = keyed(transactions(spark, base_dir)).select("seq", "account_key", "amount")
    out = as_of_latest(txn, rule_updates(spark, base_dir), key="account_key", update_key="rule_key",
                       columns=["threshold"], order_out="rule_seq")
    return out.select("seq", "account_key", "amount", "rule_seq", "threshold")


RULE_BROADCAST_ENRICH_SQL = """
SELECT t.seq, t.account_key, t.amount, r.seq AS rule_seq, r.threshold
FROM (SELECT seq, account_key, amount FROM txn_events WHERE account_key IS NOT NULL) t
ASOF LEFT JOIN (SELECT * FROM rule_updates WHERE rule_key IS NOT NULL) r
  ON t.account_key = r.rule_key AND t.seq >= r.seq
"""


def window_threshold_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts: an account's deduplicated UTC+8 daily total above the threshold in force at the day's last row."""
    txn = keyed(transactions(spark, base_dir)).select("seq", "txn_id", "account_key", "amount", "event_ms")
    txn = first_per_key(txn, keys=["txn_id"], order="seq")
    daily = (txn.withColumn("window_start", window_start("event_ms", **LOCAL_DAY))
             .groupBy("account_key", "window_start")
             .agg(F.sum(F.col("amount").cast("long")).alias("total"), F.max("seq").alias("last_seq")))
    # One row per account-day: write it once to the shared checkpoint folder, so the as-of scan's planning passes
    # and the scan itself read it instead of re-running the deduplication.
    ensure_checkpoint_dir(spark)
    daily = daily.checkpoint(eager=True)
    enriched = as_of_latest(daily, rule_updates(spark, base_dir), key="account_key", update_key="rule_key",
                            order="last_seq", columns=["threshold"])
    alerts = enriched.where(F.col("total").isNotNull() & F.col("threshold").isNotNull()
                            & (F.col("total") > F.col("threshold")))
    return alerts.select("account_key", "window_start", "total", "threshold", "last_seq")


WINDOW_THRESHOLD_ALERTS_SQL = """
WITH d AS (SELECT * FROM txn_events WHERE account_key IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY seq) = 1),
w AS (SELECT account_key, event_ms - (event_ms - 57600000) % 86400000 AS window_start,
             CAST(sum(amount) AS BIGINT) AS total, max(seq) AS last_seq FROM d GROUP BY 1, 2),
e AS (SELECT w.*, r.threshold FROM w ASOF LEFT JOIN (SELECT * FROM rule_updates WHERE rule_key IS NOT NULL) r
        ON w.account_key = r.rule_key AND w.last_seq >= r.seq)
SELECT account_key, window_start, total, threshold, last_seq FROM e
WHERE total IS NOT NULL AND threshold IS NOT NULL AND total > threshold
"""


def merge_rule_updates(spark: SparkSession, table_path: str, updates: DataFrame,
                       null_key_path: str | None = None) -> int:
    """Upsert a batch of rule updates into the keyed rule table at ``table_path``; returns the new version.

    Idempotent: merging the same updates again, or merging them in several batches in seq order, gives the same
    table. Updates without a rule key are appended to ``null_key_path`` if given.
    """
    from eventide.sources.store import merge_into

    if null_key_path:
        null_key_updates(updates).write.mode("append").parquet(null_key_path)
    return merge_into(spark, table_path, updates, upsert_rules)


def write_alerts(spark: SparkSession, base_dir: str, path: str) -> None:
    """Compute the threshold alerts and write them to the alert table at ``path``."""
    window_threshold_alerts(spark, base_dir).write.mode("errorifexists").parquet(path)


def accounts_without_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transacting accounts that no rule update ever named, with their transaction counts: alerting blind spots.

    Transactions are counted per account first (map-side combined), so the anti-join moves one row per account.
    """
    counts = keyed(transactions(spark, base_dir)).groupBy("account_key").agg(F.count(F.lit(1)).alias("n"))
    covered = keyed(rule_updates(spark, base_dir), "rule_key").select(F.col("rule_key").alias("account_key")).distinct()
    return counts.join(covered, "account_key", "left_anti")


ACCOUNTS_WITHOUT_RULES_SQL = """
SELECT account_key, count(*) AS n FROM txn_events
WHERE account_key IS NOT NULL
  AND account_key NOT IN (SELECT rule_key FROM rule_updates WHERE rule_key IS NOT NULL)
GROUP BY 1
"""
