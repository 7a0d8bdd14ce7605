"""Account-profile lookups: the current profile, as-of enrichment, broadcast name-to-age lookups and maps."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.maps import merged_map
from eventide.functions.text import joined
from eventide.functions.time import window_start
from eventide.operators.enrich import as_of_latest, latest_dimension, lookup
from eventide.operators.keyed import first_per_key, latest_per_key
from eventide.plans.common import LOCAL_DAY, keyed, transactions
from eventide.sources.tables import read_table

# Accounts are grouped into lookup blocks by the first ten characters of their key.
BLOCK_PREFIX_CHARS = 10


def profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account-profile change log."""
    return read_table(spark, base_dir, "account_profiles")


def latest_profile_per_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current profile per account from the append-only change log (last write wins, nulls included)."""
    log = keyed(profiles(spark, base_dir))
    return latest_per_key(log, keys=["account_key"], order="seq", columns=["seq", "holder_name", "age"])


LATEST_PROFILE_PER_ACCOUNT_SQL = """
SELECT account_key, seq, holder_name, age FROM account_profiles WHERE account_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_key ORDER BY seq DESC) = 1
"""


def profile_asof_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each keyed transaction with the profile version in force when it arrived (largest profile seq <= its seq)."""
    txn = keyed(transactions(spark, base_dir)).select("seq", "account_key")
    out = as_of_latest(txn, profiles(spark, base_dir), key="account_key", update_key="account_key",
                       columns=["holder_name", "age"], order_out="profile_seq")
    return out.select("seq", "account_key", "profile_seq", "holder_name", "age")


PROFILE_ASOF_ENRICH_SQL = """
SELECT t.seq, t.account_key, p.seq AS profile_seq, p.holder_name, p.age
FROM (SELECT seq, account_key FROM txn_events WHERE account_key IS NOT NULL) t
ASOF LEFT JOIN (SELECT * FROM account_profiles WHERE account_key IS NOT NULL) p
  ON t.account_key = p.account_key AND t.seq >= p.seq
"""


def profile_broadcast_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transaction looked up in the name-to-age map of current profiles, as the text ``account,age``.

    The dimension is one row per account key (a null key included, matching a null key). It is broadcast when
    adaptive execution measures it under the broadcast threshold, and joined by shuffle otherwise.
    """
    dim = latest_dimension(profiles(spark, base_dir), key="account_key", columns=["age"])
    out = lookup(transactions(spark, base_dir).select("seq", "account_key"), dim, key="account_key",
                 dim_key="account_key", columns=["age"])
    return out.select("seq", "account_key", "age", joined(["account_key", "age"]).alias("line"))


PROFILE_BROADCAST_LOOKUP_SQL = """
WITH d AS (SELECT account_key, age FROM account_profiles
           QUALIFY row_number() OVER (PARTITION BY account_key ORDER BY seq DESC) = 1)
SELECT t.seq, t.account_key, d.age,
       coalesce(t.account_key, 'null') || ',' || coalesce(CAST(d.age AS VARCHAR), 'null') AS line
FROM txn_events t LEFT JOIN d ON t.account_key IS NOT DISTINCT FROM d.account_key
"""


def profile_pairs_to_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """One lookup map per account block: each current (account, age) pair merged into the block's map."""
    current = latest_profile_per_account(spark, base_dir)
    blocks = current.withColumn("block", F.substring("account_key", 1, BLOCK_PREFIX_CHARS))
    return (blocks.groupBy("block").agg(merged_map("account_key", "age").alias("ages"))
            .withColumn("n", F.size("ages").cast("long")))


def accounts_without_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transacting accounts with no profile at all, with their transaction counts (lookup misses)."""
    counts = keyed(transactions(spark, base_dir)).groupBy("account_key").agg(F.count(F.lit(1)).alias("n"))
    known = keyed(profiles(spark, base_dir)).select("account_key").distinct()
    return counts.join(known, "account_key", "left_anti")


ACCOUNTS_WITHOUT_PROFILE_SQL = """
SELECT account_key, count(*) AS n FROM txn_events
WHERE account_key IS NOT NULL
  AND account_key NOT IN (SELECT account_key FROM account_profiles WHERE account_key IS NOT NULL)
GROUP BY 1
"""


def age_band_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily totals by the holder's age band (current profile), redeliveries included.

    Transactions are first reduced to (account, day) totals, so the join with profiles moves one row per
    account-day instead of every transaction, and a hot account's rows never meet in one join task.
    """
    txn = transactions(spark, base_dir).withColumn("window_start", window_start("event_ms", **LOCAL_DAY))
    per_account_day = txn.groupBy("account_key", "window_start").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast("long")).alias("total"))
    ages = latest_dimension(keyed(profiles(spark, base_dir)), key="account_key", columns=["age"])
    joined_ = lookup(per_account_day, ages, key="account_key", dim_key="account_key", columns=["age"],
                     null_matches_null=False)
    banded = joined_.withColumn("age_band", (F.floor(F.col("age") / 10) * 10).cast("int"))
    return banded.groupBy("window_start", "age_band").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


AGE_BAND_DAILY_TOTALS_SQL = """
WITH p AS (SELECT account_key, age FROM account_profiles WHERE account_key IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY account_key ORDER BY seq DESC) = 1)
SELECT t.event_ms - (t.event_ms - 57600000) % 86400000 AS window_start,
       CAST(floor(p.age / 10) * 10 AS INTEGER) AS age_band, count(*) AS n, CAST(sum(t.amount) AS BIGINT) AS total
FROM txn_events t LEFT JOIN p ON t.account_key = p.account_key GROUP BY 1, 2
"""


def account_of(key: str) -> Column:
    """The account that a typed key names: outer ASCII spaces and the case of a-z don't matter; null if none is left."""
    return F.nullif(F.translate(F.trim(F.col(key), F.lit(" ")), ascii_lowercase, ascii_uppercase), F.lit(""))


def account_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per account named anywhere: its current holder and threshold, and its transactions.

    Spellings of a key are brought together by :func:`account_of`. Redeliveries of a transaction count once. Every table
    is reduced to a row per account before they meet.
    """
    txn = transactions(spark, base_dir).select("seq", "txn_id", account_of("account_key").alias("account_key"), "amount",
                                               "event_ms")
    log = profiles(spark, base_dir).withColumn("account_key", account_of("account_key"))
    rules = read_table(spark, base_dir, "rule_updates").withColumn("account_key", account_of("rule_key"))
    parts = [
        txn.select("account_key").distinct(),
        first_per_key(txn, keys=["txn_id"], order="seq").groupBy("account_key").agg(
            F.count(F.lit(1)).alias("n_txn"), F.sum(F.col("amount").cast("long")).alias("net"),
            F.max("event_ms").alias("last_event_ms")),
        latest_per_key(keyed(log), keys=["account_key"], columns=["holder_name", "age"]),
        latest_per_key(keyed(rules), keys=["account_key"], columns=["threshold"]),
    ]
    found = keyed(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts))
    # At most one part has a value for an account's column.
    return found.groupBy("account_key").agg(
        F.max("holder_name").alias("holder_name"), F.max("age").alias("age"), F.max("threshold").alias("threshold"),
        F.coalesce(F.max("n_txn"), F.lit(0)).alias("n_txn"), F.max("net").alias("net"),
        F.max("last_event_ms").alias("last_event_ms"))


ACCOUNT_OVERVIEW_SQL = """
WITH lower_upper AS (SELECT 'abcdefghijklmnopqrstuvwxyz' AS l, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS u),
t AS (SELECT *, nullif(translate(trim(account_key, ' '), l, u), '') AS k FROM txn_events, lower_upper),
p AS (SELECT *, nullif(translate(trim(account_key, ' '), l, u), '') AS k FROM account_profiles, lower_upper),
r AS (SELECT *, nullif(translate(trim(rule_key, ' '), l, u), '') AS k FROM rule_updates, lower_upper),
a AS (SELECT k FROM t UNION SELECT k FROM p UNION SELECT k FROM r),
n AS (SELECT k, count(*) AS n_txn, CAST(sum(amount) AS BIGINT) AS net, max(event_ms) AS last_event_ms
      FROM (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY seq) = 1) GROUP BY 1)
SELECT a.k AS account_key, holder_name, age, threshold, coalesce(n_txn, 0) AS n_txn, net, last_event_ms
FROM a LEFT JOIN n ON a.k = n.k
LEFT JOIN (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY k ORDER BY seq DESC) = 1) q ON a.k = q.k
LEFT JOIN (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY k ORDER BY seq DESC) = 1) s ON a.k = s.k
WHERE a.k IS NOT NULL
"""
