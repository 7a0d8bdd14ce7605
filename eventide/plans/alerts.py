"""Live alerts: jobs that take transactions, or raw messages, and rule updates in one stream and keep their state in a table.

Each micro-batch is handled like one more range of a long table: the state of all earlier rows is read as rows of a keyed
table, joined to the batch, and written back for the keys that changed. A job that stopped goes on from there. The
same functions run over a whole table at once, as a backfill does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import DAY_MS
from eventide.operators.enrich import as_of_latest
from eventide.operators.keyed import latest_per_key
from eventide.operators.keyed_rule import Rule, apply_rule, cool_down
from eventide.operators.lateness import drop_late_rows
from eventide.operators.scan import Running, running
from eventide.plans.common import BASELINE_DELAY_MS, BASELINE_WINDOW_MS, transactions
from eventide.plans.rules import rule_updates
from eventide.plans.topic import distinct_positions, topic_messages
from eventide.session import ensure_checkpoint_dir, scratch_path
from eventide.sources.keyed_table import KeyedTable, merge_stream
from eventide.sources.topic import parse_payloads
from eventide.streaming.replay import replay_stream, write_replay_files

# Micro-batches of a replay.
BATCHES = 4
HELD_BACK = "seq long, account_key string, amount int, threshold int, arrival_ms long, held_back long"
SUM_ALERTS = "account_key string, window_start long, total long, baseline long, threshold int, last_ms long"
REJECTED = "topic string, partition int, offset long, payload_error string"
_SUM_STATE = ("name string, clock long, latest_ms long, progress map<string, long>, baseline struct<start: long, total: long>, "
              "open array<struct<window_start: long, total: long, last_ms: long>>, "
              "rules array<struct<arrival_ms: long, seq: long, threshold: int>>")


def _replayed(rows: DataFrame, run: str, order: str, batches: int) -> DataFrame:
    """``rows`` as a stream of ``batches`` micro-batches in ascending ``order``."""
    files = write_replay_files(rows, f"{run}/input", order=order, batches=batches)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return replay_stream(rows.sparkSession, f"{run}/input", schema, files_per_batch=files)


# Alerts on single transactions, by a rule for each account.

def with_updates(txn: DataFrame, updates: DataFrame) -> DataFrame:
    """Transactions and rule updates as one stream of rows by seq, told apart by ``is_rule``."""
    return (txn.select("seq", "account_key", "amount", "arrival_ms", F.lit(None).cast("int").alias("threshold"), F.lit(False).alias("is_rule"))
            .unionByName(updates.select("seq", F.col("rule_key").alias("account_key"), F.lit(None).cast("int").alias("amount"),
                                        "arrival_ms", "threshold", F.lit(True).alias("is_rule"))))


def threshold_state(rule: Rule) -> str:
    """The schema of the table that :func:`threshold_alerts` keeps for ``rule``."""
    return f"account_key string, seq long, threshold int, state struct<{rule.state}>"


def threshold_alerts(rows: DataFrame, stored: DataFrame, rule: Rule) -> tuple[DataFrame, DataFrame]:
    """The transactions above their account's threshold for which ``rule`` emits, and the changed rows of state.

    ``rows`` come from :func:`with_updates`. The threshold in force is that of the account's latest earlier update, also if
    it is null. Rows without an account or amount never count.
    """
    spark, state = rows.sparkSession, stored.schema["state"].dataType.names
    ensure_checkpoint_dir(spark)
    updates = rows.where("is_rule and account_key is not null").select("account_key", "seq", "threshold")
    known = stored.where("seq is not null").select("account_key", "seq", "threshold")
    enriched = as_of_latest(rows.where("not is_rule and account_key is not null and amount is not null").drop("threshold", "is_rule"),
                            updates.unionByName(known), key="account_key", update_key="account_key", columns=["threshold"])
    hits = (enriched.where("amount > threshold").select("seq", "account_key", "amount", "threshold", "arrival_ms")).checkpoint()
    emitted, states = apply_rule(hits, rule, key="account_key", order="seq",
                                 states=stored.where("state is not null").select("account_key", "state.*"))
    newest = latest_per_key(updates, keys=["account_key"], order="seq", columns=["threshold", "seq"])
    changed = (newest.withColumn("updated", F.lit(True))
               .join(states.select("account_key", F.struct(*state).alias("new_state")), "account_key", "full")
               .join(stored.select("account_key", *[F.col(c).alias(f"old_{c}") for c in ("seq", "threshold", "state")]), "account_key", "left"))
    now = lambda c: F.when(F.col("updated"), F.col(c)).otherwise(F.col(f"old_{c}")).alias(c)
    return emitted, changed.select("account_key", now("seq"), now("threshold"), F.coalesce("new_state", "old_state").alias("state"))


def throttled_rule_alerts(spark: SparkSession, base_dir: str, rule: Rule | None = None, batches: int = BATCHES) -> DataFrame:
    """Transactions above their account's threshold, at most one a day for each account, found in a stream.

    ``rule`` may be another rule than that of a day's pause. Each alert tells how many were held back since the one before.
    """
    rule = rule or cool_down("arrival_ms", DAY_MS)
    run = scratch_path(spark, "throttled-alerts")
    table = KeyedTable(spark, f"{run}/state", threshold_state(rule), "account_key")
    stream = _replayed(with_updates(transactions(spark, base_dir), rule_updates(spark, base_dir)), run, "seq", batches)
    merge_stream(stream, table, f"{run}/checkpoint", lambda rows, stored: threshold_alerts(rows, stored, rule))
    return table.results(f"seq long, account_key string, amount int, threshold int, arrival_ms long, {rule.emits}")


THROTTLED_RULE_ALERTS_SQL = """
WITH RECURSIVE hits AS MATERIALIZED (
  SELECT t.seq, t.account_key, t.amount, r.threshold, t.arrival_ms,
         row_number() OVER (PARTITION BY t.account_key ORDER BY t.seq) AS n
  FROM (SELECT * FROM txn_events WHERE account_key IS NOT NULL) t
  ASOF JOIN (SELECT * FROM rule_updates WHERE rule_key IS NOT NULL) r ON t.account_key = r.rule_key AND t.seq >= r.seq
  WHERE t.amount > r.threshold),
alerts AS (
  SELECT *, CAST(0 AS BIGINT) AS held_back FROM hits WHERE n = 1
  UNION ALL
  SELECT h.*, h.n - a.n - 1 FROM alerts a, LATERAL (
    SELECT * FROM hits h WHERE h.account_key = a.account_key AND h.n > a.n AND h.arrival_ms >= a.arrival_ms + 86400000
    ORDER BY h.n LIMIT 1) h)
SELECT seq, account_key, amount, threshold, arrival_ms, held_back FROM alerts
"""


# Alerts on sums of raw messages.

def with_messages(messages: DataFrame, updates: DataFrame) -> DataFrame:
    """Raw messages and rule updates as one stream of rows by ``at_us``, when each came in."""
    message = F.struct("topic", "partition", "offset", "value", "timestamp")
    update = F.struct("rule_key", "arrival_ms", "seq", "threshold")
    return (messages.select(F.unix_micros("timestamp").alias("at_us"), message.alias("message"))
            .unionByName(updates.select((1000 * F.col("arrival_ms")).alias("at_us"), update.alias("update")), allowMissingColumns=True))


def _thresholds(windows: DataFrame, rules: DataFrame) -> DataFrame:
    """``windows`` with the threshold of the account's update with the largest seq among those until ``last_ms``."""
    value = F.struct("seq", "threshold")
    asked = windows.select(F.col("account_key"), F.col("last_ms").alias("_at"), F.lit(1).alias("_tag"), F.col("window_start").alias("_id"),
                           F.struct(*windows.columns).alias("_row"))
    known = rules.select("account_key", F.col("arrival_ms").alias("_at"), F.lit(0).alias("_tag"), F.col("seq").alias("_id"), value.alias("_rule"))
    found = running(asked.unionByName(known, allowMissingColumns=True), keys=["account_key"], order=["_at", "_tag", "_id"],
                    outputs={"_best": Running("max", F.col("_rule"))})
    return found.where("_tag = 1").select("_row.*", "_best.threshold")


def sum_alerts(rows: DataFrame, stored: DataFrame, *, end: bool = False) -> tuple[DataFrame, DataFrame]:
    """Closed windows of five seconds whose sum exceeds the account's threshold, and the changed rows of state.

    ``rows`` come from :func:`with_messages`. An account's first window is its baseline and never alerts. ``end`` closes all
    windows. Invalid messages are among the results, with an error in place of an account. A message that is read again
    is known by its partition's offset, as partitions are read in order.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    shared = stored.where("name = ''").first()
    clock, latest, progress = (shared["clock"], shared["latest_ms"], shared["progress"]) if shared else (None, None, {})
    # How far each partition was read is looked up, so that a row's work doesn't grow with the number of partitions.
    done = stored.where("name = ''").select(F.explode("progress").alias("_partition", "_done"))
    messages = rows.where("message is not null").select("message.*").withColumn("_partition", F.concat_ws("/", "topic", "partition"))
    unread = messages.join(F.broadcast(done), "_partition", "left").where(F.col("offset") > F.coalesce("_done", F.lit(-1)))
    fresh = distinct_positions(unread.drop("_partition", "_done"))
    parsed = parse_payloads(fresh).select("topic", "partition", "offset", F.unix_micros("timestamp").alias("at_us"), "account_key",
                                          "amount", "event_ms", "payload_error").checkpoint()
    reached = parsed.groupBy(F.concat_ws("/", "topic", "partition").alias("p")).agg(
        F.max("offset").alias("offset"), F.max(F.when(F.col("payload_error").isNull(), F.col("event_ms"))).alias("clock"),
        F.max("at_us").alias("at_us")).collect()
    progress = progress | {r["p"]: r["offset"] for r in reached}
    valid = parsed.where("payload_error is null")
    if clock is not None:  # as a message before all others
        valid = valid.unionByName(spark.createDataFrame([(-1, clock)], "at_us long, event_ms long"), allowMissingColumns=True)
    clock = max([r["clock"] for r in reached if r["clock"] is not None] + [clock] * (clock is not None), default=None)
    latest = max([r["at_us"] // 1000 for r in reached] + [latest] * (latest is not None), default=None)

    kept = drop_late_rows(valid, "event_ms", size_ms=BASELINE_WINDOW_MS, delay_ms=BASELINE_DELAY_MS, order=["at_us", "partition", "offset"])
    sums = kept.where("account_key is not null").select("account_key", "window_start", F.col("amount").alias("total"),
                                                        F.expr("at_us div 1000").alias("last_ms"))
    accounts = stored.where("name <> ''").withColumnRenamed("name", "account_key")
    closes = F.lit(end) | F.coalesce(F.col("window_start") + BASELINE_WINDOW_MS <= F.lit(clock) - BASELINE_DELAY_MS, F.lit(False))
    windows = (sums.unionByName(accounts.select("account_key", F.inline("open")))
               .groupBy("account_key", "window_start").agg(F.sum("total").alias("total"), F.max("last_ms").alias("last_ms"))
               .withColumn("closed", closes)).checkpoint()
    rules = (rows.where("update.rule_key is not null").select(F.col("update.rule_key").alias("account_key"), "update.arrival_ms", "update.seq", "update.threshold")
             .unionByName(accounts.select("account_key", F.inline("rules"))))

    closed = windows.where("closed").drop("closed")
    first = F.min_by(F.struct(F.col("window_start").alias("start"), "total"), "window_start")
    baselines = (accounts.where("baseline is not null").select("account_key", "baseline", F.lit(0).alias("turn"))
                 .unionByName(closed.groupBy("account_key").agg(first.alias("baseline")).withColumn("turn", F.lit(1)))
                 .groupBy("account_key").agg(F.min_by("baseline", "turn").alias("baseline")))
    later = closed.join(baselines, "account_key").where("window_start <> baseline.start").withColumn("baseline", F.col("baseline.total"))
    alerts = _thresholds(later, rules).where("total > threshold").select("account_key", "window_start", "total", "baseline", "threshold", "last_ms")
    rejected = parsed.where("payload_error is not null").select("topic", "partition", "offset", "payload_error")

    # Of an account's updates, windows to come can only ask for the best until the oldest open one, and for later ones.
    changed = windows.select("account_key").unionByName(rows.where("update.rule_key is not null").select(F.col("update.rule_key").alias("account_key"))).distinct()
    window = F.struct("window_start", "total", "last_ms")
    left = windows.where("not closed").groupBy("account_key").agg(F.collect_list(window).alias("open"), F.min("last_ms").alias("from_ms"))
    since = F.coalesce("from_ms", F.lit(latest).cast("long"), F.lit(-1))
    update, early = F.struct("arrival_ms", "seq", "threshold"), F.col("arrival_ms") <= since
    known = (rules.join(left.select("account_key", "from_ms"), "account_key", "left").groupBy("account_key")
             .agg(F.max(F.when(early, F.struct("seq", "threshold", update.alias("update"))))["update"].alias("best"),
                  F.collect_set(F.when(~early, update)).alias("later")))
    kept_rules = F.when(F.col("best").isNull(), F.col("later")).otherwise(F.concat(F.array("best"), "later"))
    state = (changed.join(baselines, "account_key", "left").join(left, "account_key", "left").join(known, "account_key", "left")
             .select(F.col("account_key").alias("name"), "baseline", "open", kept_rules.alias("rules")))
    common = spark.createDataFrame([("", clock, latest, progress)], "name string, clock long, latest_ms long, progress map<string, long>")
    return (alerts.unionByName(rejected, allowMissingColumns=True),
            common.unionByName(state, allowMissingColumns=True).select(*stored.columns))


def topic_sum_alerts(spark: SparkSession, base_dir: str, batches: int = BATCHES) -> DataFrame:
    """Accounts whose sum over five seconds exceeds their threshold, from raw messages and rule updates in a stream."""
    run = scratch_path(spark, "sum-alerts")
    table = KeyedTable(spark, f"{run}/state", _SUM_STATE, "name")
    rows = with_messages(topic_messages(spark, base_dir), rule_updates(spark, base_dir))
    stream = _replayed(rows, run, "at_us", batches)
    merge_stream(stream, table, f"{run}/checkpoint", sum_alerts)
    emitted, state = sum_alerts(rows.limit(0), table.rows(), end=True)
    table.merge("end", state, emitted=emitted)
    return table.results(f"{SUM_ALERTS}, {REJECTED}").where("account_key is not null").select("account_key", "window_start", "total", "baseline", "threshold", "last_ms")
