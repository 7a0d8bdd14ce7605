"""Streaming forms of the transaction jobs, built on Structured Streaming.

Stateless steps (parsing, validation, tagging) are the batch expressions applied to a stream. Event-time windows
use Spark's watermark and windowed aggregation (append mode emits each window once, when closed). Keyed state
that Spark has no built-in for (running reduce, baselines, as-of rules, previous rows, first sight) uses the
processors of :mod:`eventide.streaming.stateful`. Every query keeps its progress and state in its checkpoint, so a
stopped query resumes without repeating or losing output.
"""

from __future__ import annotations

from typing import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.operators.keyed import deviations
from eventide.operators.merge import tagged_merge
from eventide.sources.topic import POSITION, decode_utf8, parse_payloads
from eventide.streaming.stateful import (AsOfProcessor, BaselineProcessor, DedupWithinHorizonProcessor,
                                         FirstSeenProcessor, KeyedFoldProcessor, RunningMomentsProcessor,
                                         MapStateProbeProcessor, PreviousRowProcessor, RunningReduceProcessor,
                                         use_rocksdb_state)

def _columns(schema: str) -> list[str]:
    return [f.name for f in StructType.fromDDL(schema).fields]


BASELINE_OUTPUT = "account_key string, window_start long, window_end long, n long, total long, baseline long"


def with_event_time(stream: DataFrame, ms: str = "event_ms", out: str = "event_time") -> DataFrame:
    """Add ``out``: the epoch-ms column ``ms`` as a timestamp, for watermarks and windows."""
    return stream.withColumn(out, F.timestamp_millis(F.col(ms)))


def window_count_sum_stream(txn: DataFrame, *, size: str = "5 seconds", delay: str = "1 second",
                            offset: str | None = None, time_ms: str = "event_ms") -> DataFrame:
    """Per account tumbling event-time windows with a bounded-delay watermark; rows for closed windows are dropped.

    The watermark is taken over every row (null keys included) before rows without an account are skipped.
    """
    timed = with_event_time(txn, time_ms).withWatermark("event_time", delay).where(F.col("account_key").isNotNull())
    window = F.window("event_time", size, size, offset) if offset else F.window("event_time", size)
    agg = timed.groupBy("account_key", window.alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast("long")).alias("total"))
    return agg.select("account_key", F.unix_millis("w.start").alias("window_start"),
                      F.unix_millis("w.end").alias("window_end"), "n", "total")


def baseline_alerts_stream(txn: DataFrame, *, size: str = "5 seconds", delay: str = "1 second") -> DataFrame:
    """Closed windows per account; the first becomes the account's baseline (kept in state, not emitted)."""
    use_rocksdb_state(txn.sparkSession)
    windows = window_count_sum_stream(txn, size=size, delay=delay)
    cols = ["account_key", "window_start", "window_end", "n", "total", "baseline"]
    return windows.groupBy("account_key").transformWithStateInPandas(
        BaselineProcessor(columns=cols), BASELINE_OUTPUT, "Append", "None")


def deduped_baseline_stream(txn: DataFrame, *, size: str = "5 seconds", delay: str = "1 second") -> DataFrame:
    """The baseline job after removing redeliveries by txn_id (the seen ids are kept in state across restarts)."""
    use_rocksdb_state(txn.sparkSession)
    cols = ["seq", "txn_id", "account_key", "amount", "event_ms", "event_time"]
    schema = "seq long, txn_id string, account_key string, amount int, event_ms long, event_time timestamp"
    timed = with_event_time(txn).withWatermark("event_time", delay).select(*cols)
    # First sight per txn_id (smallest seq, also within a micro-batch); the event time column is handed on so the
    # window aggregate after it keeps using the watermark.
    deduped = timed.groupBy("txn_id").transformWithStateInPandas(
        FirstSeenProcessor(columns=cols), schema, "Append", "None", eventTimeColumnName="event_time")
    windows = (deduped.where(F.col("account_key").isNotNull())
               .groupBy("account_key", F.window("event_time", size).alias("w"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast("long")).alias("total"))
               .select("account_key", F.unix_millis("w.start").alias("window_start"),
                       F.unix_millis("w.end").alias("window_end"), "n", "total"))
    out_cols = ["account_key", "window_start", "window_end", "n", "total", "baseline"]
    return windows.groupBy("account_key").transformWithStateInPandas(
        BaselineProcessor(columns=out_cols), BASELINE_OUTPUT, "Append", "None")


def baseline_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The stored baselines of a running or stopped baseline query, read from its checkpoint as a table.

    Uses Spark's state data source on the stateful operator's ``baseline`` value state.
    """
    state = (spark.read.format("statestore").option("stateVarName", "baseline").load(checkpoint))
    return state.select(F.col("key.account_key").alias("account_key"),
                        F.col("value.window_start").alias("window_start"),
                        F.col("value.total").alias("baseline"))


def running_reduce_stream(txn: DataFrame, *, step: int = 1) -> DataFrame:
    """One running-reduce output per transaction, with the accumulator in per-account state."""
    use_rocksdb_state(txn.sparkSession)
    rows = txn.where(F.col("account_key").isNotNull() & F.col("amount").isNotNull())
    cols = ["seq", "account_key", "amount", "running"]
    return rows.groupBy("account_key").transformWithStateInPandas(
        RunningReduceProcessor(step=step, columns=cols), "seq long, account_key string, amount int, running long",
        "Append", "None")


def keyed_fold_stream(txn: DataFrame, fold: Callable = np.maximum, *, out: str = "running_max") -> DataFrame:
    """A caller-supplied vectorized fold (a NumPy ufunc) of amounts per account, emitted after every row."""
    use_rocksdb_state(txn.sparkSession)
    rows = txn.where(F.col("account_key").isNotNull() & F.col("amount").isNotNull())
    cols = ["seq", "account_key", out]
    return rows.groupBy("account_key").transformWithStateInPandas(
        KeyedFoldProcessor(fold, value="amount", out=out, columns=cols),
        f"seq long, account_key string, {out} long", "Append", "None")


def previous_txn_stream(txn: DataFrame) -> DataFrame:
    """Each transaction with its account's previous one, read from state before it is overwritten."""
    use_rocksdb_state(txn.sparkSession)
    rows = txn.where(F.col("account_key").isNotNull())
    proc = PreviousRowProcessor(order="seq", carried=["seq", "amount", "arrival_ms"],
                                carried_schema="seq long, amount int, arrival_ms long",
                                columns=["seq", "account_key", "arrival_ms", "prev_seq", "prev_amount",
                                         "prev_arrival_ms"])
    out = rows.groupBy("account_key").transformWithStateInPandas(
        proc, "seq long, account_key string, arrival_ms long, prev_seq long, prev_amount int, prev_arrival_ms long",
        "Append", "None")
    return out.select("seq", "account_key", "prev_seq", "prev_amount",
                      (F.col("arrival_ms") - F.col("prev_arrival_ms")).alias("gap_ms"))


def as_of_stream(data: DataFrame, updates: DataFrame, *, key: str, update_key: str, data_columns: list[str],
                 value_columns: list[str], order_out: str, order: str = "seq") -> DataFrame:
    """A keyed data stream connected to a stream of keyed updates: each data row gets the update in force.

    The latest update per key is kept in state (partitioned by key, so no task holds the whole map); both
    streams are merged in ``order`` within each micro-batch, updates first on ties.
    """
    use_rocksdb_state(data.sparkSession)
    dtypes = dict(updates.dtypes)
    data_types = dict(data.dtypes)
    value_schema = ", ".join(f"{c} {dtypes[c]}" for c in value_columns)
    left = data.where(F.col(key).isNotNull()).select(
        *[F.col(c) for c in data_columns], F.lit(1).alias("tag"),
        *[F.lit(None).cast(dtypes[c]).alias(c) for c in value_columns])
    right_cols = []
    for c in data_columns:
        if c == key:
            right_cols.append(F.col(update_key).alias(key))
        elif c == order:
            right_cols.append(F.col(order))
        else:
            right_cols.append(F.lit(None).cast(data_types[c]).alias(c))
    right = updates.where(F.col(update_key).isNotNull()).select(
        *right_cols, F.lit(0).alias("tag"), *[F.col(c) for c in value_columns])
    proc = AsOfProcessor(order=order, value_cols=value_columns, value_schema=value_schema, order_out=order_out,
                         columns=data_columns)
    out_schema = ", ".join([f"{c} {data_types[c]}" for c in data_columns] + [f"{order_out} bigint", value_schema])
    return left.unionByName(right).groupBy(key).transformWithStateInPandas(proc, out_schema, "Append", "None")


def rule_enrich_stream(txn: DataFrame, rules: DataFrame) -> DataFrame:
    """Transactions connected to the rule-update stream: each gets the threshold in force when it arrived."""
    return as_of_stream(txn, rules, key="account_key", update_key="rule_key",
                        data_columns=["seq", "account_key", "amount"], value_columns=["threshold"],
                        order_out="rule_seq")


def profile_enrich_stream(txn: DataFrame, profiles: DataFrame) -> DataFrame:
    """Transactions with the account profile version in force when they arrived (latest profile kept as state)."""
    out = as_of_stream(txn, profiles, key="account_key", update_key="account_key",
                       data_columns=["seq", "account_key"], value_columns=["holder_name", "age"],
                       order_out="profile_seq")
    return out.select("seq", "account_key", "profile_seq", "holder_name", "age")


def first_seen_stream(stream: DataFrame, *, key: str, order: str = "seq", schema: str) -> DataFrame:
    """The first row of every key, ever (state never expires)."""
    use_rocksdb_state(stream.sparkSession)
    cols = _columns(schema)
    return stream.groupBy(key).transformWithStateInPandas(
        FirstSeenProcessor(order=order, columns=cols), schema, "Append", "None")


def line_dedup_merge_stream(feed: DataFrame) -> DataFrame:
    """Side 1 deduplicated by first sight, merged with side 2 (repeats kept), each line tagged by its side."""
    first = first_seen_stream(feed.where(F.col("side") == 1).select("seq", "side", "line"), key="line",
                              schema="seq long, side int, line string")
    second = feed.where(F.col("side") == 2).select("seq", "side", "line")
    return tagged_merge(first, second)


def balance_probe_stream(records: DataFrame) -> DataFrame:
    """Balance records keyed by id, each probing entry "1" of its key's map state, passed on unchanged."""
    use_rocksdb_state(records.sparkSession)
    schema = ("account_balance_id string, accounting_item_code string, interbank_account string, "
              "internal_account string, balance decimal(19,2), financial_date string, gmt_modify timestamp, "
              "gmt_correct timestamp, state_hit boolean")
    cols = _columns(schema)
    return records.groupBy("account_balance_id").transformWithStateInPandas(
        MapStateProbeProcessor(entry="1", columns=cols), schema, "Append", "None")


def topic_payload_stream(messages: DataFrame) -> DataFrame:
    """Topic messages parsed into typed rows; ``payload_error`` marks the ones to quarantine."""
    return parse_payloads(messages)


def dedup_recent_stream(txn: DataFrame, horizon_ms: int = 600_000, delay: str = "1 second") -> DataFrame:
    """Drops copies of a txn_id arriving within ``horizon_ms`` of an earlier copy; state expires after the horizon.

    The watermark runs on arrival time, and an event-time timer per txn_id clears its state once the horizon has
    passed. Arrivals come in order, though rows of different batches may share an arrival millisecond; the small
    ``delay`` is a margin against such rows ever being taken as late. It only postpones state cleanup: which rows
    are kept is decided from the stored arrival times alone.
    """
    use_rocksdb_state(txn.sparkSession)
    timed = txn.withColumn("arrival_time", F.timestamp_millis("arrival_ms")).withWatermark("arrival_time", delay)
    cols = ["seq", "txn_id", "account_key", "amount", "arrival_ms"]
    return timed.groupBy("txn_id").transformWithStateInPandas(
        DedupWithinHorizonProcessor(horizon_ms, columns=cols),
        "seq long, txn_id string, account_key string, amount int, arrival_ms long", "Append", "EventTime")


def second_sums_stream(txn: DataFrame, *, clock_ms: str | None = "arrival_ms") -> DataFrame:
    """Per account 1 s processing-time sums, re-emitted with their updated value as batches arrive (update mode).

    ``clock_ms`` is a supplied arrival-time column (replayable); ``None`` uses the engine's wall clock, read once
    per micro-batch.
    """
    rows = txn.where(F.col("account_key").isNotNull())
    clock = F.timestamp_millis(F.col(clock_ms)) if clock_ms else F.current_timestamp()
    timed = rows.withColumn("clock", clock).withWatermark("clock", "0 seconds")
    agg = timed.groupBy("account_key", F.window("clock", "1 second").alias("w")).agg(
        F.sum(F.col("amount").cast("long")).alias("total"))
    return agg.select("account_key", F.unix_millis("w.start").alias("window_start"),
                      F.unix_millis("w.end").alias("window_end"), "total")


def local_day_counts_stream(messages: DataFrame) -> DataFrame:
    """Topic messages counted per account and UTC+8 day under a zero-delay watermark; each day emitted once closed."""
    usable = parse_payloads(messages, require_amount=False).where(F.col("payload_error").isNull())
    timed = with_event_time(usable).withWatermark("event_time", "0 seconds")
    agg = timed.groupBy("account_key", F.window("event_time", "1 day", "1 day", "16 hours").alias("w")).agg(
        F.count(F.lit(1)).alias("n"))
    return agg.select("account_key", F.unix_millis("w.start").alias("window_start"),
                      F.unix_millis("w.end").alias("window_end"), "n")


def replay_dedup_stream(messages: DataFrame) -> DataFrame:
    """Each topic position once, even across consumer restarts (seen positions are kept in state)."""
    return messages.dropDuplicates(POSITION).select(
        "topic", "partition", "offset", decode_utf8("key").alias("key_text"),
        decode_utf8("value").alias("value_text"), "timestamp")


def echo_stream(messages: DataFrame) -> DataFrame:
    """Every message value as UTF-8 text; write it with :func:`eventide.sources.text.write_line_stream`."""
    return messages.select("partition", "offset", decode_utf8("value").alias("value_text"))


def latest_per_key_stream(stream: DataFrame, *, key: str, order: str = "seq", columns: list[str]) -> DataFrame:
    """The current row of every key (last write wins); run in update mode to upsert changed keys each batch."""
    picked = stream.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order)).alias("_row"))
    return picked.select(key, *[F.col("_row")[c].alias(c) for c in columns])


def local_day_window_stream(txn: DataFrame) -> DataFrame:
    """Per account and UTC+8 day, rows kept by a zero-delay watermark; each day is emitted once, when closed."""
    return window_count_sum_stream(txn, size="1 day", delay="0 seconds", offset="16 hours").select(
        "account_key", "window_start", "window_end", "n")


def jdbc_append_stream(df: DataFrame, conn, table: str, checkpoint: str, trigger: dict | None = None):
    """Start a query appending every micro-batch to a relational table (at-least-once: use content ids and
    :func:`eventide.sources.jdbc.append_new` when replays must not duplicate rows)."""
    from eventide.sources.jdbc import append

    writer = (df.writeStream.foreachBatch(lambda batch, _: append(batch, conn, table))
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def topic_daily_totals_stream(messages: DataFrame) -> DataFrame:
    """Per account and UTC+8 day totals of valid, non-replayed topic messages; run in update mode.

    No rows are dropped for lateness, so a day's total keeps being updated whenever its messages arrive.
    """
    from eventide.functions.time import DAY_MS, UTC8_DAY_OFFSET_MS, window_start

    valid = parse_payloads(messages.dropDuplicates(POSITION)).where(F.col("payload_error").isNull())
    return (valid.withColumn("window_start", window_start("event_ms", DAY_MS, UTC8_DAY_OFFSET_MS))
            .groupBy("account_key", "window_start")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total")))


def upsert_batches(df: DataFrame, table_path: str, checkpoint: str, *, key: list[str],
                   trigger: dict | None = None):
    """Start an update-mode query that upserts each micro-batch's changed rows into a versioned keyed table.

    Replaying a batch after a failure writes the same rows again, so the table converges to the same content.
    """
    from eventide.sources.store import merge_into

    def merge(current: DataFrame | None, changed: DataFrame) -> DataFrame:
        if current is None:
            return changed
        return current.join(changed.select(*key), on=key, how="left_anti").unionByName(changed)

    def sink(batch: DataFrame, _: int) -> None:
        merge_into(batch.sparkSession, table_path, batch, merge)

    writer = df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).outputMode("update")
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def rule_upsert_stream(updates: DataFrame, table_path: str, checkpoint: str, *, null_key_path: str | None = None,
                       trigger: dict | None = None):
    """Start a query merging every micro-batch of rule updates into the keyed rule table (largest seq wins)."""
    from eventide.plans.rules import merge_rule_updates

    def sink(batch: DataFrame, _: int) -> None:
        merge_rule_updates(batch.sparkSession, table_path, batch, null_key_path=null_key_path)

    writer = updates.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def distinct_accounts_daily_stream(txn: DataFrame) -> DataFrame:
    """Estimated distinct active accounts per UTC+8 event day, kept as HyperLogLog registers (bounded state).

    Run in update mode: each batch re-emits the days it touched with their new estimate.
    """
    from eventide.functions.time import DAY_MS, UTC8_DAY_OFFSET_MS, window_start
    from eventide.operators.sketches import distinct_estimate

    rows = txn.where(F.col("account_key").isNotNull()).withColumn(
        "window_start", window_start("event_ms", DAY_MS, UTC8_DAY_OFFSET_MS))
    return rows.groupBy("window_start").agg(
        distinct_estimate("account_key").alias("n_accounts_est"))


def heavy_hitters_stream(txn: DataFrame, summary_path: str, checkpoint: str, *, error: float = 0.001,
                         trigger: dict | None = None):
    """Start a query keeping a Misra-Gries summary of account keys as a versioned table (at most 1/error counters).

    Each micro-batch is summarized per task, merged with the stored summary and pruned back, so state stays
    bounded whatever the stream's length. Version ``batch_id + 1`` is the summary after that batch, so a replayed
    batch is not counted twice. Read the accounts with
    :func:`eventide.operators.sketches.report_heavy_hitters` on :func:`eventide.sources.store.read_current`.
    """
    from eventide.operators.sketches import misra_gries_summaries, prune_summary
    from eventide.sources.store import read_current, versions, write_version

    capacity = int(round(1.0 / error))

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Version batch_id + 1 holds the summary after this batch; a replayed batch finds it and adds nothing.
        spark = batch.sparkSession
        if batch_id + 1 in versions(spark, summary_path):
            return
        fresh = misra_gries_summaries(batch, key="account_key", capacity=capacity)
        current = read_current(spark, summary_path)
        union = fresh if current is None else current.unionByName(fresh)
        write_version(prune_summary(union, capacity), summary_path, batch_id + 1)

    writer = txn.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def amount_anomaly_stream(txn: DataFrame, *, z: float = 4.0, min_history: int = 20) -> DataFrame:
    """Live alerts for transactions far from their account's normal amount (the model keeps learning in state).

    Each transaction is scored against the mean and standard deviation of its account's earlier amounts; it is an
    alert when at least ``min_history`` earlier amounts exist and it lies more than ``z`` deviations away.
    """
    use_rocksdb_state(txn.sparkSession)
    rows = txn.where(F.col("account_key").isNotNull() & F.col("amount").isNotNull())
    cols = ["seq", "account_key", "amount", "n_prior", "mean_prior", "std_prior"]
    scored = rows.groupBy("account_key").transformWithStateInPandas(
        RunningMomentsProcessor("amount", columns=cols),
        "seq long, account_key string, amount int, n_prior long, mean_prior double, std_prior double",
        "Append", "None")
    scored = scored.withColumn("z", deviations(F.col("amount"), F.col("mean_prior"), F.col("std_prior")))
    return scored.where((F.col("n_prior") >= min_history) & (F.abs(F.col("z")) > z)).select(
        "seq", "account_key", "amount", "n_prior", "mean_prior", "std_prior", "z")


def write_batches(df: DataFrame, path: str, checkpoint: str, *, split_on: str | None = None,
                  quarantine_path: str | None = None, output_mode: str = "append",
                  trigger: dict | None = None):
    """Start a query that writes every micro-batch as ``path/batch_id=N`` (replays overwrite the same folder).

    With ``split_on``, rows where that column is non-null go to ``quarantine_path`` instead.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        good = batch if split_on is None else batch.where(F.col(split_on).isNull())
        good.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        if split_on is not None and quarantine_path:
            batch.where(F.col(split_on).isNotNull()).write.mode("overwrite").parquet(
                f"{quarantine_path}/batch_id={batch_id}")

    writer = df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def run_to_end(df: DataFrame, path: str, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now (bounded replay) into ``path``, then stop."""
    q = write_batches(df, path, checkpoint, output_mode=output_mode, trigger={"availableNow": True})
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read what :func:`write_batches` wrote (all micro-batches)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).drop("batch_id")
