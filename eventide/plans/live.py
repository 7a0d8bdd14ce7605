"""Live (micro-batch) forms of the jobs, run over a bounded replay of the tables in arrival order.

A replay writes a table as consecutive ``seq`` ranges, one micro-batch each, and runs the streaming job over it to
completion. For the keyed-state jobs the stream's output equals the batch job's exactly: each micro-batch goes through the
batch job's operators together with the stored state of its keys. The window job differs by design (see
:func:`micro_batch_late_drop`).
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.functions.time import DAY_MS, SECOND_MS
from eventide.operators.keyed import latest_per_key, previous_row, running_reduce
from eventide.operators.merge import tagged_merge
from eventide.operators.scan import Running, running
from eventide.operators.windows import window_count_sum
from eventide.plans.transactions import REDELIVERY_HORIZON_MS
from eventide.session import ensure_checkpoint_dir, scratch_path
from eventide.sources.keyed_table import KeyedTable, merge_stream
from eventide.sources.tables import SCHEMAS, read_table
from eventide.streaming import jobs
from eventide.streaming.first_sight import first_sights
from eventide.streaming.replay import replay_stream, sentinel_row, write_replay_files

WINDOW_OUTPUT = "account_key string, window_start long, window_end long, n long, total long"
DEFAULT_BATCHES = 4


def replay_through(spark: SparkSession, base_dir: str, table: str, job: Callable[[DataFrame], DataFrame],
                   purpose: str, batches: int = DEFAULT_BATCHES, close_windows: bool = False) -> DataFrame:
    """Replay ``table`` in arrival order as ``batches`` micro-batches through ``job`` and read back its output.

    With ``close_windows``, a last row of a far later event time closes all windows of the table's own rows.
    """
    run = scratch_path(spark, purpose)
    files = write_replay_files(read_table(spark, base_dir, table), f"{run}/input", order="seq", batches=batches)
    if close_windows:
        last = read_table(spark, base_dir, table).agg(F.max("event_ms").alias("event_ms"), F.max("seq").alias("seq")).first()
        if last["seq"] is not None:
            (sentinel_row(spark, SCHEMAS[table], seq=last["seq"] + 1, event_ms=last["event_ms"] + DAY_MS, account_key="",
                          amount=0).coalesce(1).write.mode("append").parquet(f"{run}/input"))
    stream = replay_stream(spark, f"{run}/input", SCHEMAS[table], files_per_batch=files)
    out = job(stream)
    jobs.run_to_end(out, f"{run}/out", f"{run}/checkpoint")
    return spark.read.schema(out.schema).parquet(f"{run}/out").select(*out.columns)


def micro_batch_late_drop(spark: SparkSession, base_dir: str, batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Per account 5 s window sums from a live stream, where Spark's watermark judges lateness per micro-batch.

    Transactions are replayed in arrival order as ``batches`` micro-batches. The watermark (1 s behind the largest
    event time of earlier batches) only moves between batches, so a late row survives if it arrives in the same
    batch that would have closed its window, as in a deployed stream. The end of the replay closes all windows.
    """
    return replay_through(spark, base_dir, "txn_events", jobs.window_count_sum_stream, "micro_batch_late_drop",
                          batches, close_windows=True)


def replay_into(spark: SparkSession, base_dir: str, table: str, step: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]],
                *, columns: list[str], state: str, emits: str, purpose: str, combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
                batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Replay ``table`` in arrival order through ``step``, with its state in a keyed table; returns what all batches emit.

    ``columns``, ``seq`` among them, are those that ``step`` needs; only they are laid out for the replay.
    ``state`` is the schema of the state, whose first column is its key. A batch is handled like one more range of the whole
    table: the state's rows stand for all earlier ones, and built-in operators do the rest. ``combine`` is as for
    :meth:`eventide.sources.keyed_table.KeyedTable.merge`.
    """
    run = scratch_path(spark, purpose)
    stored = KeyedTable(spark, f"{run}/state", state, StructType.fromDDL(state).names[0], buckets=8)
    files = write_replay_files(read_table(spark, base_dir, table).select(*columns), f"{run}/input", order="seq", batches=batches)
    types = StructType.fromDDL(SCHEMAS[table])
    schema = ", ".join(f"{c} {types[c].dataType.simpleString()}" for c in columns)
    merge_stream(replay_stream(spark, f"{run}/input", schema, files_per_batch=files), stored, f"{run}/checkpoint", step, combine)
    return stored.results(emits)


def _of_batch(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """The state of the keys that ``batch`` has."""
    return stored.join(batch.select(key), key, "left_semi")


def running_reduce_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The running reduce as a stream: per-account accumulators in state, one output per transaction."""
    def step(batch: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = batch.where("account_key is not null and amount is not null").select("seq", "account_key", "amount", F.col("amount").cast("long").alias("v"))
        # An accumulator stands for the rows that it was made of.
        before = _of_batch(stored, rows, "account_key").select(F.lit(-1).cast("long").alias("seq"), "account_key", F.col("running").alias("v"))
        found = running_reduce(rows.unionByName(before, allowMissingColumns=True), keys=["account_key"], value="v").where("seq >= 0").checkpoint()
        return found, latest_per_key(found, keys=["account_key"], columns=["running"])

    ensure_checkpoint_dir(spark)
    return replay_into(spark, base_dir, "txn_events", step, columns=["seq", "account_key", "amount"],
                       state="account_key string, running long",
                       emits="seq long, account_key string, amount int, running long", purpose="running-reduce")


def previous_txn_per_account_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transaction beside its account's previous one, whose row is the account's state."""
    def step(batch: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
        rows = batch.where("account_key is not null").select("account_key", "seq", "amount", "arrival_ms")
        both = rows.withColumn("new", F.lit(True)).unionByName(_of_batch(stored, rows, "account_key").withColumn("new", F.lit(False)))
        found = previous_row(both, keys=["account_key"], columns=["seq", "amount", "arrival_ms"]).where("new")
        return (found.withColumn("gap_ms", F.col("arrival_ms") - F.col("prev_arrival_ms")),
                latest_per_key(rows, keys=["account_key"], columns=["seq", "amount", "arrival_ms"]))

    return replay_into(spark, base_dir, "txn_events", step, columns=["seq", "account_key", "amount", "arrival_ms"],
                       state="account_key string, seq long, amount int, arrival_ms long",
                       emits="seq long, account_key string, prev_seq long, prev_amount int, gap_ms long", purpose="previous-row")


def txn_first_seen_dedup_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Redeliveries removed in a stream that knows every transaction id it has seen, in compact form."""
    run = scratch_path(spark, "first-seen")
    files = write_replay_files(read_table(spark, base_dir, "txn_events"), f"{run}/input", order="seq", batches=DEFAULT_BATCHES)
    stream = replay_stream(spark, f"{run}/input", SCHEMAS["txn_events"], files_per_batch=files)
    return first_sights(stream, f"{run}/seen", key="txn_id", schema=SCHEMAS["txn_events"])


def txn_dedup_recent_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Redeliveries within ten minutes of an earlier copy removed in a stream that forgets ids after that time."""
    def step(batch: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
        known = _of_batch(stored, batch, "txn_id").select("txn_id", F.lit(-1).cast("long").alias("seq"), "arrival_ms")
        rows = batch.select("seq", "txn_id", "account_key", "amount", "arrival_ms").unionByName(known, allowMissingColumns=True)
        found = running(rows, keys=["txn_id"], order=["seq"], outputs={"last_ms": Running("max", F.col("arrival_ms"))}, inclusive=False)
        new = found.where("seq >= 0").where(F.col("last_ms").isNull() | (F.col("last_ms") < F.col("arrival_ms") - REDELIVERY_HORIZON_MS))
        return new, batch.groupBy("txn_id").agg(F.max("arrival_ms").alias("arrival_ms"))

    def forgetting(stored: DataFrame, updates: DataFrame) -> DataFrame:
        both = stored.unionByName(updates.select(*stored.columns))
        now = both.agg((F.max("arrival_ms") - REDELIVERY_HORIZON_MS).alias("since"))
        return (both.join(F.broadcast(now), F.col("arrival_ms") >= F.col("since")).groupBy("txn_id")
                .agg(F.max("arrival_ms").alias("arrival_ms")))

    return replay_into(spark, base_dir, "txn_events", step, columns=["seq", "txn_id", "account_key", "amount", "arrival_ms"],
                       state="txn_id string, arrival_ms long", combine=forgetting,
                       emits="seq long, txn_id string, account_key string, amount int, arrival_ms long", purpose="recent-ids")


def line_dedup_merge_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both line feeds as one stream: side 1 deduplicated by first sight, side 2 kept."""
    run = scratch_path(spark, "first-lines")
    files = write_replay_files(read_table(spark, base_dir, "line_feed"), f"{run}/input", order="seq", batches=DEFAULT_BATCHES)
    side = lambda n: (replay_stream(spark, f"{run}/input", SCHEMAS["line_feed"], files_per_batch=files)
                      .where(F.col("side") == n).select("seq", "side", "line"))
    first = first_sights(side(1), f"{run}/seen", key="line", schema="seq long, side int, line string")
    jobs.run_to_end(side(2), f"{run}/kept", f"{run}/kept-checkpoint")
    kept = spark.read.schema(first.schema).parquet(f"{run}/kept").select(*first.columns)
    return tagged_merge(first, kept).select("seq", "side", "line", "tagged")


def wall_clock_second_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account sums over the seconds of the engine's own clock in which transactions reach it.

    Transactions are replayed as a stream. The clock is read once for each micro-batch; a second that two of them share is
    summed over both.
    """
    def step(batch: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
        now = batch.where("account_key is not null").withColumn("clock_ms", F.unix_millis(F.current_timestamp()))
        return window_count_sum(now, keys=["account_key"], time_ms="clock_ms", size_ms=SECOND_MS), stored

    parts = replay_into(spark, base_dir, "txn_events", step, columns=["seq", "account_key", "amount"],
                        state="account_key string", purpose="wall-clock",
                        emits="account_key string, window_start long, window_end long, n long, total long")
    return parts.groupBy("account_key", "window_start", "window_end").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
