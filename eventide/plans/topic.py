"""The raw ``transaction`` topic: decoding, replay removal, payload parsing, progress and daily totals.

Messages carry the topic's schema (key and value as bytes, topic, partition, offset, broker timestamp). A consumer
restart re-reads some positions; copies of a position are identical, so (topic, partition, offset) identifies a
message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.lateness import drop_late_rows
from eventide.plans.common import LOCAL_DAY
from eventide.sources.tables import read_table
from eventide.sources.topic import POSITION, decode_utf8, parse_payloads
from eventide.functions.time import window_start


def topic_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw transaction-topic messages."""
    return read_table(spark, base_dir, "topic_messages")


def distinct_positions(messages: DataFrame) -> DataFrame:
    """One message per (topic, partition, offset); a map-side-combined aggregate, so a hot group of copies is cheap."""
    return messages.dropDuplicates(POSITION)


def transaction_topic_echo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message value as UTF-8 text (malformed bytes replaced), with its partition and offset."""
    msgs = topic_messages(spark, base_dir)
    return msgs.select("partition", "offset", decode_utf8("value").alias("value_text"))


def topic_replay_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each topic position once, with key and value decoded as UTF-8."""
    msgs = distinct_positions(topic_messages(spark, base_dir))
    return msgs.select("topic", "partition", "offset", decode_utf8("key").alias("key_text"),
                       decode_utf8("value").alias("value_text"), "timestamp")


def topic_partition_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: messages read, distinct positions, replays, offset range and last broker time."""
    msgs = topic_messages(spark, base_dir)
    per_offset = msgs.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("c"), F.max("timestamp").alias("ts"))
    out = per_offset.groupBy("topic", "partition").agg(
        F.sum("c").alias("n_messages"), F.count(F.lit(1)).alias("n_positions"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"), F.max("ts").alias("last_ts"))
    return out.select("topic", "partition", "n_messages", "n_positions",
                      (F.col("n_messages") - F.col("n_positions")).alias("n_replays"),
                      "min_offset", "max_offset", "last_ts")


TOPIC_PARTITION_PROGRESS_SQL = """
SELECT topic, partition, count(*) AS n_messages, count(DISTINCT "offset") AS n_positions,
       count(*) - count(DISTINCT "offset") AS n_replays, min("offset") AS min_offset, max("offset") AS max_offset,
       max("timestamp") AS last_ts
FROM topic_messages GROUP BY 1, 2
"""


def parsed_messages(messages: DataFrame, *, require_amount: bool = True) -> DataFrame:
    """Messages with typed payload columns and ``payload_error``."""
    return parse_payloads(messages, require_amount=require_amount)


def invalid_messages(messages: DataFrame) -> DataFrame:
    """The quarantine side: position and reason of every invalid payload."""
    parsed = parse_payloads(messages)
    return parsed.where(F.col("payload_error").isNotNull()).select(
        "topic", "partition", "offset", "value", "payload_error")


def topic_payload_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid messages decoded into typed transaction rows (invalid ones go to quarantine)."""
    parsed = parse_payloads(topic_messages(spark, base_dir))
    return parsed.where(F.col("payload_error").isNull()).select(
        "partition", "offset", "txn_id", "account_key", "amount", "event_ms",
        F.unix_millis("timestamp").alias("broker_ms"))


def topic_account_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and UTC+8 day: messages and total amount, replays and invalid payloads removed."""
    parsed = parse_payloads(distinct_positions(topic_messages(spark, base_dir)))
    valid = parsed.where(F.col("payload_error").isNull())
    return (valid.withColumn("window_start", window_start("event_ms", **LOCAL_DAY))
            .groupBy("account_key", "window_start")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total")))


def local_day_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per account and UTC+8 day, in arrival order with a zero-delay watermark; replays count again.

    Copies of a position are identical, so they share their event time and their lateness. Usable messages are
    first collapsed to one row per position with its number of copies (a map-side-combined aggregate, so a huge
    group of copies stays cheap); the watermark runs over positions in (timestamp, partition, offset) order, and
    kept positions add their copies to the counts.
    """
    parsed = parse_payloads(topic_messages(spark, base_dir), require_amount=False)
    usable = parsed.where(F.col("payload_error").isNull())
    positions = usable.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("copies"), F.first("account_key").alias("account_key"),
        F.first("event_ms").alias("event_ms"), F.first("timestamp").alias("timestamp"))
    kept = drop_late_rows(positions, "event_ms", delay_ms=0,
                          order=[F.unix_micros("timestamp"), F.col("partition"), F.col("offset")],
                          ranges_from=topic_messages(spark, base_dir).select("timestamp"), **LOCAL_DAY)
    return kept.groupBy("account_key", "window_start", "window_end").agg(F.sum("copies").alias("n"))


def write_parsed(spark: SparkSession, base_dir: str, valid_path: str, quarantine_path: str) -> None:
    """Typed transaction rows onward; invalid payloads with partition, offset and reason to quarantine."""
    parsed = parse_payloads(topic_messages(spark, base_dir))
    (parsed.where(F.col("payload_error").isNull())
     .select("partition", "offset", "txn_id", "account_key", "amount", "event_ms",
             F.unix_millis("timestamp").alias("broker_ms"))
     .write.mode("errorifexists").parquet(valid_path))
    (parsed.where(F.col("payload_error").isNotNull())
     .select("topic", "partition", "offset", "value", "payload_error")
     .write.mode("errorifexists").parquet(quarantine_path))
