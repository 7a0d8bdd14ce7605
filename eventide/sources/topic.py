"""The ``transaction`` topic: subscription, message decoding and payload parsing.

A payload is ``txn_id,account_key,amount,yyyy-MM-dd HH:mm:ss`` in UTF-8, the time being a UTC+8 wall time. Parsing is
strict and column-based (no Python per row); invalid payloads are kept aside with their position for quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import DASHED_FORMAT, UTC8, parse_wall_time_ms

TOPIC = "transaction"
CONSUMER_GROUP = "test"
POSITION = ["topic", "partition", "offset"]


def topic_stream(spark: SparkSession, bootstrap_servers: str, *, topic: str = TOPIC, group_id: str = CONSUMER_GROUP,
                 starting_offsets: str = "latest", **options: str) -> DataFrame:
    """Subscribe to ``topic`` from the latest offsets as consumer group ``group_id`` (needs the Kafka connector).

    Offsets are tracked in the query's checkpoint, so a restarted query resumes where it stopped.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("kafka.group.id", group_id)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def decode_utf8(binary: str | Column) -> Column:
    """Bytes as UTF-8 text, each malformed byte sequence replaced by U+FFFD; null stays null."""
    b = F.col(binary) if isinstance(binary, str) else binary
    return F.make_valid_utf8(b.cast("string"))


def strict_utf8(binary: str | Column) -> Column:
    """Bytes as UTF-8 text, or null when they are not valid UTF-8."""
    b = F.col(binary) if isinstance(binary, str) else binary
    return F.try_validate_utf8(b.cast("string"))


def _trim_spaces(c: Column) -> Column:
    return F.trim(c, F.lit(" "))


def payload_fields(value: str | Column = "value") -> Column:
    """Struct of the four trimmed payload fields (null when the value is not valid UTF-8 or has != 4 fields)."""
    text = strict_utf8(value)
    parts = F.split(text, ",", -1)
    ok = text.isNotNull() & (F.size(parts) == 4)
    return F.when(ok, F.struct(
        _trim_spaces(parts[0]).alias("txn_id"),
        _trim_spaces(parts[1]).alias("account_key"),
        _trim_spaces(parts[2]).alias("amount_text"),
        _trim_spaces(parts[3]).alias("time_text")))


def parse_payloads(messages: DataFrame, *, require_amount: bool = True) -> DataFrame:
    """Add the typed payload columns and ``payload_error`` (null for a valid payload).

    Valid: UTF-8, exactly four comma-separated fields, each non-empty after trimming ASCII spaces; an amount of
    optional minus and digits fitting a long (parsed only if ``require_amount``); and a strict
    ``yyyy-MM-dd HH:mm:ss`` real date-time read as UTC+8.
    """
    f = F.col("_p")
    amount = F.when(f["amount_text"].rlike(r"^-?[0-9]+\z"), F.expr("try_cast(_p.amount_text AS BIGINT)"))
    event_ms = parse_wall_time_ms(f["time_text"], formats=(DASHED_FORMAT,), zone=UTC8)
    parsed = (messages.withColumn("_p", payload_fields("value"))
              .withColumn("txn_id", f["txn_id"]).withColumn("account_key", f["account_key"])
              .withColumn("amount", amount).withColumn("event_ms", event_ms))
    # The checks read the columns computed above, so each field is parsed once per message.
    error = (F.when(f.isNull(), F.lit("shape"))
             .when(f["txn_id"] == "", F.lit("txn_id"))
             .when(f["account_key"] == "", F.lit("account_key"))
             .when(f["amount_text"] == "", F.lit("amount")))
    if require_amount:
        error = error.when(F.col("amount").isNull(), F.lit("amount"))
    error = error.when(F.col("event_ms").isNull(), F.lit("event_time"))
    return parsed.withColumn("payload_error", error).drop("_p")
