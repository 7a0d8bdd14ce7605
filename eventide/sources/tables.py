"""Declared schemas of the account-transaction tables, and readers for them as tables or bounded streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "txn_events": "seq long, txn_id string, account_key string, amount int, event_ms long, arrival_ms long, "
                  "channel string, memo string",
    "topic_messages": "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
                      "timestampType int",
    "balance_records": "account_balance_id string, accounting_item_code string, interbank_account string, "
                       "internal_account string, balance decimal(19,2), financial_date string, "
                       "gmt_modify timestamp, gmt_correct timestamp",
    "account_profiles": "seq long, account_key string, holder_name string, age int, arrival_ms long",
    "rule_updates": "seq long, rule_key string, threshold int, arrival_ms long",
    "line_feed": "seq long, side int, line string, arrival_ms long",
    "products": "id long, name string, price decimal(12,2)",
}


def table_path(base_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """The same table as a file stream with its declared schema (new files in the folder arrive as new data)."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(base_dir)


def landing_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    """A landing folder that holds only ``name``'s parquet files, as a stream with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
