"""Jobs on the shared event and document tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import utc_day_start_ms_of_wall_time
from eventide.operators.baseline import split_baseline
from eventide.sources.tables import read_table


def events_daily_totals_after_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's total (in cents) on every active UTC day after the first, beside the first day's total."""
    events = read_table(spark, base_dir, "events").where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    days = (events.withColumn("window_start_ms", utc_day_start_ms_of_wall_time("ts"))
            .withColumn("cents", F.round(F.col("value") * 100).cast("long"))
            .groupBy("user_id", "window_start_ms")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("cents").alias("total_cents")))
    return split_baseline(days, keys=["user_id"], start="window_start_ms", total="total_cents",
                          out="baseline_cents").select("user_id", "window_start_ms", "n", "total_cents",
                                                       "baseline_cents")


EVENTS_DAILY_TOTALS_AFTER_FIRST_SQL = """
WITH w AS (
  SELECT user_id, epoch_us(ts) // 86400000000 * 86400000 AS window_start_ms, count(*) AS n,
         CAST(sum(CAST(round(value * 100) AS BIGINT)) AS BIGINT) AS total_cents
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2)
SELECT user_id, window_start_ms, n, total_cents,
       first_value(total_cents) OVER (PARTITION BY user_id ORDER BY window_start_ms) AS baseline_cents
FROM w QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY window_start_ms) > 1
"""


def document_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct document text: the smallest doc_id with exactly that text."""
    docs = read_table(spark, base_dir, "documents").where(F.col("text").isNotNull())
    return docs.groupBy("text").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "text")


DOCUMENT_FIRST_SEEN_SQL = """
SELECT min(doc_id) AS doc_id, text FROM documents WHERE text IS NOT NULL GROUP BY text
"""
