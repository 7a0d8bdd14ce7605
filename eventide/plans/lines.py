"""The two text-line feeds: line counts, distinct estimates, first-seen deduplication with a tagged merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.merge import tagged_merge
from eventide.operators.sketches import distinct_estimate
from eventide.session import scratch_path
from eventide.sources.tables import read_table
from eventide.sources.text import read_lines, write_lines


def line_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both text-line feeds, tagged by side."""
    return read_table(spark, base_dir, "line_feed")


def line_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each exact line occurs on each side."""
    return line_feed(spark, base_dir).groupBy("side", "line").agg(F.count(F.lit(1)).alias("n"))


LINE_COUNTS_SQL = "SELECT side, line, count(*) AS n FROM line_feed GROUP BY 1, 2"


def approx_distinct_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per side: exact line count and a HyperLogLog estimate of distinct lines."""
    feed = line_feed(spark, base_dir)
    counts = feed.groupBy("side").agg(F.count(F.lit(1)).alias("n_lines"),
                                      distinct_estimate("line").alias("distinct_est"))
    return counts


def first_seen_lines(lines: DataFrame) -> DataFrame:
    """First sight of each exact line (smallest seq); a map-side-combined aggregate, so hot lines stay cheap."""
    return lines.groupBy("line").agg(F.min("seq").alias("seq"))


def line_dedup_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side 1 deduplicated by first sight, merged with side 2 (repeats kept), each line tagged by its side."""
    feed = line_feed(spark, base_dir)
    first = first_seen_lines(feed.where(F.col("side") == 1)).withColumn("side", F.lit(1))
    second = feed.where(F.col("side") == 2).select("seq", "side", "line")
    return tagged_merge(first.select("seq", "side", "line"), second).select("seq", "side", "line", "tagged")


LINE_DEDUP_MERGE_SQL = """
SELECT seq, side, line, 'processElement1:' || line AS tagged FROM line_feed WHERE side = 1
QUALIFY row_number() OVER (PARTITION BY line ORDER BY seq) = 1
UNION ALL
SELECT seq, side, line, 'processElement2:' || line AS tagged FROM line_feed WHERE side = 2
"""


def text_line_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every line to a text folder under the shared folder and read the folder back."""
    path = scratch_path(spark, "text_line_export")
    write_lines(line_feed(spark, base_dir), path, "line")
    return read_lines(spark, path)


TEXT_LINE_EXPORT_SQL = "SELECT line FROM line_feed"
