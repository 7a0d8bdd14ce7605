"""Bounded replay: lay a table out as files in arrival order and read it back as a stream.

Backfills and tests replay history through the same streaming code that runs live. The table is written as one
file per ``seq`` range, oldest first, so a file stream with ``maxFilesPerTrigger`` delivers it as a sequence of
micro-batches in arrival order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.operators.scan import order_profile

# Rows per replay file: each range is written by about (range rows / ROWS_PER_FILE) tasks.
ROWS_PER_FILE = 500_000
# Most rows of a range, so that micro-batches don't grow with the table.
ROWS_PER_BATCH = 50_000_000


def write_replay_files(df: DataFrame, path: str, *, order: str = "seq", batches: int = 8,
                       rows_per_file: int = ROWS_PER_FILE) -> int:
    """Write ``df`` under ``path`` as ``batches`` or more consecutive ``order`` ranges; returns the files per range.

    Each range is written by its own job after the previous one, so every file of a range is older than every file
    of the next; reading with ``maxFilesPerTrigger`` set to the returned number replays about one range per
    micro-batch, in order. The range filter is pushed into the source scan, and each range is written by as many
    tasks as its size needs (``rows_per_file`` rows each), never by one task for a large table. Files of one range are
    read together, so rows are dealt among them evenly, which takes no second pass over the table.
    """
    splits, n_rows = order_profile(df, order, min_ranges=batches, rows_per_range=ROWS_PER_BATCH)
    edges = [None, *splits, None]
    files_per_range = max(1, math.ceil(n_rows / max(1, len(edges) - 1) / rows_per_file))
    col = F.col(order)
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (col >= F.lit(lo))
        if hi is not None:
            cond = cond & (col < F.lit(hi))
        (df.where(cond).repartition(files_per_range).sortWithinPartitions(order)
         .write.mode("append").parquet(path))
    return files_per_range


def replay_stream(spark: SparkSession, path: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """The replay folder as a file stream, ``files_per_batch`` files per micro-batch, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(path))


def sentinel_row(spark: SparkSession, schema: str, **values) -> DataFrame:
    """One far-future row that moves the watermark past every real window, closing them at the end of a replay."""
    names = [f.name for f in StructType.fromDDL(schema).fields]
    return spark.createDataFrame([tuple(values.get(n) for n in names)], schema)
