"""Text-line input and output: one record per line, UTF-8, no quoting, trimming or normalization.

The line separator is fixed to ``\\n`` on both sides, so a carriage return or other control character inside a
line survives the round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SEP = "\n"


def write_lines(df: DataFrame, path: str, line: str | Column = "line", mode: str = "errorifexists") -> None:
    """Write one text line per row to the folder ``path`` (distributed: one file per partition)."""
    col = F.col(line) if isinstance(line, str) else line
    df.select(col.alias("value")).write.mode(mode).option("lineSep", LINE_SEP).text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text files as a ``line`` column, one row per line."""
    return spark.read.option("lineSep", LINE_SEP).text(path).withColumnRenamed("value", "line")


def line_stream(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """A folder of text files as a line stream (each new file adds its lines); replayable, unlike a socket."""
    reader = spark.readStream.option("lineSep", LINE_SEP)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.text(path).withColumnRenamed("value", "line")


def write_line_stream(df: DataFrame, path: str, checkpoint: str, line: str | Column = "line",
                      trigger: dict | None = None):
    """Start a streaming query writing one text line per row to ``path``, with exactly-once file output."""
    col = F.col(line) if isinstance(line, str) else line
    writer = (df.select(col.alias("value")).writeStream.format("text").option("lineSep", LINE_SEP)
              .option("path", path).option("checkpointLocation", checkpoint).outputMode("append"))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
