"""Reading the corpus tables, and cutting lineage with tables on shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import scratch_path
from eventide.sources.tables import read_table


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus: one row per document (doc_id, text, lang, source, n_chars)."""
    return read_table(spark, base_dir, "documents")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later steps then start from files that survive lost executors instead of repeating the work before them.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 2_000) -> Iterator[None]:
    """Jobs that run inside send at most ``rows`` rows at once to Python.

    An executor holds a batch several times over, outside its heap and in the worker. That adds up for whole texts.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = int(spark.conf.get(name))
    spark.conf.set(name, rows if before <= 0 else min(rows, before))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def with_new_text(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows (_row, text), where ``_row`` is a row of ``docs``, as rows of ``docs`` with the new text.

    ``n_chars``, if there is such a column, is set to the new length.
    """
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return changed.select(*[(new[c].cast(docs.schema[c].dataType) if c in new else F.col("_row")[c]).alias(c) for c in docs.columns])
