"""Columnar tables on shared storage: plain writes, and keyed tables maintained by versioned merges.

A keyed table lives in a folder of versions (``v=000001``, ``v=000002``, ...). A merge reads the newest complete
version, applies the updates and writes the next version, so readers never see a half-written table and a failed
merge leaves the previous version current. Old versions are kept; removing them is the owner's retention policy.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_VERSION_IN_PATH = re.compile(r"/v=(\d+)/")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a plain columnar table at ``path``."""
    df.write.mode(mode).parquet(path)


def versions(spark: SparkSession, path: str) -> list[int]:
    """Committed versions of the keyed table at ``path``, oldest first.

    A version becomes visible only when its write commits (uncommitted files stay in the writer's temporary
    folder), so listing the table's data files is enough.
    """
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException:
        return []
    found = {int(m.group(1)) for f in files for m in [_VERSION_IN_PATH.search(f)] if m}
    return sorted(found)


def read_current(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The newest committed version, or None when the table has none yet."""
    vs = versions(spark, path)
    if not vs:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{path.rstrip('/')}/v={vs[-1]:06d}")


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Write ``df`` as version ``version`` of the keyed table at ``path`` (fails if it exists)."""
    df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/v={version:06d}")


def write_next_version(df: DataFrame, path: str) -> int:
    """Write ``df`` as the next version of the keyed table at ``path``; returns its number."""
    vs = versions(df.sparkSession, path)
    nxt = (vs[-1] + 1) if vs else 1
    df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/v={nxt:06d}")
    return nxt


def merge_into(spark: SparkSession, path: str, updates: DataFrame, merge) -> int:
    """Apply ``merge(current_or_None, updates) -> DataFrame`` and store the result as the next version.

    The result is materialized by the write before the version becomes visible, so reading the current version
    while writing the next is safe.
    """
    return write_next_version(merge(read_current(spark, path), updates), path)
