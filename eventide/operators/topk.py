"""Exact top-k per group without putting a whole group into one task."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, *, groups: Sequence[str], order: Sequence[Column], k: int, salt_on: str,
          salts: int = 256, rank: str = "rank") -> DataFrame:
    """Keep ranks 1..k of each group under ``order`` (a strict total order), with ``rank`` as an int.

    Rows are first ranked inside (group, hash(salt_on) mod salts) and cut to k there; the global top k is always
    among those survivors, so the final per-group ranking sees at most ``k * salts`` rows.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_on)), F.lit(salts)))
    local = Window.partitionBy(*groups, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*groups).orderBy(*order)
    return survivors.withColumn(rank, F.row_number().over(final)).where(F.col(rank) <= k)
