"""First-window baselines: keep each key's first window as its baseline and emit every later window beside it."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def split_baseline(windows: DataFrame, *, keys: Sequence[str], start: str = "window_start", total: str = "total",
                   out: str = "baseline") -> DataFrame:
    """Drop each key's earliest window and add ``out`` = that window's ``total`` to the later ones.

    ``windows`` holds one row per (key, window). A key has at most one row per window, so the per-key window over
    this table is bounded by the time span over the window size, not by the key's row count.
    """
    by_key = Window.partitionBy(*keys).orderBy(start)
    ranked = (windows
              .withColumn("_pos", F.row_number().over(by_key))
              .withColumn(out, F.first(total).over(by_key.rowsBetween(Window.unboundedPreceding,
                                                                       Window.currentRow))))
    return ranked.where(F.col("_pos") > 1).drop("_pos")


def first_windows(windows: DataFrame, *, keys: Sequence[str], start: str = "window_start") -> DataFrame:
    """Each key's earliest window row: the stored baseline state itself (a map-side-combined aggregate)."""
    cols = [c for c in windows.columns if c not in keys]
    picked = windows.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.col(start)).alias("_w"))
    return picked.select(*keys, *[F.col("_w")[c].alias(c) for c in cols])
