"""Tumbling-window aggregates keyed by account (or any key), on epoch-millisecond time columns.

Aggregates are built-in, mergeable Spark aggregates, so each window is combined map-side before the shuffle: a hot
key never ships its rows, only one partial row per input partition.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import with_window


def window_count_sum(df: DataFrame, *, keys: Sequence[str], time_ms: str, size_ms: int, offset_ms: int = 0,
                     value: str | None = "amount", extra: Sequence[Column] = ()) -> DataFrame:
    """One row per (keys, window) holding rows: ``n`` (all rows), ``total`` (sum of non-null ``value`` as long)."""
    windowed = with_window(df, time_ms, size_ms, offset_ms)
    aggs = [F.count(F.lit(1)).alias("n")]
    if value is not None:
        aggs.append(F.sum(F.col(value).cast("long")).alias("total"))
    return windowed.groupBy(*keys, "window_start", "window_end").agg(*aggs, *extra)


def window_mean(df: DataFrame, *, keys: Sequence[str], time_ms: str, size_ms: int, offset_ms: int = 0,
                value: str = "amount") -> DataFrame:
    """Mean finished from a mergeable (count, sum) accumulator: ``n`` non-null values, ``mean`` = sum / n."""
    windowed = with_window(df, time_ms, size_ms, offset_ms)
    v = F.col(value)
    grouped = windowed.groupBy(*keys, "window_start").agg(
        F.count(v).alias("n"), F.sum(v.cast("long")).alias("_sum"))
    return grouped.withColumn(
        "mean", F.when(F.col("n") > 0, F.col("_sum").cast("double") / F.col("n"))).drop("_sum")


def window_median(df: DataFrame, *, keys: Sequence[str], time_ms: str, size_ms: int, offset_ms: int = 0,
                  value: str = "amount") -> DataFrame:
    """Exact median of non-null ``value`` per window (mean of the middle two for even counts; null if none).

    Built from a value histogram: (window, value) counts are combined map-side, then a window over each group's
    distinct values (sorted, spillable) finds the middle ranks. Memory never holds a group's rows, and a hot
    group's work is bounded by its distinct values.
    """
    windowed = with_window(df, time_ms, size_ms, offset_ms)
    group = [*keys, "window_start"]
    v = F.col(value)
    # Null values stay in the histogram as their own bucket (not counted), so every group keeps a row.
    hist = windowed.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    counted = F.when(v.isNotNull(), F.col("_c")).otherwise(F.lit(0))
    upto = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (hist.withColumn("_cum", F.sum(counted).over(upto))
              .withColumn("_n", F.sum(counted).over(Window.partitionBy(*group))))
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1

    def holds(rank: Column) -> Column:
        return v.isNotNull() & (F.col("_cum") - F.col("_c") < rank) & (rank <= F.col("_cum"))

    return ranked.groupBy(*group).agg(
        ((F.max(F.when(holds(lo_rank), v)).cast("double") + F.max(F.when(holds(hi_rank), v)).cast("double"))
         / 2).alias("median"))


def rows_at_window_extreme(df: DataFrame, *, keys: Sequence[str], time_ms: str, size_ms: int, offset_ms: int = 0,
                           value: str = "amount", pick: Callable[[str], Column] = F.max) -> DataFrame:
    """Every row whose ``value`` equals what ``pick`` returns for its window; ties are all kept.

    ``pick`` is any aggregate function of a column: ``F.max``, ``F.min``, ``F.mode`` or the caller's own. The
    aggregate runs once per window; rows are matched back with an equi-join that includes the value itself, so a hot
    key's rows spread over the join by value instead of landing in one task.
    """
    windowed = with_window(df, time_ms, size_ms, offset_ms)
    picked = windowed.groupBy(*keys, "window_start").agg(pick(value).alias(value))
    return windowed.join(picked, on=[*keys, "window_start", value], how="left_semi")
