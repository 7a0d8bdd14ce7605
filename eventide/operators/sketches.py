"""Approximate, mergeable summaries: distinct counts, quantiles and heavy hitters with bounded memory.

All three are partial aggregates: each task summarizes its rows into a sketch of bounded size and only sketches
are shuffled and merged, so memory per group does not grow with the data.
"""

from __future__ import annotations

from typing import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import ensure_checkpoint_dir

# HyperLogLog sketch size (log2 of registers): 2^16 registers give about 0.4% relative standard error, so a 3% error
# lies beyond seven standard deviations. Small sets stay in the sketch's exact list mode.
DISTINCT_LG_K = 16
# Rank accuracy of the quantile sketch: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 20_000


def _counted(value: str | Column) -> Column:
    """The value as the sketch takes it; a sketch skips empty strings, so each gets a character in front."""
    return F.concat(F.lit("="), (F.col(value) if isinstance(value, str) else value).cast("string"))


def distinct_estimate(value: str | Column, lg_k: int = DISTINCT_LG_K) -> Column:
    """Aggregate: HyperLogLog estimate of the distinct non-null ``value`` count, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(_counted(value), lg_k)).cast("double")


def distinct_sketch(value: str | Column, lg_k: int = DISTINCT_LG_K) -> Column:
    """Aggregate: the HyperLogLog sketch itself (binary), to store and later merge with ``hll_union_agg``."""
    return F.hll_sketch_agg(_counted(value), lg_k)


def approx_distinct(df: DataFrame, *, keys: Sequence[str], value: str | Column, out: str = "distinct_est",
                    lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """HyperLogLog estimate of distinct ``value`` per group, as a double (sketches merge map-side)."""
    return df.groupBy(*keys).agg(distinct_estimate(value, lg_k).alias(out))


def approx_quantiles(df: DataFrame, *, keys: Sequence[str], value: str | Column, probs: dict[str, float],
                     accuracy: int = QUANTILE_ACCURACY, count_out: str | None = "n") -> DataFrame:
    """Quantile-sketch estimates (each an actual input value) of ``value`` per group, plus the exact count."""
    v = F.col(value) if isinstance(value, str) else value
    names = list(probs)
    agg = F.percentile_approx(v, [probs[n] for n in names], accuracy).alias("_q")
    aggs = [agg]
    if count_out:
        aggs.insert(0, F.count(v).alias(count_out))
    out = df.groupBy(*keys).agg(*aggs)
    for i, n in enumerate(names):
        out = out.withColumn(n, F.col("_q")[i])
    return out.drop("_q")


def _misra_gries(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one partition: at most ``capacity`` counters, each an undercount by <= n/(capacity+1)."""
    counters = pd.Series(dtype="int64")
    seen = 0
    for pdf in batches:
        keys = pdf["key"]
        seen += len(keys)
        counters = counters.add(keys.value_counts(), fill_value=0).astype("int64")
        if len(counters) > capacity:
            cut = counters.nlargest(capacity + 1).iloc[-1]
            counters = counters[counters > cut] - cut
    summary = pd.DataFrame({"key": counters.index.astype(object), "count": counters.values.astype("int64"),
                            "rows": 0})
    total = pd.DataFrame({"key": [None], "count": [0], "rows": [seen]})
    yield pd.concat([summary, total], ignore_index=True)


def misra_gries_summaries(df: DataFrame, *, key: str, capacity: int) -> DataFrame:
    """Per-task Misra-Gries summaries of ``key`` (null keys skipped): rows (key, count, rows).

    Each task emits at most ``capacity`` counters plus one row (key null) with its number of input rows.
    """
    rows = df.where(F.col(key).isNotNull()).select(F.col(key).cast("string").alias("key"))
    return rows.mapInPandas(lambda it: _misra_gries(it, capacity), schema="key string, count long, rows long")


def prune_summary(summary: DataFrame, capacity: int) -> DataFrame:
    """Merge step of mergeable Misra-Gries summaries: add counters per key, subtract the (capacity+1)-th largest
    counter from all and keep the positive ones. The result has at most ``capacity`` counters (plus the row total)
    and still undercounts each key by at most ``rows / (capacity + 1)``.

    The input is a union of summaries, at most (summaries x capacity) rows, so the ordering here is bounded.
    """
    added = summary.groupBy("key").agg(F.sum("count").alias("count"), F.sum("rows").alias("rows"))
    counters = added.where(F.col("key").isNotNull())
    total = added.where(F.col("key").isNull())
    top = counters.orderBy(F.desc("count")).limit(capacity + 1)
    cut = top.agg(F.when(F.count(F.lit(1)) > capacity, F.min("count")).otherwise(F.lit(0)).alias("cut")).first()["cut"]
    kept = counters.where(F.col("count") > cut).withColumn("count", F.col("count") - F.lit(cut))
    return kept.unionByName(total)


def heavy_hitters(df: DataFrame, *, key: str, share: float = 0.01, error: float = 0.001,
                  out: str = "est_count") -> DataFrame:
    """Keys carrying at least ``share`` of all non-null-key rows, found in one pass with bounded memory.

    Each task keeps a Misra-Gries summary of ``1/error`` counters; summaries add up across tasks and every estimate
    undercounts its key by at most ``error * N``. A key is reported when its estimate reaches
    ``(share - error) * N``, so every key with a true share of ``share`` is found, and no key under
    ``share - 2 * error`` is. Null keys are not counted.
    """
    capacity = int(round(1.0 / error))
    summaries = misra_gries_summaries(df, key=key, capacity=capacity)
    # The merged summaries hold at most (tasks x capacity) rows; write them once to the shared checkpoint folder so
    # the total and the report share one pass over the data.
    ensure_checkpoint_dir(df.sparkSession)
    merged = summaries.groupBy("key").agg(F.sum("count").alias(out), F.sum("rows").alias("_rows")).checkpoint(eager=True)
    total = merged.agg(F.sum("_rows")).first()[0] or 0
    return (merged.where(F.col("key").isNotNull() & (F.col(out) >= F.lit((share - error) * total)))
            .select(F.col("key").alias(key), F.col(out)))


def report_heavy_hitters(summary: DataFrame, *, key: str, share: float, error: float,
                         out: str = "est_count") -> DataFrame:
    """Keys of a (pruned) summary whose estimate reaches ``(share - error) * N``."""
    total = summary.where(F.col("key").isNull()).agg(F.sum("rows")).first()[0] or 0
    return (summary.where(F.col("key").isNotNull() & (F.col("count") >= F.lit((share - error) * total)))
            .select(F.col("key").alias(key), F.col("count").alias(out)))
