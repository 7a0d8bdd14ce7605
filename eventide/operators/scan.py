"""Ordered scans that stay distributed, whatever the skew.

Many jobs here are defined "in arrival order": a watermark is the largest event time of all earlier rows, a running
total folds each account's rows in ``seq`` order, an as-of lookup takes the latest earlier update. Spark's analytic
window is the natural tool, but an unpartitioned window sends every row to one task, and a window partitioned by
account sends a hot account (which may hold a third of all rows) to one task.

These helpers run a two-level scan instead:

1. The first order column is cut into ranges of roughly equal row counts, from approximate quantiles
   (:func:`add_order_ranges`). Only the range boundaries reach the driver; their number is
   ``rows / rows_per_range``, a proven bound.
2. Each (key, range) group is scanned with an analytic window, so a hot key is spread over many tasks.
3. Each group's summary goes into a small per-(key, range) table, which is scanned across ranges; the summary of all
   earlier ranges is joined back and combined with the in-range value.

With keys, only keys holding more than ``rows_per_range`` rows (a list bounded by ``rows / rows_per_range``) are
cut into ranges; every other key is scanned whole, so the carried table stays small however many keys there are.

The big input is shuffled once, on (key, range); the summary table is the only other exchange. Planning costs one
narrow pass over the order column (row count and quantile grid) and, with keys, one map-side-combined count per key
to find the hot ones. Range boundaries only balance work: any boundaries give the same result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_COL = "_range"
DEFAULT_ROWS_PER_RANGE = 2_000_000
# Resolution of the one-pass quantile grid used to place range boundaries.
QUANTILE_GRID = 64

_KINDS = ("max", "min", "sum", "count", "last")


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` of ``value`` over the key's rows in order.

    ``max``/``min``/``sum`` skip nulls (null when nothing was seen), ``count`` counts non-null values, and ``last``
    is the latest non-null value (use a struct to carry several columns).
    """

    kind: str
    value: Column

    def __post_init__(self):
        if self.kind not in _KINDS:
            raise ValueError(f"unknown running aggregate {self.kind!r}; expected one of {_KINDS}")


# Session setting that overrides DEFAULT_ROWS_PER_RANGE (rows one ordered-scan task handles).
ROWS_PER_RANGE_CONF = "eventide.scan.rowsPerRange"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rows_per_range_of(spark) -> int:
    """Target rows per range: the session setting ``eventide.scan.rowsPerRange``, else the default."""
    return int(spark.conf.get(ROWS_PER_RANGE_CONF, str(DEFAULT_ROWS_PER_RANGE)))


def order_profile(df: DataFrame, order: str | Column, *, rows_per_range: int | None = None,
                  min_ranges: int = 1) -> tuple[list[float], int]:
    """Boundaries that cut ``order`` into ranges of similar row counts (approximate quantiles), and the row count.

    One pass over the single order column computes the row count and a quantile grid of ``QUANTILE_GRID`` steps;
    the boundaries are picked from that grid. Only when more ranges than grid steps are needed (inputs beyond
    ``QUANTILE_GRID * rows_per_range`` rows) does a second pass ask for exactly those quantiles. Only boundaries,
    whose number is bounded by ``rows / rows_per_range``, reach the driver.
    """
    spark = df.sparkSession
    probe = df.select(_as_col(order).cast("double").alias("_range_key"))
    grid = [i / QUANTILE_GRID for i in range(1, QUANTILE_GRID)]
    first = probe.agg(F.count("_range_key").alias("n"),
                      F.percentile_approx("_range_key", grid, 4 * QUANTILE_GRID).alias("q")).first()
    n_rows = first["n"]
    rows_per_range = rows_per_range or rows_per_range_of(spark)
    wanted = max(1, min_ranges, math.ceil(n_rows / max(1, rows_per_range)))
    if n_rows == 0 or wanted == 1:
        return [], n_rows
    if wanted <= QUANTILE_GRID:
        grid_values = first["q"]
        bounds = [grid_values[round(j * QUANTILE_GRID / wanted) - 1] for j in range(1, wanted)]
    else:
        probs = [j / wanted for j in range(1, wanted)]
        bounds = probe.approxQuantile("_range_key", probs, 1.0 / (4 * wanted))
    return sorted({b for b in bounds if b is not None and not math.isnan(b)}), n_rows


def order_splits(df: DataFrame, order: str | Column, *, rows_per_range: int | None = None,
                 min_ranges: int = 1) -> list[float]:
    """Range boundaries only; see :func:`order_profile`."""
    return order_profile(df, order, rows_per_range=rows_per_range, min_ranges=min_ranges)[0]


def with_ranges(df: DataFrame, order: str | Column, splits: list[float], out: str = RANGE_COL) -> DataFrame:
    """Add ``out``: the index of the range between ``splits`` that holds each row's order value."""
    from pyspark.ml.feature import Bucketizer

    if not splits:
        return df.withColumn(out, F.lit(0))
    keyed = df.withColumn("_range_key", _as_col(order).cast("double"))
    bucketizer = Bucketizer(splits=[-math.inf, *splits, math.inf], inputCol="_range_key",
                            outputCol="_range_double", handleInvalid="keep")
    return (bucketizer.transform(keyed)
            .withColumn(out, F.col("_range_double").cast("int"))
            .drop("_range_key", "_range_double"))


def add_order_ranges(df: DataFrame, order: str | Column, *, rows_per_range: int | None = None,
                     min_ranges: int = 1, out: str = RANGE_COL) -> DataFrame:
    """Add ``out``: the index of the order range holding each row (ranges hold similar row counts).

    Rows with equal order values always share a range, so composite orders stay correct when only their first
    column is used here. The order column must not be null.
    """
    splits = order_splits(df, order, rows_per_range=rows_per_range, min_ranges=min_ranges)
    return with_ranges(df, order, splits, out)


def hot_keys(df: DataFrame, key_col: str, rows_per_range: int) -> DataFrame | None:
    """Keys with more than ``rows_per_range`` rows as a small local DataFrame, or None when there are none.

    Their number is at most ``rows / rows_per_range``, so the list is collected and broadcast by construction.
    """
    spark = df.sparkSession
    counted = df.groupBy(key_col).agg(F.count(F.lit(1)).alias("_n"))
    rows = counted.where(F.col("_n") > rows_per_range).select(key_col).collect()
    return spark.createDataFrame(rows, counted.select(key_col).schema) if rows else None


def split_hot_keys(base: DataFrame, order: Column, rows_per_range: int | None, min_ranges: int
                   ) -> tuple[DataFrame, bool]:
    """Range-split only the keys too big for one task; every other key is one group (range 0).

    Adds ``_scan_hot``, true for the split keys: only their groups can have earlier ranges to carry in.
    """
    spark = base.sparkSession
    rows_per_range = rows_per_range or rows_per_range_of(spark)
    if min_ranges > 1:
        # Splitting is forced: every key is treated as hot.
        flagged = base.withColumn("_scan_hot", F.lit(True))
    else:
        hot = hot_keys(base, "_scan_key", rows_per_range)
        if hot is None:
            return base.withColumn(RANGE_COL, F.lit(0)), True
        flagged = (base.join(F.broadcast(hot.withColumn("_scan_hot", F.lit(True))), "_scan_key", "left")
                   .withColumn("_scan_hot", F.coalesce(F.col("_scan_hot"), F.lit(False))))
    hot_rows = flagged.where(F.col("_scan_hot"))
    splits = order_splits(hot_rows, order, rows_per_range=rows_per_range, min_ranges=min_ranges)
    ranged = with_ranges(flagged, order, splits, out="_scan_hot_range")
    ranged = ranged.withColumn(RANGE_COL, F.when(F.col("_scan_hot"), F.col("_scan_hot_range")).otherwise(F.lit(0)))
    return ranged.drop("_scan_hot_range"), not splits


def _within(kind: str, v: Column, w) -> Column:
    if kind == "max":
        return F.max(v).over(w)
    if kind == "min":
        return F.min(v).over(w)
    if kind == "sum":
        return F.sum(v).over(w)
    if kind == "count":
        return F.count(v).over(w)
    return F.last(v, ignorenulls=True).over(w)


def _total(kind: str, v: Column) -> Column:
    """Aggregate of one whole (key, range) group."""
    if kind == "max":
        return F.max(v)
    if kind == "min":
        return F.min(v)
    if kind == "sum":
        return F.sum(v)
    if kind == "count":
        return F.count(v)
    return F.max_by(v, F.when(v.isNotNull(), F.col("_scan_ord")))


def _across(kind: str, v: Column, w) -> Column:
    """Scan of per-range totals over earlier ranges."""
    if kind == "max":
        return F.max(v).over(w)
    if kind == "min":
        return F.min(v).over(w)
    if kind in ("sum", "count"):
        return F.sum(v).over(w)
    return F.last(v, ignorenulls=True).over(w)


def _combine(kind: str, earlier: Column, within: Column) -> Column:
    if kind == "max":
        return F.greatest(earlier, within)
    if kind == "min":
        return F.least(earlier, within)
    if kind == "sum":
        return F.when(earlier.isNull(), within).when(within.isNull(), earlier).otherwise(earlier + within)
    if kind == "count":
        return F.coalesce(earlier, F.lit(0)) + within
    return F.coalesce(within, earlier)


def running(df: DataFrame, *, keys: Sequence[str], order: Sequence[str | Column], outputs: dict[str, Running],
            inclusive: bool = True, rows_per_range: int | None = None, min_ranges: int = 1,
            ranges_from: DataFrame | None = None) -> DataFrame:
    """Add one column per ``outputs`` entry: the running aggregate over the key's rows in ``order``.

    ``inclusive`` includes the current row; otherwise only strictly earlier rows count (a row never sees itself).
    Keys compare null-safely (a null key is a key). ``order`` should be unique per key; its first column decides
    the ranges. Columns named ``_range``/``_scan_*`` are reserved.

    ``ranges_from`` optionally gives a cheaper DataFrame with the same first order column (for instance the raw
    table before a deduplication) to place the range boundaries; any boundaries give the same result, they only
    balance the work, so this saves recomputing an expensive input. Used for scans without keys.
    """
    keys = list(keys)
    order_cols = [_as_col(o) for o in order]
    names = list(outputs)
    added = {f"_scan_v{i}": outputs[n].value for i, n in enumerate(names)}
    added["_scan_ord"] = F.struct(*[o.alias(f"o{j}") for j, o in enumerate(order_cols)])
    added["_scan_key"] = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
    base = df.withColumns(added)
    if RANGE_COL in base.columns:
        single_range = False
    elif keys:
        base, single_range = split_hot_keys(base, order_cols[0], rows_per_range, min_ranges)
    else:
        source = base if ranges_from is None else ranges_from
        splits = order_splits(source, order_cols[0], rows_per_range=rows_per_range, min_ranges=min_ranges)
        base = with_ranges(base, order_cols[0], splits)
        single_range = not splits

    frame_end = Window.currentRow if inclusive else -1
    in_group = (Window.partitionBy("_scan_key", RANGE_COL).orderBy(*order_cols)
                .rowsBetween(Window.unboundedPreceding, frame_end))
    scanned = base.withColumns({f"_scan_w{i}": _within(outputs[n].kind, F.col(f"_scan_v{i}"), in_group)
                                for i, n in enumerate(names)})

    if single_range:
        # Everything fits one range: the in-range scan is the whole answer.
        result = scanned.withColumns({n: F.col(f"_scan_w{i}") for i, n in enumerate(names)})
        return result.drop(*[c for c in result.columns if c.startswith("_scan_")], RANGE_COL)

    # Per (key, range) totals straight from the input: a partial (map-side) aggregate, so only one small row per
    # group and input partition is shuffled, and the full rows cross the network once (for the window above).
    # Only split keys can have earlier ranges, so only their groups enter the (then small) carried table.
    carry_rows = base.where(F.col("_scan_hot")) if "_scan_hot" in base.columns else base
    totals = carry_rows.groupBy("_scan_key", RANGE_COL).agg(
        *[_total(outputs[n].kind, F.col(f"_scan_v{i}")).alias(f"_scan_t{i}") for i, n in enumerate(names)])
    earlier_ranges = Window.partitionBy("_scan_key").orderBy(RANGE_COL).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        "_scan_key", RANGE_COL,
        *[_across(outputs[n].kind, F.col(f"_scan_t{i}"), earlier_ranges).alias(f"_scan_p{i}")
          for i, n in enumerate(names)])

    joined = scanned.join(carried, on=["_scan_key", RANGE_COL], how="left")
    result = joined.withColumns({n: _combine(outputs[n].kind, F.col(f"_scan_p{i}"), F.col(f"_scan_w{i}"))
                                 for i, n in enumerate(names)})
    drop = [c for c in result.columns if c.startswith("_scan_")]
    if RANGE_COL not in df.columns:
        drop.append(RANGE_COL)
    return result.drop(*drop)
