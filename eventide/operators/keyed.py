"""Per-key state over ordered rows: latest and first values, running reduces and folds, previous-row reads.

Batch forms of keyed stream state. Each is exact and distributed: "last write wins" and "first seen" are
map-side-combined aggregates (``max_by`` / ``min_by``), and running state uses the two-level scan of
:mod:`eventide.operators.scan`, so a hot key is spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Running, running


def latest_per_key(df: DataFrame, *, keys: Sequence[str], order: str = "seq",
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the columns of its row with the largest ``order`` (last write wins, nulls included)."""
    cols = [c for c in (columns or df.columns) if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in cols])


def first_per_key(df: DataFrame, *, keys: Sequence[str], order: str = "seq",
                  columns: Sequence[str] | None = None) -> DataFrame:
    """First-seen deduplication: one row per key, the one with the smallest ``order`` (state never expires)."""
    cols = [c for c in (columns or df.columns) if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.col(order)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in cols])


def running_reduce(df: DataFrame, *, keys: Sequence[str], value: str, order: Sequence[str] = ("seq",),
                   step: int = 1, out: str = "running", **scan_options) -> DataFrame:
    """Running keyed reduce ``acc' = acc + step + v``; the first row passes ``v`` unchanged.

    Closed form: ``sum + step * (count - 1)``. ``step = 0`` is a plain running sum. Rows with a null ``value``
    must be removed first (they neither emit nor change state). Arithmetic is 64-bit.
    """
    v = F.col(value).cast("long")
    scanned = running(df, keys=keys, order=list(order),
                      outputs={"_rs": Running("sum", v), "_rc": Running("count", v)}, **scan_options)
    return scanned.withColumn(out, F.col("_rs") + F.lit(step) * (F.col("_rc") - 1)).drop("_rs", "_rc")


@dataclass(frozen=True)
class Fold:
    """A keyed fold whose step is associative, so Spark can evaluate it as a distributed scan.

    ``kind`` is one of ``max``, ``min``, ``sum``, ``count``, ``last``; ``value`` is the column folded in.
    """

    kind: str
    value: Column

    @staticmethod
    def max(value: str | Column) -> "Fold":
        return Fold("max", F.col(value) if isinstance(value, str) else value)

    @staticmethod
    def min(value: str | Column) -> "Fold":
        return Fold("min", F.col(value) if isinstance(value, str) else value)

    @staticmethod
    def sum(value: str | Column) -> "Fold":
        return Fold("sum", F.col(value) if isinstance(value, str) else value)


def running_fold(df: DataFrame, fold: Fold, *, keys: Sequence[str], order: Sequence[str] = ("seq",),
                 out: str = "folded", **scan_options) -> DataFrame:
    """Emit the fold's state after every row, per key in ``order`` (a caller-supplied keyed fold)."""
    return running(df, keys=keys, order=list(order), outputs={out: Running(fold.kind, fold.value)}, **scan_options)


def previous_row(df: DataFrame, *, keys: Sequence[str], columns: Sequence[str], order: str = "seq",
                 prefix: str = "prev_", **scan_options) -> DataFrame:
    """Read the key's previous row (in ``order``) before overwriting it: adds ``prev_<c>`` for each column.

    All ``prev_`` values are null for a key's first row.
    """
    carried = F.struct(*[F.col(c).alias(c) for c in columns])
    scanned = running(df, keys=keys, order=[order], outputs={"_prev": Running("last", carried)}, inclusive=False,
                      **scan_options)
    for c in columns:
        scanned = scanned.withColumn(prefix + c, F.col("_prev")[c])
    return scanned.drop("_prev")


def map_state_probe(df: DataFrame, *, keys: Sequence[str], entry: str = "1", write: Column | None = None,
                    order: str = "seq", out: str = "state_hit", **scan_options) -> DataFrame:
    """Probe entry ``entry`` of each key's map state before the row's own (optional) write; pass rows on.

    ``write`` is the value a row writes to that entry, or null for no write. With no writer at all, nothing can be
    in the state, so every probe misses and no shuffle is needed.
    """
    if write is None:
        return df.withColumn(out, F.lit(False))
    scanned = running(df, keys=keys, order=[order], outputs={"_seen": Running("last", write)}, inclusive=False,
                      **scan_options)
    return scanned.withColumn(out, F.col("_seen").isNotNull()).drop("_seen")


def deviations(value: Column, mean: Column, std: Column) -> Column:
    """How many standard deviations ``value`` is from ``mean``: infinitely many if it differs and ``std`` is 0."""
    off = value - mean
    return F.when(std > 0, off / std).when(off == 0, F.lit(0.0)).otherwise(F.signum(off) * F.lit(float("inf")))
