"""Lookups: a static dimension join and an as-of join against a stream of keyed updates.

``lookup`` is the broadcast-lookup of a dimension: a left equi-join with exactly one output per input row. No
broadcast is forced: with adaptive execution on, Spark measures the dimension at run time and broadcasts it only
under ``spark.sql.adaptive.autoBroadcastJoinThreshold``; beyond that it stays a shuffle join, with skewed
partitions split. ``lookup_broadcast`` forces the broadcast for callers who have bounded the dimension themselves.

``as_of_latest`` attaches the update in force at each row: the latest update for the row's key with an order
value at or before the row's. It merges both inputs in one ordered scan, like a keyed stream connected to a
broadcast rule stream, and is distributed by key and order range.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.keyed import latest_per_key
from eventide.operators.scan import Running, running


def lookup(df: DataFrame, dim: DataFrame, *, key: str, dim_key: str, columns: Sequence[str],
           null_matches_null: bool = True) -> DataFrame:
    """Left lookup of ``columns`` from ``dim`` (one row per ``dim_key``) into every row of ``df``."""
    right = dim.select(F.col(dim_key).alias("_dim_key"), *columns)
    cond = (F.col(key).eqNullSafe(F.col("_dim_key")) if null_matches_null else F.col(key) == F.col("_dim_key"))
    return df.join(right, cond, "left").drop("_dim_key")


def lookup_broadcast(df: DataFrame, dim: DataFrame, *, key: str, dim_key: str, columns: Sequence[str],
                     null_matches_null: bool = True) -> DataFrame:
    """As :func:`lookup`, with the dimension broadcast to every task (the caller bounds its size)."""
    right = F.broadcast(dim.select(F.col(dim_key).alias("_dim_key"), *columns))
    cond = (F.col(key).eqNullSafe(F.col("_dim_key")) if null_matches_null else F.col(key) == F.col("_dim_key"))
    return df.join(right, cond, "left").drop("_dim_key")


def latest_dimension(changelog: DataFrame, *, key: str, order: str = "seq",
                     columns: Sequence[str] | None = None) -> DataFrame:
    """Collapse an append-only change log to its current state: one row per key, last write wins."""
    return latest_per_key(changelog, keys=[key], order=order, columns=columns)


def as_of_latest(df: DataFrame, updates: DataFrame, *, key: str, update_key: str, order: str = "seq",
                 update_order: str = "seq", columns: Sequence[str], prefix: str = "",
                 order_out: str | None = None, **scan_options) -> DataFrame:
    """For each row of ``df``: the latest row of ``updates`` with the same key and ``update_order <= order``.

    Adds ``columns`` (optionally prefixed) and, if ``order_out`` is given, the chosen update's order value. On equal
    order values the update applies first. An update whose values are null still wins (no fill from older
    updates). Keys compare exactly; rows and updates with a null key never match.
    """
    payload_cols = [c for c in df.columns]
    data = df.select(
        F.col(key).alias("_k"), F.col(order).cast("long").alias("_o"), F.lit(1).alias("_tag"),
        F.struct(*[F.col(c) for c in payload_cols]).alias("_row"),
        F.lit(None).cast(_struct_type(updates, update_order, columns)).alias("_upd"))
    upd = updates.where(F.col(update_key).isNotNull()).select(
        F.col(update_key).alias("_k"), F.col(update_order).cast("long").alias("_o"), F.lit(0).alias("_tag"),
        F.lit(None).cast(data.schema["_row"].dataType).alias("_row"),
        F.struct(F.col(update_order).cast("long").alias("_uo"), *[F.col(c) for c in columns]).alias("_upd"))
    merged = data.unionByName(upd)
    scanned = running(merged, keys=["_k"], order=["_o", "_tag"], outputs={"_in_force": Running("last", F.col("_upd"))},
                      inclusive=True, **scan_options)
    kept = scanned.where(F.col("_tag") == 1)
    outs = [F.col("_row")[c].alias(c) for c in payload_cols]
    if order_out:
        outs.append(F.col("_in_force")["_uo"].alias(order_out))
    outs += [F.col("_in_force")[c].alias(prefix + c) for c in columns]
    return kept.select(*outs)


def _struct_type(updates: DataFrame, update_order: str, columns: Sequence[str]) -> str:
    fields = ["_uo: bigint"] + [f"`{c}`: {updates.schema[c].dataType.simpleString()}" for c in columns]
    return "struct<" + ", ".join(fields) + ">"
