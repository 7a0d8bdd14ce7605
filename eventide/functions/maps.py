"""Maps from key/value pairs: one-entry maps, merged lookup maps, and safe reads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pair_to_map(key: str | Column, value: str | Column) -> Column:
    """``{key: value}`` for one row."""
    return F.create_map(F.col(key) if isinstance(key, str) else key, F.col(value) if isinstance(value, str) else value)


def merged_map(key: str | Column, value: str | Column) -> Column:
    """Aggregate: one map from all (key, value) pairs of a group; keys must already be unique per group."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.map_from_entries(F.collect_list(F.struct(k.alias("key"), v.alias("value"))))


def map_get(m: str | Column, key: str | Column) -> Column:
    """The value for ``key``, or null when absent."""
    mc = F.col(m) if isinstance(m, str) else m
    return F.try_element_at(mc, F.col(key) if isinstance(key, str) else key)


def map_has(m: str | Column, key: str | Column) -> Column:
    """True when the map holds ``key``."""
    mc = F.col(m) if isinstance(m, str) else m
    return F.map_contains_key(mc, F.col(key) if isinstance(key, str) else key)
