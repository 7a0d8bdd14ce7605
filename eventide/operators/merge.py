"""Tagged merge of two streams (UNION ALL with a side label), as a two-input stream function logs them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIDE_PREFIXES = {1: "processElement1:", 2: "processElement2:"}  # labels a two-input stream function prints per side


def tagged_merge(first: DataFrame, second: DataFrame, *, value: str = "line", out: str = "tagged") -> DataFrame:
    """Union both inputs (keeping their columns) and add ``out`` = side label + value; works on streams too."""
    a = first.withColumn(out, F.concat(F.lit(SIDE_PREFIXES[1]), F.coalesce(F.col(value), F.lit("null"))))
    b = second.withColumn(out, F.concat(F.lit(SIDE_PREFIXES[2]), F.coalesce(F.col(value), F.lit("null"))))
    return a.unionByName(b)
