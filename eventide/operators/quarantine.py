"""Validation with a reason: the first failing check names the row's reason; clean rows have none.

``with_reason`` adds the reason column; ``split`` returns the clean and quarantined parts, which a job writes to its
onward and quarantine tables.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """``CASE WHEN fails_1 THEN reason_1 ... END``: checks are (reason, failing-condition) in priority order."""
    expr = None
    for reason, failing in checks:
        cond = F.coalesce(failing, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr if expr is not None else F.lit(None).cast("string")


def with_reason(df: DataFrame, checks: Sequence[tuple[str, Column]], out: str = "reason") -> DataFrame:
    """Add ``out``: the first failing check's reason, or null for a clean row."""
    return df.withColumn(out, first_failure(checks))


def split(df: DataFrame, reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """(clean rows without the reason column, quarantined rows with it)."""
    return df.where(F.col(reason).isNull()).drop(reason), df.where(F.col(reason).isNotNull())
