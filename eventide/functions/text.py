"""Text rendering of rows: labels, tuple lines, ``name_value:`` row encoding and packed list records.

Null prints as ``null``, as JVM string concatenation renders it (Spark's ``concat`` would return NULL).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_TEXT = "null"
TOTAL_LABEL = "总和"  # label ("total") printed before a window sum


def as_text(c: str | Column) -> Column:
    """A value as text, with null printed as ``null``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(NULL_TEXT))


def label(prefix: str, c: str | Column) -> Column:
    """``prefix`` followed by the value, e.g. a total label or a side prefix."""
    return F.concat(F.lit(prefix), as_text(c))


def joined(parts: Sequence[str | Column], sep: str = ",") -> Column:
    """Values joined by ``sep`` with nulls printed, e.g. ``name,age``."""
    out: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            out.append(F.lit(sep))
        out.append(as_text(p))
    return F.concat(*out)


def tuple_line(*parts: str | Column) -> Column:
    """A tuple printed as ``(a,b)``."""
    return F.concat(F.lit("("), joined(parts), F.lit(")"))


def encode_row(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """``col_value:`` for every column in order, no escaping, trailing colon; decimals in plain notation."""
    cols = list(columns or df.columns)
    pieces: list[Column] = []
    for c in cols:
        # Spark renders decimals in plain notation with their scale (12.50), like the relational driver.
        pieces += [F.lit(f"{c}_"), as_text(F.col(c)), F.lit(":")]
    return F.concat(*pieces)


def pack(lines: Column, order: Column) -> Column:
    """Aggregate: ``[l1, l2, ...]`` of one group's lines in ``order``; use inside ``groupBy(...).agg``."""
    ordered = F.array_sort(F.collect_list(F.struct(order.alias("o"), lines.alias("l"))))
    return F.concat(F.lit("["), F.array_join(F.transform(ordered, lambda x: x["l"]), ", "), F.lit("]"))


EMPTY_PACK = "[]"
