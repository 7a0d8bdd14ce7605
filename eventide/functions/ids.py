"""Surrogate ids: random 32-hex ids for plain inserts, content-derived ids for idempotent appends."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_hex_id() -> Column:
    """A fresh random UUID as 32 lowercase hex characters (the dashes removed)."""
    return F.replace(F.expr("uuid()"), F.lit("-"), F.lit(""))


def content_hex_id(columns: Sequence[str | Column]) -> Column:
    """32 lowercase hex characters (MD5) that depend only on the values of ``columns``.

    Each value is length-prefixed and nulls get their own marker, so equal content gives equal ids and different
    content (including null versus empty text) gives different ids.
    """
    parts: list[Column] = []
    for c in columns:
        col = F.col(c) if isinstance(c, str) else c
        text = col.cast("string")
        parts.append(F.when(text.isNull(), F.lit("N;"))
                     .otherwise(F.concat(F.lit("S"), F.length(text).cast("string"), F.lit(":"), text, F.lit(";"))))
    return F.md5(F.concat(*parts))
