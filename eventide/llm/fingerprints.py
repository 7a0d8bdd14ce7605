"""Quartile digests: short fingerprints of texts whose difference tells how different the texts are.

Every three bytes in a row are hashed to one of many buckets. For each bucket the digest keeps only the quartile in which
its count lies among all buckets, in two bits, and beside these the length on a logarithmic scale. Edits that leave most
of a text alone leave most of its quartiles alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

BUCKETS = 1024
# The part of the greatest difference that the lengths may make up.
LENGTH_SHARE = 0.1
# Digests that fill fewer buckets than this are those of short texts.
FEW_FILLED = BUCKETS // 8


def digest(text: str | None) -> bytes:
    """The digest of ``text``: a byte for its length, then two bits for each bucket. Null counts as empty."""
    raw = np.frombuffer(b"\0\0" + (text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8).astype(np.uint32)
    triplets = raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]
    places = (triplets * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    counts = np.bincount(places, minlength=BUCKETS)
    quartiles = np.sort(counts)[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    codes = np.searchsorted(quartiles, counts).astype(np.uint8)
    length = min(255, int(8 * np.log2(len(raw) - 1)))
    return bytes([length]) + (codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6).tobytes()


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """1 for equal digests (rows of bytes) down to 0 for those that could not differ more.

    Short texts leave most buckets empty, in which they can't differ. The fewer buckets the shorter text fills, the less
    those count that are empty in both, or any two short texts would look alike.
    """
    far, either = np.zeros(len(left)), np.zeros(len(left))
    filled = np.zeros((2, len(left)))
    for shift in (0, 2, 4, 6):
        one, other = ((x[:, 1:] >> shift & 3).astype(np.int8) for x in (left, right))
        far += np.abs(one - other).sum(axis=1)
        either += ((one | other) > 0).sum(axis=1)
        filled += [(one > 0).sum(axis=1), (other > 0).sum(axis=1)]
    counted = either + (BUCKETS - either) * np.minimum(filled.min(axis=0) / FEW_FILLED, 1) ** 3
    lengths = np.minimum(np.abs(left[:, 0].astype(int) - right[:, 0].astype(int)) / 64, 1)
    return 1 - (1 - LENGTH_SHARE) * far / np.maximum(3 * counted, 1) - LENGTH_SHARE * lengths


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint (text in hexadecimal digits) for each entry of ``columns``: new column, text column.

    A null text has the fingerprint of an empty one, and equal texts have equal ones.
    """
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [pa.array([digest(t).hex() for t in batch.column(batch.schema.get_field_index(f"_{k}")).to_pylist()],
                            pa.string()) for k in columns]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-len(columns)], *new], names=[*others, *columns])

    others = [c for c in docs.columns if c not in columns]
    texts = docs.select(*others, *[F.col(v).cast("string").alias(f"_{k}") for k, v in columns.items()])
    schema = docs.select(*others, *[F.lit("").alias(k) for k in columns]).schema
    return texts.mapInArrow(add, schema)


def _similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    if not len(left):
        return left.astype(float)
    rows = [np.frombuffer(bytes.fromhex("".join(x)), dtype=np.uint8).reshape(len(x), -1) for x in (left, right)]
    return pd.Series(likeness(*rows), index=left.index)


def similarity(left: str, right: str) -> Column:
    """Likeness of two fingerprint columns, from 0 to 1."""
    return pandas_udf(_similarity, "double")(left, right)
