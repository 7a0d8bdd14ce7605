"""First sight in a stream that never forgets: compact filters of all ids seen, and the ids themselves for the doubtful few.

Ids are dealt into buckets, and each bucket has a Bloom filter, a bitmap that knows every id it was given and mistakes
few others for them. An id that the filter doesn't know is new, and no stored id is read for it. Only the others are looked
up among what was emitted, so that the result is exact. What was emitted is never rewritten, and a filter that is full gets
another one beside it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.operators.keyed import first_per_key
from eventide.sources.keyed_table import KeyedTable, merge_stream

# Bits and probes of one filter: with at most one id for 12 bits, about 3 of 1,000 others are taken for known.
BITS, PROBES = 1 << 20, 8
BUCKETS = 32
_STATE = "bucket string, filters array<struct<n: long, bits: binary>>"


def places(hashes: np.ndarray) -> np.ndarray:
    """The bits of each id, one row of ``PROBES`` for each 64-bit hash."""
    hashes = hashes.view(np.uint64)
    first, step = hashes & np.uint64(0xFFFFFFFF), hashes >> np.uint64(32) | np.uint64(1)
    return ((first[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)) % np.uint64(BITS)).astype(np.int64)


def known(filters: list[dict] | None, hashes: np.ndarray) -> np.ndarray:
    """Which ids one of the filters may have been given."""
    at, found = places(hashes), np.zeros(len(hashes), dtype=bool)
    for one in filters or ():
        found |= (np.frombuffer(one["bits"], dtype=np.uint8)[at >> 3] >> (at & 7) & 1).astype(bool).all(axis=1)
    return found


def extended(filters: list[dict] | None, hashes: np.ndarray) -> list[dict]:
    """The filters with more ids: the last one takes as many as it can hold well, then new ones are begun. Ids that a filter
    takes for known already need no place."""
    hashes = hashes[~known(filters, hashes)]
    filters, most = list(filters or ()), BITS // 12
    while len(hashes):
        if not filters or filters[-1]["n"] >= most:
            filters.append({"n": 0, "bits": bytes(BITS // 8)})
        last = filters[-1]
        part, hashes = np.split(hashes, [most - last["n"]])
        set_bits = np.unpackbits(np.frombuffer(last["bits"], dtype=np.uint8), bitorder="little")
        set_bits[places(part).ravel()] = 1
        filters[-1] = {"n": last["n"] + len(part), "bits": np.packbits(set_bits, bitorder="little").tobytes()}
    return filters


def _doubtful(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes (bucket, hashes, filters) that some filter of their bucket knows."""
    for batch in batches:
        for hashes, filters in zip(batch.column("hashes"), batch.column("filters")):
            ids = hashes.values.to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids[known(filters.as_py(), ids)])], names=["hash"])


def _extended(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("n", pa.int64()), ("bits", pa.binary())]))
    for batch in batches:
        for bucket, hashes, filters in zip(*(batch.column(c) for c in ("bucket", "hashes", "filters"))):
            new = extended(filters.as_py(), hashes.values.to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([bucket.as_py()]), pa.array([new], kind)], names=["bucket", "filters"])


def first_sights(stream: DataFrame, path: str, *, key: str, schema: str, order: str = "seq") -> DataFrame:
    """The first row of each ``key`` in ``stream``, by ``order``; everything is kept in the folder ``path``.

    ``schema`` is that of the stream's rows. Another run with the same folder goes on where this one stopped. A null key
    is a key like others.
    """
    table = KeyedTable(stream.sparkSession, f"{path}/filters", _STATE, "bucket", buckets=BUCKETS)
    digest = F.xxhash64(F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit("")))

    def step(batch: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
        firsts = first_per_key(batch, keys=[key], order=order).withColumn("hash", digest)
        asked = (firsts.select("hash", F.pmod(F.shiftright("hash", 7), F.lit(BUCKETS)).cast("string").alias("bucket"))
                 .groupBy("bucket").agg(F.collect_set("hash").alias("hashes")).join(stored, "bucket", "left"))
        doubtful = asked.mapInArrow(_doubtful, "hash long").distinct()
        # Only what the filters may know is looked up among the ids.
        seen = table.results(schema).select(key).withColumn("hash", digest).join(doubtful, "hash", "left_semi")
        same = firsts[key].eqNullSafe(seen[key]) & (firsts["hash"] == seen["hash"])
        new = firsts.join(seen, same, "left_anti")
        return new.select(StructType.fromDDL(schema).names), asked.mapInArrow(_extended, _STATE)

    merge_stream(stream, table, f"{path}/checkpoint", step)
    return table.results(schema)
