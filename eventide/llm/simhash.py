"""Near duplicates by SimHash fingerprints, compared through their distances to fixed reference fingerprints.

Two fingerprints that differ in few bits are about as far from any third one. Their distances to many references are
therefore tabled once, and a pair is discarded as soon as one of these differs too much; only survivors are compared.

Candidates share some blocks of bits: if few bits differ, most blocks have none that does. Within a bucket, rows
are sorted by the distance to the first reference, so that each is compared only with those a little further on. Equal
fingerprints are one from the start, and of the links in a bucket only a spanning forest leaves it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.groups import slices, whole_groups
from eventide.llm.shingles import mixed
from eventide.llm.tables import saved

SEED = 42
REFERENCES = mixed(np.arange(1, 17, dtype=np.uint64))
# Blocks that two fingerprints surely share, and so the bits of a bucket: 64 * SHARED / (most + SHARED).
SHARED = 2
# Fingerprints of a bucket that one task compares; larger buckets are dealt out as pairs of parts.
PART = 20_000
ROWS_AT_ONCE = 50_000


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of ``text`` over its runs of ``words`` words, repeated ones included; a bit is set if it is set in over
    half of the runs' hashes. A to Z count as a to z. A shorter text is one run, and no words give zero."""
    import xxhash

    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    line = memoryview(b" ".join(found))
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    size = min(words, len(found))
    starts = np.concatenate(([0], ends[:len(found) - size] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts.tolist(), ends[size - 1:].tolist())), np.uint64, len(starts))
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return sum(1 << i for i in np.flatnonzero(2 * ones > len(hashes)).tolist())


def with_simhash(docs: DataFrame, words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint as a signed long."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1_000):
            found = np.array([fingerprint(t, words) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(add, "doc_id long, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def block_keys(fingerprints: Column, most: int) -> Column:
    """An array of keys; two fingerprints that differ in at most ``most`` bits have at least one in common."""
    cuts = [64 * i // (most + SHARED) for i in range(most + SHARED + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return F.array(*[F.xxhash64(F.lit(i), fingerprints.bitwiseAND(F.lit(_signed(sum(chosen)))))
                     for i, chosen in enumerate(combinations(masks, SHARED))])


class _Forest:
    """Which of a number of nodes are connected."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        root = self.root
        for x, y in zip(a.tolist(), b.tolist()):
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            root[max(x, y)] = min(x, y)
        while not np.array_equal(root, root[root]):
            root = root[root]
        self.root = root


def links(places: np.ndarray, fingerprints: np.ndarray, most: int) -> np.ndarray:
    """For each row the number of the first row that it is linked with, directly or not, within its place.

    Rows must be sorted by place, and there by distance to the first reference.
    """
    table = np.array([np.bitwise_count(fingerprints ^ r) for r in REFERENCES], dtype=np.int8)
    forest, here, step = _Forest(len(places)), np.arange(len(places)), 1
    while len(here := here[here < len(places) - step]):
        there = here + step
        # What is too far on, in place or distance, is so for all later steps.
        near = (places[here] == places[there]) & (table[0, there] - table[0, here] <= most)
        here, there = here[near], there[near]
        apart = forest.root[here] != forest.root[there]
        a, b = here[apart], there[apart]
        for distances in table[1:]:
            close = np.abs(distances[a] - distances[b]) <= most
            a, b = a[close], b[close]
        close = np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= most
        if close.any():
            forest.join(a[close], b[close])
        step += 1
    return forest.root


def _linked(most: int):
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "place", ROWS_AT_ONCE):
            places, ids, found = (table[c].to_numpy() for c in ("place", "doc_id", "fingerprint"))
            root = links(places, found.view(np.uint64), most)
            other = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays([pa.array(ids[other]), pa.array(ids[root[other]])], names=["a", "b"])
    return link


def simhash_groups(docs: DataFrame, *, words: int = 4, most: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id): each document's group of fingerprints that differ in at most ``most`` bits.

    ``fingerprint`` has 16 lower-case hexadecimal digits; ``component_id`` is the smallest doc_id that can be reached over
    links. Null texts and those without words have the fingerprint zero and are linked like others. Rows of one doc_id
    give a row each; one without doc_id belongs to the group of its fingerprint. Other columns are ignored.
    """
    signed = saved(with_simhash(docs, words), "simhash")
    firsts = saved(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "fingerprints")
    keyed = firsts.where("doc_id is not null").select("doc_id", "fingerprint", F.explode(block_keys(F.col("fingerprint"), most)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / PART)
    own = F.pmod(F.xxhash64("doc_id"), "parts")
    # Every pair of parts meets in a place; a bucket of one part is a place.
    places = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                         lambda other: F.xxhash64("key", F.least("own", other), F.greatest("own", other)))
    first_distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(_signed(int(REFERENCES[0])))))
    dealt = (keyed.join(sizes, "key").withColumn("parts", parts).withColumn("own", own)
             .select(F.explode(places).alias("place"), "doc_id", "fingerprint", first_distance.alias("distance"))
             .repartition("place").sortWithinPartitions("place", "distance"))
    groups = connected_components(dealt.select("place", "doc_id", "fingerprint").mapInArrow(_linked(most), "a long, b long"))
    named = (firsts.join(groups, F.col("doc_id") == F.col("node"), "left")
             .select("fingerprint", F.coalesce("component", "doc_id").alias("component_id")))
    return signed.join(named, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
