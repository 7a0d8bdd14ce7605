"""Near duplicates by MinHash bands and odd sketches, confirmed on the full shingle sets.

1. Each document becomes its set of word shingles, MinHash samples of it, band keys over the samples, and an odd
   sketch: a bitmap in which each sample flips one bit. The share of bits in which two odd sketches differ tells how
   many samples differ, most precisely where the similarity is high.
2. Documents with equal sets are one from here on.
3. Documents that share a band key are compared by their odd sketches within the key's bucket. Only the edges of a
   spanning forest leave the bucket, not its pairs. The components of these edges are families of likely copies.
4. In each family the full sets are compared, and the links found give the final components.

Buckets and families that are too large for one task are dealt out as pairs of blocks, so that every pair meets in
some task and none needs more memory than two blocks. No bucket, family or number of candidates is capped.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.groups import sorted_groups
from eventide.llm.shingles import mixed, shingle_set
from eventide.llm.tables import saved

# Samples in a band: unrelated texts almost never agree in as many.
BAND_ROWS = 6
# Most probable miss of a pair that is exactly as similar as asked for.
MISS = 1e-7
SKETCH_BITS = 1024
# An odd sketch passes a pair this far below the asked similarity; over five standard errors of the estimate.
SLACK = 0.16
# Bounds of one block of a bucket (documents) and of a family (shingles).
BUCKET_BLOCK = 4_000
FAMILY_BLOCK = 4_000_000


def band_count(similarity: float) -> int:
    """Bands needed so that a pair of this similarity shares no band with a probability of ``MISS`` at most."""
    return math.ceil(math.log(MISS) / math.log(1 - min(similarity, 0.999) ** BAND_ROWS))


def min_hashes(hashes: np.ndarray, count: int) -> np.ndarray:
    """``count`` MinHash samples of a set of 64-bit hashes."""
    odd = mixed(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
    add = mixed(np.arange(count + 1, 2 * count + 1, dtype=np.uint64))
    low = np.full(count, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(hashes), 512):
        part = hashes[start:start + 512]
        low = np.minimum(low, (odd[:, None] * part[None, :] + add[:, None]).min(axis=1))
    return low


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """The parity bitmap of the samples, packed to bytes: each (position, sample) flips one of its bits."""
    places = mixed(samples + mixed(np.arange(len(samples), dtype=np.uint64))) % np.uint64(SKETCH_BITS)
    return np.packbits((np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8))


def most_differing_bits(similarity: float, samples: int) -> int:
    """Bits in which odd sketches may differ while the estimated similarity is at least ``similarity``."""
    return math.floor(SKETCH_BITS / 2 * (1 - math.exp(-4 * samples * (1 - similarity) / SKETCH_BITS)))


def _signed(shingle_words: int, bands: int):
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mixed(np.arange(bands, dtype=np.uint64) + np.uint64(77))
        for batch in batches:
            sizes, names, keys, sketches = [], [], [], []
            for text in batch.column(1).to_pylist():
                hashes = shingle_set(text, shingle_words)
                sizes.append(len(hashes))
                if not len(hashes):
                    names.append(None), keys.append(None), sketches.append(None)
                    continue
                samples = min_hashes(hashes, bands * BAND_ROWS)
                key = seeds
                for column in samples.reshape(bands, BAND_ROWS).T:
                    key = mixed(key + column)
                names.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
                keys.append(key.view(np.int64))
                sketches.append(odd_sketch(samples).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "set_name", "keys", "sketch"])
    return sign


def _bits(sketches: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), dtype=np.uint64).reshape(-1, SKETCH_BITS // 64)


def _close(bits: np.ndarray, i: int, most: int) -> np.ndarray:
    """Which of the sketches before ``i`` differ from it in at most ``most`` bits."""
    return np.bitwise_count(bits[:i] ^ bits[i]).sum(axis=1, dtype=np.int32) <= most


def _stars(ids: np.ndarray, root: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An edge from each node to the smallest id of its component, for nodes that are not it."""
    names, place = np.unique(root, return_inverse=True)
    least = np.full(len(names), np.iinfo(np.int64).max)
    np.minimum.at(least, place, ids)
    other = ids != least[place]
    return ids[other], least[place][other]


def _edges(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate([x[k] for x in found]) if found else np.empty(0, np.int64) for k in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _likely(most: int):
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for group in sorted_groups(batches, "place"):
            ids, bits = group["doc_id"].to_numpy(), _bits(group["sketch"])
            root = np.arange(len(ids))
            for i in range(1, len(ids)):
                for r in np.unique(root[:i][_close(bits, i, most)]):
                    if r != root[i]:
                        root[root == r] = root[i]
            found.append(_stars(ids, root))
            if len(found) >= 10_000:
                yield _edges(found)
                found = []
        yield _edges(found)
    return link


def linked(sets: list[np.ndarray], bits: np.ndarray, most: int, percent: int) -> np.ndarray:
    """A component number for each set; sets are linked if 100 * intersection >= percent * union.

    A pair is compared unless its sketches differ too much, its sizes alone rule the link out, or it is in one
    component already.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    here = np.zeros(len(names), dtype=bool)
    root = np.arange(len(sets))
    for i in range(1, len(sets)):
        able = 100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i])
        others = np.flatnonzero(able & _close(bits, i, most))
        own = flat[starts[i]:starts[i + 1]]
        here[own] = True
        for chunk in np.array_split(others, len(others) // 64 + 1):
            chunk = chunk[root[chunk] != root[i]]
            if not len(chunk):
                continue
            member = here[np.concatenate([flat[starts[j]:starts[j + 1]] for j in chunk])]
            common = np.add.reduceat(member.astype(np.int64), np.concatenate(([0], np.cumsum(sizes[chunk])[:-1])))
            for r in np.unique(root[chunk[100 * common >= percent * (sizes[chunk] + sizes[i] - common)]]):
                root[root == r] = root[i]
        here[own] = False
    return root


def _confirmed(shingle_words: int, most: int, percent: int):
    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "place"):
            sets = [shingle_set(t, shingle_words) for t in group["text"].to_pylist()]
            yield _edges([_stars(group["doc_id"].to_numpy(), linked(sets, _bits(group["sketch"]), most, percent))])
    return confirm


def _dealt(members: DataFrame, key: str, blocks) -> DataFrame:
    """Rows of each ``key`` brought together as ``place``; with several blocks, once for each pair of blocks."""
    own = F.pmod(F.xxhash64("doc_id"), F.col("_blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1),
                        lambda other: F.xxhash64(key, F.least("_own", other), F.greatest("_own", other)))
    return (members.withColumn("_blocks", F.ceil(blocks).cast("long")).withColumn("_own", own)
            .withColumn("place", F.explode(pairs)).drop("_blocks", "_own")
            .repartition("place").sortWithinPartitions("place"))


def near_duplicates(docs: DataFrame, *, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): each document's group of near duplicates.

    Two documents are linked if their sets of distinct shingles of ``shingle_words`` words have
    100 * intersection >= ``percent`` * union. ``component_id`` is the smallest doc_id that can be reached over links,
    and ``kept`` marks that document. A text with fewer words is one shingle; a null text or one without words has
    none and is linked with nothing. Rows of one doc_id give a row each; other columns are ignored.
    """
    similarity, bands = percent / 100, band_count(percent / 100)
    most = most_differing_bits(similarity - SLACK, bands * BAND_ROWS)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = saved(rows.mapInArrow(
        _signed(shingle_words, bands),
        "doc_id long, n_shingles long, set_name binary, keys array<long>, sketch binary"), "signatures")
    firsts = signed.where("set_name is not null").groupBy("set_name").agg(F.min("doc_id").alias("first_id"))

    alone = signed.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    keyed = alone.select("doc_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = keyed.join(shared, "key").join(alone.select("doc_id", "sketch"), "doc_id")
    likely = _dealt(buckets, "key", F.col("n") / BUCKET_BLOCK).select("place", "doc_id", "sketch") \
        .mapInArrow(_likely(most), "a long, b long")
    families = saved(connected_components(likely), "families")

    sizes = (families.join(signed, F.col("node") == F.col("doc_id"))
             .select("node", "component", "n_shingles", "sketch"))
    totals = sizes.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    members = (sizes.join(totals, "component").withColumnRenamed("node", "doc_id").join(rows, "doc_id"))
    links = _dealt(members, "component", F.col("total") / FAMILY_BLOCK).select("place", "doc_id", "text", "sketch") \
        .mapInArrow(_confirmed(shingle_words, most, percent), "a long, b long")
    groups = connected_components(links)

    named = (firsts.join(groups, F.col("first_id") == F.col("node"), "left")
             .select("set_name", F.coalesce("component", "first_id").alias("component_id")))
    return (signed.select("doc_id", "n_shingles", "set_name").join(named, "set_name", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
