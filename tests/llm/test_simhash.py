import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from eventide.llm import simhash
from eventide.llm.simhash import block_keys, fingerprint, simhash_groups

CAPITALS = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(CAPITALS))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_by_definition(corpus):
    texts = [r["text"] for r in corpus.collect()] + ["a b c", "A b c d", "É \x1c x\x85y"]
    assert [fingerprint(t, 4) for t in texts] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("part", [5, 20_000])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(simhash, "PART", part)
    rng = random.Random(8)
    texts = [None, "", " "] + [" ".join(rng.choices("abcdefghij", k=rng.choice([2, 5, 40, 300]))) for _ in range(60)]
    for _ in range(150):  # copies with a changed word now and then, also of copies
        words = (rng.choice(texts) or "").split(" ")
        words[rng.randrange(len(words))] = rng.choice("abcdefghijABC")
        texts.append(" ".join(words))
    ids = rng.sample(range(10_000), len(texts))
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    prints = np.array([plain_fingerprint(t) for t in texts], dtype=np.uint64)
    group = dict(zip(ids, ids))
    for i in range(len(ids)):
        for j in np.flatnonzero(np.bitwise_count(prints[:i] ^ prints[i]) <= 4):
            a, b = sorted((group[ids[i]], group[ids[j]]))
            group = {k: a if v == b else v for k, v in group.items()}
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash_groups(docs).collect()}
    assert found == {i: (f"{p:016x}", group[i]) for i, p in zip(ids, prints.tolist())}
    assert 5 < len(set(group.values())) < 150


def test_close_fingerprints_share_a_key(spark):
    rng = random.Random(2)
    pairs = [(a, a ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 4)))) for a in (rng.getrandbits(63) for _ in range(300))]
    keys = spark.createDataFrame(pairs, "a long, b long").select(F.arrays_overlap(block_keys(F.col("a"), 4), block_keys(F.col("b"), 4)).alias("x"))
    assert keys.where("x").count() == 300


def test_odd_tables(corpus, nothing):
    found = simhash_groups(corpus.union(corpus)).collect()
    assert len(found) == 24 and {r["component_id"] for r in found if r["doc_id"] in (3, 4, 5)} == {3}
    assert simhash_groups(nothing).count() == 0
    nameless = simhash_groups(corpus.withColumn("doc_id", F.lit(None).cast("long"))).collect()
    assert len(nameless) == 12 and {r["component_id"] for r in nameless} == {None}
