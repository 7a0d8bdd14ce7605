import numpy as np

from eventide.session import scratch_path
from eventide.streaming import first_sight
from eventide.streaming.first_sight import extended, first_sights, known


def test_filters_forget_nothing_and_invent_little():
    ids = np.random.default_rng(1).integers(-2**62, 2**62, 300_000)
    filters = None
    for part in np.split(ids[:200_000], 4):
        filters = extended(filters, part)
    assert known(filters, ids[:200_000]).all() and len(filters) == 3
    assert known(filters, ids[200_000:]).mean() < 0.02
    assert extended(filters, ids[:1000]) == filters


def test_first_sight_over_several_runs(spark, monkeypatch):
    monkeypatch.setattr(first_sight, "BITS", 1 << 10)  # so small that most ids must be looked up
    base = scratch_path(spark, "first-sight")
    rows = [(i, f"k{i * i % 97}" if i % 7 else None, i) for i in range(400)]
    for start in range(0, 400, 100):
        spark.createDataFrame(rows[start:start + 100], "seq long, key string, n int").coalesce(1).write.mode("append").parquet(f"{base}/in")
        stream = spark.readStream.schema("seq long, key string, n int").parquet(f"{base}/in")
        found = first_sights(stream, f"{base}/seen", key="key", schema="seq long, key string, n int")
    expected = {}
    for row in rows:
        expected.setdefault(row[1], row)
    assert sorted(map(tuple, found.collect())) == sorted(expected.values())
