"""Properties: operators agree with plain Python on generated rows, however the input is partitioned."""

import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators.keyed import first_per_key, latest_per_key
from eventide.operators.topk import top_k
from eventide.operators.windows import rows_at_window_extreme, window_median

ROWS = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", "c"]),
                          st.one_of(st.none(), st.integers(-20, 20)),
                          st.integers(0, 3)), min_size=1, max_size=60)
SETTINGS = settings(max_examples=10, deadline=None, derandomize=True,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows, partitions):
    data = [(i * 7 + 3, k, v, d * 1000 + i) for i, (k, v, d) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k string, v int, t long")
    return data, df.repartition(partitions)


@SETTINGS
@given(rows=ROWS, partitions=st.integers(1, 7))
def test_first_and_latest_per_key(spark, rows, partitions):
    data, df = frame(spark, rows, partitions)
    first, last = {}, {}
    for seq, k, v, _ in sorted(data):
        first.setdefault(k, (seq, v))
        last[k] = (seq, v)
    assert {r.k: (r.seq, r.v) for r in first_per_key(df, keys=["k"], columns=["seq", "v"]).collect()} == first
    assert {r.k: (r.seq, r.v) for r in latest_per_key(df, keys=["k"], columns=["seq", "v"]).collect()} == last


@SETTINGS
@given(rows=ROWS, partitions=st.integers(1, 7), k=st.integers(1, 4))
def test_top_k_per_group(spark, rows, partitions, k):
    data, df = frame(spark, rows, partitions)
    totals = {}
    for _, key, v, t in data:
        if v is not None:
            day = t // 1000
            totals[(day, key)] = totals.get((day, key), 0) + v
    expected = {}
    for (day, key), total in sorted(totals.items(), key=lambda kv: (kv[0][0], -kv[1], kv[0][1])):
        expected.setdefault(day, []).append((key, total))
    sums = (df.where(F.col("v").isNotNull()).withColumn("day", (F.col("t") / 1000).cast("long"))
            .groupBy("day", "k").agg(F.sum("v").alias("total")))
    got = top_k(sums, groups=["day"], order=[F.col("total").desc(), F.col("k").asc()], k=k, salt_on="k", salts=3)
    ranked = {}
    for r in sorted(got.collect(), key=lambda r: (r.day, r.rank)):
        ranked.setdefault(r.day, []).append((r.k, r.total))
    assert ranked == {day: rows_[:k] for day, rows_ in expected.items()}


@SETTINGS
@given(rows=ROWS, partitions=st.integers(1, 7))
def test_median_and_extremes(spark, rows, partitions):
    data, df = frame(spark, rows, partitions)
    groups = {}
    for seq, key, v, t in data:
        groups.setdefault((key, t - t % 1000), []).append((seq, v))
    medians = {(r.k, r.window_start): r.median
               for r in window_median(df, keys=["k"], time_ms="t", size_ms=1000, value="v").collect()}
    for g, members in groups.items():
        values = [v for _, v in members if v is not None]
        assert medians[g] == (float(statistics.median(values)) if values else None)
    extremes = rows_at_window_extreme(df.where("v is not null"), keys=["k"], time_ms="t", size_ms=1000, value="v")
    expected = set()
    for g, members in groups.items():
        values = [v for _, v in members if v is not None]
        if values:
            expected |= {seq for seq, v in members if v == max(values)}
    assert {r.seq for r in extremes.collect()} == expected
