"""The distributed ordered scan equals a sequential fold, for any split into ranges and with hot or null keys."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators.scan import Running, add_order_ranges, running


def sequential(rows, inclusive):
    state, out = {}, {}
    for seq, key, v in sorted(rows):
        s = state.setdefault(key, {"max": None, "sum": None, "count": 0, "last": None})
        if not inclusive:
            out[seq] = dict(s)
        if v is not None:
            s["max"] = v if s["max"] is None else max(s["max"], v)
            s["sum"] = v if s["sum"] is None else s["sum"] + v
            s["count"] += 1
            s["last"] = v
        if inclusive:
            out[seq] = dict(s)
    return out


def outputs():
    return {k: Running(k, F.col("v")) for k in ("max", "sum", "count", "last")}

row_lists = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
                               st.one_of(st.none(), st.integers(-50, 50))), min_size=0, max_size=60)


@settings(max_examples=15, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=row_lists, ranges=st.integers(1, 9), inclusive=st.booleans())
def test_scan_equals_sequential_fold(spark, rows, ranges, inclusive):
    data = [(i * 3 + 1, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k string, v int")
    got = running(df, keys=["k"], order=["seq"], outputs=outputs(), inclusive=inclusive, min_ranges=ranges)
    expected = sequential(data, inclusive)
    for r in got.collect():
        assert {"max": r["max"], "sum": r["sum"], "count": r["count"], "last": r["last"]} == expected[r.seq]
    assert got.count() == len(data)


def test_global_scan_with_many_ranges(spark):
    data = [(i, None, (i * 7919) % 1000) for i in range(3000)]
    df = spark.createDataFrame(data, "seq long, k string, v int")
    got = running(df, keys=[], order=["seq"], outputs={"m": Running("max", F.col("v"))}, inclusive=False,
                  min_ranges=16)
    best, expected = None, {}
    for s, _, v in data:
        expected[s] = best
        best = v if best is None else max(best, v)
    assert {r.seq: r.m for r in got.collect()} == expected


def test_ranges_are_balanced_and_keep_ties_together(spark):
    df = spark.createDataFrame([(i // 3,) for i in range(3000)], "o long")
    ranged = add_order_ranges(df, "o", min_ranges=10)
    sizes = [r["count"] for r in ranged.groupBy("_range").count().collect()]
    assert len(sizes) >= 8 and max(sizes) <= 3 * 3000 / 10
    per_value = ranged.groupBy("o").agg(F.countDistinct("_range").alias("d"))
    assert per_value.where("d > 1").count() == 0


def test_only_hot_keys_are_split(spark):
    from eventide.operators.scan import split_hot_keys

    data = [(i, "hot" if i % 3 else f"k{i % 50}", i % 17) for i in range(3000)]
    df = spark.createDataFrame(data, "seq long, k string, v int").withColumn("_scan_key", F.struct("k"))
    ranged, single = split_hot_keys(df, F.col("seq"), 400, 1)
    assert not single
    per_key = {r.k: r.n for r in ranged.groupBy("k").agg(F.countDistinct("_range").alias("n")).collect()}
    assert per_key["hot"] > 1 and all(n == 1 for k, n in per_key.items() if k != "hot")
    got = running(df.drop("_scan_key"), keys=["k"], order=["seq"],
                  outputs={"s": Running("sum", F.col("v"))}, rows_per_range=400)
    totals = {}
    expected = {}
    for s, k, v in data:
        totals[k] = totals.get(k, 0) + v
        expected[s] = totals[k]
    assert {r.seq: r.s for r in got.collect()} == expected
