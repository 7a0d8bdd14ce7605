"""Golden cases: small literal inputs of the alerting jobs with their expected outputs, plus edge cases."""

import datetime

import pytest
from pyspark.sql import functions as F

from eventide.functions.maps import map_get, merged_map, pair_to_map
from eventide.functions.text import TOTAL_LABEL, encode_row, label, pack, tuple_line
from eventide.functions.time import DASHED_FORMAT, DAY_MS, UTC8_DAY_OFFSET_MS, parse_wall_time_ms
from eventide.operators.baseline import split_baseline
from eventide.operators.enrich import as_of_latest, latest_dimension, lookup
from eventide.operators.keyed import first_per_key, running_reduce
from eventide.operators.lateness import drop_late_rows
from eventide.operators.merge import tagged_merge
from eventide.operators.windows import window_count_sum

KEYED_EVENTS = [(0, "1", 1, 1000), (1, "1", 3, 3000), (2, "1", 2, 2000), (3, "1", 7, 2000), (4, "2", 1, 4000),
                (5, "1", 3, 3000), (6, "1", 2, 6000), (7, "2", 2, 5000)]
SCHEMA = "seq long, account_key string, amount int, event_ms long"


def _windows(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    kept = drop_late_rows(df, "event_ms", size_ms=5000, delay_ms=1000)
    w = window_count_sum(kept.drop("window_start", "window_end"), keys=["account_key"], time_ms="event_ms",
                         size_ms=5000)
    return w


def test_window_count_sum_and_baseline(spark):
    w = _windows(spark, KEYED_EVENTS)
    got = {(r.account_key, r.window_start): (r.n, r.total) for r in w.collect()}
    assert got == {("1", 0): (5, 16), ("1", 5000): (1, 2), ("2", 0): (1, 1), ("2", 5000): (1, 2)}
    later = split_baseline(w, keys=["account_key"]).withColumn(
        "text", label(TOTAL_LABEL, F.col("total").cast("double")))
    got = sorted((r.account_key, r.window_start, r.baseline, r.text) for r in later.collect())
    assert got == [("1", 5000, 16, "总和2.0"), ("2", 5000, 1, "总和2.0")]


def test_third_window_keeps_first_baseline(spark):
    w = _windows(spark, KEYED_EVENTS + [(8, "1", 9, 11000)])
    later = split_baseline(w, keys=["account_key"])
    got = sorted((r.account_key, r.window_start, r.total, r.baseline) for r in later.collect())
    assert ("1", 10000, 9, 16) in got


def test_late_row_is_dropped_in_batch(spark):
    # the row (1, 100, 1000) arrives after the watermark has passed its window's end
    w = _windows(spark, KEYED_EVENTS + [(8, "1", 100, 1000)])
    got = {(r.account_key, r.window_start): r.total for r in w.collect()}
    assert got[("1", 0)] == 16


@pytest.mark.parametrize("step,expected", [(1, [2, 5, 9]), (0, [2, 4, 7])])
def test_running_reduce(spark, step, expected):
    df = spark.createDataFrame([(0, "ss", 2), (1, "ss", 2), (2, "ss", 3)], "seq long, k string, v int")
    got = [r.running for r in running_reduce(df, keys=["k"], value="v", step=step).orderBy("seq").collect()]
    assert got == expected


def test_daily_count_with_offset(spark):
    texts = ["2022-07-12 12:12:23", "2022-07-12 12:12:25", "2022-07-12 12:12:26", "2022-07-13 12:12:26"]
    df = spark.createDataFrame([(i, "ss", t) for i, t in enumerate(texts)], "seq long, k string, t string")
    df = df.withColumn("ms", parse_wall_time_ms("t"))
    w = window_count_sum(df, keys=["k"], time_ms="ms", size_ms=DAY_MS, offset_ms=UTC8_DAY_OFFSET_MS, value=None)
    got = sorted((r.window_start, r.window_end, r.n) for r in w.collect())
    assert got == [(1657555200000, 1657641600000, 3), (1657641600000, 1657728000000, 1)]


def test_local_midnight_boundary(spark):
    df = spark.createDataFrame([("2022-07-12 23:59:59",), ("2022-07-13 00:00:00",)], "t string")
    df = df.withColumn("ms", parse_wall_time_ms("t")).withColumn(
        "start", F.col("ms") - F.pmod(F.col("ms") - F.lit(UTC8_DAY_OFFSET_MS), F.lit(DAY_MS)))
    starts = [r.start for r in df.collect()]
    assert starts == [1657555200000, 1657641600000]


@pytest.mark.parametrize("text", ["junk", "2022-02-30 10:00:00", "2022-7-12 12:12:23", " 2022-07-12 12:12:23",
                                  "2022-07-12T12:12:23", "2022-07-12 12:12:23x", "2022-07-32 10:00:00", ""])
def test_strict_parse_rejects(spark, text):
    got = spark.createDataFrame([(text,)], "t string").select(parse_wall_time_ms("t", (DASHED_FORMAT,))).first()[0]
    assert got is None


def test_broadcast_lookup(spark):
    dim = spark.createDataFrame([(0, "zs", 18), (1, "ls", 20), (2, "ww", 17), (3, "zs", 19)],
                                "seq long, name string, age int")
    names = spark.createDataFrame([("zs",), ("ls",), ("ww",), ("xx",), (None,)], "name string")
    current = latest_dimension(dim, key="name", columns=["age"])
    out = lookup(names, current, key="name", dim_key="name", columns=["age"]).select(
        F.concat_ws(",", F.coalesce("name", F.lit("null")), F.coalesce(F.col("age").cast("string"),
                                                                        F.lit("null"))).alias("line"))
    assert sorted(r.line for r in out.collect()) == ["ls,20", "null,null", "ww,17", "xx,null", "zs,19"]


def test_as_of_update_state(spark):
    updates = spark.createDataFrame([(10, "ss", 1000), (20, "ss", 2000), (30, "ss", 3000)],
                                    "seq long, key string, value int")
    data = spark.createDataFrame([(5, "ss"), (20, "ss"), (25, "ss"), (35, "ss"), (40, "other")],
                                 "seq long, key string")
    out = as_of_latest(data, updates, key="key", update_key="key", columns=["value"])
    assert sorted((r.seq, r.value) for r in out.collect()) == [(5, None), (20, 2000), (25, 2000), (35, 3000),
                                                               (40, None)]


def test_dedup_then_tagged_merge(spark):
    s1 = spark.createDataFrame([(0, "a"), (1, "b"), (2, "a")], "seq long, line string")
    s2 = spark.createDataFrame([(3, "a"), (4, "a")], "seq long, line string")
    first = first_per_key(s1, keys=["line"], order="seq")
    out = tagged_merge(first.select("seq", "line"), s2)
    assert sorted(r.tagged for r in out.collect()) == ["processElement1:a", "processElement1:b",
                                                       "processElement2:a", "processElement2:a"]


def test_encode_and_pack(spark):
    df = spark.createDataFrame([(1, "pen"), (2, None)], "id int, name string")
    enc = df.select("id", encode_row(df).alias("line"))
    assert sorted(r.line for r in enc.collect()) == ["id_1:name_pen:", "id_2:name_null:"]
    packed = enc.agg(pack(F.col("line"), F.col("id")).alias("p")).first().p
    assert packed == "[id_1:name_pen:, id_2:name_null:]"


def test_tuple_line_and_maps(spark):
    df = spark.createDataFrame([("ss", 2), (None, None)], "k string, v int")
    assert sorted(r.t for r in df.select(tuple_line("k", "v").alias("t")).collect()) == ["(null,null)", "(ss,2)"]
    pairs = spark.createDataFrame([("zs", 18), ("ls", 20)], "name string, age int")
    one = pairs.select(pair_to_map("name", "age").alias("m")).collect()
    assert sorted(tuple(r.m.items())[0] for r in one) == [("ls", 20), ("zs", 18)]
    merged = pairs.agg(merged_map("name", "age").alias("m"))
    assert merged.select(map_get("m", F.lit("zs")), map_get("m", F.lit("xx"))).first() == (18, None)


def test_decimal_encoding_plain(spark):
    df = spark.createDataFrame([(3, None, "12.5")], "id long, name string, p string").select(
        "id", "name", F.col("p").cast("decimal(12,2)").alias("price"))
    assert df.select(encode_row(df).alias("l")).first().l == "id_3:name_null:price_12.50:"


def test_timestamps_do_not_depend_on_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = spark.createDataFrame([("2022-07-12 12:12:23",)], "t string").select(parse_wall_time_ms("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    expected = int(datetime.datetime(2022, 7, 12, 4, 12, 23, tzinfo=datetime.timezone.utc).timestamp() * 1000)
    assert got == expected


def test_processing_time_second_sums(spark):
    df = spark.createDataFrame([(0, "ss", 1000, 100), (1, "ss", 2000, 900), (2, "ss", 3000, 1000)],
                               "seq long, account_key string, amount int, arrival_ms long")
    w = window_count_sum(df, keys=["account_key"], time_ms="arrival_ms", size_ms=1000)
    assert sorted((r.window_start, r.window_end, r.total) for r in w.collect()) == [(0, 1000, 3000),
                                                                                   (1000, 2000, 3000)]
    same_second = window_count_sum(df.withColumn("arrival_ms", F.lit(5)), keys=["account_key"],
                                   time_ms="arrival_ms", size_ms=1000)
    assert [r.total for r in same_second.collect()] == [6000]


def test_map_state_probe_sees_earlier_writes_only(spark):
    from eventide.operators.keyed import map_state_probe

    df = spark.createDataFrame([(1, "k", None), (2, "k", "x"), (3, "k", None), (4, "j", None), (5, None, "y"),
                                (6, None, None)], "seq long, id string, w string")
    out = map_state_probe(df, keys=["id"], write=F.col("w"), order="seq")
    assert sorted((r.seq, r.state_hit) for r in out.collect()) == [(1, False), (2, False), (3, True), (4, False),
                                                                  (5, False), (6, True)]
    assert not any(r.state_hit for r in map_state_probe(df, keys=["id"]).collect())
