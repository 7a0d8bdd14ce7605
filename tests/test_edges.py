"""Values at the edges: empty strings in sketches, final line breaks in patterns, equal amounts, the end of a replay."""

from pyspark.sql import functions as F

from eventide.functions.time import DASHED_FORMAT
from eventide.operators.keyed import deviations
from eventide.operators.sketches import approx_distinct
from eventide.plans import live, transactions
from eventide.sources.topic import parse_payloads


def test_an_empty_string_counts_as_a_distinct_value(spark):
    rows = spark.createDataFrame([(1, ""), (1, "a"), (1, "b"), (1, None)], "k int, v string")
    assert round(approx_distinct(rows, keys=["k"], value="v").first()["distinct_est"]) == 3


def test_patterns_reject_a_final_line_break(spark):
    texts = [b"t1,AC000000000001,12,2026-03-01 00:00:00", b"t1,AC000000000001,12\n,2026-03-01 00:00:00",
             b"t1,AC000000000001,12,2026-03-01 00:00:00\n"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value binary")
    assert [r["payload_error"] for r in parse_payloads(rows).orderBy("i").collect()] == [None, "amount", "event_time"]
    keys = spark.createDataFrame([("AC000000000001",), ("AC000000000001\n",)], "k string")
    assert [r[0] for r in keys.select(F.col("k").rlike(transactions.ACCOUNT_KEY_PATTERN)).collect()] == [True, False]
    assert DASHED_FORMAT[0].endswith(r"\z")


def test_another_amount_after_equal_ones_is_an_alert(spark, tmp_path):
    columns = "seq long, txn_id string, account_key string, amount int, event_ms long, arrival_ms long, channel string, memo string"
    rows = [(i, f"t{i}", "AC000000000001", 1_000_000 if i == 30 else 100, i, i, "app", None) for i in range(31)]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/txn_events.parquet")
    assert [r["seq"] for r in transactions.amount_anomaly_model(spark, str(tmp_path)).collect()] == [30]


def test_no_deviation_from_equal_amounts(spark):
    row = spark.range(1).select(deviations(F.lit(5), F.lit(5.0), F.lit(0.0)).alias("z")).first()
    assert row["z"] == 0.0


def test_the_end_of_a_replay_closes_the_last_window(spark, tmp_path):
    columns = "seq long, txn_id string, account_key string, amount int, event_ms long, arrival_ms long, channel string, memo string"
    rows = [(i, f"t{i}", "AC000000000001", 1, 1_000 * i, 1_000 * i, "app", None) for i in range(12)]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/txn_events.parquet")
    found = live.micro_batch_late_drop(spark, str(tmp_path), batches=2).collect()
    assert sorted((r["window_start"], r["n"]) for r in found) == [(0, 5), (5_000, 5), (10_000, 2)]
