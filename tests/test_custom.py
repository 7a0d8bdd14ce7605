"""Caller-supplied functions agree with the built-in operators they generalize."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.operators.custom import Mergeable, aggregate, keyed_apply, map_rows, running_apply, window_apply
from eventide.operators.keyed import Fold, running_fold
from eventide.operators.windows import rows_at_window_extreme
from eventide.plans import event_time, transactions
from eventide.plans.common import LOCAL_DAY
from tests.helpers import rows_of


def _txn(spark, sf001):
    df = spark.read.parquet(f"{sf001}/txn_events.parquet")
    return df.where(F.col("account_key").isNotNull() & F.col("amount").isNotNull())


def test_window_function_equals_builtin_extreme(spark, odd):
    rows = _txn(spark, odd)
    custom = window_apply(rows, extreme_rows(max), keys=["account_key"], time_ms="event_ms",
                          schema="seq long, account_key string, window_start long, amount int", **LOCAL_DAY)
    builtin = rows_at_window_extreme(rows, keys=["account_key"], time_ms="event_ms", value="amount", **LOCAL_DAY)
    assert rows_of(custom.collect()) == rows_of(builtin.select("seq", "account_key", "window_start", "amount").collect())


def test_keyed_function_equals_scan_fold(spark, sf001):
    rows = _txn(spark, sf001).select("seq", "account_key", "amount")

    def running_max(group: pd.DataFrame) -> pd.DataFrame:
        return group.assign(running_max=np.maximum.accumulate(group.amount.to_numpy()))

    custom = keyed_apply(rows, running_max, keys=["account_key"], order="seq",
                         schema="seq long, account_key string, amount int, running_max int")
    builtin = running_fold(rows, Fold.max("amount"), keys=["account_key"], out="running_max")
    assert rows_of(custom.collect()) == rows_of(builtin.select("seq", "account_key", "amount", "running_max").collect())


def test_row_map_with_task_setup(spark):
    df = spark.createDataFrame([(1, "ss"), (2, None)], "id long, name string")

    def label(batch: pd.DataFrame, prefixes: dict) -> pd.DataFrame:
        return pd.DataFrame({"id": batch.id, "text": prefixes["p"] + batch.name.fillna("null")})

    out = map_rows(df, label, "id long, text string", setup=lambda: {"p": "name:"})
    assert sorted(tuple(r) for r in out.collect()) == [(1, "name:ss"), (2, "name:null")]


@pytest.mark.parametrize("rows_per_range", [None, 50])
def test_running_apply_keeps_order_across_batches_and_ranges(spark, rows_per_range):
    # One key holds a third of the rows, others one or a few; joining texts depends on their order.
    made = [(i, "hot" if i % 3 == 0 else None if i % 50 == 1 else f"k{i * i % 97}", chr(97 + i % 26)) for i in range(600)]
    df = spark.createDataFrame(made, "seq long, k string, v string").repartition(5)
    expected, state = set(), {}
    for seq, k, v in made:
        state[k] = state.get(k, "") + v
        expected.add((seq, k, v, state[k]))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = running_apply(df, lambda a, b: a + b, keys=["k"], value="v", rows_per_range=rows_per_range).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(made) and {tuple(r) for r in got} == expected


def test_running_apply_of_an_empty_table(spark):
    df = spark.createDataFrame([], "seq long, k string, v int")
    assert running_apply(df, np.maximum, keys=["k"], value="v").collect() == []


def test_queries_take_the_callers_functions(spark, odd):
    builtin = transactions.keyed_running_max(spark, odd)
    assert rows_of(transactions.keyed_running_max(spark, odd, np.maximum).collect()) == rows_of(builtin.collect())
    rows = _txn(spark, odd)
    smallest = window_apply(rows, extreme_rows(min), keys=["account_key"], time_ms="event_ms",
                            schema="seq long, account_key string, window_start long, amount int", **LOCAL_DAY).select("seq", "amount")
    picked = event_time.window_largest_txn(spark, odd, F.min).select("seq", "amount")
    assert rows_of(picked.collect()) == rows_of(smallest.collect())


def extreme_rows(pick):
    """The rows of a window that have its smallest or largest amount, kept from batch to batch."""
    def rows(batches):
        best = None
        for batch in batches:
            batch = batch if best is None else pd.concat([best, batch])
            best = batch[batch.amount == pick(batch.amount)]
        yield best[["seq", "account_key", "window_start", "amount"]]
    return rows


def test_window_functions_get_large_windows_in_batches(spark, odd):
    builtin = event_time.window_largest_txn(spark, odd)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        own = event_time.window_largest_txn(spark, odd, function=extreme_rows(max)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert rows_of(own) == rows_of(builtin.collect())


def test_aggregates_of_the_caller(spark):
    # A third of the rows are of one key; the result is the range of the values and how many there are.
    rows = [("hot" if i % 3 == 0 else None if i % 50 == 1 else f"k{i * i % 97}", i % 4, i if i % 5 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, part int, v long").repartition(40)
    spread = Mergeable(create=lambda: None, add=lambda s, v: (int(v.min()), int(v.max()), len(v)) if s is None else
                       (min(s[0], int(v.min())), max(s[1], int(v.max())), s[2] + len(v)),
                       merge=lambda a, b: a or b if a is None or b is None else (min(a[0], b[0]), max(a[1], b[1]), a[2] + b[2]),
                       finish=lambda s: None if s is None else {"range": s[1] - s[0], "n": s[2]}, type="struct<range: long, n: long>")
    expected = {}
    for k, part, v in rows:
        expected.setdefault((k, part), []).extend([] if v is None else [v])
    found = aggregate(df, spread, keys=["k", "part"], value="v").collect()
    assert len(found) == len(expected)
    assert {(r.k, r.part): r.result and tuple(r.result) for r in found} == {
        g: (max(v) - min(v), len(v)) if v else None for g, v in expected.items()}
    assert aggregate(df.limit(0), spread, keys=["k"], value="v").count() == 0


def test_means_by_an_aggregate_of_the_caller(spark, sf001):
    mean = Mergeable(create=lambda: (0, 0), add=lambda s, v: (s[0] + len(v), s[1] + int(v.sum())),
                     merge=lambda a, b: (a[0] + b[0], a[1] + b[1]), finish=lambda s: s[1] / s[0] if s[0] else None, type="double")
    own = event_time.window_mean_amount(spark, sf001, by=mean)
    builtin = event_time.window_mean_amount(spark, sf001).drop("n")
    assert rows_of(own.collect()) == rows_of(builtin.collect())
