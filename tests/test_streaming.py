"""Streaming forms: replayed in micro-batches they equal the batch forms, and they resume after a stop."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.operators.enrich import as_of_latest
from eventide.sources.tables import SCHEMAS
from eventide.streaming import jobs

TXN = SCHEMAS["txn_events"]


def txn_row(seq, key, amount, event_ms, arrival_ms=None, txn_id=None):
    return (seq, txn_id or f"t{seq}", key, amount, event_ms, seq if arrival_ms is None else arrival_ms, None, None)


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="run-")


def put(spark, path, rows, schema=TXN):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def stream_of(spark, path, schema=TXN):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)


def collect(spark, path):
    return spark.read.parquet(path).drop("batch_id").collect()


KEYED = [txn_row(0, "1", 1, 1000), txn_row(1, "1", 3, 3000), txn_row(2, "1", 2, 2000), txn_row(3, "1", 7, 2000),
         txn_row(4, "2", 1, 4000), txn_row(5, "1", 3, 3000), txn_row(6, "1", 2, 6000), txn_row(7, "2", 2, 5000)]


def test_baseline_stream_closes_windows_with_sentinel(spark, run_dir):
    src, out = f"{run_dir}/src", f"{run_dir}/out"
    put(spark, src, KEYED[:4])
    put(spark, src, KEYED[4:])
    put(spark, src, [txn_row(100, "-1", 0, 1_000_000)])  # far-future sentinel closes every real window
    jobs.run_to_end(jobs.baseline_alerts_stream(stream_of(spark, src)), out, f"{run_dir}/ck")
    got = sorted(tuple(r) for r in collect(spark, out))
    assert got == [("1", 5000, 10000, 1, 2, 16), ("2", 5000, 10000, 1, 2, 1)]


def test_running_reduce_resumes_after_stop(spark, run_dir):
    src, out, ck = f"{run_dir}/src", f"{run_dir}/out", f"{run_dir}/ck"
    rows = [txn_row(i, "ss", v, i) for i, v in enumerate([2, 2, 3, 4, 5])] + [txn_row(9, None, 5, 9),
                                                                             txn_row(10, "ss", None, 10)]
    put(spark, src, rows[:3])
    jobs.run_to_end(jobs.running_reduce_stream(stream_of(spark, src)), out, ck)
    put(spark, src, rows[3:])
    jobs.run_to_end(jobs.running_reduce_stream(stream_of(spark, src)), out, ck)
    assert sorted((r.seq, r.running) for r in collect(spark, out)) == [(0, 2), (1, 5), (2, 9), (3, 14), (4, 20)]


def test_line_dedup_merge_stream(spark, run_dir):
    schema = SCHEMAS["line_feed"]
    src, out = f"{run_dir}/src", f"{run_dir}/out"
    # the decomposed accent is a different line from the precomposed one
    put(spark, src, [(0, 1, "a", 0), (1, 1, "b", 1), (2, 2, "a", 2), (3, 1, "a", 3)], schema)
    put(spark, src, [(4, 1, "a", 4), (5, 2, "a", 5), (6, 1, "é", 6), (7, 1, "é", 7), (8, 1, "", 8)], schema)
    jobs.run_to_end(jobs.line_dedup_merge_stream(stream_of(spark, src, schema)), out, f"{run_dir}/ck")
    got = sorted((r.seq, r.tagged) for r in collect(spark, out))
    assert got == [(0, "processElement1:a"), (1, "processElement1:b"), (2, "processElement2:a"),
                   (5, "processElement2:a"), (6, "processElement1:é"), (7, "processElement1:é"),
                   (8, "processElement1:")]


def test_rule_enrich_stream_equals_batch(spark, run_dir):
    rules_schema = SCHEMAS["rule_updates"]
    txn_src, rule_src, out = f"{run_dir}/txn", f"{run_dir}/rules", f"{run_dir}/out"
    txn = [txn_row(5, "A", 1, 0), txn_row(20, "A", 2, 0), txn_row(25, "A", 3, 0), txn_row(35, "A", 4, 0),
           txn_row(36, "B", 5, 0), txn_row(37, None, 6, 0)]
    rules = [(10, "A", 1000, 10), (20, "A", 2000, 20), (30, "A", None, 30), (31, None, 7, 31)]
    put(spark, txn_src, txn)
    put(spark, rule_src, rules, rules_schema)
    stream = jobs.rule_enrich_stream(stream_of(spark, txn_src), stream_of(spark, rule_src, rules_schema))
    jobs.run_to_end(stream, out, f"{run_dir}/ck")
    got = sorted((r.seq, r.rule_seq, r.threshold) for r in collect(spark, out))
    batch = as_of_latest(spark.createDataFrame(txn, TXN).where("account_key is not null"),
                         spark.createDataFrame(rules, rules_schema), key="account_key", update_key="rule_key",
                         columns=["threshold"], order_out="rule_seq")
    assert got == sorted((r.seq, r.rule_seq, r.threshold) for r in batch.collect())
    assert got == [(5, None, None), (20, 20, 2000), (25, 20, 2000), (35, 30, None), (36, None, None)]


def test_previous_row_and_fold_streams(spark, run_dir):
    src = f"{run_dir}/src"
    put(spark, src, [txn_row(1, "A", 5, 0, 100), txn_row(2, "A", None, 0, 150)])
    put(spark, src, [txn_row(3, "A", 7, 0, 400), txn_row(4, "B", 1, 0, 500), txn_row(5, "A", 2, 0, 900)])
    jobs.run_to_end(jobs.previous_txn_stream(stream_of(spark, src)), f"{run_dir}/prev", f"{run_dir}/ck1")
    got = sorted(tuple(r) for r in collect(spark, f"{run_dir}/prev"))
    assert got == [(1, "A", None, None, None), (2, "A", 1, 5, 50), (3, "A", 2, None, 250), (4, "B", None, None, None),
                   (5, "A", 3, 7, 500)]
    jobs.run_to_end(jobs.keyed_fold_stream(stream_of(spark, src), np.maximum), f"{run_dir}/fold", f"{run_dir}/ck2")
    got = sorted((r.seq, r.running_max) for r in collect(spark, f"{run_dir}/fold"))
    assert got == [(1, 5), (3, 7), (4, 1), (5, 7)]


def test_first_seen_txn_stream_keeps_smallest_seq(spark, run_dir):
    src, out = f"{run_dir}/src", f"{run_dir}/out"
    put(spark, src, [txn_row(3, "A", 1, 0, txn_id="x"), txn_row(1, "A", 1, 0, txn_id="x"), txn_row(2, "B", 2, 0, txn_id="y")])
    put(spark, src, [txn_row(9, "A", 1, 0, txn_id="x"), txn_row(10, "C", 3, 0, txn_id="z")])
    stream = jobs.first_seen_stream(stream_of(spark, src), key="txn_id", schema=TXN)
    jobs.run_to_end(stream, out, f"{run_dir}/ck")
    assert sorted(r.seq for r in collect(spark, out)) == [1, 2, 10]


def test_balance_probe_stream_passes_rows(spark, run_dir):
    schema = SCHEMAS["balance_records"]
    src, out = f"{run_dir}/src", f"{run_dir}/out"
    # made-up balance records
    rows = [("", "3", "3", "3", None, "2022-05-06 12:23:22", None, None),
            (None, "3", "3", "3", None, "2022-05-06 12:23:22", None, None),
            ("1", "3", "3", "3", None, "2022-05-06 12:23:22", None, None)]
    put(spark, src, rows + rows[:1], schema)
    jobs.run_to_end(jobs.balance_probe_stream(stream_of(spark, src, schema)), out, f"{run_dir}/ck")
    got = collect(spark, out)
    assert len(got) == 4 and not any(r.state_hit for r in got)


def test_dedup_recent_stream_bounds_state_by_horizon(spark, run_dir):
    src, out = f"{run_dir}/src", f"{run_dir}/out"
    h, t0 = 600_000, 1_772_323_200_000  # arrivals start at 2026-03-01 00:00 UTC
    put(spark, src, [txn_row(1, "A", 1, 0, t0, "x"), txn_row(2, "A", 1, 0, t0 + 100_000, "x"),
                     txn_row(3, "B", 2, 0, t0 + 200_000, "y")])
    put(spark, src, [txn_row(4, "A", 1, 0, t0 + 650_000, "x"), txn_row(5, "B", 2, 0, t0 + 900_000, "y")])
    put(spark, src, [txn_row(6, "A", 1, 0, t0 + 1_300_000, "x"), txn_row(7, "C", 3, 0, t0 + 2_000_000, "z")])
    put(spark, src, [txn_row(8, "A", 1, 0, t0 + 2_100_000, "x")])
    jobs.run_to_end(jobs.dedup_recent_stream(stream_of(spark, src), h), out, f"{run_dir}/ck")
    got = sorted(r.seq for r in collect(spark, out))
    # 2 and 4 repeat x within ten minutes of an earlier copy; 6 comes 650 s after 4, 8 comes 800 s after 6
    assert got == [1, 3, 5, 6, 7, 8]


def test_arrival_second_sums_stream_final_values(spark, run_dir):
    src, out = f"{run_dir}/src", f"{run_dir}/out"
    t0 = 1_772_323_200_000  # arrivals start at 2026-03-01 00:00 UTC
    put(spark, src, [txn_row(1, "A", 1000, 0, t0 + 100), txn_row(2, "A", 2000, 0, t0 + 900)])
    put(spark, src, [txn_row(3, "A", 3000, 0, t0 + 1000), txn_row(4, "A", 5, 0, t0 + 950),
                     txn_row(5, None, 9, 0, t0 + 960)])
    jobs.run_to_end(jobs.second_sums_stream(stream_of(spark, src)), out, f"{run_dir}/ck", output_mode="update")
    rows = spark.read.parquet(out).collect()
    final = {}
    for r in sorted(rows, key=lambda r: r.batch_id):
        final[r.window_start] = r.total
    assert final == {t0: 3005, t0 + 1000: 3000}


def test_topic_streams(spark, run_dir):
    schema = SCHEMAS["topic_messages"]
    import datetime
    ts = datetime.datetime(2026, 3, 1, 1, 0, tzinfo=datetime.timezone.utc)
    # made-up topic messages: a valid one, a replayed copy of it, and an invalid payload
    msgs = [(b"AC1", b"t1,AC1,5,2026-03-01 10:00:00", "transaction", 0, 7, ts, 0),
            (b"AC1", b"t1,AC1,5,2026-03-01 10:00:00", "transaction", 0, 7, ts, 0),
            (None, b"junk", "transaction", 1, 3, ts, 0)]
    src = f"{run_dir}/src"
    put(spark, src, [tuple(bytearray(v) if isinstance(v, bytes) else v for v in m) for m in msgs], schema)
    q = jobs.write_batches(jobs.topic_payload_stream(stream_of(spark, src, schema)), f"{run_dir}/valid",
                           f"{run_dir}/ck1", split_on="payload_error", quarantine_path=f"{run_dir}/bad",
                           trigger={"availableNow": True})
    q.awaitTermination()
    assert spark.read.parquet(f"{run_dir}/valid").count() == 2
    assert [r.offset for r in spark.read.parquet(f"{run_dir}/bad").collect()] == [3]
    jobs.run_to_end(jobs.replay_dedup_stream(stream_of(spark, src, schema)), f"{run_dir}/dedup", f"{run_dir}/ck2")
    assert sorted((r.partition, r.offset) for r in collect(spark, f"{run_dir}/dedup")) == [(0, 7), (1, 3)]


def test_latest_profile_stream_upserts(spark, run_dir):
    schema = SCHEMAS["account_profiles"]
    src, out = f"{run_dir}/src", f"{run_dir}/out"
    # made-up holder names
    put(spark, src, [(1, "A", "Ann", 30, 1), (2, "B", "Bo", 40, 2), (3, None, "X", 1, 3)], schema)
    put(spark, src, [(5, "A", None, None, 5), (4, "A", "Old", 20, 4)], schema)
    stream = jobs.latest_per_key_stream(stream_of(spark, src, schema), key="account_key",
                                        columns=["seq", "holder_name", "age"])
    jobs.run_to_end(stream, out, f"{run_dir}/ck", output_mode="update")
    final = {}
    for r in sorted(spark.read.parquet(out).collect(), key=lambda r: r.batch_id):
        final[r.account_key] = (r.seq, r.holder_name, r.age)
    assert final == {"A": (5, None, None), "B": (2, "Bo", 40)}


def test_local_day_window_stream_emits_closed_days(spark, run_dir):
    src, out = f"{run_dir}/src", f"{run_dir}/out"
    day = 86_400_000
    d0 = 1_772_294_400_000  # 2026-02-28 16:00 UTC, midnight of 2026-03-01 in UTC+8
    put(spark, src, [txn_row(1, "A", 1, d0 + 5), txn_row(2, "A", 1, d0 + 10)])
    put(spark, src, [txn_row(3, "A", 1, d0 + day + 1), txn_row(4, "A", 1, d0 + 7)])
    put(spark, src, [txn_row(6, "A", 1, d0 + 2 * day + 5)])
    put(spark, src, [txn_row(5, "A", 1, d0 + 8), txn_row(7, "A", 1, d0 + 3 * day)])
    jobs.run_to_end(jobs.local_day_window_stream(stream_of(spark, src)), out, f"{run_dir}/ck")
    got = sorted((r.window_start, r.n) for r in collect(spark, out))
    # Late rows are judged against the previous batch's watermark: seq 4 shares a batch with the row that moves
    # the watermark past its day and still counts; seq 5 comes two batches later and is dropped. The last day is
    # still open when the input ends.
    assert got == [(d0, 3), (d0 + day, 1), (d0 + 2 * day, 1)]


def test_baseline_state_is_queryable(spark, run_dir):
    src, ck = f"{run_dir}/src", f"{run_dir}/ck"
    put(spark, src, KEYED[:4])
    put(spark, src, KEYED[4:])
    put(spark, src, [txn_row(100, "-1", 0, 1_000_000)])  # far-future sentinel closes every real window
    jobs.run_to_end(jobs.baseline_alerts_stream(stream_of(spark, src)), f"{run_dir}/out", ck)
    got = sorted(tuple(r) for r in jobs.baseline_state(spark, ck).collect())
    assert got == [("1", 0, 16), ("2", 0, 1)]


def test_deduped_baseline_stream(spark, run_dir):
    src = f"{run_dir}/src"
    # a redelivery of t1, and a later copy of t2 in the same micro-batch (listed first) that must not win
    put(spark, src, [txn_row(49, "1", 999, 2000, txn_id="t2")] + KEYED[:4] + [txn_row(50, "1", 3, 3000, txn_id="t1")])
    put(spark, src, KEYED[4:] + [txn_row(51, "1", 7, 2000, txn_id="t3")])
    put(spark, src, [txn_row(100, "-1", 0, 1_000_000)])  # far-future sentinel
    jobs.run_to_end(jobs.deduped_baseline_stream(stream_of(spark, src)), f"{run_dir}/out", f"{run_dir}/ck")
    got = sorted(tuple(r) for r in collect(spark, f"{run_dir}/out"))
    assert got == [("1", 5000, 10000, 1, 2, 16), ("2", 5000, 10000, 1, 2, 1)]


def test_rule_upsert_stream_and_profile_enrich(spark, run_dir):
    from eventide.sources.store import read_current

    schema = SCHEMAS["rule_updates"]
    src = f"{run_dir}/rules"
    put(spark, src, [(1, "A", 10, 1), (2, "B", 20, 2), (3, None, 5, 3)], schema)
    put(spark, src, [(4, "A", None, 4), (5, "C", 30, 5)], schema)
    q = jobs.rule_upsert_stream(stream_of(spark, src, schema), f"{run_dir}/table", f"{run_dir}/ck",
                                null_key_path=f"{run_dir}/null_keys", trigger={"availableNow": True})
    q.awaitTermination()
    got = sorted(tuple(r) for r in read_current(spark, f"{run_dir}/table").collect())
    assert got == [("A", None, 4), ("B", 20, 2), ("C", 30, 5)]
    assert spark.read.parquet(f"{run_dir}/null_keys").count() == 1

    pschema = SCHEMAS["account_profiles"]
    # made-up holder names
    put(spark, f"{run_dir}/prof", [(10, "A", "Ann", 30, 10), (30, "A", None, 31, 30)], pschema)
    put(spark, f"{run_dir}/txn", [txn_row(5, "A", 1, 0), txn_row(20, "A", 1, 0), txn_row(40, "A", 1, 0)])
    stream = jobs.profile_enrich_stream(stream_of(spark, f"{run_dir}/txn"), stream_of(spark, f"{run_dir}/prof", pschema))
    jobs.run_to_end(stream, f"{run_dir}/enriched", f"{run_dir}/ck2")
    got = sorted(tuple(r) for r in collect(spark, f"{run_dir}/enriched"))
    assert got == [(5, "A", None, None, None), (20, "A", 10, "Ann", 30), (40, "A", 30, None, 31)]


def test_topic_daily_totals_upserted(spark, run_dir):
    import datetime

    from eventide.sources.store import read_current

    schema = SCHEMAS["topic_messages"]
    ts = datetime.datetime(2026, 3, 1, 1, 0, tzinfo=datetime.timezone.utc)

    def msg(offset, value):  # made-up topic messages
        return (bytearray(b"AC1"), bytearray(value), "transaction", 0, offset, ts, 0)

    src = f"{run_dir}/src"
    put(spark, src, [msg(1, b"t1,AC1,5,2026-03-01 10:00:00"), msg(1, b"t1,AC1,5,2026-03-01 10:00:00"),
                     msg(2, b"bad")], schema)
    put(spark, src, [msg(3, b"t3,AC1,7,2026-03-01 11:00:00"), msg(4, b"t4,AC1,1,2026-03-02 11:00:00")], schema)
    q = jobs.upsert_batches(jobs.topic_daily_totals_stream(stream_of(spark, src, schema)), f"{run_dir}/table",
                            f"{run_dir}/ck", key=["account_key", "window_start"], trigger={"availableNow": True})
    q.awaitTermination()
    got = sorted((r.window_start, r.n, r.total) for r in read_current(spark, f"{run_dir}/table").collect())
    day = 86_400_000
    d0 = 1_772_294_400_000  # midnight of 2026-03-01 in UTC+8
    assert got == [(d0, 2, 12), (d0 + day, 1, 1)]


def test_replay_delivers_ranges_in_arrival_order(spark, run_dir):
    from eventide.streaming.replay import replay_stream, write_replay_files

    rows = [txn_row(i, f"k{i % 7}", i, i * 10) for i in range(400)]
    df = spark.createDataFrame(rows, TXN).repartition(5)
    files = write_replay_files(df, f"{run_dir}/in", order="seq", batches=4, rows_per_file=50)
    assert files == 2
    jobs.run_to_end(replay_stream(spark, f"{run_dir}/in", TXN, files_per_batch=files).select("seq"),
                    f"{run_dir}/out", f"{run_dir}/ck")
    got = spark.read.parquet(f"{run_dir}/out").groupBy("batch_id").agg(F.min("seq").alias("lo"),
                                                                       F.max("seq").alias("hi"), F.count("*").alias("c"))
    batches = sorted((r.batch_id, r.lo, r.hi, r.c) for r in got.collect())
    assert len(batches) == 4 and sum(b[3] for b in batches) == 400
    assert all(batches[i][2] < batches[i + 1][1] for i in range(3))


def test_replayed_streams_equal_batch_jobs(spark, data_root, run_dir):
    """Real rows replayed in arrival order over several micro-batches, with a restart in between."""
    import os

    from eventide.plans import transactions
    from eventide.streaming.replay import replay_stream, write_replay_files
    from tests.helpers import rows_of

    base = os.path.join(data_root, "sf0.001")
    txn = transactions.transactions(spark, base)
    files = write_replay_files(txn, f"{run_dir}/in", order="seq", batches=4)
    cases = [
        (jobs.running_reduce_stream, transactions.running_reduce_totals),
        (jobs.previous_txn_stream, transactions.previous_txn_per_account),
        (lambda s: jobs.first_seen_stream(s, key="txn_id", schema=TXN), transactions.txn_first_seen_dedup),
    ]
    for i, (stream_job, batch_job) in enumerate(cases):
        out, ck = f"{run_dir}/out{i}", f"{run_dir}/ck{i}"
        stream = replay_stream(spark, f"{run_dir}/in", TXN, files_per_batch=files)
        q = jobs.write_batches(stream_job(stream), out, ck, trigger={"availableNow": True})
        q.awaitTermination()
        got = spark.read.parquet(out).drop("batch_id")
        expected = batch_job(spark, base)
        assert rows_of(got.select(*expected.columns).collect()) == rows_of(expected.collect())


def test_rule_enrich_stream_equals_batch_on_real_rows(spark, data_root, run_dir):
    import os

    from eventide.plans import rules
    from tests.helpers import rows_of

    base = os.path.join(data_root, "sf0.001")
    txn = spark.readStream.schema(TXN).option("pathGlobFilter", "txn_events.parquet").parquet(base)
    upd = spark.readStream.schema(SCHEMAS["rule_updates"]).option("pathGlobFilter", "rule_updates.parquet").parquet(base)
    jobs.run_to_end(jobs.rule_enrich_stream(txn, upd), f"{run_dir}/out", f"{run_dir}/ck")
    got = spark.read.parquet(f"{run_dir}/out").drop("batch_id")
    expected = rules.rule_broadcast_enrich(spark, base)
    assert rows_of(got.select(*expected.columns).collect()) == rows_of(expected.collect())


def test_distinct_accounts_stream_updates_days(spark, run_dir):
    src, out = f"{run_dir}/src", f"{run_dir}/out"
    d0 = 1_772_294_400_000  # midnight of 2026-03-01 in UTC+8
    put(spark, src, [txn_row(i, f"A{i % 5}", 1, d0 + i) for i in range(20)])
    put(spark, src, [txn_row(100 + i, f"B{i}", 1, d0 + i) for i in range(3)] + [txn_row(200, "C", 1, d0 + 86_400_000)])
    jobs.run_to_end(jobs.distinct_accounts_daily_stream(stream_of(spark, src)), out, f"{run_dir}/ck",
                    output_mode="update")
    final = {}
    for r in sorted(spark.read.parquet(out).collect(), key=lambda r: r.batch_id):
        final[r.window_start] = r.n_accounts_est
    assert final == {d0: 8.0, d0 + 86_400_000: 1.0}


def test_heavy_hitters_stream_keeps_bounded_summary(spark, data_root, run_dir):
    import os
    from collections import Counter

    from eventide.operators.sketches import report_heavy_hitters
    from eventide.sources.store import read_current
    from eventide.streaming.replay import replay_stream, write_replay_files

    base = os.path.join(data_root, "sf0.01")
    txn = spark.read.parquet(f"{base}/txn_events.parquet")
    files = write_replay_files(txn, f"{run_dir}/in", order="seq", batches=3)
    q = jobs.heavy_hitters_stream(replay_stream(spark, f"{run_dir}/in", TXN, files_per_batch=files),
                                  f"{run_dir}/summary",
                                  f"{run_dir}/ck", error=0.002, trigger={"availableNow": True})
    q.awaitTermination()
    summary = read_current(spark, f"{run_dir}/summary")
    assert summary.where("key is not null").count() <= 500
    got = {r.account_key: r.est_count for r in report_heavy_hitters(summary, key="account_key", share=0.01,
                                                                     error=0.002).collect()}
    counts = Counter(r.account_key for r in txn.select("account_key").collect() if r.account_key is not None)
    n = sum(counts.values())
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got and c - 0.002 * n <= got[k] <= c
        if c < 0.006 * n:
            assert k not in got


def test_anomaly_stream_matches_batch_model(spark, data_root, run_dir):
    import os

    from eventide.plans import transactions
    from eventide.streaming.replay import replay_stream, write_replay_files

    base = os.path.join(data_root, "sf0.01")
    files = write_replay_files(transactions.transactions(spark, base), f"{run_dir}/in", order="seq", batches=3)
    stream = jobs.amount_anomaly_stream(replay_stream(spark, f"{run_dir}/in", TXN, files_per_batch=files),
                                        z=transactions.ANOMALY_Z, min_history=transactions.ANOMALY_MIN_HISTORY)
    jobs.run_to_end(stream, f"{run_dir}/out", f"{run_dir}/ck")
    got = {r.seq for r in collect(spark, f"{run_dir}/out")}
    expected = {r.seq for r in transactions.amount_anomaly_model(spark, base).collect()}
    assert len(got ^ expected) <= max(1, len(expected) // 200)


def test_wall_clock_second_sums_stream_runs(spark, run_dir):
    src, out = f"{run_dir}/src", f"{run_dir}/out"
    put(spark, src, [txn_row(1, "A", 5, 0), txn_row(2, "A", 7, 0), txn_row(3, "B", 1, 0)])
    jobs.run_to_end(jobs.second_sums_stream(stream_of(spark, src), clock_ms=None), out, f"{run_dir}/ck",
                    output_mode="update")
    rows = spark.read.parquet(out).collect()
    totals = {}
    for r in rows:
        assert r.window_end - r.window_start == 1000
        totals[r.account_key] = totals.get(r.account_key, 0) + r.total
    assert totals == {"A": 12, "B": 1}


def test_stateful_streams_resume_after_stop(spark, run_dir):
    """Stop after the first input, add more, restart from the same checkpoint: no repeated or lost output."""
    rules_schema = SCHEMAS["rule_updates"]
    txn_src, rule_src = f"{run_dir}/txn", f"{run_dir}/rules"
    put(spark, txn_src, KEYED[:4] + [txn_row(40, "A", 1, 0)])
    put(spark, rule_src, [(10, "A", 100, 10)], rules_schema)

    def run_all():
        jobs.run_to_end(jobs.baseline_alerts_stream(stream_of(spark, txn_src)), f"{run_dir}/b", f"{run_dir}/ckb")
        jobs.run_to_end(jobs.rule_enrich_stream(stream_of(spark, txn_src), stream_of(spark, rule_src, rules_schema)),
                        f"{run_dir}/r", f"{run_dir}/ckr")
        jobs.run_to_end(jobs.first_seen_stream(stream_of(spark, txn_src), key="account_key", schema=TXN),
                        f"{run_dir}/f", f"{run_dir}/ckf")

    run_all()
    put(spark, txn_src, KEYED[4:] + [txn_row(50, "A", 2, 0), txn_row(100, "-1", 0, 1_000_000)])
    put(spark, rule_src, [(45, "A", 200, 45)], rules_schema)
    run_all()
    assert sorted(tuple(r) for r in collect(spark, f"{run_dir}/b")) == [("1", 5000, 10000, 1, 2, 16),
                                                                       ("2", 5000, 10000, 1, 2, 1)]
    enriched = sorted((r.seq, r.threshold) for r in collect(spark, f"{run_dir}/r") if r.account_key == "A")
    assert enriched == [(40, 100), (50, 200)]
    firsts = sorted((r.account_key, r.seq) for r in collect(spark, f"{run_dir}/f"))
    assert firsts == [("-1", 100), ("1", 0), ("2", 4), ("A", 40)]


def test_map_state_probe_stream_with_writes(spark, run_dir):
    from eventide.streaming.stateful import MapStateProbeProcessor, use_rocksdb_state

    use_rocksdb_state(spark)
    schema = "seq long, id string, w string"
    src, out = f"{run_dir}/src", f"{run_dir}/out"
    put(spark, src, [(1, "k", None), (2, "k", "x")], schema)
    put(spark, src, [(3, "k", None), (4, "j", None)], schema)
    stream = stream_of(spark, src, schema).groupBy("id").transformWithStateInPandas(
        MapStateProbeProcessor(write="w", order="seq", columns=["seq", "id", "w", "state_hit"]),
        "seq long, id string, w string, state_hit boolean", "Append", "None")
    jobs.run_to_end(stream, out, f"{run_dir}/ck")
    assert sorted((r.seq, r.state_hit) for r in collect(spark, out)) == [(1, False), (2, False), (3, True),
                                                                        (4, False)]


def test_read_batches_drops_the_batch_folder_column(spark, run_dir):
    src, out = f"{run_dir}/src", f"{run_dir}/out"
    put(spark, src, [txn_row(1, "A", 5, 0)])
    jobs.run_to_end(stream_of(spark, src).select("seq", "amount"), out, f"{run_dir}/ck")
    assert jobs.read_batches(spark, out).columns == ["seq", "amount"]
    assert jobs.read_batches(spark, out, "seq long, amount int").columns == ["seq", "amount"]


def test_dedup_recent_stream_keeps_rows_tied_with_the_watermark(spark, run_dir):
    src, out = f"{run_dir}/src", f"{run_dir}/out"
    t0 = 1_772_323_200_000  # 2026-03-01 00:00 UTC
    put(spark, src, [txn_row(1, "A", 1, 0, t0, "x"), txn_row(2, "A", 1, 0, t0 + 5_000, "y")])
    put(spark, src, [txn_row(3, "A", 1, 0, t0 + 5_000, "z"), txn_row(4, "A", 1, 0, t0 + 6_000, "x")])
    jobs.run_to_end(jobs.dedup_recent_stream(stream_of(spark, src)), out, f"{run_dir}/ck")
    assert sorted(r.seq for r in collect(spark, out)) == [1, 2, 3]
