"""Sources and sinks that need no external service: text round trips, topic decoding, polling, JDBC options."""

import tempfile
import time

import pytest

from eventide.session import scratch_path
from eventide.sources import jdbc
from eventide.sources.text import read_lines, write_lines
from eventide.sources.topic import decode_utf8, parse_payloads


def test_text_round_trip_keeps_odd_lines(spark):
    lines = ["", "a", "a", "\ttab", "trailing ", "é", "é", "cr\rinside", "x" * 5000, "zero​width"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    path = tempfile.mkdtemp(prefix="run-") + "/out"
    write_lines(df, path)
    assert sorted(r.line for r in read_lines(spark, path).collect()) == sorted(lines)


def test_payload_rules(spark):
    # made-up payloads covering each rule
    values = [b"t1,AC1,5,2026-03-01 10:00:00", b" t2 , AC2 , -7 , 2026-03-01 10:00:00 ", b"t3,AC3,5",
              b"t4,AC4,5,2026-02-30 10:00:00", b"t5,,5,2026-03-01 10:00:00", b"t6,AC6,+5,2026-03-01 10:00:00",
              b"t7,AC7,99999999999999999999,2026-03-01 10:00:00", b"t8,AC8,5,2026-03-01 10:00:00,x",
              b"\xff,AC9,5,2026-03-01 10:00:00", None, b"t10,AC10,5,2026-03-01\t10:00:00",
              b"t11,AC11, ,2026-03-01 10:00:00"]
    df = spark.createDataFrame([(bytearray(v) if v is not None else None,) for v in values], "value binary")
    got = [(r.txn_id, r.amount, r.payload_error is None) for r in parse_payloads(df).collect()]
    valid = [g for g in got if g[2]]
    assert valid == [("t1", 5, True), ("t2", -7, True)]
    loose = parse_payloads(df, require_amount=False).where("payload_error is null").select("txn_id").collect()
    assert sorted(r.txn_id for r in loose) == ["t1", "t2", "t6", "t7"]
    decoded = [r[0] for r in df.select(decode_utf8("value")).collect()]
    assert decoded[8].startswith("�") and decoded[9] is None


def test_poll_emits_each_snapshot_until_stopped(spark):
    run = tempfile.mkdtemp(prefix="run-")
    table = spark.createDataFrame([(1, "pen"), (2, None)], "id long, name string")
    seen = []

    def sink(snapshot, batch_id):
        seen.append((batch_id, sorted(tuple(r) for r in snapshot.select("poll_id", "id", "name").collect())))

    q = jdbc.poll(spark, lambda s: table, sink, f"{run}/ck", interval="1 second")
    deadline = time.time() + 60
    while len(seen) < 2 and time.time() < deadline:
        time.sleep(0.5)
    q.stop()
    assert len(seen) >= 2
    for batch_id, rows in seen[:2]:
        assert rows == [(batch_id, 1, "pen"), (batch_id, 2, None)]


def test_jdbc_connection_options_come_from_caller():
    conn = jdbc.Connection("jdbc:example://host/db", {"user": "u", "password": "p"})  # made-up settings
    assert conn.options() == {"url": "jdbc:example://host/db", "user": "u", "password": "p"}


def test_landing_stream_reads_declared_schema(spark):
    from eventide.sources.tables import SCHEMAS, landing_stream

    folder = tempfile.mkdtemp(prefix="run-") + "/txn_events"
    rows = [(1, "t1", "A", 5, 0, 1, None, None)]
    spark.createDataFrame(rows, SCHEMAS["txn_events"]).write.parquet(folder)
    stream = landing_stream(spark, folder, "txn_events", max_files_per_trigger=1)
    assert stream.isStreaming and [f.name for f in stream.schema.fields][:3] == ["seq", "txn_id", "account_key"]


def test_text_folder_read_back_as_a_line_stream(spark):
    from eventide.sources.text import line_stream
    from eventide.streaming.jobs import read_batches, run_to_end

    run = tempfile.mkdtemp(prefix="run-")
    lines = ["", "a", "a", "\ttab", "trailing ", "é", "cr\rinside"]
    write_lines(spark.createDataFrame([(s,) for s in lines], "line string"), f"{run}/text")
    run_to_end(line_stream(spark, f"{run}/text"), f"{run}/out", f"{run}/ck")
    assert sorted(r.line for r in read_batches(spark, f"{run}/out").collect()) == sorted(lines)


def test_polls_go_on_after_a_stop(spark):
    run, reads = scratch_path(spark, "polls"), []

    def read(session):
        reads.append(len(reads))
        if len(reads) == 3:
            raise RuntimeError("lost")  # made up
        return session.range(3)

    with pytest.raises(Exception, match="lost"):
        jdbc.poll_times(spark, read, run, 4, interval="0 seconds")
    polls = jdbc.poll_times(spark, read, run, 4, interval="0 seconds").groupBy("poll_id").count().collect()
    assert sorted((r["poll_id"], r["count"]) for r in polls) == [(0, 3), (1, 3), (2, 3), (3, 3)]
