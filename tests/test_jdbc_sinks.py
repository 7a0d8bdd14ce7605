"""JDBC sink logic with the writer replaced by a capture (no database is started for tests)."""

import tempfile

from eventide.plans import balances
from eventide.sources import jdbc
from eventide.sources.tables import SCHEMAS
from eventide.streaming import jobs

# made-up connection settings
CONN = jdbc.Connection("jdbc:example://ledger/db", {"user": "u", "password": "p"})


def capture(monkeypatch):
    written = []
    monkeypatch.setattr(jdbc, "append", lambda df, conn, table, **kw: written.append((table, df.collect())))
    return written


def test_append_new_skips_rows_already_present(spark, monkeypatch):
    written = capture(monkeypatch)
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "id string, v int")
    existing = spark.createDataFrame([("b",)], "id string")
    jdbc.append_new(rows, existing, CONN, "t", key="id")
    assert [(t, sorted(r.id for r in rs)) for t, rs in written] == [("t", ["a", "c"])]


def test_insert_records_sets_aside_long_rows(spark, sf001, monkeypatch):
    written = capture(monkeypatch)
    rejected = tempfile.mkdtemp(prefix="run-") + "/rejected"
    balances.insert_records(spark, sf001, CONN, rejected_path=rejected)
    (table, rows), = written
    assert table == "Position_Account_Balance"
    assert len(rows) == balances.balance_record_insert(spark, sf001).count()
    assert spark.read.parquet(rejected).count() == \
        balances.balance_records(spark, sf001).where(balances.too_long()).count()


def test_jdbc_append_stream_hands_over_every_batch(spark, monkeypatch):
    written = capture(monkeypatch)
    run = tempfile.mkdtemp(prefix="run-")
    schema = SCHEMAS["rule_updates"]
    for batch in ([(1, "A", 10, 1)], [(2, "B", 20, 2), (3, "A", 30, 3)]):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(f"{run}/src")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{run}/src")
    q = jobs.jdbc_append_stream(stream, CONN, "rules", f"{run}/ck", trigger={"availableNow": True})
    q.awaitTermination()
    assert sorted(r.seq for _, rows in written for r in rows) == [1, 2, 3]


def test_query_results_encode_and_need_unique_columns(spark):
    import pytest

    df = spark.createDataFrame([(1, "pen", None)], "id long, name string, price decimal(12,2)")
    assert jdbc.encode_result(df).first().line == "id_1:name_pen:price_null:"
    with pytest.raises(ValueError):
        jdbc.encode_result(spark.sql("select 1 as id, 2 as ID"))
