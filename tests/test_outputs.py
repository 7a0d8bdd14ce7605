"""Jobs that write tables: quarantine splits, keyed merges, idempotent appends, side tables, text exports."""

import tempfile

from pyspark.sql import functions as F

from eventide.plans import balances, event_time, rules, topic, transactions
from eventide.sources.store import read_current, versions
from eventide.sources.text import read_lines
from tests.helpers import rows_of


def test_rule_table_merges_are_idempotent_and_incremental(spark, sf001):
    path = tempfile.mkdtemp(prefix="run-") + "/rules"
    updates = rules.rule_updates(spark, sf001)
    lo, hi = updates.agg(F.min("seq"), F.max("seq")).first()
    mid = (lo + hi) // 2
    rules.merge_rule_updates(spark, path, updates.where(F.col("seq") <= mid))
    rules.merge_rule_updates(spark, path, updates.where(F.col("seq") > mid))
    rules.merge_rule_updates(spark, path, updates)
    assert versions(spark, path) == [1, 2, 3]
    current = read_current(spark, path).select("rule_key", "threshold", "seq")
    assert rows_of(current.collect()) == rows_of(rules.rule_table_upsert(spark, sf001).collect())


def test_balance_append_twice_adds_nothing(spark, sf001):
    path = tempfile.mkdtemp(prefix="run-") + "/balances"
    records = balances.balance_records(spark, sf001)
    balances.append_idempotent(spark, records, path, rejected_path=path + "_rejected")
    first = read_current(spark, path).count()
    rejected = spark.read.parquet(path + "_rejected")
    assert rejected.count() == records.where(balances.too_long()).count()
    balances.append_idempotent(spark, records, path)
    assert read_current(spark, path).count() == first == balances.balance_append_idempotent(spark, sf001).count()


def test_quarantine_splits_cover_every_row(spark, sf001):
    run = tempfile.mkdtemp(prefix="run-")
    transactions.write_validated(spark, sf001, f"{run}/clean", f"{run}/bad")
    clean, bad = spark.read.parquet(f"{run}/clean"), spark.read.parquet(f"{run}/bad")
    assert clean.count() + bad.count() == transactions.transactions(spark, sf001).count()
    assert bad.where("reason is null").count() == 0 and "reason" not in clean.columns
    balances.write_validated(spark, sf001, f"{run}/bclean", f"{run}/bbad")
    assert spark.read.parquet(f"{run}/bclean").count() + spark.read.parquet(f"{run}/bbad").count() == \
        balances.balance_records(spark, sf001).count()
    topic.write_parsed(spark, sf001, f"{run}/tvalid", f"{run}/tbad")
    assert spark.read.parquet(f"{run}/tvalid").count() + spark.read.parquet(f"{run}/tbad").count() == \
        topic.topic_messages(spark, sf001).count()


def test_late_rows_side_table(spark, sf001):
    run = tempfile.mkdtemp(prefix="run-")
    event_time.write_late_rows(spark, sf001, f"{run}/windows", f"{run}/late")
    late = spark.read.parquet(f"{run}/late")
    assert rows_of(late.collect()) == rows_of(event_time.late_rows_side_output(spark, sf001).collect())
    windows = spark.read.parquet(f"{run}/windows")
    kept = windows.agg(F.sum("n")).first()[0]
    all_keyed = transactions.transactions(spark, sf001).where("account_key is not null").count()
    assert kept == all_keyed - late.where("account_key is not null").count()


def test_tuple_lines_export(spark, sf001):
    path = tempfile.mkdtemp(prefix="run-") + "/lines"
    transactions.export_tuple_lines(spark, sf001, path)
    assert sorted(r.line for r in read_lines(spark, path).collect()) == \
        sorted(r.line for r in transactions.tuple_text_export(spark, sf001).collect())


def test_a_rule_batch_merged_again_changes_nothing(spark, sf001):
    updates = rules.rule_updates(spark, sf001)
    middle = updates.agg(F.expr("median(seq)")).first()[0]
    newer, older = updates.where(F.col("seq") > middle), updates.where(F.col("seq") <= middle)
    table = rules.stored_rules(spark, tempfile.mkdtemp(prefix="run-") + "/rules")
    assert [rules.merge_rule_batch(table, name, batch) for name, batch in
            (("newer", newer), ("older", older), ("newer", newer), ("newer again", newer))] == [True, True, False, True]
    assert rows_of(table.rows().collect()) == rows_of(rules.rule_table_upsert(spark, sf001).collect())
    aside = table.results("seq long, threshold int").where(F.col("seq") <= middle)
    assert aside.count() == rules.null_key_updates(older).count()


def test_closing_balances_posted_twice_stay_once(spark, odd):
    path = tempfile.mkdtemp(prefix="run-") + "/balances"
    for _ in range(2):
        balances.post_closing_balances(spark, odd, path)
    assert rows_of(read_current(spark, path).collect()) == rows_of(balances.daily_closing_balances(spark, odd).collect())
