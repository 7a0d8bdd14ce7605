"""Physical-plan properties: broadcasts, pushed-down filters, pruned reads, and no Python in built-in jobs."""

import contextlib
import io

import pytest

from eventide.plans import balances, event_time, lines, products, profiles, rules, shared, topic, transactions

# Jobs whose work is all JVM-side column expressions and aggregates.
BUILT_IN = [
    event_time.baseline_window_alerts, event_time.late_row_flags, event_time.account_local_day_counts,
    event_time.window_median_amount, event_time.window_largest_txn, transactions.running_reduce_totals,
    transactions.previous_txn_per_account, transactions.txn_first_seen_dedup, transactions.top_accounts_daily,
    transactions.approx_amount_quantiles_daily, transactions.redelivery_rate_daily, profiles.profile_asof_enrich,
    profiles.profile_broadcast_lookup, profiles.age_band_daily_totals, rules.rule_broadcast_enrich,
    balances.balance_record_validate, balances.balance_append_idempotent, lines.line_dedup_merge,
    topic.topic_payload_parse, topic.local_day_counts, products.product_snapshot_pack,
    shared.document_first_seen,
]
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("query", BUILT_IN, ids=[q.__name__ for q in BUILT_IN])
def test_no_python_in_built_in_jobs(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_profile_lookup_broadcasts_the_dimension(spark, sf001):
    text = plan_text(profiles.profile_broadcast_lookup(spark, sf001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_filters_reach_the_scan_and_reads_are_pruned(spark, sf001):
    text = plan_text(transactions.running_reduce_totals(spark, sf001))
    assert "PushedFilters: [IsNotNull(account_key), IsNotNull(amount)]" in text
    assert "ReadSchema: struct<seq:bigint,account_key:string,amount:int>" in text
    flags = plan_text(event_time.late_row_flags(spark, sf001))
    assert "ReadSchema: struct<seq:bigint,event_ms:bigint>" in flags


def test_heavy_hitters_report_reads_the_materialized_summary(spark, sf001):
    """One pass over the transactions: the report scans the stored summary, not the table again."""
    text = plan_text(transactions.heavy_hitter_accounts(spark, sf001))
    assert "txn_events" not in text and "Scan ExistingRDD" in text
