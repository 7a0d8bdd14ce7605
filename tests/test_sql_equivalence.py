"""Every query that has a SQL definition returns exactly the SQL's rows (as a multiset) at sf0.01."""

import pytest

from eventide.plans import (balances, event_time, lines, live, products, profiles, rules, shared, topic,
                            transactions)
from tests.helpers import rows_of

CASES = [
    (event_time.baseline_window_alerts, event_time.BASELINE_WINDOW_ALERTS_SQL),
    (event_time.account_baselines, event_time.ACCOUNT_BASELINES_SQL),
    (event_time.deduped_baseline_alerts, event_time.DEDUPED_BASELINE_ALERTS_SQL),
    (event_time.late_row_flags, event_time.LATE_ROW_FLAGS_SQL),
    (event_time.late_rows_side_output, event_time.LATE_ROWS_SIDE_OUTPUT_SQL),
    (event_time.late_row_daily_summary, event_time.LATE_ROW_DAILY_SUMMARY_SQL),
    (event_time.late_window_corrections, event_time.LATE_WINDOW_CORRECTIONS_SQL),
    (event_time.account_local_day_counts, event_time.ACCOUNT_LOCAL_DAY_COUNTS_SQL),
    (event_time.event_window_count_sum, event_time.EVENT_WINDOW_COUNT_SUM_SQL),
    (event_time.arrival_second_sums, event_time.ARRIVAL_SECOND_SUMS_SQL),
    (event_time.daily_totals_after_first_day, event_time.DAILY_TOTALS_AFTER_FIRST_DAY_SQL),
    (event_time.window_mean_amount, event_time.WINDOW_MEAN_AMOUNT_SQL),
    (event_time.window_median_amount, event_time.WINDOW_MEDIAN_AMOUNT_SQL),
    (event_time.window_largest_txn, event_time.WINDOW_LARGEST_TXN_SQL),
    (transactions.running_reduce_totals, transactions.RUNNING_REDUCE_TOTALS_SQL),
    (transactions.running_sum_per_account, transactions.RUNNING_SUM_PER_ACCOUNT_SQL),
    (transactions.keyed_running_max, transactions.KEYED_RUNNING_MAX_SQL),
    (transactions.previous_txn_per_account, transactions.PREVIOUS_TXN_PER_ACCOUNT_SQL),
    (transactions.txn_first_seen_dedup, transactions.TXN_FIRST_SEEN_DEDUP_SQL),
    (transactions.txn_dedup_recent, transactions.TXN_DEDUP_RECENT_SQL),
    (transactions.txn_validation_quarantine, transactions.TXN_VALIDATION_QUARANTINE_SQL),
    (transactions.tuple_text_export, transactions.TUPLE_TEXT_EXPORT_SQL),
    (transactions.account_activity_summary, transactions.ACCOUNT_ACTIVITY_SUMMARY_SQL),
    (transactions.hourly_channel_counts, transactions.HOURLY_CHANNEL_COUNTS_SQL),
    (transactions.redelivery_rate_daily, transactions.REDELIVERY_RATE_DAILY_SQL),
    (transactions.top_accounts_daily, transactions.TOP_ACCOUNTS_DAILY_SQL),
    (profiles.latest_profile_per_account, profiles.LATEST_PROFILE_PER_ACCOUNT_SQL),
    (profiles.profile_asof_enrich, profiles.PROFILE_ASOF_ENRICH_SQL),
    (profiles.profile_broadcast_lookup, profiles.PROFILE_BROADCAST_LOOKUP_SQL),
    (profiles.account_overview, profiles.ACCOUNT_OVERVIEW_SQL),
    (profiles.accounts_without_profile, profiles.ACCOUNTS_WITHOUT_PROFILE_SQL),
    (profiles.age_band_daily_totals, profiles.AGE_BAND_DAILY_TOTALS_SQL),
    (rules.rule_table_upsert, rules.RULE_TABLE_UPSERT_SQL),
    (rules.rule_table_upsert_incremental, rules.RULE_TABLE_UPSERT_SQL),
    (rules.rule_validity_intervals, rules.RULE_VALIDITY_INTERVALS_SQL),
    (rules.rule_broadcast_enrich, rules.RULE_BROADCAST_ENRICH_SQL),
    (rules.window_threshold_alerts, rules.WINDOW_THRESHOLD_ALERTS_SQL),
    (rules.accounts_without_rules, rules.ACCOUNTS_WITHOUT_RULES_SQL),
    (balances.balance_retry_dedup, balances.BALANCE_RETRY_DEDUP_SQL),
    (balances.daily_closing_balances, balances.DAILY_CLOSING_BALANCES_SQL),
    (balances.balance_by_item_code, balances.BALANCE_BY_ITEM_CODE_SQL),
    (balances.balance_state_probe, balances.BALANCE_STATE_PROBE_SQL),
    (lines.line_counts, lines.LINE_COUNTS_SQL),
    (lines.line_dedup_merge, lines.LINE_DEDUP_MERGE_SQL),
    (lines.text_line_export, lines.TEXT_LINE_EXPORT_SQL),
    (topic.topic_partition_progress, topic.TOPIC_PARTITION_PROGRESS_SQL),
    (products.product_row_encode, products.PRODUCT_ROW_ENCODE_SQL),
    (products.product_snapshot_pack, products.PRODUCT_SNAPSHOT_PACK_SQL),
    (products.product_version_history, products.PRODUCT_VERSION_HISTORY_SQL),
    (products.product_poll_change_feed, products.PRODUCT_POLL_CHANGE_FEED_SQL),
    (products.products_partitioned_scan, products.PRODUCTS_PARTITIONED_SCAN_SQL),
    (products.sql_select_rows, products.SQL_SELECT_ROWS_SQL),
    (shared.events_daily_totals_after_first, shared.EVENTS_DAILY_TOTALS_AFTER_FIRST_SQL),
    (shared.document_first_seen, shared.DOCUMENT_FIRST_SEEN_SQL),
    # Streams replayed over micro-batches must give exactly the batch results.
    (live.running_reduce_totals_stream, transactions.RUNNING_REDUCE_TOTALS_SQL),
    (live.previous_txn_per_account_stream, transactions.PREVIOUS_TXN_PER_ACCOUNT_SQL),
    (live.txn_first_seen_dedup_stream, transactions.TXN_FIRST_SEEN_DEDUP_SQL),
    (live.txn_dedup_recent_stream, transactions.TXN_DEDUP_RECENT_SQL),
    (live.line_dedup_merge_stream, lines.LINE_DEDUP_MERGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_definition(spark, sf001, duck, query, sql):
    df = query(spark, sf001)
    rel = duck.execute(sql)
    assert df.columns == [d[0] for d in rel.description]
    assert rows_of(df.collect()) == rows_of(rel.fetchall())


# Queries built on ordered scans, rerun with small ranges so the cross-range carry is exercised on real tables.
SCANNED = {"baseline_window_alerts", "account_baselines", "deduped_baseline_alerts", "late_row_flags",
           "late_rows_side_output", "late_row_daily_summary", "late_window_corrections", "account_local_day_counts", "running_reduce_totals",
           "running_sum_per_account", "keyed_running_max", "previous_txn_per_account", "txn_dedup_recent",
           "profile_asof_enrich", "rule_validity_intervals", "rule_broadcast_enrich", "window_threshold_alerts"}
SCAN_CASES = [c for c in CASES if c[0].__name__ in SCANNED]


@pytest.mark.parametrize("query,sql", SCAN_CASES, ids=[q.__name__ for q, _ in SCAN_CASES])
def test_matches_sql_definition_with_many_ranges(spark, sf001, duck, query, sql):
    from eventide.operators.scan import ROWS_PER_RANGE_CONF

    spark.conf.set(ROWS_PER_RANGE_CONF, "1000")
    try:
        df = query(spark, sf001)
        got = rows_of(df.collect())
    finally:
        spark.conf.unset(ROWS_PER_RANGE_CONF)
    assert got == rows_of(duck.execute(sql).fetchall())


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_definition_on_odd_rows(spark, odd, duck_odd, query, sql):
    """The small copy with nulls, repeated rows and repeated keys."""
    assert rows_of(query(spark, odd).collect()) == rows_of(duck_odd.execute(sql).fetchall())
