"""Stated laws of the jobs, checked on the tables and on transformed copies."""

import tempfile

from pyspark.sql import functions as F

from eventide.plans import rules, transactions
from eventide.sources.tables import read_table
from tests.helpers import rows_of


def test_rule_intervals_tile_without_gaps(spark, sf001):
    intervals = {}
    for r in rules.rule_validity_intervals(spark, sf001).collect():
        intervals.setdefault(r.rule_key, []).append((r.valid_from_seq, r.valid_to_seq))
    for spans in intervals.values():
        spans.sort()
        for (start, end), (next_start, _) in zip(spans, spans[1:]):
            assert end == next_start and start < end
        assert spans[-1][1] is None


def test_channel_case_and_spaces_do_not_matter(spark, sf001):
    base = tempfile.mkdtemp(prefix="run-")
    txn = read_table(spark, sf001, "txn_events")
    # the same rows with channels upper-cased and padded with spaces
    shouty = txn.withColumn("channel", F.concat(F.lit("  "), F.upper("channel"), F.lit(" ")))
    shouty.write.parquet(f"{base}/txn_events.parquet")
    assert rows_of(transactions.hourly_channel_counts(spark, base).collect()) == \
        rows_of(transactions.hourly_channel_counts(spark, sf001).collect())


def test_first_seen_output_is_a_duplicate_free_subset(spark, sf001):
    out = transactions.txn_first_seen_dedup(spark, sf001)
    seqs = {r.seq for r in read_table(spark, sf001, "txn_events").select("seq").collect()}
    rows = out.select("seq", "txn_id").collect()
    assert {r.seq for r in rows} <= seqs
    assert len({r.txn_id for r in rows}) == len(rows)
