"""Hot keys: one transaction id with a third of all rows (copies) and one account with a third, split by ranges."""

import random
import tempfile

import duckdb
import pytest

from eventide.operators.scan import ROWS_PER_RANGE_CONF
from eventide.plans import event_time, rules, transactions
from eventide.sources.tables import SCHEMAS
from tests.helpers import rows_of

CASES = [
    (transactions.txn_dedup_recent, transactions.TXN_DEDUP_RECENT_SQL),
    (transactions.txn_first_seen_dedup, transactions.TXN_FIRST_SEEN_DEDUP_SQL),
    (transactions.running_reduce_totals, transactions.RUNNING_REDUCE_TOTALS_SQL),
    (transactions.previous_txn_per_account, transactions.PREVIOUS_TXN_PER_ACCOUNT_SQL),
    (transactions.redelivery_rate_daily, transactions.REDELIVERY_RATE_DAILY_SQL),
    (event_time.baseline_window_alerts, event_time.BASELINE_WINDOW_ALERTS_SQL),
    (event_time.deduped_baseline_alerts, event_time.DEDUPED_BASELINE_ALERTS_SQL),
    (rules.rule_broadcast_enrich, rules.RULE_BROADCAST_ENRICH_SQL),
    (rules.window_threshold_alerts, rules.WINDOW_THRESHOLD_ALERTS_SQL),
]


@pytest.fixture(scope="module")
def skewed(spark):
    # made-up transactions and rules
    rng = random.Random(7)
    base = tempfile.mkdtemp(prefix="run-")
    t0 = 1_772_323_200_000
    rows = []
    for i in range(3000):
        arrival = t0 + i * 40_000
        if i % 3 == 0:
            txn_id, account = "HOT", "AC000000000009"
        elif i % 3 == 1:
            txn_id, account = f"tx{i}", "AC000000000001"
        else:
            txn_id, account = f"tx{i}", f"AC{rng.randrange(1, 40):012d}"
        event = arrival - rng.choice([0, 0, 0, 2_000, 9_000, 3_600_000])
        amount = None if i % 97 == 0 else rng.randrange(-500, 5_000)
        rows.append((arrival * 128 + 1, txn_id, account, amount, event, arrival, "app", None))
    spark.createDataFrame(rows, SCHEMAS["txn_events"]).repartition(4).write.parquet(f"{base}/txn_events.parquet")
    rule_rows = [((t0 + i * 300_000) * 128 + 2, "AC000000000001" if i % 2 else f"AC{i % 40:012d}",
                  rng.choice([None, 1_000, 20_000, 200_000]), t0 + i * 300_000) for i in range(400)]
    spark.createDataFrame(rule_rows, SCHEMAS["rule_updates"]).write.parquet(f"{base}/rule_updates.parquet")
    con = duckdb.connect()
    for t in ("txn_events", "rule_updates"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return base, con


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_hot_keys_split_into_ranges(spark, skewed, query, sql):
    base, con = skewed
    spark.conf.set(ROWS_PER_RANGE_CONF, "250")
    try:
        got = rows_of(query(spark, base).collect())
    finally:
        spark.conf.unset(ROWS_PER_RANGE_CONF)
    assert got == rows_of(con.execute(sql).fetchall())
