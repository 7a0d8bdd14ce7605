import datetime
import re
import time

import pytest

from eventide.plans import alerts
from eventide.plans.alerts import sum_alerts, threshold_alerts, threshold_state, with_messages, with_updates
from eventide.operators.keyed_rule import Rule, cool_down
from eventide.sources.keyed_table import KeyedTable
from eventide.session import scratch_path


def valid_message(value):
    """(account, amount, event_ms) of a message, or None."""
    try:
        fields = [f.strip(" ") for f in bytes(value).decode().split(",")]
        _, account, amount, time = fields
        if not all(fields[:3]) or not re.fullmatch(r"-?[0-9]+", amount) or not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", time, re.A):
            return None
        at = datetime.datetime.strptime(time + " +0800", "%Y-%m-%d %H:%M:%S %z")
        return (account, int(amount), int(at.timestamp()) * 1000) if abs(int(amount)) < 2**63 else None
    except (ValueError, TypeError):
        return None


def sums_one_by_one(messages, updates):
    clock, seen, windows = None, set(), {}
    for m in sorted(messages, key=lambda m: (m["timestamp"], m["partition"], m["offset"])):
        place = m["topic"], m["partition"], m["offset"]
        found = None if place in seen or m["value"] is None else valid_message(m["value"])
        seen.add(place)
        if found:
            account, amount, event = found
            start = event - event % 5000
            if clock is None or start + 5000 > clock - 1000:
                total, last = windows.get((account, start), (0, 0))
                windows[account, start] = total + amount, max(last, m["ms"])
            clock = max(event, clock or event)
    rules, first, out = {}, {}, []
    for u in updates:
        rules.setdefault(u["rule_key"], []).append((u["arrival_ms"], u["seq"], u["threshold"]))
    for account, start in sorted(windows):
        total, last = windows[account, start]
        if account not in first:
            first[account] = total
            continue
        known = [(seq, threshold) for at, seq, threshold in rules.get(account, []) if at <= last]
        threshold = max(known)[1] if known else None
        if threshold is not None and total > threshold:
            out.append((account, start, total, first[account], threshold, last))
    return sorted(out)


@pytest.mark.parametrize("batches", [1, 5])
def test_sum_alerts_equal_reading_message_by_message(spark, sf001, batches):
    messages = alerts.topic_messages(spark, sf001)
    rows = messages.selectExpr("*", "unix_millis(timestamp) as ms").collect()
    expected = sums_one_by_one(rows, alerts.rule_updates(spark, sf001).collect())
    found = alerts.topic_sum_alerts(spark, sf001, batches=batches)
    assert sorted(map(tuple, found.collect())) == expected and expected


def test_sums_of_the_whole_odd_table_at_once(spark, odd):
    messages, updates = alerts.topic_messages(spark, odd), alerts.rule_updates(spark, odd)
    nothing = KeyedTable(spark, scratch_path(spark, "none"), alerts._SUM_STATE, "name").rows()
    emitted, _ = sum_alerts(with_messages(messages, updates), nothing, end=True)
    rows = messages.selectExpr("*", "unix_millis(timestamp) as ms").collect()
    found = emitted.where("account_key is not null").select("account_key", "window_start", "total", "baseline", "threshold", "last_ms")
    assert sorted(map(tuple, found.collect())) == sums_one_by_one(rows, updates.collect())
    wrong = {(r["partition"], r["offset"]) for r in rows if r["value"] is None or not valid_message(r["value"])}
    assert {(r["partition"], r["offset"]) for r in emitted.where("account_key is null").collect()} == wrong


def test_many_updates_of_one_account_and_many_partitions(spark):
    """Work grows with the updates, not with their square, and one update of the past is enough to go on from."""
    messages = spark.range(2000).selectExpr(
        "'t' as topic", "cast(id as int) as partition", "0L as offset", "cast('x,a,5,2026-03-01 08:00:00' as binary) as value",
        "timestamp_millis(1772323200000) as timestamp")
    updates = spark.range(60_000).selectExpr("id as seq", "'a' as rule_key", "cast(id as int) as threshold", "id as arrival_ms")
    rows = with_messages(messages, updates)
    table = KeyedTable(spark, scratch_path(spark, "many"), alerts._SUM_STATE, "name")
    began = time.monotonic()
    table.merge("first", sum_alerts(rows, table.rows())[1])
    emitted, state = sum_alerts(rows.where("message is not null"), table.rows())
    table.merge("again", state, emitted=emitted)
    assert time.monotonic() - began < 100
    kept = table.rows().where("name = 'a'").first()
    assert [tuple(r) for r in kept["rules"]] == [(59_999, 59_999, 59_999)]
    assert [w["total"] for w in kept["open"]] == [10_000]


@pytest.mark.parametrize("batches", [1, 3])
def test_throttled_alerts_equal_sql(spark, sf001, duck, batches):
    found = alerts.throttled_rule_alerts(spark, sf001, batches=batches)
    assert sorted(map(tuple, found.collect())) == sorted(duck.execute(alerts.THROTTLED_RULE_ALERTS_SQL).fetchall())


def test_other_rules_of_the_caller(spark, odd):
    def rising(state, row):
        """Emits a hit that is larger than all earlier ones, with the one it beats."""
        most = state[0]
        return ((row["amount"],), (most,)) if most is None or row["amount"] > most else (state, None)

    rule = Rule((None,), "most long", "beats long", rising)
    found = alerts.throttled_rule_alerts(spark, odd, rule=rule, batches=2).collect()
    by_account = {}
    for r in sorted(found, key=lambda r: r["seq"]):
        assert r["beats"] == by_account.get(r["account_key"]) and (r["beats"] is None or r["amount"] > r["beats"])
        by_account[r["account_key"]] = r["amount"]
    assert found


def test_alerts_of_nothing(spark, odd):
    rule = cool_down("arrival_ms", 1000)
    stored = KeyedTable(spark, scratch_path(spark, "none"), threshold_state(rule), "account_key").rows()
    rows = with_updates(alerts.transactions(spark, odd), alerts.rule_updates(spark, odd)).limit(0)
    assert [df.count() for df in threshold_alerts(rows, stored, rule)] == [0, 0]
