"""Queries without a SQL definition, checked against plain-Python versions over the sf0.01 tables."""

import datetime
import math
import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from eventide.plans import balances, event_time, lines, live, products, profiles, topic, transactions

UTC8 = datetime.timezone(datetime.timedelta(hours=8))
DAY, OFFSET = 86_400_000, 57_600_000


@pytest.fixture(params=["sf0.01", "odd"])
def sf001(request, data_root):
    """Each check runs on the sf0.01 tables and on the small copy with nulls and repeated rows and keys."""
    return os.path.join(data_root, request.param)


def load(sf001, name):
    return pd.read_parquet(os.path.join(sf001, f"{name}.parquet"))


def local_day(ms):
    return ms - (ms - OFFSET) % DAY


def strict_ms(text, layouts=("%Y-%m-%d %H:%M:%S",)):
    patterns = {"%Y-%m-%d %H:%M:%S": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
                "%Y%m%d %H:%M:%S": r"[0-9]{8} [0-9]{2}:[0-9]{2}:[0-9]{2}"}
    if text is None:
        return None
    for layout in layouts:
        if re.fullmatch(patterns[layout], text):
            try:
                dt = datetime.datetime.strptime(text, layout).replace(tzinfo=UTC8)
            except ValueError:
                continue
            return int(dt.timestamp() * 1000)
    return None


def rank_ok(values, v, q, tol):
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    lo = next(i for i, x in enumerate(s) if x == v) + 1
    hi = n - next(i for i, x in enumerate(reversed(s)) if x == v)
    return lo - tol * n <= target <= hi + tol * n


def test_approx_distinct_accounts_daily(spark, sf001):
    txn = load(sf001, "txn_events")
    txn = txn[txn.account_key.notna()]
    exact = txn.assign(d=local_day(txn.event_ms)).groupby("d").account_key.nunique().to_dict()
    got = {r.window_start: r.n_accounts_est for r in transactions.approx_distinct_accounts_daily(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.03 * exact[d] for d in exact)


def test_approx_distinct_lines(spark, sf001):
    feed = load(sf001, "line_feed")
    got = {r.side: (r.n_lines, r.distinct_est) for r in lines.approx_distinct_lines(spark, sf001).collect()}
    for side, g in feed.groupby("side"):
        assert got[side][0] == len(g)
        assert abs(got[side][1] - g.line.nunique()) <= 0.03 * g.line.nunique()


def test_approx_amount_quantiles_daily(spark, sf001):
    txn = load(sf001, "txn_events")
    txn = txn[txn.amount.notna()]
    groups = {d: list(g.amount.astype("int64")) for d, g in txn.groupby(local_day(txn.event_ms))}
    rows = transactions.approx_amount_quantiles_daily(spark, sf001).collect()
    assert {r.window_start for r in rows} == set(groups)
    for r in rows:
        vals = groups[r.window_start]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(vals, v, q, 0.01)


def test_approx_arrival_delay_quantiles(spark, sf001):
    txn = load(sf001, "txn_events")
    txn = txn.assign(delay=txn.arrival_ms - txn.event_ms, channel=txn.channel.astype(object))
    groups = {}
    for ch, d in zip(txn.channel.where(txn.channel.notna(), None), txn.delay):
        groups.setdefault(ch, []).append(int(d))
    rows = transactions.approx_arrival_delay_quantiles(spark, sf001).collect()
    assert {r.channel for r in rows} == set(groups)
    for r in rows:
        vals = groups[r.channel]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.99, r.p99), (0.999, r.p999)):
            assert rank_ok(vals, v, q, 0.005)


def test_heavy_hitter_accounts(spark, sf001):
    txn = load(sf001, "txn_events")
    counts = Counter(txn.account_key.dropna())
    n = sum(counts.values())
    got = {r.account_key: r.est_count for r in transactions.heavy_hitter_accounts(spark, sf001).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.008 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.002 * n


def _python_payload(value, require_amount=True):
    try:
        text = bytes(value).decode("utf-8") if value is not None else None
    except UnicodeDecodeError:
        return None
    if text is None:
        return None
    parts = text.split(",")
    if len(parts) != 4:
        return None
    txn_id, account, amount, when = (p.strip(" ") for p in parts)
    if not txn_id or not account or not amount:
        return None
    amt = None
    if require_amount:
        if not re.fullmatch(r"-?[0-9]+", amount) or not -2**63 <= int(amount) < 2**63:
            return None
        amt = int(amount)
    ms = strict_ms(when)
    if ms is None:
        return None
    return txn_id, account, amt, ms


def test_topic_payload_parse(spark, sf001):
    msgs = load(sf001, "topic_messages")
    expected = Counter()
    for part, off, value, ts in zip(msgs.partition, msgs.offset, msgs.value, msgs.timestamp):
        p = _python_payload(value)
        if p:
            expected[(int(part), int(off), p[0], p[1], p[2], p[3], int(ts.timestamp() * 1000))] += 1
    got = Counter(tuple(r) for r in topic.topic_payload_parse(spark, sf001).collect())
    assert got == expected


def test_topic_decoding(spark, sf001):
    msgs = load(sf001, "topic_messages")
    dec = [None if v is None else bytes(v).decode("utf-8", "replace") for v in msgs.value]
    expected = Counter(zip(msgs.partition.astype(int), msgs.offset.astype(int), dec))
    got = Counter(tuple(r) for r in topic.transaction_topic_echo(spark, sf001).collect())
    assert got == expected
    dedup = topic.topic_replay_dedup(spark, sf001).collect()
    positions = {(m.topic, int(m.partition), int(m.offset)) for m in msgs.itertuples()}
    assert len(dedup) == len(positions) == len({(r.topic, r.partition, r.offset) for r in dedup})


def test_topic_daily_totals_and_local_day_counts(spark, sf001):
    msgs = load(sf001, "topic_messages")
    first = msgs.drop_duplicates(["topic", "partition", "offset"])
    totals = defaultdict(lambda: [0, 0])
    for v in first.value:
        p = _python_payload(v)
        if p:
            t = totals[(p[1], local_day(p[3]))]
            t[0] += 1
            t[1] += p[2]
    got = {(r.account_key, r.window_start): [r.n, r.total] for r in topic.topic_account_daily_totals(spark, sf001).collect()}
    assert got == dict(totals)

    ordered = msgs.assign(us=msgs.timestamp.astype("int64")).sort_values(["us", "partition", "offset"], kind="stable")
    wm, counts = None, Counter()
    for v in ordered.value:
        p = _python_payload(v, require_amount=False)
        if not p:
            continue
        start = local_day(p[3])
        if wm is None or start + DAY > wm:
            counts[(p[1], start)] += 1
        wm = p[3] if wm is None else max(wm, p[3])
    got = {(r.account_key, r.window_start): r.n for r in topic.local_day_counts(spark, sf001).collect()}
    assert got == dict(counts)


def _reason(row):
    if row.accounting_item_code is not None and len(row.accounting_item_code) > 32:
        return "item_code_length"
    if any(a is not None and len(a) > 64 for a in (row.interbank_account, row.internal_account)):
        return "account_length"
    if row.financial_date is not None and strict_ms(row.financial_date, ("%Y-%m-%d %H:%M:%S", "%Y%m%d %H:%M:%S")) is None:
        return "financial_date"
    return None


def test_balance_validation_and_dates(spark, sf001):
    recs = load(sf001, "balance_records").astype(object).where(lambda d: d.notna(), None)
    expected = Counter(_reason(r) for r in recs.itertuples())
    got = Counter(r.reason for r in balances.balance_record_validate(spark, sf001).collect())
    assert got == expected
    layouts = ("%Y-%m-%d %H:%M:%S", "%Y%m%d %H:%M:%S")
    exp_dates = Counter((t, strict_ms(t, layouts)) for t in recs.financial_date)
    got_dates = Counter(tuple(r) for r in balances.financial_date_parse(spark, sf001).collect())
    assert got_dates == exp_dates
    best = {}
    for r in recs.itertuples():
        ms = strict_ms(r.financial_date, layouts)
        if r.internal_account is None or ms is None:
            continue
        cur = best.get(r.internal_account)
        if cur is None or ms > cur[0]:
            best[r.internal_account] = (ms, {r.balance})
        elif ms == cur[0]:
            cur[1].add(r.balance)
    rows = balances.latest_balance_per_internal_account(spark, sf001).collect()
    assert {r.internal_account for r in rows} == set(best)
    for r in rows:
        assert r.financial_ms == best[r.internal_account][0]
        assert r.balance in best[r.internal_account][1]


def test_balance_insert_and_idempotent_append(spark, sf001):
    recs = load(sf001, "balance_records").astype(object).where(lambda d: d.notna(), None)
    fits = [r for r in recs.itertuples() if _reason(r) not in ("item_code_length", "account_length")]
    ins = balances.balance_record_insert(spark, sf001).collect()
    assert len(ins) == len(fits)
    ids = [r.account_balance_id for r in ins]
    assert len(set(ids)) == len(ids) and all(re.fullmatch("[0-9a-f]{32}", i) for i in ids)
    assert all(r.gmt_modify is None and r.gmt_correct is None for r in ins)

    app = balances.balance_append_idempotent(spark, sf001)
    rows = app.collect()
    content = {(r.accounting_item_code, r.interbank_account, r.internal_account, r.balance, r.financial_date)
               for r in fits}
    assert len(rows) == len(content)
    assert len({r.account_balance_id for r in rows}) == len(rows)
    again = balances.new_rows_for(app, balances.balance_records(spark, sf001))
    assert again.count() == 0


def test_content_ids_separate_null_and_empty(spark):
    df = spark.createDataFrame([(None, "a"), ("", "a"), ("a", None), ("a", "")], "x string, y string")
    from eventide.functions.ids import content_hex_id
    assert df.select(content_hex_id(["x", "y"]).alias("i")).distinct().count() == 4


def test_polls(spark, sf001):
    enc = Counter(tuple(r) for r in products.product_row_encode(spark, sf001).collect())
    polled = products.product_table_poll(spark, sf001).collect()
    assert {r.poll_id for r in polled} == {0, 1, 2}
    for p in range(3):
        assert Counter((r.id, r.line) for r in polled if r.poll_id == p) == enc
    packed = products.product_poll_packed(spark, sf001).collect()
    snap = {(r.bucket, r.packed) for r in products.product_snapshot_pack(spark, sf001).collect()}
    for p in range(3):
        assert {(r.bucket, r.packed) for r in packed if r.poll_id == p} == snap


def test_changes_rebuild_every_poll(spark, sf001):
    polls, changes, held = {}, {}, {}
    for r in spark.read.parquet(f"{sf001}/product_polls.parquet").collect():
        polls.setdefault(r.poll_id, {})[r.id] = (r.name, r.price)
    for r in products.product_poll_change_feed(spark, sf001).collect():
        changes.setdefault(r.poll_id, []).append(r)
    assert {r.op for rows in changes.values() for r in rows} == {"insert", "update", "delete"}
    for poll in sorted(polls):
        for r in changes.get(poll, []):
            assert (r.id in held) == (r.op != "insert")
            if r.op == "delete":
                assert held.pop(r.id) == (r.name, r.price)
            else:
                assert held.get(r.id) != (r.name, r.price)
                held[r.id] = (r.name, r.price)
        assert held == polls[poll]


def test_change_feed_detects_each_kind(spark):
    before = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (3, None, 3.0)], "id long, name string, price double")
    after = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.5), (4, "d", 4.0), (3, "", 3.0)],
                                  "id long, name string, price double")
    got = sorted((r.id, r.op) for r in products.change_feed(before, after).collect())
    assert got == [(2, "update"), (3, "update"), (4, "insert")]
    gone = sorted((r.id, r.op, r.name) for r in products.change_feed(after, before).collect())
    assert (4, "delete", "d") in gone


def test_empty_snapshot_packs_to_empty_list(spark):
    empty = spark.createDataFrame([], "id long, name string, price decimal(12,2)")
    out = products.packed_snapshot(empty).unionByName(products._empty_snapshot(spark, empty)).collect()
    assert [(r.bucket, r.n, r.packed) for r in out] == [(None, 0, "[]")]


def test_profile_pairs_to_map(spark, sf001):
    prof = load(sf001, "account_profiles").astype(object).where(lambda d: d.notna(), None)
    latest = {}
    for r in sorted(prof.itertuples(), key=lambda r: r.seq):
        if r.account_key is not None:
            latest[r.account_key] = r.age
    blocks = defaultdict(dict)
    for k, age in latest.items():
        blocks[k[:10]][k] = age
    got = {r.block: (dict(r.ages), r.n) for r in profiles.profile_pairs_to_map(spark, sf001).collect()}
    assert got == {b: (m, len(m)) for b, m in blocks.items()}


def test_wall_clock_second_sums_keeps_every_amount(spark, sf001):
    txn = load(sf001, "txn_events")
    txn = txn[txn.account_key.notna()]
    got, windows = defaultdict(int), Counter()
    for r in live.wall_clock_second_sums(spark, sf001).collect():
        assert r.window_end - r.window_start == 1000
        got[r.account_key] += r.n
        windows[r.account_key] += 1
    assert dict(got) == txn.groupby("account_key").size().to_dict()
    assert max(windows.values()) > 1  # transactions arrive over several seconds


def test_amount_anomaly_model_uses_only_the_past(spark, sf001):
    txn = load(sf001, "txn_events")
    txn = txn[txn.account_key.notna() & txn.amount.notna()].sort_values("seq")
    expected = set()
    for _, g in txn.groupby("account_key"):
        a = g.amount.astype(float).to_numpy()
        s = ss = 0.0
        for i, (seq, v) in enumerate(zip(g.seq, a)):
            if i >= transactions.ANOMALY_MIN_HISTORY:
                mean = s / i
                std = math.sqrt(max(ss / i - mean * mean, 0.0))
                if abs(v - mean) > transactions.ANOMALY_Z * std:
                    expected.add(int(seq))
            s += v
            ss += v * v
    got = {r.seq for r in transactions.amount_anomaly_model(spark, sf001).collect()}
    assert len(got ^ expected) <= max(1, len(expected) // 200)


def test_monthly_active_accounts_from_daily_sketches(spark, sf001):
    txn = load(sf001, "txn_events")
    txn = txn[txn.account_key.notna()]
    local = pd.to_datetime(txn.event_ms, unit="ms", utc=True).dt.tz_convert("Asia/Shanghai")
    months = txn.assign(month=local.dt.strftime("%Y-%m"))
    exact = months.groupby("month").account_key.nunique().to_dict()
    got = {r.month: r.n_accounts_est for r in transactions.monthly_active_accounts(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.03 * exact[m] for m in exact)
