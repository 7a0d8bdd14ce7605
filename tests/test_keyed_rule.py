import random

import pytest

from eventide.operators.keyed_rule import Rule, apply_rule, cool_down

SCHEMA = "seq long, account string, at long"


def made(spark, n=600):
    """Made-up rows, a third of them of one account."""
    rng, at = random.Random(3), 0
    rows = []
    for i in range(n):
        at += rng.choice([0, 1, 5, 40])
        rows.append((i, "hot" if i % 3 == 0 else rng.choice(["a", "b", "c", None]), at))
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5)


def one_by_one(rows, rule, states=()):
    states, out = dict(states), []
    for row in rows:
        if row[1] is not None:
            states[row[1]], emitted = rule.step(states.get(row[1], rule.start), dict(zip(("seq", "account", "at"), row)))
            if emitted is not None:
                out.append((*row, *emitted))
    return out, states


def every_third(state, row):
    """Emits each third row of a key and the sum of the seq values up to it: a state that is never forgotten."""
    n, total = state[0] + 1, state[1] + row["seq"]
    return (n, total), (total,) if n % 3 == 0 else None


RULES = {"cool-down": cool_down("at", 60), "never forgets": Rule((0, 0), "n long, total long", "total long", every_third)}


@pytest.mark.parametrize("ranges", [1, 6])
@pytest.mark.parametrize("name", RULES)
def test_rule_equals_running_row_by_row(spark, name, ranges):
    rows, df = made(spark)
    emitted, states = apply_rule(df, RULES[name], key="account", order="seq", min_ranges=ranges)
    expected, last = one_by_one(rows, RULES[name])
    assert sorted(map(tuple, emitted.collect())) == expected
    assert {r[0]: tuple(r[1:]) for r in states.collect()} == last


@pytest.mark.parametrize("ranges", [1, 4])
def test_rule_goes_on_from_given_states(spark, ranges):
    rows, df = made(spark)
    rule = RULES["cool-down"]
    _, states = apply_rule(df.where("seq < 250"), rule, key="account", order="seq")
    later, last = apply_rule(df.where("seq >= 250"), rule, key="account", order="seq", states=states, min_ranges=ranges)
    expected, known = one_by_one(rows, rule)
    assert sorted(map(tuple, later.collect())) == [r for r in expected if r[0] >= 250]
    assert {r[0]: tuple(r[1:]) for r in last.collect()} == known


def test_only_the_hot_key_is_split(spark):
    rows, df = made(spark)
    emitted, states = apply_rule(df, RULES["never forgets"], key="account", order="seq", rows_per_range=160)
    expected, last = one_by_one(rows, RULES["never forgets"])
    assert sorted(map(tuple, emitted.collect())) == expected and states.count() == len(last)
    nothing, none = apply_rule(df.limit(0), RULES["cool-down"], key="account", order="seq")
    assert nothing.count() == none.count() == 0
