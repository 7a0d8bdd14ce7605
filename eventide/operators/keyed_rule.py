"""A caller's rule over each key's rows in order, with state from row to row, also where one key has most rows.

A rule may be anything: what it does with a row depends on the state that all earlier rows left behind. Most keys are
run whole. The rows of a hot key are cut into ranges that run side by side, each from an assumed state. Then each range is
compared with the one before it: if that ended in another state than was assumed, the range runs again from there. Most
rules forget, so that few ranges run twice; one that never does takes as many turns as there are ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventide.operators.scan import RANGE_COL, split_hot_keys
from eventide.session import scratch_path


@dataclass(frozen=True)
class Rule:
    """``step(state, row)`` gets the state (a tuple as in the schema ``state``) and a row as a dict; it returns the next
    state, and a tuple as in the schema ``emits`` or None. ``start`` is the state before a key's first row. States must be
    comparable."""

    start: tuple
    state: str
    emits: str
    step: Callable[[tuple, dict], tuple[tuple, tuple | None]]


def cool_down(time: str, pause: int) -> Rule:
    """Lets a row pass unless an earlier one of its key did less than ``pause`` before, by the column ``time``.

    Emits ``held_back``: how many rows of the key didn't pass since the last one that did.
    """
    def step(state: tuple, row: dict) -> tuple[tuple, tuple | None]:
        last, held = state
        if last is None or row[time] >= last + pause:
            return (row[time], 0), (held,)
        return (last, held + 1), None

    return Rule(start=(None, 0), state="last long, held long", emits="held_back long", step=step)


def _run(rule: Rule, columns: list[str], schema: pa.Schema):
    """Rows sorted by group and order, led by the state that a group starts from, if not the rule's own."""
    emits, states = (StructType.fromDDL(s).names for s in (rule.emits, rule.state))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        group, state = None, rule.start
        ended = lambda: {"_scan_key": group[0], RANGE_COL: group[1], "_state": dict(zip(states, state))}
        for batch in batches:
            for row in batch.to_pylist():
                here = row["_scan_key"], row[RANGE_COL]
                if here != group:
                    if group is not None:
                        out.append(ended())
                    group, state = here, rule.start
                if row["_row"] is None:
                    state = tuple(row["_state"][s] for s in states)
                    continue
                state, emitted = rule.step(state, row["_row"])
                if emitted is not None:
                    out.append({"_scan_key": here[0], RANGE_COL: here[1], "_out": {**{c: row["_row"][c] for c in columns}, **dict(zip(emits, emitted))}})
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
        if group is not None:
            yield pa.RecordBatch.from_pylist([ended()], schema)
    return run


def apply_rule(df: DataFrame, rule: Rule, *, key: str, order: str, states: DataFrame | None = None,
               rows_per_range: int | None = None, min_ranges: int = 1) -> tuple[DataFrame, DataFrame]:
    """The rows for which ``rule`` emits, with what it emits, and each key's last state (``key`` and the state's columns).

    ``states`` has the states that keys start from, in the same form. Keys without rows in ``df`` are not in the result;
    rows without a key are left out. ``order`` must be unique per key.
    """
    spark, columns = df.sparkSession, df.columns
    state_type, row_type = StructType.fromDDL(rule.state), df.schema
    out_type = StructType([*row_type.fields, *StructType.fromDDL(rule.emits).fields])
    key_type = row_type[key].dataType.simpleString()
    path = scratch_path(spark, "rule")
    result = StructType.fromDDL(f"_scan_key {key_type}, {RANGE_COL} int").add("_out", out_type).add("_state", state_type)

    def ran(rows: DataFrame, starts: DataFrame | None, turn: int) -> DataFrame:
        cells = rows.select("_scan_key", RANGE_COL, F.col(order).alias("_order"), F.struct(*columns).alias("_row"),
                            F.lit(None).cast(state_type).alias("_state"))
        if starts is not None:
            cells = cells.unionByName(starts.select("_scan_key", RANGE_COL, "_state"), allowMissingColumns=True)
        # A group's start has no row, and nulls sort first.
        sorted_cells = (cells.repartition("_scan_key", RANGE_COL)
                        .sortWithinPartitions("_scan_key", RANGE_COL, F.col("_row").isNotNull(), "_order").drop("_order"))
        sorted_cells.mapInArrow(_run(rule, columns, to_arrow_schema(result)), result).write.parquet(f"{path}/turn={turn}")
        return spark.read.schema(result).parquet(f"{path}/turn={turn}").withColumn("_turn", F.lit(turn))

    keyed = df.where(F.col(key).isNotNull()).withColumn("_scan_key", F.col(key))
    ranged, whole = split_hot_keys(keyed, F.col(order), rows_per_range, min_ranges)
    first = None
    if states is not None:
        started = states.select(F.col(key).alias("_scan_key"), F.struct(*state_type.names).alias("_state"))
        # A key's first range need not be range 0.
        first = ranged.groupBy("_scan_key").agg(F.min(RANGE_COL).alias(RANGE_COL)).join(started, "_scan_key")
    turns = [ran(ranged, first, 0)]
    if whole:
        found = turns[0]
    else:
        # States of hot keys' ranges only; there are at most as many as full ranges in the table.
        hot = turns[0].where("_state is not null").join(ranged.where("_scan_hot").select("_scan_key").distinct(), "_scan_key", "left_semi")
        ends = {(r["_scan_key"], r[RANGE_COL]): tuple(r["_state"]) for r in hot.select("_scan_key", RANGE_COL, "_state").collect()}
        groups = sorted(ends)
        before = {b: a for a, b in zip(groups, groups[1:]) if a[0] == b[0]}
        assumed, valid = dict.fromkeys(before, rule.start), dict.fromkeys(groups, 0)
        while wrong := {g: ends[b] for g, b in before.items() if assumed[g] != ends[b]}:
            schema = StructType.fromDDL(f"_scan_key {key_type}, {RANGE_COL} int").add("_state", state_type)
            starts = spark.createDataFrame([(*g, s) for g, s in wrong.items()], schema)
            again = ran(ranged.join(F.broadcast(starts.drop("_state")), ["_scan_key", RANGE_COL], "left_semi"), starts, len(turns))
            for r in again.where("_state is not null").select("_scan_key", RANGE_COL, "_state").collect():
                ends[r["_scan_key"], r[RANGE_COL]] = tuple(r["_state"])
            assumed |= wrong
            valid |= dict.fromkeys(wrong, len(turns))
            turns.append(again)
        last = {k: r for k, r in groups}
        names = spark.createDataFrame([(*g, turn, last[g[0]] == g[1]) for g, turn in valid.items()],
                                      f"_scan_key {key_type}, {RANGE_COL} int, _valid int, _last boolean")
        every = turns[0]
        for turn in turns[1:]:
            every = every.unionByName(turn)
        # A range counts as its last turn left it, and a key's state is that of its last range.
        found = (every.join(F.broadcast(names), ["_scan_key", RANGE_COL], "left").where("_valid is null or _valid = _turn")
                 .where("_out is not null or coalesce(_last, true)"))
    return (found.where("_out is not null").select("_out.*"),
            found.where("_state is not null").select(F.col("_scan_key").alias(key), "_state.*"))
