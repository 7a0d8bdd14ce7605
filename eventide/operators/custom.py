"""Caller-supplied functions, for logic the built-in column expressions cannot state.

These are the slow path: rows cross into Python as Arrow batches (pandas), never one row at a time. Prefer the
built-in operators (:mod:`eventide.operators.keyed`, :mod:`eventide.operators.windows`) whenever the logic is an
associative fold, an aggregate or a row filter; they stay in the JVM and split hot keys.

- :func:`map_rows`: a row-wise map over batches, with optional per-task setup (a model, a lookup file).
- :func:`running_apply`: a running fold by any associative function; hot keys are split.
- :func:`keyed_apply`: a function over each key's rows in order (per-key state in batch form).
- :func:`window_apply`: a function over each (key, window)'s rows, returning zero or more rows.
- :func:`aggregate`: an aggregate with mergeable states, of which only states are shuffled.

``keyed_apply`` hands one whole group to one call, so a group must fit in a task's memory; use it for bounded groups, not for
a key that may hold a large share of all rows.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from typing import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from eventide.functions.time import with_window
from eventide.operators.scan import RANGE_COL, split_hot_keys

# Joins an earlier and a later state: two equally long NumPy arrays to a third.
Combine = Callable[[np.ndarray, np.ndarray], np.ndarray]


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame, object], pd.DataFrame], schema: str,
             setup: Callable[[], object] | None = None) -> DataFrame:
    """Apply ``fn(batch, context)`` to every Arrow batch; ``setup()`` runs once per task to build ``context``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = setup() if setup else None
        for batch in batches:
            yield fn(batch, context)

    return df.mapInPandas(run, schema=schema)


def _folded(df: DataFrame, combine: Combine, groups: Sequence[str], order: str, column: str) -> DataFrame:
    """``df`` with ``column`` replaced by its fold over the group's rows up to this one."""
    in_group = Window.partitionBy(*groups).orderBy(order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            at = batch.schema.get_field_index(column)
            values = batch.column(at).to_numpy(zero_copy_only=False).copy()
            earlier = batch.column("_scan_row").to_numpy() - 1
            here = np.minimum(earlier, np.arange(len(values)))  # earlier rows of the group in this batch
            step = 1
            while step <= here.max():  # each state covers twice as many rows after each step
                later = np.flatnonzero(here >= step)
                values[later] = combine(values[later - step], values[later])
                step *= 2
            open_rows = np.flatnonzero(earlier > here)  # of a group that began in an earlier batch
            if len(open_rows):
                values[open_rows] = combine(np.repeat(held, len(open_rows)), values[open_rows])
            held = values[-1:].copy()
            yield batch.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.field(at).type))

    numbered = df.withColumn("_scan_row", F.row_number().over(in_group))
    return numbered.mapInArrow(run, numbered.schema).drop("_scan_row")


def _joined(df: DataFrame, combine: Combine, earlier: str, column: str) -> DataFrame:
    """``df`` with ``column`` joined to the state ``earlier`` where there is one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(column)
            values = batch.column(at).to_numpy(zero_copy_only=False).copy()
            carried = batch.column(earlier)
            rows = np.flatnonzero(carried.is_valid().to_numpy(zero_copy_only=False))
            if len(rows):
                values[rows] = combine(carried.drop_null().to_numpy(zero_copy_only=False), values[rows])
            yield batch.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.field(at).type))

    return df.mapInArrow(run, df.schema)


def running_apply(df: DataFrame, combine: Combine, *, keys: Sequence[str], value: str, order: str = "seq",
                  out: str = "folded", rows_per_range: int | None = None, min_ranges: int = 1) -> DataFrame:
    """Add ``out``: each key's values up to this row, in ``order``, joined by ``combine``.

    ``combine(earlier, later)`` takes two equally long NumPy arrays, such as ``numpy.maximum``, and must be
    associative; it need not be commutative. ``out`` has the type of ``value``. Rows with a null ``value`` must be
    removed first, and ``order`` must be unique per key. Tasks hold one Arrow batch and one state at a time. A key
    with more rows than a range is split, and the states of its earlier ranges are joined in afterwards.
    """
    base = df.withColumns({"_scan_key": F.struct(*keys), out: F.col(value)})
    ranged, whole = split_hot_keys(base, F.col(order), rows_per_range, min_ranges)
    within = _folded(ranged, combine, ["_scan_key", RANGE_COL], order, out)
    if not whole:
        ends = (within.where("_scan_hot").groupBy("_scan_key", RANGE_COL)
                .agg(F.max_by(out, order).alias("_scan_state")))
        before = Window.partitionBy("_scan_key").orderBy(RANGE_COL)
        carried = (_folded(ends, combine, ["_scan_key"], RANGE_COL, "_scan_state")
                   .withColumn("_scan_state", F.lag("_scan_state").over(before)))
        within = _joined(within.join(carried, ["_scan_key", RANGE_COL], "left"), combine, "_scan_state", out)
    return within.select(*[c for c in df.columns if c != out], out)


def keyed_apply(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], *, keys: Sequence[str], order: str,
                schema: str) -> DataFrame:
    """Call ``fn`` once per key with that key's rows sorted by ``order``; it returns the rows to emit."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        return fn(group.sort_values(order, kind="stable").reset_index(drop=True))

    return df.groupBy(*keys).applyInPandas(run, schema=schema)


def window_apply(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], *, keys: Sequence[str],
                 time_ms: str, size_ms: int, offset_ms: int = 0, schema: str) -> DataFrame:
    """Call ``fn`` once per (key, tumbling window); it returns any number of rows, as data frames like ``schema``.

    ``fn`` gets the window's rows (``window_start``/``window_end`` added) batch by batch in no given order, so that a window
    of any size takes no more memory than what ``fn`` keeps.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from fn(batches)

    windowed = with_window(df, time_ms, size_ms, offset_ms)
    return windowed.groupBy(*keys, "window_start").applyInPandas(run, schema=schema)


@dataclass(frozen=True)
class Mergeable:
    """An aggregate of the caller: ``add(state, values)`` takes a NumPy array of values without nulls into a state that
    ``create()`` made, ``merge`` joins two states, and ``finish`` turns one into the result, of the SQL type ``type``."""

    create: Callable[[], object]
    add: Callable[[object, np.ndarray], object]
    merge: Callable[[object, object], object]
    finish: Callable[[object], object]
    type: str


# Groups whose states a task holds before it hands them on, and tasks' states of one group that are merged side by side.
HELD_GROUPS, SALTS = 100_000, 32


def aggregate(df: DataFrame, by: Mergeable, *, keys: Sequence[str], value: str, out: str = "result") -> DataFrame:
    """One row per ``keys`` with ``out``, what ``by`` makes of the group's values.

    Each task makes one state of all its rows of a group, so that only states are shuffled. Those of one group are merged in
    two steps, first within salts, so that a hot group's states don't all meet at once. Null keys are a group, and a group
    with null values only has the result of a new state.
    """
    keys, kind = list(keys), df.select(*keys).schema
    partial = StructType([*kind.fields, StructField("_state", BinaryType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, object] = {}
        for batch in batches:
            names = list(zip(*(batch.column(k).to_pylist() for k in keys)))
            codes, groups = pd.factorize(pd.Series(names, dtype=object))
            order = np.argsort(codes, kind="stable")
            values = batch.column(value).take(pa.array(order))
            for group, start, end in zip(groups, *_ends(codes[order])):
                own = values.slice(start, end - start).drop_null().to_numpy(zero_copy_only=False)
                state = held[group] if group in held else by.create()
                held[group] = by.add(state, own) if len(own) else state
            if len(held) >= HELD_GROUPS:
                yield _packed(held, partial)
                held = {}
        yield _packed(held, partial)

    def merged(finish: bool, schema: StructType):
        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            group, state, done = None, None, {}
            for batch in batches:
                for *here, data in zip(*(batch.column(c).to_pylist() for c in [*keys, "_state"])):
                    if group == tuple(here):
                        state = by.merge(state, pickle.loads(data))
                        continue
                    if group is not None:
                        done[group] = state
                    group, state = tuple(here), pickle.loads(data)
                yield _packed(done, schema, by.finish if finish else pickle.dumps)
                done = {}
            if group is not None:
                yield _packed({group: state}, schema, by.finish if finish else pickle.dumps)
        return merge

    result = StructType([*kind.fields, *StructType.fromDDL(f"{out} {by.type}").fields])
    states = df.select(*keys, value).mapInArrow(add, partial).withColumn("_salt", F.spark_partition_id() % SALTS)
    within = states.repartition(*keys, "_salt").sortWithinPartitions(*keys, "_salt").mapInArrow(merged(False, partial), partial)
    return within.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(merged(True, result), result)


def _ends(codes: np.ndarray) -> tuple[list[int], list[int]]:
    """Where each run of equal codes starts and ends."""
    cuts = [0, *(np.flatnonzero(np.diff(codes)) + 1).tolist(), len(codes)]
    return cuts[:-1], cuts[1:]


def _packed(states: dict[tuple, object], schema: StructType, form: Callable[[object], object] = pickle.dumps) -> pa.RecordBatch:
    rows = [(*group, form(state)) for group, state in states.items()]
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema))
