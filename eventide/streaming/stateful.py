"""Keyed stream state: processors for ``groupBy(key).transformWithStateInPandas``.

Each processor keeps per-key state in the state store (RocksDB), so it survives micro-batches and restarts from the
query checkpoint. Inside a micro-batch a key's rows are sorted by their order column first, so results do not
depend on how the batch was partitioned; across batches arrival order wins.
"""

from __future__ import annotations

from typing import Any, Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed state processors need the RocksDB state store (state lives on disk, not on the heap)."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _rows(rows: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    batch = pd.concat(list(rows), ignore_index=True)
    return batch.sort_values(order, kind="stable").reset_index(drop=True)


_INTEGRAL = ("tinyint", "smallint", "int", "bigint", "long", "integer", "short", "byte")


def _state_types(schema: str) -> list[str]:
    """Type names of a ``name type, ...`` state schema, in order (needs a session: call it on the driver)."""
    from pyspark.sql.types import StructType

    return [f.dataType.simpleString() for f in StructType.fromDDL(schema).fields]


def _to_state(value: Any, type_name: str) -> Any:
    """A pandas cell as the plain Python value a state field of ``type_name`` stores (nulls as None).

    pandas widens integer columns with nulls to floats; integral state fields get ints back.
    """
    if value is None or (not isinstance(value, (str, bytes)) and pd.isna(value)):
        return None
    if type_name in _INTEGRAL:
        return int(value)
    if hasattr(value, "item"):
        return value.item()
    return value


class RunningReduceProcessor(StatefulProcessor):
    """``acc' = acc + step + v`` per key; one output per input row (not one per micro-batch)."""

    def __init__(self, value: str = "amount", order: str = "seq", step: int = 1, out: str = "running",
                 columns: list[str] | None = None):
        self.value, self.order, self.step, self.out = value, order, step, out
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.acc = handle.getValueState("acc", "acc long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _rows(rows, [self.order])
        v = batch[self.value].astype("int64").to_numpy()
        steps = np.full(len(v), self.step, dtype="int64")
        if self.acc.exists():
            start = self.acc.get()[0]
        else:
            start = -self.step
        running = start + np.cumsum(v + steps)
        self.acc.update((int(running[-1]),))
        batch[self.out] = running
        yield batch[self.columns] if self.columns else batch

    def close(self) -> None:
        pass


class KeyedFoldProcessor(StatefulProcessor):
    """A caller-supplied fold per key, emitted after every row.

    ``fold`` is a binary NumPy ufunc (``np.maximum``, ``np.add``, ...): its ``accumulate`` runs the fold over a
    batch in one vectorized call, seeded with the key's stored accumulator.
    """

    def __init__(self, fold: Callable, value: str, out: str, order: str = "seq", dtype: str = "int64",
                 columns: list[str] | None = None):
        self.fold, self.value, self.out, self.order, self.dtype = fold, value, out, order, dtype
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.acc = handle.getValueState("acc", "acc long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _rows(rows, [self.order])
        v = batch[self.value].astype(self.dtype).to_numpy()
        if self.acc.exists():
            v = np.concatenate([[self.acc.get()[0]], v])
            folded = self.fold.accumulate(v)[1:]
        else:
            folded = self.fold.accumulate(v)
        self.acc.update((int(folded[-1]),))
        batch[self.out] = folded
        yield batch[self.columns] if self.columns else batch

    def close(self) -> None:
        pass


class BaselineProcessor(StatefulProcessor):
    """Keeps each key's first closed window as its baseline (not emitted); emits later windows beside it."""

    def __init__(self, start: str = "window_start", total: str = "total", out: str = "baseline",
                 columns: list[str] | None = None):
        self.start, self.total, self.out, self.columns = start, total, out, columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.baseline = handle.getValueState("baseline", "window_start long, total long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _rows(rows, [self.start])
        if not self.baseline.exists():
            first = batch.iloc[0]
            total = None if pd.isna(first[self.total]) else int(first[self.total])
            self.baseline.update((int(first[self.start]), total))
            batch = batch.iloc[1:].copy()
        if len(batch):
            batch[self.out] = self.baseline.get()[1]
            yield batch[self.columns] if self.columns else batch

    def close(self) -> None:
        pass


class AsOfProcessor(StatefulProcessor):
    """A keyed stream connected to a stream of keyed updates: each data row gets the update in force.

    Input rows carry ``tag`` 0 for an update and 1 for data; ``order`` then ``tag`` sort a batch (updates first on
    ties). State holds the latest update; an update with null values still replaces it.
    """

    def __init__(self, order: str, value_cols: list[str], value_schema: str, order_out: str | None,
                 columns: list[str], tag: str = "tag"):
        self.order, self.value_cols, self.value_schema = order, value_cols, value_schema
        self.order_out, self.columns, self.tag = order_out, columns, tag
        self.value_types = _state_types(value_schema)  # resolved on the driver

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState("latest", f"update_order long, {self.value_schema}")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _rows(rows, [self.order, self.tag])
        is_update = (batch[self.tag] == 0).to_numpy()
        # Position of the latest update at or before each row (-1: none in this batch, use the stored one).
        latest = np.maximum.accumulate(np.where(is_update, np.arange(len(batch)), -1))
        stored = self.latest.get() if self.latest.exists() else None
        data = ~is_update
        out = batch.loc[data, [c for c in self.columns if c in batch.columns]].reset_index(drop=True)
        picks = latest[data]
        from_batch = picks >= 0
        orders = batch[self.order].to_numpy()
        if self.order_out:
            fallback = None if stored is None else stored[0]
            out[self.order_out] = [orders[i] if ok else fallback for i, ok in zip(picks, from_batch)]
        for j, c in enumerate(self.value_cols):
            values = batch[c].to_numpy(dtype=object)
            fallback = None if stored is None else stored[j + 1]
            out[c] = [(None if pd.isna(values[i]) else values[i]) if ok else fallback
                      for i, ok in zip(picks, from_batch)]
        if is_update.any():
            last = int(np.flatnonzero(is_update)[-1])
            row = batch.iloc[last]
            self.latest.update((int(row[self.order]), *[_to_state(row[c], t)
                                                        for c, t in zip(self.value_cols, self.value_types)]))
        if len(out):
            yield out

    def close(self) -> None:
        pass


class PreviousRowProcessor(StatefulProcessor):
    """Reads the key's previous row from state before overwriting it with the current one."""

    def __init__(self, order: str, carried: list[str], carried_schema: str, columns: list[str],
                 prefix: str = "prev_"):
        self.order, self.carried, self.carried_schema = order, carried, carried_schema
        self.columns, self.prefix = columns, prefix
        self.carried_types = _state_types(carried_schema)  # resolved on the driver

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", self.carried_schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _rows(rows, [self.order])
        prev = self.last.get() if self.last.exists() else tuple([None] * len(self.carried))
        shifted = batch[self.carried].shift(1).astype(object)
        shifted.iloc[0] = list(prev)
        for c in self.carried:
            batch[self.prefix + c] = shifted[c].where(shifted[c].notna(), None)
        last = batch.iloc[-1]
        self.last.update(tuple(_to_state(last[c], t) for c, t in zip(self.carried, self.carried_types)))
        yield batch[self.columns]

    def close(self) -> None:
        pass


class FirstSeenProcessor(StatefulProcessor):
    """Emits only the first row ever seen for each key (the smallest ``order`` within its batch)."""

    def __init__(self, order: str = "seq", columns: list[str] | None = None):
        self.order, self.columns = order, columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "seen boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if self.seen.exists():
            for _ in rows:
                pass
            return
        batch = _rows(rows, [self.order]).iloc[:1]
        self.seen.update((True,))
        yield batch[self.columns] if self.columns else batch

    def close(self) -> None:
        pass


class MapStateProbeProcessor(StatefulProcessor):
    """Probes entry ``entry`` of the key's map state for every row and passes the row on with ``out``.

    ``write`` optionally names a column whose non-null value the row then writes to that entry.
    """

    def __init__(self, entry: str = "1", write: str | None = None, out: str = "state_hit",
                 order: str | None = None, columns: list[str] | None = None):
        self.entry, self.write, self.out, self.order, self.columns = entry, write, out, order, columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getMapState("entries", "entry string", "value string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        if self.order:
            batch = batch.sort_values(self.order, kind="stable").reset_index(drop=True)
        if self.write is None:
            hit = self.state.containsKey((self.entry,))
            batch[self.out] = hit
        else:
            hits = []
            for value in batch[self.write]:
                hits.append(self.state.containsKey((self.entry,)))
                if not pd.isna(value):
                    self.state.updateValue((self.entry,), (str(value),))
            batch[self.out] = hits
        yield batch[self.columns] if self.columns else batch

    def close(self) -> None:
        pass


class DedupWithinHorizonProcessor(StatefulProcessor):
    """Drops a row when an earlier row of its key arrived within ``horizon_ms`` before it.

    State is the key's latest arrival time, cleared by an event-time timer once the watermark (on arrival time) has
    passed that arrival plus the horizon, so state is bounded by the keys seen within the horizon.
    """

    def __init__(self, horizon_ms: int, arrival: str = "arrival_ms", order: str = "seq",
                 columns: list[str] | None = None):
        self.horizon, self.arrival, self.order, self.columns = horizon_ms, arrival, order, columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last_arrival", "last_arrival long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _rows(rows, [self.order])
        arrivals = batch[self.arrival].astype("int64").to_numpy()
        before = self.last.get()[0] if self.last.exists() else None
        # Latest arrival among strictly earlier rows, seeded with the stored one.
        running = np.maximum.accumulate(arrivals)
        prev = np.concatenate([[np.iinfo("int64").min if before is None else before], running[:-1]])
        if before is not None:
            prev = np.maximum(prev, before)
        keep = (prev == np.iinfo("int64").min) | (prev < arrivals - self.horizon)
        latest = int(max(running[-1], before if before is not None else running[-1]))
        if before is not None:
            self.handle.deleteTimer(before + self.horizon)
        self.last.update((latest,))
        self.handle.registerTimer(latest + self.horizon)
        kept = batch[keep]
        if len(kept):
            yield kept[self.columns] if self.columns else kept

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.last.clear()
        return iter([])

    def close(self) -> None:
        pass


class RunningMomentsProcessor(StatefulProcessor):
    """Scores each row against the key's earlier values: count, mean and standard deviation before the row.

    State is (count, sum, sum of squares); a batch's rows are scored in order with vectorized prefix sums.
    """

    def __init__(self, value: str, order: str = "seq", columns: list[str] | None = None):
        self.value, self.order, self.columns = value, order, columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.moments = handle.getValueState("moments", "n long, s double, ss double")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = _rows(rows, [self.order])
        v = batch[self.value].astype("float64").to_numpy()
        n0, s0, ss0 = self.moments.get() if self.moments.exists() else (0, 0.0, 0.0)
        n = n0 + np.arange(len(v))
        s = s0 + np.concatenate([[0.0], np.cumsum(v)[:-1]])
        ss = ss0 + np.concatenate([[0.0], np.cumsum(v * v)[:-1]])
        with np.errstate(divide="ignore", invalid="ignore"):
            mean = np.where(n > 0, s / np.maximum(n, 1), np.nan)
            var = np.maximum(np.where(n > 0, ss / np.maximum(n, 1) - mean * mean, np.nan), 0.0)
        batch["n_prior"] = n
        batch["mean_prior"] = mean
        batch["std_prior"] = np.sqrt(var)
        self.moments.update((int(n0 + len(v)), float(s0 + v.sum()), float(ss0 + (v * v).sum())))
        yield batch[self.columns] if self.columns else batch

    def close(self) -> None:
        pass
