"""Arrow batches of sorted rows cut into their groups or into smaller batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The runs of equal ``key`` (a column of integers) in batches sorted by it, one table for each run."""
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and keys[start] != held_key:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            held_key = keys[start]
    if held:
        yield pa.Table.from_batches(held)


def slices(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, which bounds what a task holds at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def portions(batches: Iterable[pa.RecordBatch], column: int, size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes in ``column``; a row with more is a batch of its own."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False) + 1)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, end - start)
            start = end


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Batches sorted by ``key`` as tables of about ``rows`` rows or more, none of which ends within a run of equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in slices(batches, rows):
        if held and sum(b.num_rows for b in held) >= rows:
            keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
            last = held[-1].column(held[-1].schema.get_field_index(key))[-1].as_py()
            others = np.flatnonzero(keys != last)
            if len(others):
                first = int(others[0])
                yield pa.Table.from_batches([*held, batch.slice(0, first)])
                held = [batch.slice(first)]
                continue
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
