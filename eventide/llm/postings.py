"""Sorted lists of ids, merged by galloping: a list skips ahead in doubling steps to where another one goes on."""

from __future__ import annotations

from bisect import bisect_left
from heapq import heapify, heappop, heappush


def gallop(ids: list[int], value: int, start: int) -> int:
    """The first place in ``ids`` from ``start`` on whose id is not below ``value``."""
    low, step = start, 1
    while start < len(ids) and ids[start] < value:
        low = start + 1
        start += step
        step *= 2
    return bisect_left(ids, value, low, min(start, len(ids)))


def union(lists: list[list[int]]) -> list[int]:
    """All ids of the ascending ``lists``, each once. A run that only one list has is taken as a whole."""
    found: list[int] = []
    heads = [(ids[0], k, 0) for k, ids in enumerate(lists) if ids]
    heapify(heads)
    while heads:
        value, k, at = heappop(heads)
        ids = lists[k]
        if not heads:
            found += ids[at:]
        elif value == heads[0][0]:  # another list will give it
            if at + 1 < len(ids):
                heappush(heads, (ids[at + 1], k, at + 1))
        else:
            end = gallop(ids, heads[0][0], at)
            found += ids[at:end]
            if end < len(ids):
                heappush(heads, (ids[end], k, end))
    return found


def difference(ids: list[int], gone: list[int]) -> list[int]:
    """The ids of ``ids`` that are not in ``gone``, both ascending."""
    found: list[int] = []
    i = j = 0
    while i < len(ids):
        j = gallop(gone, ids[i], j)
        if j == len(gone):
            found += ids[i:]
            break
        end = gallop(ids, gone[j], i)
        found += ids[i:end]
        i = end + (end < len(ids) and ids[end] == gone[j])
    return found
