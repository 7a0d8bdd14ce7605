"""Sets of hashed word shingles, computed with whole-array NumPy operations."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_LONG = 1 << 12


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values (the finalizer of the splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, _BASE, dtype=np.uint64))


_POWERS = _powers(_LONG)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, in order.

    Words are what lies between spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns; the
    letters A to Z count as a to z.
    """
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    inside = (raw != 32) & ((raw < 9) | (raw > 13))
    edges = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    kept = raw[inside].astype(np.uint64) + np.uint64(1)
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(len(kept)) - np.repeat(first, lengths)
    longest = int(lengths.max())
    powers = _POWERS if longest <= _LONG else _powers(longest)
    return mixed(np.add.reduceat(kept * powers[place], first) + lengths.astype(np.uint64))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words; a shorter text is one run, no words give none."""
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    runs = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        runs = mixed(runs * _BASE + hashes[i:len(hashes) - size + 1 + i])
    return np.unique(runs)
