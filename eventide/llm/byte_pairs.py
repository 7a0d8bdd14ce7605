"""Byte-level BPE encoding and decoding by ranked merges over the byte arrays of distinct words.

The merges of many words run side by side on NumPy arrays. Decoding concatenates the binary pieces of the ids.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.groups import portions
from eventide.llm.pretokens import BYTES_AT_ONCE, WORDS, Encoder, received, shared

# Words of more bytes are merged one by one; side by side, each step would wait for the longest.
SIDE_BY_SIDE_BYTES = 64
_NONE = np.int64(2**31 - 1)


def read_ranks(path: str) -> dict[bytes, int]:
    """The pieces of a rank file: on each line a piece in base64, a space, and its rank, which is its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in (x.split() for x in lines if x.strip())}


def merged(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of ``word``: its bytes, joined pair by pair, the best rank first, until no pair has a rank.

    Pairs wait in a heap, so the time grows with n log n. Of equal ranks the leftmost is joined first.
    """
    size = len(word)
    after = array("q", range(1, size + 1))  # where the piece that starts here ends; 0 if none starts here any more
    before = array("q", range(-1, size - 1))

    def rank(i: int) -> int | None:
        return ranks.get(word[i:after[after[i]]]) if after[i] < size else None

    waiting = [r * size + i for i in range(size - 1) if (r := rank(i)) is not None]
    heapify(waiting)
    while waiting:
        best, i = divmod(heappop(waiting), size)
        if not after[i] or rank(i) != best:  # one of its pieces has been joined with another since
            continue
        gone = after[i]
        after[i], after[gone] = after[gone], 0
        if after[i] < size:
            before[after[i]] = i
        for left in (before[i], i):
            if left >= 0 and (r := rank(left)) is not None:
                heappush(waiting, r * size + left)
    return [ranks[word[i:end]] for i, end in enumerate(after) if end]


class Merges:
    """The merges of a rank table, for many words at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {(ranks[p[:i]] << 32) + ranks[p[i:]]: rank for p, rank in ranks.items()
                 for i in range(1, len(p)) if p[:i] in ranks and p[i:] in ranks}
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.joined = np.array([pairs[k] for k in self.pairs.tolist()], dtype=np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.joined[at], _NONE)

    def side_by_side(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` (none of them empty), and the number of ids of each."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ids = self.bytes[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        # The rank of each piece with the next one of its word.
        rank = np.append(np.where(word[:-1] == word[1:], self._rank(ids[:-1], ids[1:]), _NONE), _NONE)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(starts, append=len(ids))
            best = np.minimum.reduceat(rank, starts)
            open_words = np.repeat(best != _NONE, lengths)
            done.append((word[~open_words], ids[~open_words]))
            here = np.flatnonzero((rank == np.repeat(best, lengths)) & open_words)
            if not len(here):
                break
            here = here[np.diff(word[here], prepend=-1) != 0]  # the leftmost in each word
            ids[here] = rank[here]
            open_words[here + 1] = False
            places = np.cumsum(open_words)[here] - 1
            ids, word, rank = ids[open_words], word[open_words], rank[open_words]
            for left in (places, places[places > 0] - 1):
                left = left[left < len(ids)]
                right = np.minimum(left + 1, len(ids) - 1)
                same = (word[left] == word[right]) & (right > left)
                rank[left] = np.where(same, self._rank(ids[left], ids[right]), _NONE)
        word, ids = (np.concatenate([d[k] for d in done]) for k in (0, 1))
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def __call__(self, stretches: list[str]) -> list[bytes]:
        """The ids of each stretch of text, as little-endian unsigned 32-bit integers."""
        import regex

        found = [[w.encode() for w in regex.findall(WORDS, s)] for s in stretches]
        distinct = list({w for ws in found for w in ws})
        known = {w: np.array(merged(w, self.ranks), "<u4").tobytes() for w in distinct if len(w) > SIDE_BY_SIDE_BYTES}
        short = [w for w in distinct if len(w) <= SIDE_BY_SIDE_BYTES]
        if short:
            ids, sizes = self.side_by_side(short)
            raw, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
            known.update(zip(short, (raw[a:b] for a, b in zip([0, *ends], ends))))
        return [b"".join([known[w] for w in ws]) for ws in found]


def _encode(sent):
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = received(sent)
        for batch in portions(batches, -1, BYTES_AT_ONCE):
            ids, ends = encoder.texts(batch.column(batch.num_columns - 1))
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], names=[*batch.schema.names[:-1], "ids"])
    return encode


def _decode(sent):
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = np.empty(max(sent.value.values()) + 1, dtype=object)
        for piece, rank in sent.value.items():
            pieces[rank] = piece
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("ids"))
            texts = [b"".join(pieces[x.values.to_numpy()].tolist()) for x in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=[*batch.schema.names, "decoded"])
    return decode


def encoded(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with ``ids`` (array of int) in place of ``text``, as the last column.

    A null or empty text has no ids. All rows and other columns stay. ``ranks`` must hold every single byte.
    """
    others = [c for c in docs.columns if c not in ("text", "ids")]
    rows = docs.select(*others, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    schema = docs.select(*others, F.array().cast("array<int>").alias("ids")).schema
    return rows.mapInArrow(_encode(shared(docs.sparkSession.sparkContext, Encoder(Merges(ranks)))), schema)


def decoded(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``tokens`` with ``decoded`` (binary): the pieces of its ``ids``, concatenated."""
    schema = tokens.withColumn("decoded", F.lit(b"")).schema
    return tokens.mapInArrow(_decode(tokens.sparkSession.sparkContext.broadcast(ranks)), schema)
