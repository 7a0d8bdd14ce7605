"""Token ids of a corpus as shards, each one searchable wavelet-matrix file.

Texts are encoded where they are read, and only their ids are shuffled: into ranges of ascending doc_id, which tasks
write as shards of a bounded number of ids. A shard is a row of a Parquet table on shared storage, with the wavelet
matrix as a binary value beside the doc_ids and lengths of its documents, so that any Spark storage can hold it.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.groups import portions, slices
from eventide.llm.pretokens import BYTES_AT_ONCE, Encoder, received, shared
from eventide.llm.tables import saved, small_batches
from eventide.llm.wavelet import WaveletMatrix
from eventide.operators.scan import order_splits, with_ranges

# Ids after which a shard is closed; the last document may exceed it.
SHARD_IDS = 1_000_000
DOCUMENTS_IN_RANGE = 20_000
# Documents whose ids are taken from a batch at once.
DOCUMENTS_AT_ONCE = 500
# Stretches that are encoded as one text.
JOINED = 2_000
_SHARD = "range int, shard int, doc_ids array<long>, lengths array<long>, n_ids long, data binary"


@lru_cache(maxsize=1)
def loaded(tokenizer_json: str) -> tuple:
    """The tokenizer, and how many bytes each of its ids stands for. A worker process loads it once for all jobs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    pieces = tokenizer.get_vocab(with_added_tokens=True)
    sizes = np.zeros(max(pieces.values()) + 1, dtype=np.int64)
    sizes[list(pieces.values())] = [len(piece) for piece in pieces]  # a character stands for a byte
    return tokenizer, sizes


class Tokenized:
    """Stretches of text to ids by a tokenizer of the tokenizers library, given as the content of its file."""

    def __init__(self, tokenizer_json: str):
        self.json, self.tokenizer = tokenizer_json, None

    def __getstate__(self):
        return {"json": self.json, "tokenizer": None}

    def __call__(self, stretches: list[str]) -> list[bytes]:
        if self.tokenizer is None:
            self.tokenizer, self.sizes = loaded(self.json)
        found: list[bytes] = [b""] * len(stretches)
        # A space before a visible character begins a token, whatever stands before it.
        spaced = [i for i, s in enumerate(stretches) if s[:1] == " " and len(s) > 1 and not s[1].isspace()]
        joined = set(spaced)
        alone = [i for i in range(len(stretches)) if i not in joined]
        for start in range(0, len(spaced), JOINED):
            places = spaced[start:start + JOINED]
            ids = self._joined([stretches[i] for i in places])
            if ids is None:
                alone += places
            else:
                for i, x in zip(places, ids):
                    found[i] = x
        for start in range(0, len(alone), JOINED):
            places = alone[start:start + JOINED]
            for i, x in zip(places, self._encodings([stretches[i] for i in places])):
                found[i] = array("I", x.ids).tobytes()
        return found

    def _encodings(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _joined(self, stretches: list[str]) -> list[bytes] | None:
        """The ids of each stretch from those of all as one text, or None if pieces don't end where stretches do."""
        ids = np.array(self._encodings(["".join(stretches)])[0].ids, dtype="<u4")
        piece_ends = np.cumsum(self.sizes[ids])
        ends = np.cumsum(pc.binary_length(pa.array(stretches)).to_numpy())
        places = np.searchsorted(piece_ends, ends)
        if places[-1] != len(ids) - 1 or not np.array_equal(piece_ends[places], ends):
            return None
        raw, cuts = ids.tobytes(), (4 * (places + 1)).tolist()
        return [raw[a:b] for a, b in zip([0, *cuts], cuts)]


def _id_type(levels: int) -> str:
    """The narrowest type for ids below ``2 ** levels``."""
    return "<u2" if levels <= 16 else "<u4"


def _tokenized(sent, end_id: int | None, levels: int):
    kind = np.dtype(_id_type(levels))

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = received(sent)
        end = b"" if end_id is None else end_id.to_bytes(kind.itemsize, "little")
        for batch in portions(batches, 2, BYTES_AT_ONCE):
            ids, ends = encoder.texts(batch.column(2))
            raw, at = ids.astype(kind).tobytes(), (kind.itemsize * ends).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([raw[a:b] + end for a, b in zip(at, at[1:])], pa.binary())],
                names=["range", "doc_id", "ids"])
    return tokenize


def _packed(levels: int):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: list[int] = []
        held: list[np.ndarray] = []
        total, here, shard = 0, None, 0

        def row() -> pa.RecordBatch:
            data = WaveletMatrix.pack(np.concatenate(held), levels)
            values = [[here], [shard], [names], [[len(x) for x in held]], [total], [data]]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)],
                                              names=["range", "shard", "doc_ids", "lengths", "n_ids", "data"])

        for batch in slices(batches, DOCUMENTS_AT_ONCE):
            for at, doc_id, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if names and (at != here or total >= SHARD_IDS):
                    yield row()
                    names, held, total, shard = [], [], 0, shard + 1 if at == here else 0
                here = at
                names.append(doc_id)
                held.append(np.frombuffer(ids, dtype=_id_type(levels)))
                total += len(held[-1])
        if names:
            yield row()
    return pack


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, shard, doc_ids, lengths, data in zip(*batch.columns):
            ids = WaveletMatrix(data.as_py()).ids()
            sizes = np.array(lengths.as_py(), dtype=np.int64)
            ends = np.cumsum(sizes)
            raw = memoryview(ids.astype("<u4", copy=False).tobytes())
            sums = [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([at.as_py()] * len(sizes), pa.int32()), pa.array([shard.as_py()] * len(sizes), pa.int32()),
                 doc_ids.values, pa.array(ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                names=["range", "shard", "doc_id", "offset", "n_tokens", "ids_crc32"])


def write_shards(docs: DataFrame, tokenizer_json: str, *, end_id: int | None = None) -> DataFrame:
    """Encodes every text and returns the written table of shards, in ascending order of (range, shard).

    ``tokenizer_json`` is the content of a file of the tokenizers library; ``end_id`` is appended to each document. A
    null text is an empty one. doc_id must be unique and not null.
    """
    from tokenizers import Tokenizer

    levels = max(Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1, end_id or 0, 1).bit_length()
    splits = order_splits(docs, "doc_id", rows_per_range=DOCUMENTS_IN_RANGE)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = with_ranges(texts, "doc_id", splits, out="range").select("range", "doc_id", "text")
    encoder = shared(docs.sparkSession.sparkContext, Encoder(Tokenized(tokenizer_json)))
    ids = rows.mapInArrow(_tokenized(encoder, end_id, levels), "range int, doc_id long, ids binary")
    shards = (ids.repartition("range").sortWithinPartitions("range", "doc_id").mapInArrow(_packed(levels), _SHARD))
    with small_batches(docs.sparkSession):
        return saved(shards, "token-shards")


def shard_documents(shards: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) read back from shards: where each document's ids start among all ids,
    how many they are, and their checksum as little-endian unsigned 32-bit integers."""
    before = Window.orderBy("range", "shard").rowsBetween(Window.unboundedPreceding, -1)
    # One small row for each shard of millions of ids.
    starts = shards.select("range", "shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))
    found = shards.select("range", "shard", "doc_ids", "lengths", "data").mapInArrow(
        _read, "range int, shard int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["range", "shard"]).select(
        "doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
