"""Alignment of two tokenizers' ids, and how widely each linked pair of ids is used.

Tokens of both tokenizers are laid over the bytes of a text. Where a token of either ends, the text can be cut: a
dictionary from ends to places is made for each tokenizer, and the sorted ends that both have cut the ids into groups.
Within a group, tokens whose bytes overlap are linked.

Both tokenizers begin a token at a space, so distinct stretches between spaces are aligned once and remembered. Counts over
the corpus go back to the documents in blocks: a block of documents asks once for each of its distinct pairs, which spreads
the most frequent pairs evenly and sends far fewer rows than a pair for each document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.groups import portions
from eventide.llm.pretokens import REMEMBERED_CHARS, received, shared, stretches_of
from eventide.llm.tables import saved, small_batches
from eventide.llm.token_shards import Tokenized

# Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 2_000_000
# Stretches whose alignment a worker remembers; each takes about half a kilobyte.
REMEMBERED = 100_000
_TOTALS = ("n_a", "n_b", "n_groups", "n_links")


class Aligned(NamedTuple):
    """The groups of a stretch as text (``a1,a2|b1;a3|b2``), its numbers of ids and groups, and its links, each the first
    id times 2^32 plus the second, as bytes of 64-bit integers. ``groups`` is None if the ids don't give the text."""
    groups: str | None
    n_a: int
    n_b: int
    n_groups: int
    links: bytes


def cuts(ends_a: list[int], ends_b: list[int]) -> tuple[list[int], list[int]]:
    """For each end that both lists have, in order, how many of the first list and of the second are up to it."""
    places_a, places_b = ({end: i for i, end in enumerate(ends, 1)} for ends in (ends_a, ends_b))
    common = sorted(places_a.keys() & places_b.keys())
    return [places_a[end] for end in common], [places_b[end] for end in common]


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of tokens whose bytes overlap, as places in the first list and in the second, and where each overlap ends.

    Two tokens overlap in one run of bytes, which an end of either closes; so each end of either list closes one pair.
    """
    ends = np.union1d(ends_a, ends_b)
    return np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends), ends


@lru_cache(maxsize=1)
def loaded_pieces(piece_model: bytes) -> tuple:
    """The sentencepiece tokenizer and the bytes of each of its ids. A worker process loads it once for all jobs."""
    from sentencepiece import SentencePieceProcessor

    tokenizer = SentencePieceProcessor(model_proto=piece_model)
    return tokenizer, [bytes([int(p[3:5], 16)]) if tokenizer.is_byte(i) else p.replace("▁", " ").encode()
                       for i in range(tokenizer.get_piece_size()) for p in [tokenizer.id_to_piece(i)]]


class Aligner:
    """Aligns stretches of text by a tokenizer of the tokenizers library and one of sentencepiece, both as file content.

    Each stretch must begin with a space, which the second tokenizer adds by itself.
    """

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        self.first, self.piece_model, self.second = Tokenized(tokenizer_json), piece_model, None
        self.known: dict[str, Aligned] = {}

    def __getstate__(self):
        return {"first": self.first, "piece_model": self.piece_model, "second": None, "known": {}}

    def _load(self) -> None:
        self.second, self.pieces = loaded_pieces(self.piece_model)
        self.sizes, self.space = np.array(list(map(len, self.pieces))), self.second.piece_to_id("▁")

    def _aligned(self, raws: list[bytes], a: list[bytes], b: list[list[int]]) -> list[Aligned]:
        """The alignment of stretches, laid end to end, whose ids are ``a`` and ``b``."""
        first, second = np.frombuffer(b"".join(a), dtype="<u4").astype(np.int64), np.array([i for ids in b for i in ids], dtype=np.int64)
        ends_a, ends_b = np.cumsum(self.first.sizes[first]), np.cumsum(self.sizes[second])
        cut_a, cut_b = cuts(ends_a.tolist(), ends_b.tolist())
        text_a, text_b = list(map(str, first.tolist())), list(map(str, second.tolist()))
        groups = [f"{text_a[i] if k - i == 1 else ','.join(text_a[i:k])}|{text_b[j] if m - j == 1 else ','.join(text_b[j:m])}"
                  for i, k, j, m in zip([0, *cut_a], cut_a, [0, *cut_b], cut_b)]
        place_a, place_b, link_ends = overlaps(ends_a, ends_b)
        links = ((first[place_a] << 32) + second[place_b]).tobytes()
        # Both tokenizers end a token where a stretch ends.
        ends = np.cumsum(np.fromiter(map(len, raws), np.int64, len(raws)))
        until = [np.searchsorted(x, ends, side="right").tolist() for x in (ends_a, ends_b, ends_a[np.array(cut_a) - 1], link_ends)]
        return [Aligned(";".join(groups[g:h]), j - i, m - k, h - g, links[8 * x:8 * y])
                for i, j, k, m, g, h, x, y in zip(*(z for u in until for z in ([0, *u], u)))]

    def __call__(self, stretches: list[str]) -> list[Aligned]:
        if self.second is None:
            self._load()
        found = list(map(self.known.get, stretches))
        new = [i for i, x in enumerate(found) if x is None]
        texts = [stretches[i] for i in new]
        raws = [t.encode("utf-8", "surrogatepass") for t in texts]
        # The tokenizer adds no space to nothing, but a last space is a token.
        b = [ids or [self.space] for ids in self.second.encode([t[1:] for t in texts], num_threads=1)]
        a = self.first(texts)
        right = [b"".join([self.pieces[i] for i in ids]) == raw for ids, raw in zip(b, raws)]
        given = iter(self._aligned(*([x for x, r in zip(xs, right) if r] for xs in (raws, a, b))) if any(right) else ())
        for i, r in zip(new, right):
            found[i] = next(given) if r else Aligned(None, 0, 0, 0, b"")
            if len(stretches[i]) <= REMEMBERED_CHARS and len(self.known) < REMEMBERED:
                self.known[stretches[i]] = found[i]
        return found


class _Texts:
    """The alignment of some texts: their stretches' places in ``found``, and where each text's stretches end."""

    def __init__(self, texts: pa.Array, align: Aligner):
        lists = stretches_of(pc.binary_join_element_wise(pa.scalar("", texts.type), texts, " "))
        flat, ends = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
        # Before a text's first space there is nothing.
        filled = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
        distinct = flat.filter(pa.array(filled)).dictionary_encode()
        self.found = align(distinct.dictionary.to_pylist())
        self.codes = distinct.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        self.ends = np.concatenate(([0], np.cumsum(filled)))[ends - ends[0]]
        fails = np.array([x.groups is None for x in self.found], dtype=bool)[self.codes]
        # An empty text has no tokens, nor has one with any stretch that its ids don't give.
        self.without = (pc.binary_length(texts).to_numpy(zero_copy_only=False) == 0) | (self.sums(fails) > 0)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Of a value for each stretch, the sum for each text."""
        total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[self.ends]
        return total[1:] - total[:-1]

    def groups(self) -> list[str]:
        names, codes = [x.groups for x in self.found], self.codes.tolist()
        return ["" if none else ";".join([names[c] for c in codes[a:b]])
                for none, a, b in zip(self.without.tolist(), self.ends.tolist(), self.ends[1:].tolist())]

    def totals(self) -> list[np.ndarray]:
        each = np.array([(x.n_a, x.n_b, x.n_groups, len(x.links) // 8) for x in self.found], dtype=np.int64).reshape(-1, 4)
        return [np.where(self.without, 0, self.sums(each[self.codes, k])) for k in range(4)]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """All links, and the text that each is in."""
        flat = np.frombuffer(b"".join(x.links for x in self.found), dtype=np.int64)
        sizes = np.fromiter((len(x.links) // 8 for x in self.found), np.int64, len(self.found))
        text = np.repeat(np.arange(len(self.without)), np.diff(self.ends))
        used = ~self.without[text]
        codes, text = self.codes[used], text[used]
        counts = sizes[codes]
        shift = (np.cumsum(sizes) - sizes)[codes] - (np.cumsum(counts) - counts)
        return flat[np.arange(counts.sum()) + np.repeat(shift, counts)], np.repeat(text, counts)


def _counted(sent):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, task = received(sent), TaskContext.get().partitionId()
        for number, block in enumerate(portions(batches, 1, BLOCK_BYTES)):
            texts = _Texts(block.column(1), aligner)
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in texts.groups()]
            links, text = texts.links()
            pairs, place = np.unique(links, return_inverse=True)
            # Each text's distinct pairs, and how many links it has of each.
            own, times = np.unique(text * max(1, len(pairs)) + place, return_counts=True)
            text, place = np.divmod(own, max(1, len(pairs)))
            held = np.bincount(place, minlength=len(pairs))
            per_text = np.bincount(text, minlength=block.num_rows)
            values = [block.column(0), *map(pa.array, texts.totals()), pa.array(digests, pa.string()), pa.array(per_text),
                      pa.array(pairs), pa.array(held)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([(task << 32) + number]), *[pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in values],
                 pa.array([place.astype("<i4").tobytes()]), pa.array([times.astype("<i4").tobytes()])], names=_BLOCK_NAMES)
    return count


_BLOCK_NAMES = ["block", "doc_id", *_TOTALS, "groups_sha256", "per_text", "pairs", "held", "places", "times"]
_BLOCK = ("block long, doc_id array<long>, " + ", ".join(f"{c} array<long>" for c in _TOTALS)
          + ", groups_sha256 array<string>, per_text array<long>, pairs array<long>, held array<long>, places binary, times binary")


def _answered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks with the corpus-wide value of each of their pairs, as rows of documents with their sums."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(k)[i] for k, name in enumerate(batch.schema.names)}
            values = row["answers"].values.to_numpy() if row["answers"].is_valid else np.empty(0, np.int64)
            places, times = (np.frombuffer(row[c].as_py(), dtype="<i4").astype(np.int64) for c in ("places", "times"))
            ends = np.concatenate(([0], np.cumsum(row["per_text"].values.to_numpy())))
            sums = []
            for each in (values[places] & 1, values[places] >> 1):
                total = np.concatenate(([0], np.cumsum(each * times)))[ends]
                sums.append(pa.array(total[1:] - total[:-1]))
            yield pa.RecordBatch.from_arrays(
                [row[c].values for c in ("doc_id", *_TOTALS)] + sums + [row["groups_sha256"].values],
                names=["doc_id", *_TOTALS, "n_best", "count_sum", "groups_sha256"])


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def token_groups(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """(doc_id, groups): the ids of both tokenizers for each text, cut where both end a token, as ``a1,a2|b1;a3|b2``.

    The arguments are the contents of a file of the tokenizers library and of a sentencepiece model, neither of which may
    have tokens with a space after another character. Texts get a space in front. Null and empty texts, and those that
    the ids don't give back byte for byte, have no groups. Repeated rows give a row each.
    """
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in portions(batches, 1, BLOCK_BYTES):
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(_Texts(block.column(1), received(sent)).groups(), pa.string())],
                                             names=["doc_id", "groups"])

    sent = shared(docs.sparkSession.sparkContext, Aligner(tokenizer_json, piece_model))
    return _rows(docs).mapInArrow(align, "doc_id long, groups string")


def link_counts(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """For each row its numbers of ids, groups and links, and how its links fare in the corpus.

    A link is a pair of tokens, one of each tokenizer, whose bytes overlap. A pair of ids counts as often as there are rows
    with a link of it. ``n_best`` tells how many links have the highest count of all with their first id, ties included,
    ``count_sum`` sums the counts over the links, and ``groups_sha256`` is the checksum of what :func:`token_groups` gives,
    empty without tokens. Arguments and special cases are as there.
    """
    sent = shared(docs.sparkSession.sparkContext, Aligner(tokenizer_json, piece_model))
    with small_batches(docs.sparkSession):
        blocks = saved(_rows(docs).mapInArrow(_counted(sent), _BLOCK), "alignment")
    asked = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "held")).alias("place", "pair")).select(
        "block", "place", F.col("pair.pairs").alias("pair"), F.col("pair.held").alias("held"))
    counts = asked.groupBy("pair").agg(F.sum("held").alias("count")).withColumn("first", F.shiftright("pair", 32))
    highest = counts.groupBy("first").agg(F.max("count").alias("highest"))
    # The count and, as the lowest bit, whether it is the highest.
    valued = counts.join(highest, "first").select(
        "pair", (2 * F.col("count") + (F.col("count") == F.col("highest")).cast("long")).alias("value"))
    answers = (asked.select("block", "place", "pair").join(valued, "pair").groupBy("block")
               .agg(F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias("answers")))
    return blocks.drop("pairs", "held").join(answers, "block", "left").mapInArrow(
        _answered, "doc_id long, " + ", ".join(f"{c} long" for c in _TOTALS) + ", n_best long, count_sum long, groups_sha256 string")
