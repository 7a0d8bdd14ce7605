"""How filters interact: what each removes, repeats or alone finds, in every order of applying them.

Each filter has a sorted list of the ids of failing documents for each part of the corpus. What a filter removes after
others is the difference between its list and the union of theirs. Ids are dealt out in ranges, so that a large part is
merged by many tasks; the sizes of unions and differences simply add up over the ranges.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.groups import slices, whole_groups
from eventide.llm.postings import difference, union
from eventide.llm.tables import saved

# Documents whose lists are merged at once.
RANGE = 100_000
TEXTS_AT_ONCE = 1_000
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"


def text_faults(text: str) -> int:
    """Which checks ``text`` fails, a bit each: under 200 words, under half of its words distinct, over 3 percent capitals,
    any of the symbols ``#$%&*|``."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    return ((len(words) < 200)
            | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * (len(raw) - len(raw.translate(None, CAPITALS))) > 3 * len(text)) << 2
            | (len(raw) > len(raw.translate(None, SYMBOLS))) << 3)


def _checked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, TEXTS_AT_ONCE):
        texts = batch.column(2).to_pylist()
        names = [hashlib.blake2b(t.encode("utf-8", "surrogatepass"), digest_size=16).digest() for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(map(text_faults, texts), pa.int32()), pa.array(names, pa.binary())],
            names=["doc_id", "part", "faults", "name"])


def text_failures(docs: DataFrame, part: str = "lang") -> DataFrame:
    """(doc_id, part, A, B, C, D, E): whether each document fails the checks of :func:`text_faults`, and, as E, whether a
    document with a smaller doc_id has the same text.

    A null text counts as empty, a null part too. Rows without a doc_id are left out, as no list can name them.
    """
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(k) for c, k in ((part, "part"), ("text", "text"))])
    checked = saved(texts.mapInArrow(_checked, "doc_id long, part string, faults int, name binary"), "faults")
    # Only one document of each text is a first one, so that this join has no hot key.
    firsts = checked.groupBy("name").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    return checked.join(firsts, ["doc_id", "name"], "left").select(
        "doc_id", "part", *[F.col("faults").bitwiseAND(1 << k) > 0 for k in range(4)], F.col("first").isNull()
    ).toDF("doc_id", "part", *"ABCDE")


def _merged(n_filters: int, n_marks: int):
    """For each part and range: every filter after every set of other ones."""
    def counted(part: str, ids: np.ndarray, bits: np.ndarray) -> list[tuple]:
        lists = [np.unique(ids[bits >> k & 1 == 1]).tolist() for k in range(n_filters + n_marks)]
        filters, marks, size = lists[:n_filters], lists[n_filters:], len(np.unique(ids))
        gone: list[list[int]] = [[]]
        for chosen in range(1, 1 << n_filters):
            last = chosen.bit_length() - 1
            gone.append(union([gone[chosen - (1 << last)], filters[last]]))
        rows = []
        for k, failing in enumerate(filters):
            for before in range(1 << n_filters):
                if not before >> k & 1:
                    removed = difference(failing, gone[before])
                    lost = [len(removed) - len(difference(removed, mark)) for mark in marks]
                    rows.append((part, k, before, size - len(gone[before | 1 << k]), len(removed), len(failing) - len(removed), lost))
        return rows

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "doc_id", RANGE):
            coded = table["part"].combine_chunks().dictionary_encode()
            codes, ids, bits = (c.to_numpy(zero_copy_only=False) for c in (coded.indices, table["doc_id"], table["bits"]))
            order = np.argsort(codes, kind="stable")
            cuts = np.searchsorted(codes[order], np.arange(len(coded.dictionary) + 1))
            for part, start, end in zip(coded.dictionary.to_pylist(), cuts, cuts[1:]):
                here = order[start:end]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*counted(part, ids[here], bits[here])), _TYPES)], names=_COLUMNS)
    return merge


_COLUMNS = ["part", "filter", "before", "kept", "removed", "redundant", "lost"]
_TYPES = [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]


def interactions(failures: DataFrame, filters: str, marks: list[str]) -> DataFrame:
    """One row for each part, order of the filters and step in it, also where all counts are zero.

    ``failures`` has doc_id, part, a boolean column for each filter (named by a letter of ``filters``) that tells whether
    the document fails it, and one for each of ``marks``, kinds of documents whose loss is counted. Null is false. Rows of
    one doc_id are one document, which fails what any of them fails.

    Returns part, filter_order, step (from 1; its filter is that letter) and counts of documents: kept after this step,
    removed in it, redundant (failing its filter but removed before), unique_fails (failing no other filter), for each
    mark the removed ones that have it (``<mark>_lost``), and shapley: what the filter removes, summed over all orders.
    """
    flag = lambda name, k: F.when(F.col(name), F.lit(1 << k)).otherwise(0)
    bits = sum((flag(name, k) for k, name in enumerate([*filters, *marks])), F.lit(0))
    lists = (failures.select("doc_id", F.coalesce("part", F.lit("")).alias("part"), bits.cast("int").alias("bits"))
             .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
             .mapInArrow(_merged(len(filters), len(marks)),
                         "part string, filter int, before int, kept long, removed long, redundant long, lost array<long>"))
    totals = lists.groupBy("part", "filter", "before").agg(
        *[F.sum(c).alias(c) for c in ("kept", "removed", "redundant")],
        *[F.sum(F.get("lost", F.lit(k))).alias(f"{mark}_lost") for k, mark in enumerate(marks)])
    # In so many orders a filter comes right after exactly these others.
    n = len(filters)
    orders = F.element_at(F.array(*[F.lit(math.factorial(k) * math.factorial(n - 1 - k)) for k in range(n)]),
                          F.bit_count("before") + 1)
    own = Window.partitionBy("part", "filter")
    after_all = F.when(F.bit_count("before") == n - 1, F.col("removed"))
    known = totals.withColumns({"unique_fails": F.max(after_all).over(own), "shapley": F.sum(F.col("removed") * orders).over(own)})
    steps = [("".join(order), i + 1, filters.index(letter), sum(1 << filters.index(x) for x in order[:i]))
             for order in permutations(filters) for i, letter in enumerate(order)]
    plan = failures.sparkSession.createDataFrame(steps, "filter_order string, step int, filter int, before int")
    return known.join(F.broadcast(plan), ["filter", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *[f"{m}_lost" for m in marks], "shapley")
