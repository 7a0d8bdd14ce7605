"""Toxicity scores by weak supervision.

Voters are the words and word beginnings that are far more frequent in texts labelled toxic; each votes for the texts
that hold it. A generative model of the votes estimates how often each voter speaks in either class (its accuracy) and
which voters speak together (their correlations, so that ten forms of one word don't count as ten witnesses). It gives
each text a probability, the posterior label. A linear classifier is trained on these and scores every text.

Given labels are weak evidence like the votes, so that wrong ones among them are put right. The models are fitted on a
bounded sample of labelled rows (``SAMPLE``); everything else covers all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import saved

# Labelled rows that the models are fitted on, those with the lowest hashes of doc_id.
SAMPLE = 20_000
# Lengths of word beginnings; 0 stands for whole words.
BEGINNINGS = (0, 4, 5, 6)
# A voter's least number of toxic texts, and how much more frequent it is in toxic texts.
LEAST_TEXTS, LEAST_RATIO = 4, 15.0
# At least so many given labels are wrong among toxic and among clean texts, so that voters can overrule them.
LEAST_WRONG = 0.02, 0.005
_WORD = re.compile(r"[^\W\d_]+")


def voters_of(text: str | None, index: dict[tuple[int, str], int]) -> list[int]:
    """The voters, by their numbers in ``index``, that speak up on ``text``."""
    words = set(_WORD.findall((text or "").lower()))
    return sorted({index[k] for n in BEGINNINGS for k in {(n, w[:n] if n else w) for w in words if len(w) > n}
                   if k in index})


def _votes(index: dict[tuple[int, str], int]):
    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [voters_of(t, index) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)],
                                             names=["votes", "toxic"])
    return vote


def find_voters(labelled: DataFrame) -> dict[tuple[int, str], int]:
    """Numbers for the voters found in ``labelled`` (text, toxic), keyed by length of the beginning and its text."""
    totals = labelled.groupBy("toxic").count().collect()
    toxic, clean = (sum(r["count"] for r in totals if r["toxic"] == k) for k in (1, 0))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    counts = (labelled.select("toxic", F.explode(words).alias("word")).groupBy("word")
              .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")))
    keys = F.explode(F.array(*[F.struct(F.lit(n).alias("n"), (F.substring("word", 1, n) if n else F.col("word")).alias("of"))
                               for n in BEGINNINGS]))
    ratio = (F.col("t") + 0.5) / (toxic + 1) / ((F.col("c") + 0.5) / (clean + 1))
    rows = (counts.select(keys.alias("k"), "t", "c").where("length(k.of) >= k.n and k.of <> ''").groupBy("k")
            .agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
            .where((F.col("t") >= LEAST_TEXTS) & (ratio >= LEAST_RATIO)).orderBy("k").collect())
    return {(r["k"]["n"], r["k"]["of"]): i for i, r in enumerate(rows)}


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 10) -> np.ndarray:
    """The probability of class 1 for each row of 0/1 ``votes``, with the given ``labels`` as one more voter.

    Each round estimates from the last round's probabilities how often each voter speaks in either class, and how
    strongly the voters correlate within the classes. What a voter says counts by the ratio of its two rates, shared among
    those that it correlates with. Labels count by their own rates, which are never taken for perfect.
    """
    chance = np.where(labels == 1, 1 - LEAST_WRONG[0], LEAST_WRONG[1])
    for _ in range(rounds):
        ones, zeros = chance.sum() + 1, (1 - chance).sum() + 1
        rates = (chance @ votes + 0.5) / ones, ((1 - chance) @ votes + 0.5) / zeros
        apart = [np.sqrt(w)[:, None] * (votes - r) for w, r in zip((chance, 1 - chance), rates)]
        covariance = sum(a.T @ a for a in apart) + 1e-9
        spread = np.sqrt(np.diag(covariance))
        company = np.square(covariance / np.outer(spread, spread)).sum(axis=1)
        spoken = np.log(rates[0] / rates[1]) / company
        silent = np.log((1 - rates[0]) / (1 - rates[1])) / company
        right, wrong = min(chance @ labels / ones, 1 - LEAST_WRONG[0]), max((1 - chance) @ labels / zeros, LEAST_WRONG[1])
        given = np.where(labels == 1, np.log(right / wrong), np.log((1 - right) / (1 - wrong)))
        odds = votes @ (spoken - silent) + silent.sum() + np.log(ones / zeros) + given
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def linear_classifier(votes: np.ndarray, chance: np.ndarray, rounds: int = 12, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression of ``chance`` on ``votes``; the last is the constant."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    weights, pull = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    pull[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        bend = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(pull)
        weights -= np.linalg.solve(bend, x.T @ (p - chance) + pull * weights)
    return weights


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[dict[tuple[int, str], int], np.ndarray]:
    """Voters and the classifier's weights, from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Labels are drawn before any text is touched: those with the lowest hashes of doc_id, at most ``sample``. Rows without
    a label don't count. Without any toxic row there are no voters, and every text scores near 0.
    """
    drawn = (labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = saved(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(drawn), "doc_id")
                  .select("text", "toxic"), "labelled")
    index = find_voters(texts)
    found = texts.mapInArrow(_votes(index), "votes array<int>, toxic int").toArrow()
    if not index:
        return index, np.array([-5.0])
    votes = np.zeros((found.num_rows, len(index)), dtype=np.float32)
    for i, chosen in enumerate(found["votes"].to_pylist()):
        votes[i, chosen] = 1
    # Voters that always speak together are one.
    alike, place = np.unique(votes, axis=1, return_inverse=True)
    weights = linear_classifier(alike, posterior_labels(alike, found["toxic"].to_numpy()))
    return index, np.append(weights[place] / np.bincount(place)[place], weights[-1])


def scored(docs: DataFrame, model: tuple[dict[tuple[int, str], int], np.ndarray]) -> DataFrame:
    """``docs`` with ``score``, the probability that the text is toxic. Null texts count as empty."""
    index, weights = model

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = np.array([weights[-1] + weights[voters_of(t, index)].sum() for t in batch.column(batch.num_columns - 1).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(1 / (1 + np.exp(-odds)), pa.float64())],
                                             names=[*others, "score"])

    others = [c for c in docs.columns if c != "score"]
    return docs.select(*others, F.col("text").cast("string").alias("_text")).mapInArrow(
        score, docs.select(*others, F.lit(0.0).alias("score")).schema)
