"""Mixing a corpus to target weights over a tree of groups, such as domain, language and source.

A budget of tokens goes down the tree: at each node in proportion to its children's weights. A child that cannot use its
share, because its documents are fewer than the epochs allowed, leaves the rest to its siblings. Only what all
siblings cannot use goes back to their parent's siblings. Each leaf then takes whole epochs of its documents and a prefix
of one more, each epoch in an order of its own that follows from a seed.

Only the leaves' totals reach the driver. Where a prefix ends is found from totals over ranges of the order's hash
values, so that no leaf is sorted as a whole and no text is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ranges of hash values; one of them in each leaf is sorted.
RANGES = 4_096
# Leaves of the tree, which are planned on the driver.
MOST_LEAVES = 100_000


def shares(able: list[float], weights: list[float], budget: float) -> list[float]:
    """``budget`` split by ``weights`` so that none gets more than it is ``able`` to use; the rest goes to the others."""
    given, left = [0.0] * len(able), set(range(len(able)))
    while left and budget > 1e-9:
        total = sum(weights[i] for i in left)
        if total <= 0:
            break
        full = [i for i in left if budget * weights[i] / total >= able[i] - given[i]]
        if not full:
            for i in left:
                given[i] += budget * weights[i] / total
            break
        for i in full:
            budget -= able[i] - given[i]
            given[i] = able[i]
            left.remove(i)
    return given


def leaf_budgets(sizes: dict[tuple, int], budget: float, epochs: float, weight: Callable[[tuple, int], float]
                 ) -> dict[tuple, float]:
    """Tokens for each leaf, of ``sizes`` tokens, by ``weight(path, tokens)`` of each node among its siblings."""
    out: dict[tuple, float] = {}

    def give(path: tuple, amount: float) -> None:
        below = defaultdict(int)
        for leaf, size in sizes_under(path):
            below[leaf[:len(path) + 1]] += size
        names = sorted(below, key=repr)
        parts = shares([epochs * below[n] for n in names], [weight(n, below[n]) for n in names], amount)
        for name, part in zip(names, parts):
            if name in sizes:
                out[name] = part
            else:
                give(name, part)

    under = defaultdict(list)
    for leaf, size in sizes.items():
        for depth in range(len(leaf)):
            under[leaf[:depth]].append((leaf, size))
    sizes_under = under.__getitem__
    if sizes:
        give((), min(budget, epochs * sum(sizes.values())))
    return out


def mixed(docs: DataFrame, *, levels: list[str], weight: Callable[[tuple, int], float], share: float = 1.0,
          epochs: int = 2, seed: int = 0, tokens: str = "size(split(text, ' '))") -> DataFrame:
    """``docs`` sampled to the weights, with ``epoch`` (int, from 0): a document appears once in each epoch that has it.

    ``levels`` are the columns of the tree from the top; nulls are a group of their own. The budget is ``share`` of all
    tokens, as the SQL expression ``tokens`` counts them, and no leaf is repeated more than ``epochs`` times. A document
    without tokens counts as one. A leaf takes documents until its budget is reached, so it may exceed it by a part of
    one document. doc_id decides the order; equal doc_ids stay together.
    """
    spark = docs.sparkSession
    leaf = F.xxhash64(F.lit(0), *[F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in levels])
    sized = docs.withColumns({"_leaf": leaf, "_tokens": F.greatest(F.coalesce(F.expr(tokens), F.lit(1)), F.lit(1)).cast("long")})
    rows = sized.groupBy("_leaf", *levels).agg(F.sum("_tokens").alias("n")).limit(MOST_LEAVES + 1).collect()
    if len(rows) > MOST_LEAVES:
        raise ValueError(f"the tree has over {MOST_LEAVES} leaves")
    sizes = {tuple(r[c] for c in levels): r["n"] for r in rows}
    budgets = leaf_budgets(sizes, share * sum(sizes.values()), epochs, weight)
    plan = [(r["_leaf"], int(budgets[k] // r["n"]), float(budgets[k] % r["n"])) for r in rows for k in [tuple(r[c] for c in levels)]]
    leaves = spark.createDataFrame(plan, "_leaf long, _whole int, _rest double")

    # The order of the epoch that is cut is a hash of the seed, the epoch and the document.
    order = F.xxhash64(F.lit(seed), "_whole", "doc_id")
    part = F.shiftrightunsigned(order, 64 - (RANGES.bit_length() - 1)).cast("int")
    placed = (sized.select("doc_id", "_leaf", "_tokens").join(F.broadcast(leaves), "_leaf").where("_rest > 0")
              .select("_leaf", "_tokens", "_rest", order.alias("_order"), part.alias("_part")))
    totals = placed.groupBy("_leaf", "_part").agg(F.sum("_tokens").alias("n"), F.first("_rest").alias("_rest"))
    up_to = Window.partitionBy("_leaf").orderBy("_part")
    border = (totals.withColumn("until", F.sum("n").over(up_to)).where("until >= _rest and until - n < _rest")
              .select("_leaf", "_part", (F.col("until") - F.col("n")).alias("before")))
    inside = (placed.join(F.broadcast(border), ["_leaf", "_part"])
              .groupBy("_leaf", "_part", "_order", "_rest", "before").agg(F.sum("_tokens").alias("_tokens"))
              .withColumn("until", F.col("before") + F.sum("_tokens").over(
                  Window.partitionBy("_leaf").orderBy(F.shiftrightunsigned("_order", 1), "_order"))))
    last = (inside.where("until >= _rest").groupBy("_leaf")
            .agg(F.min(F.struct(F.shiftrightunsigned("_order", 1).alias("half"), "_order")).alias("_last")))

    taken = sized.join(F.broadcast(leaves), "_leaf").join(F.broadcast(last), "_leaf", "left")
    place = F.struct(F.shiftrightunsigned(order, 1).alias("half"), order.alias("_order"))
    more = F.when((F.col("_rest") > 0) & (place <= F.col("_last")), 1).otherwise(0)
    times = F.when(F.col("_whole") + more > 0, F.sequence(F.lit(0), F.col("_whole") + more - 1))
    return taken.withColumn("epoch", F.explode(times)).select(*[c for c in docs.columns if c != "epoch"], "epoch")
