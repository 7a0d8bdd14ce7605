"""Connected components of a graph that is kept in tables, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    In each pass every node moves to the neighbour that ranks first in a random order drawn for that pass, and the
    edges are rewritten between the nodes that are left. A constant share of the nodes goes in each pass whatever the
    graph looks like, so long chains need few passes. No node's neighbours are gathered anywhere: the choice is a
    minimum that is combined before the shuffle. An edge from a node to itself only makes the node known.
    """
    links = saved(edges.select(F.col("a").cast("long"), F.col("b").cast("long")).distinct(), "links")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("to", F.col("node"))
    links = links.where("a <> b")
    turn = 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        first = both.groupBy("a").agg(F.min(F.struct(F.xxhash64(F.lit(turn), "b").alias("r"), "b")).alias("m"))
        rank = F.xxhash64(F.lit(turn), "a")
        moves = saved(first.select(F.col("a").alias("from"),
                                   F.when(F.col("m.r") < rank, F.col("m.b")).otherwise(F.col("a")).alias("goes")),
                      "moves")
        labels = saved(labels.join(moves, F.col("to") == F.col("from"), "left")
                       .select("node", F.coalesce("goes", "to").alias("to")), "labels")
        left, right = (moves.select(F.col("from").alias(c), F.col("goes").alias(f"{c}_goes")) for c in "ab")
        links = saved(links.join(left, "a").join(right, "b").where("a_goes <> b_goes")
                      .select(F.least("a_goes", "b_goes").alias("a"), F.greatest("a_goes", "b_goes").alias("b"))
                      .distinct(), "links")
        turn += 1
    names = labels.groupBy("to").agg(F.min("node").alias("component"))
    return labels.join(names, "to").select("node", "component")
