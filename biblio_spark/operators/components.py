"""Connected components of a graph given as a table of edges, by star contraction.

In each round every node moves to the one that ranks first among its neighbours
and itself, in an order drawn anew for the round, and edges follow their ends.
A component that has shrunk to one node has no edges left and drops out. On a
path about half of the nodes remain after a round, and all neighbours of a
popular node usually meet at once, so the number of rounds grows with the
logarithm of the longest path. What is aggregated is reduced before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): for each node of ``edges`` (two columns of one type) the smallest node of its component.

    Nodes may be of any type with an order. Edges from a node to itself or to
    null are ignored, so nodes with no other edge are not returned.
    """
    edges = edges.toDF("a", "b").where("a <> b").distinct().checkpoint()
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        moves.append(_moves(edges, len(moves)).checkpoint())
        for end in ("a", "b"):
            edges = edges.join(moves[-1].withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        edges = edges.where("a <> b").distinct().checkpoint()
    if not moves:
        return edges.toDF("node", "component")
    found = moves.pop()
    while moves:  # the nodes that were left after a round are few, so each step back joins the smaller table
        found = moves.pop().join(found.toDF("to", "last"), "to", "left").select("node", F.coalesce("last", "to").alias("to"))
    smallest = found.groupBy("to").agg(F.min("node").alias("component"))
    return found.join(smallest, "to").select("node", "component")


def _moves(edges: DataFrame, salt: int) -> DataFrame:
    def ranked(node: str) -> Column:
        return F.struct(F.xxhash64(node, F.lit(salt)).alias("rank"), F.col(node).alias("node"))

    first = edges.union(edges.select("b", "a")).groupBy(F.col("a").alias("node")).agg(F.min(ranked("b")).alias("first"))
    return first.select("node", F.least(F.col("first"), ranked("node"))["node"].alias("to"))
