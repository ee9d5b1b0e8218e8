"""Connected components of a graph given as links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossledger.llm.storage import Workspace


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """`node` and `component`, the smallest id reachable from it, for every linked node.

    Alternates two contractions until nothing changes: each node hands the smallest
    neighbour to its larger neighbours, then to its smaller ones.  Links only ever move
    towards the smallest id, so their number never grows and a chain of any length takes
    a logarithmic number of passes.  Minima are combined before the shuffle, so a node
    with very many neighbours is no single task's work.
    """
    space = Workspace(links.sparkSession, "components")
    high, low = F.greatest(left, right).alias("high"), F.least(left, right).alias("low")
    edges = space.keep(links.where(F.col(left) != F.col(right)).select(high, low).distinct(), "links-0")
    state, previous, passes = _state(edges), None, 0
    while state != previous:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.min("other").alias("other")).select(
            "node", F.least("node", "other").alias("least"))
        large = (both.where("other > node").join(smallest, "node")
                 .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        below = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (large.join(below, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .union(below.select("high", "least")).distinct())
        passes += 1
        edges = space.keep(small, f"links-{passes}")
        space.drop(f"links-{passes - 1}")
        previous, state = state, _state(edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
