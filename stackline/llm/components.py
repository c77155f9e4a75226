"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackline.llm.saved import saved


def _ranked(node: Column) -> Column:
    """Nodes in an order that looks random, so that chains of rising ids shrink as fast as any other graph."""
    return F.struct(F.xxhash64(node).alias("rank"), node.alias("node"))


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a``, ``b``); a component is its smallest node.

    In each round every node joins the lowest-ranked node among itself and its neighbours, and the edges
    are redrawn between the nodes that are left.  Their number falls by a constant factor a round.  Only
    one row per node and per edge moves, however many neighbours a node has.  Loops and null ends are ignored.
    """
    level = saved(edges.select("a", "b").where("a <> b").distinct(), "edges")
    joined: list[DataFrame] = []
    while not level.isEmpty():
        both = level.union(level.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(_ranked(F.col("b"))).alias("best"))
        step = saved(lowest.select(F.col("a").alias("node"), F.least(_ranked(F.col("a")), "best")["node"].alias("next")), "joined")
        joined.append(step)
        ends = level.join(step.toDF("a", "c"), "a").join(step.toDF("b", "d"), "b")
        level = saved(ends.select(F.col("c").alias("a"), F.col("d").alias("b")).where("a <> b").distinct(), "edges")
    if not joined:
        return level.toDF("node", "component")
    found = joined[0]
    for step in joined[1:]:
        after = step.toDF("next", "then")
        found = found.join(after, "next", "left").select("node", F.coalesce("then", "next").alias("next"))
    found = saved(found, "members")
    smallest = found.groupBy("next").agg(F.min("node").alias("component"))
    return found.join(smallest, "next").select("node", "component")
