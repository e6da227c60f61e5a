"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farepath.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (a, b: BIGINT): columns node, component (one of its nodes).

    Each round every node moves to the neighbour, itself included, that comes
    first in an order drawn anew, and on to where that one moves; links between
    merged nodes vanish. A round leaves at most about half of the nodes, in
    chains too, so a chain of any length takes a number of rounds that grows
    with its logarithm. Every step is a join or a minimum: no component, and no
    node's neighbours, are gathered.
    """
    moves: list[DataFrame] = []
    links = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    while not links.isEmpty():
        drawn = F.xxhash64("b", F.lit(len(moves)))
        near = links.union(links.select("b", "a")).groupBy("a").agg(F.min(F.struct(drawn.alias("rank"), F.col("b").alias("id"))).alias("near"))
        own = F.struct(F.xxhash64("a", F.lit(len(moves))).alias("rank"), F.col("a").alias("id"))
        step = near.select(F.col("a").alias("node"), F.least("near", own)["id"].alias("next"))
        then = step.select(F.col("node").alias("next"), F.col("next").alias("component"))
        moves.append(stored(step.join(then, "next").select("node", "component"), "moves"))
        for end in ("a", "b"):
            moved = moves[-1].select(F.col("node").alias(end), F.col("component").alias("_to"))
            links = links.join(moved, end).drop(end).withColumnRenamed("_to", end)
        links = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves.pop()
    while moves:
        later = found.select(F.col("node").alias("component"), F.col("component").alias("_last"))
        found = moves.pop().join(later, "component", "left").select("node", F.coalesce("_last", "component").alias("component"))
    return found
