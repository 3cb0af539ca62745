"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.groups import stored


def _towards_smallest(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Tie the neighbours of every node, and the node itself, to its smallest neighbour.

    With ``smaller_only`` the node ties its smaller neighbours, otherwise its larger ones.
    """
    if smaller_only:
        around = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    else:
        around = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    smallest = around.groupBy("node").agg(F.min("other").alias("low"))
    smallest = smallest.select("node", F.least("node", "low").alias("low"))
    tied = around.join(smallest, "node")
    if smaller_only:
        pairs = tied.select(F.col("other").alias("a"), F.col("low").alias("b")).unionByName(
            smallest.select(F.col("node").alias("a"), F.col("low").alias("b")))
    else:
        pairs = tied.where(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("low").alias("b"))
    return pairs.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of the links (a, b); the component is its smallest node.

    Alternates two steps that hang nodes on ever smaller neighbours until every
    component is a star around its smallest node. The number of steps grows with the
    logarithm of the graph, a node with many neighbours is reduced before each shuffle,
    and every step is stored. Null ends and links of a node to itself count for nothing.
    """
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("real"))
    current = stored(ends.where("real").select("a", "b").distinct(), "links")
    mark = None
    while True:
        sums = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(sums) == mark or not sums[0]:
            break
        mark = tuple(sums)
        current = stored(_towards_smallest(_towards_smallest(current, False), True), "links")
    hung = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return hung.unionByName(hung.select(F.col("component").alias("node"), "component").distinct())
