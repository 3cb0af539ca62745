"""Walks over a directed graph stored as an edge table.

Both walks advance one level per step: the frontier of the previous level is
joined to the edges, and each new frontier is checkpointed to the shared
folder, so lineage stays one level deep and a lost executor recomputes at most
one step. The edge table of a bill of materials is small next to the paths it
generates, so the planner can broadcast it against a large frontier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.sinks import cut_lineage


class CycleError(RuntimeError):
    """The edges hold a directed cycle, so paths never end."""


def between_cycles(edges: DataFrame, parent: str, child: str) -> DataFrame:
    """The distinct (parent, child) links that lie on a cycle or on a way between cycles.

    Links whose parent is nobody's child, or whose child is nobody's parent, are removed until
    none is left to remove. Edges without a cycle leave nothing, after half as many steps as they
    have levels."""
    left = cut_lineage(edges.select(parent, child).where(F.col(parent).isNotNull() & F.col(child).isNotNull()).distinct())
    count = left.count()
    while count:
        left = cut_lineage(
            left.join(left.select(F.col(child).alias(parent)).distinct(), parent, "left_semi")
            .join(left.select(F.col(parent).alias(child)).distinct(), child, "left_semi").select(parent, child)
        )
        before, count = count, left.count()
        if count == before:
            break
    return left


def expand_hierarchy(edges: DataFrame, roots: DataFrame, parent: str, child: str, merge: bool = False) -> DataFrame:
    """Every path down from each root, one row per path end: ``root_id``, the edge's columns
    and ``level`` (edges leaving the root are level 0).

    Paths are not merged: a node reached by two paths, or an edge listed twice,
    gives two rows. With ``merge``, the paths that reach a node at the same level go on as one, so an
    edge is listed once per root and level, and the walk costs no more than that however many paths there
    are. Edges with a cycle, below a root or not, raise :class:`CycleError` before the walk begins.
    """
    if not between_cycles(edges, parent, child).isEmpty():
        raise CycleError(f"the links from {parent} to {child} hold a cycle")
    frontier = cut_lineage(
        roots.select(F.col("root_id")).join(edges, F.col("root_id") == F.col(parent), "inner")
        .withColumn("level", F.lit(0))
    )
    levels = [frontier]
    depth = 0
    while not frontier.isEmpty():
        depth += 1
        reached = frontier.select("root_id", F.col(child).alias("__from"))
        frontier = cut_lineage(
            (reached.distinct() if merge else reached)
            .join(edges, F.col("__from") == F.col(parent), "inner")
            .drop("__from")
            .withColumn("level", F.lit(depth))
        )
        levels.append(frontier)
    return _union(levels)


def upward_closure(edges: DataFrame, parent: str, child: str) -> DataFrame:
    """Every (node, ancestor) pair joined by one or more edges followed upward, with the
    length of the shortest such path as ``depth``.

    Semi-naive evaluation: each step extends only the pairs found in the step
    before and keeps the pairs not yet known, so it ends on cyclic edges too and
    each pair is first found at its shortest depth."""
    links = edges.select(F.col(child).alias("__c"), F.col(parent).alias("__p")).where(
        F.col("__c").isNotNull() & F.col("__p").isNotNull()
    ).distinct()
    links = cut_lineage(links)
    frontier = cut_lineage(
        links.select(F.col("__c").alias("node"), F.col("__p").alias("ancestor"), F.lit(1).alias("depth"))
    )
    found = [frontier]
    depth = 1
    while not frontier.isEmpty():
        depth += 1
        known = _union(found).select("node", "ancestor")
        step = (
            frontier.select("node", F.col("ancestor").alias("__c"))
            .join(links, "__c", "inner")
            .select("node", F.col("__p").alias("ancestor"))
            .distinct()
            .join(known, ["node", "ancestor"], "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        frontier = cut_lineage(step)
        found.append(frontier)
    return _union(found)


def _union(parts: list[DataFrame]) -> DataFrame:
    """Union of checkpointed steps: each step is stored once, never rewritten."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
