"""Pairwise comparison inside groups of any size, in blocks of bounded size.

A large group is dealt into parts, and every pair of parts becomes one block of rows.
Blocks hand on counts and a few ties per row, never the pairs themselves.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_blocks(rows: DataFrame, keys: list[str], spread: Column, load: Column, most: int) -> DataFrame:
    """Add ``part``, ``low`` and ``high``: the row's part of its group, and the parts its block compares.

    ``load`` is a row's share of memory, and a part holds about ``most`` of it. A group of
    one part has one block (0, 0); each row of a group of k parts appears in k blocks.
    """
    totals = rows.groupBy(*keys).agg(F.count("*").alias("group_rows"), F.sum(load).alias("group_load"))
    parts = F.ceil(F.col("group_load") / most).cast("int")
    dealt = rows.join(totals.where("group_rows > 1").select(*keys, F.greatest(parts, F.lit(1)).alias("parts")), keys)
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64(spread, F.lit("part")), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("with_part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.select(*rows.columns, "part", F.least("part", "with_part").alias("low"),
                        F.greatest("part", "with_part").alias("high"))


def comparable(part: np.ndarray, low: int, high: int) -> np.ndarray:
    """Which pairs of a block's rows it has to compare: all in one part, or those across two."""
    pairs = np.ones((len(part), len(part)), dtype=bool) if low == high else part[:, None] != part[None, :]
    np.fill_diagonal(pairs, False)
    return pairs


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that links reach from it."""
    n = len(linked)
    roots = np.arange(n)
    while True:
        lowest = np.minimum(roots, np.where(linked, roots[None, :], n).min(axis=1, initial=n))
        lowest = lowest[lowest]
        if np.array_equal(lowest, roots):
            return roots
        roots = lowest
