"""Tie-aware rankings, top-k filters and extremes.

Three tie policies appear in the reports and are not interchangeable: ``rank``
(ties share a rank, gaps follow), ``dense`` (ties share a rank, no gaps) and
``row`` (unique positions, ties broken by the given order).

A filter directly on a ranking lets Spark plan a ``WindowGroupLimit`` on both
sides of the shuffle, so each task forwards at most k rows (plus ties) per group;
with no partition columns, only those survivors reach the single partition
that computes the final ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.sinks import cut_lineage

_RANKERS = {"rank": F.rank, "dense": F.dense_rank, "row": F.row_number}


def _cols(xs: Sequence[Column | str]) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def ranking(partition: Sequence[Column | str], order: Sequence[Column], ties: str = "rank") -> Column:
    """The ranking column for a partition and ordering under a tie policy."""
    w = Window.partitionBy(*_cols(partition)).orderBy(*order) if partition else Window.orderBy(*order)
    return _RANKERS[ties]().over(w)


def rank_within(df: DataFrame, partition: Sequence[Column | str], order: Sequence[Column],
                name: str = "rank", ties: str = "rank") -> DataFrame:
    """Adds a rank (with gaps), dense rank or row number within each partition."""
    return df.withColumn(name, ranking(partition, order, ties))


def partition_aggregate(df: DataFrame, partition: Sequence[str], aggs: dict[str, Column]) -> DataFrame:
    """Attach aggregates of each row's partition (``count``, ``max``, ...) to every row.

    Use it where the partition is bounded (a product's quarters, an order's lines);
    for a group of unbounded size, aggregate and join instead."""
    w = Window.partitionBy(*partition)
    return df.withColumns({name: agg.over(w) for name, agg in aggs.items()})


def top_k_per_group(df: DataFrame, partition: Sequence[Column | str], order: Sequence[Column], k: int,
                    ties: str = "rank", name: str | None = None) -> DataFrame:
    """The best k rows of each group under a tie policy; keeps the ranking as ``name`` if given."""
    col_name = name or "__rank"
    out = df.withColumn(col_name, ranking(partition, order, ties)).where(F.col(col_name) <= k)
    return out if name else out.drop(col_name)


def top_n_with_ties(df: DataFrame, partition: Sequence[Column | str], order: Sequence[Column], n: int) -> DataFrame:
    """First n rows of each group plus every row tying with the n-th."""
    return top_k_per_group(df, partition, order, n, ties="rank")


def extremes(df: DataFrame, metric: str) -> DataFrame:
    """Rows holding the lowest or the highest value of a metric, ties included.

    The bounds come from one global aggregate evaluated as a scalar subquery;
    no window over the whole table is needed.
    """
    lo = df.agg(F.min(metric)).scalar()
    hi = df.agg(F.max(metric)).scalar()
    return df.where((F.col(metric) == lo) | (F.col(metric) == hi))


def top_k_on_all(df: DataFrame, key: Sequence[str], partition: Sequence[str],
                 metrics: dict[str, Column], k: int, ties: str = "rank") -> DataFrame:
    """Rows ranked within k on every metric, each ranking over the full population.

    Each metric is ranked and cut in its own branch, so every branch is a
    group-limited window; the survivors are joined on the key. ``metrics`` maps
    the output rank column to its ordering column.
    """
    out: DataFrame | None = None
    for rank_name, order in metrics.items():
        branch = top_k_per_group(df, partition, [order], k, ties=ties, name=rank_name)
        if out is None:
            out = branch
        else:
            out = out.join(branch.select(*key, rank_name), list(key), "inner")
    assert out is not None
    return out


def rank_by_range(df: DataFrame, partition: Sequence[str], metric: str, name: str = "rank") -> DataFrame:
    """Rank with gaps by ``metric`` descending (NULL last) within each ``partition`` group, for
    groups too large for one task, such as every customer of a year.

    Only the distinct values of the metric are ranked, each with its number of rows, so any number of
    equal rows counts as one. The values are range-partitioned on the groups and the metric, so that
    partitions follow the ranking order. A value's rank is one more than the rows of the larger values in its
    partition and of its group in earlier partitions; only those per-partition counts are gathered. The
    rows are checkpointed, since they are read twice: to count the values, and to take their ranks.
    """
    rows = cut_lineage(df)
    order = [F.col(p) for p in partition] + [F.col(metric).desc_nulls_last()]
    values = rows.groupBy(*partition, metric).agg(F.count(F.lit(1)).alias("__n"))
    tagged = cut_lineage(values.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()))
    before = lambda w: F.coalesce(F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = tagged.groupBy("__part", *partition).agg(F.sum("__n").alias("__n")).select(
        F.struct("__part", *partition).alias("__group"), before(Window.partitionBy(*partition).orderBy("__part")).alias("__offset"))
    larger = before(Window.partitionBy("__part", *partition).orderBy(F.col(metric).desc_nulls_last()))
    # Structs with equal fields are equal, NULL fields too.
    ranks = tagged.withColumns({"__larger": larger, "__group": F.struct("__part", *partition)}).join(offsets, "__group").select(
        *[F.col(c).alias(f"__{c}") for c in (*partition, metric)], (F.col("__offset") + F.col("__larger") + 1).cast("int").alias(name))
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in (*partition, metric)]
    return rows.join(ranks, same).select(*df.columns, name)
