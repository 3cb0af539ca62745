"""Ordered list aggregation and pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_list(value: Column, sort_key: Sequence[Column], sep: str = ", ") -> Column:
    """Aggregate that joins a group's values into one string, in the order of ``sort_key``.

    ``sort_key`` fields are compared ascending, left to right; pass a negated
    metric for a descending order and an ``isNull`` flag first to put NULLs
    last. Feed it a group already cut to its top rows, so the list stays small.
    """
    keyed = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(sort_key)], value.cast("string").alias("v"))
    return F.array_join(F.transform(F.array_sort(F.collect_list(keyed)), lambda x: x["v"]), sep)


def list_aggregate(df: DataFrame, keys: Sequence[str], value: Column, sort_key: Sequence[Column],
                   sep: str = ", ", name: str = "values") -> DataFrame:
    """One row per key group with its values joined in order."""
    return df.groupBy(*keys).agg(ordered_list(value, sort_key, sep).alias(name))


def pivot(df: DataFrame, keys: Sequence[str], col: str, values: Sequence, agg: Column) -> DataFrame:
    """Turns the listed values of ``col`` into columns; a missing cell is NULL.

    The value list is always passed, so Spark needs no job to discover it.
    """
    return df.groupBy(*keys).pivot(col, list(values)).agg(agg)
