"""Relational division: keys that occur in every period of a universe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def period_counts(pairs: DataFrame, keys: Sequence[str], period: Sequence[str], name: str = "period_count") -> DataFrame:
    """Number of distinct periods per key.

    Distinct (key, period) pairs are formed first with a map-side partial
    aggregate, so a hot key sends at most one row per period and task through
    the shuffle instead of every line it owns.
    """
    return pairs.select(*keys, *period).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def relational_division(pairs: DataFrame, keys: Sequence[str], period: Sequence[str], universe: DataFrame) -> DataFrame:
    """Keys whose pairs cover every period of ``universe`` (a DataFrame of distinct periods).

    Pairs are assumed to name only periods of the universe, as sales lines name
    the months of their own orders. The universe size is a scalar subquery.
    """
    total = universe.select(*period).distinct().agg(F.count(F.lit(1))).scalar()
    return period_counts(pairs, keys, period).where(F.col("period_count") == total)
