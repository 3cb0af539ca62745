"""Text helpers for the dirty columns of the sales tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def colour_key(x: Column | str) -> Column:
    """Product colour compared alike: trimmed and lower-cased, NULL when missing or blank.

    The product table spells one colour several ways ("Black", "black", "Red ",
    "SILVER"); every colour filter and grouping goes through this key.
    """
    c = F.col(x) if isinstance(x, str) else x
    k = F.lower(F.trim(c))
    return F.when(k != "", k)


def concat_text(*parts: Column) -> Column:
    """String concatenation in which one NULL part makes the whole result NULL."""
    return F.concat(*parts)
