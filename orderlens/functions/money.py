"""Money arithmetic with fixed decimals, so sums and ties never depend on partitioning.

Money is ``decimal(19,4)``. Whole amounts round half away from zero, which is
what a cast of money to an integer does in the sales database these reports
come from; Spark's plain cast would truncate instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def whole(x: Column | str) -> Column:
    """Round a decimal half away from zero to a bigint (2.5 -> 3, -2.5 -> -3)."""
    return F.round(_c(x), 0).cast("bigint")


def money_text(x: Column | str) -> Column:
    """Money as text with exactly two decimals, rounded half away from zero (1234.565 -> 1234.57)."""
    return F.round(_c(x), 2).cast("decimal(19,2)").cast("string")


def integer_divide(a: Column | str, b: Column | str) -> Column:
    """Quotient of two integers truncated toward zero (9 div 2 = 4); NULL when b is 0.

    ``a - a % b`` is an exact multiple of ``b`` (Spark's remainder takes the
    dividend's sign), so the division below is exact for any count that fits
    in a double's 53-bit mantissa.
    """
    ca, cb = _c(a).cast("bigint"), _c(b).cast("bigint")
    return F.when(cb != 0, ((ca - ca % cb) / cb).cast("bigint"))


def truncated_quotient(n: Column | str, d: Column | str) -> Column:
    """Exact integer part of n / d for decimals, truncated toward zero; NULL when d is 0.

    Decimal division rounds its last digit, which could carry a quotient just
    below an integer up to it; one correction step against the exact product
    makes the integer part exact.
    """
    cn, cd = _c(n), _c(d)
    an, ad = F.abs(cn), F.abs(cd)
    q0 = F.floor(an / ad)
    q = F.when(q0 * ad > an, q0 - 1).when((q0 + 1) * ad <= an, q0 + 1).otherwise(q0)
    signed = F.when((cn < 0) != (cd < 0), -q).otherwise(q)
    return F.when(cd != 0, signed)


def truncated_percent(part: Column | str, total: Column | str) -> Column:
    """100 x (part / total), with the quotient cut to four decimals first; NULL for a zero total.

    2/3 gives 66.66, not 66.67: the result is ``(part * 10000) div total``
    hundredths, as ``decimal(19,2)``.
    """
    hundredths = truncated_quotient(_c(part) * F.lit(10000), _c(total))
    return (hundredths.cast("decimal(38,0)") / F.lit(100)).cast("decimal(19,2)")
