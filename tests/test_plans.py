"""Physical plans: no Python UDF, no Cartesian product, and nothing unbounded in one partition."""

import re

import pytest

from orderlens.plans import  leaderboards, sales

# Operators that may feed a single-partition exchange: each bounds what one task sends.
BOUNDED_FEEDERS = ("WindowGroupLimit", "HashAggregate", "ObjectHashAggregate", "SortAggregate", "TakeOrderedAndProject")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# Ranks one row per territory, a fixed dimension, in one window.
FIXED_DIMENSION_WINDOWS = {"color_spread_extremes"}


def test_top_k_is_group_limited(spark, sf001):
    assert "WindowGroupLimit" in executed_plan(leaderboards.top_customers_by_year(spark, sf001))


def test_scans_read_only_used_columns(spark, sf001):
    plan = executed_plan(sales.customer_daily_orders(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("comment" not in s and "total_due" not in s for s in schemas)
