"""The reports again, with parameters that select rows at the small test scale."""

import pytest

from orderlens.plans import baskets as bk
from orderlens.plans import customers as cu
from orderlens.plans import sales as sa
from tests.oracle import assert_same, duck

CASES = [
    ("capped_years", lambda s, d: sa.quantity_in_capped_years(s, d, cap=250000), sa.quantity_in_capped_years_sql(250000)),
    ("wide_basket", lambda s, d: bk.wide_basket_sales(s, d, colour="Black ", min_products=2),
     bk.wide_basket_sales_sql(min_products=2)),
    ("colour_breadth", lambda s, d: bk.territory_color_breadth(s, d, colour="BLACK", min_products=1),
     bk.territory_color_breadth_sql(min_products=1)),
    ("bought_all", lambda s, d: bk.bought_all_colors(s, d, colours=("Red", "black"), after="2023-01-01"),
     bk.bought_all_colors_sql("black", "red", "2023-01-01")),
    ("peak_share_100", lambda s, d: bk.peak_quarter_share(s, d, max_lines=100), bk.peak_quarter_share_sql(max_lines=100)),
    ("peak_share_k3", lambda s, d: bk.peak_quarter_share(s, d, k=3, max_due=2000, max_lines=40),
     bk.peak_quarter_share_sql(k=3, max_due=2000, max_lines=40)),
    ("colours_every_month", lambda s, d: bk.colors_sold_every_month(s, d, min_customers=100),
     bk.colors_sold_every_month_sql(100)),
    ("every_month_buyers", lambda s, d: bk.every_month_buyers(s, d, min_customers=100), bk.every_month_buyers_sql(100)),
    ("every_quarter", lambda s, d: bk.products_sold_every_quarter(s, d, min_customers=100),
     bk.products_sold_every_quarter_sql(100)),
    ("segments", lambda s, d: cu.frequency_segments(s, d, min_id=12000), cu._segments_sql(12000, False)),
    ("segments_all", lambda s, d: cu.frequency_segments_all(s, d, min_id=12000), cu._segments_sql(12000, True)),
    ("contacts", lambda s, d: cu.customer_contacts(s, d, lo=11000, hi=11600), cu._contacts_sql(11000, 11600)),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql_nonempty(spark, data_root, name, fn, sql, scale):
    d = f"{data_root}/{scale}"
    assert_same(fn(spark, d), sql, d, nonempty=name != "every_month_buyers")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    for fn, sql, key, est in [
        (sa.approx_territory_month_customers, sa.TERRITORY_MONTH_CUSTOMERS_EXACT_SQL, 3, 4),
        (sa.approx_color_month_buyers, sa.COLOR_MONTH_BUYERS_EXACT_SQL, 3, 4),
    ]:
        got = {tuple(r[:key]): (r[key], r[est]) for r in fn(spark, d).collect()}
        _, rows = duck(sql, d)
        exact = {tuple(r[:key]): (r[key], r[est]) for r in rows}
        assert got.keys() == exact.keys() and got
        for k, (n, e) in exact.items():
            gn, ge = got[k]
            assert gn == n
            assert abs(ge - e) <= max(1.0, 0.05 * e), (k, ge, e)


def test_peak_share_truncates_quotient():
    from pyspark.sql import SparkSession

    s = SparkSession.getActiveSession()
    from decimal import Decimal

    from orderlens.functions.money import truncated_percent

    df = s.createDataFrame(
        [(Decimal("2.0000"), Decimal("3.0000")), (Decimal("-2.0000"), Decimal("3.0000")), (Decimal("1.0000"), Decimal("0.0000"))],
        "a decimal(30,4), b decimal(38,4)",
    )
    assert [r[0] for r in df.select(truncated_percent("a", "b")).collect()] == [Decimal("66.66"), Decimal("-66.66"), None]
