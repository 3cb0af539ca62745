import pytest

from orderlens.plans import leaderboards as lb
from tests.oracle import assert_same

CASES = [
    ("customer_year_spend", lb.customer_year_spend, lb.CUSTOMER_YEAR_SPEND_SQL),
    ("top_customers_by_year", lb.top_customers_by_year, lb.TOP_CUSTOMERS_BY_YEAR_SQL),
    ("top_customers_by_year_all", lb.top_customers_by_year_all, lb.TOP_CUSTOMERS_BY_YEAR_ALL_SQL),
    ("top_customer_per_year", lb.top_customer_per_year, lb.TOP_CUSTOMER_PER_YEAR_SQL),
    ("largest_order_sellers", lb.largest_order_sellers, lb.LARGEST_ORDER_SELLERS_SQL),
    ("seller_low_orders", lb.seller_low_orders, lb.SELLER_LOW_ORDERS_SQL),
    ("reach_revenue_products", lb.reach_revenue_products, lb.REACH_REVENUE_PRODUCTS_SQL),
    ("reach_revenue_products_dense", lb.reach_revenue_products_dense, lb.REACH_REVENUE_PRODUCTS_DENSE_SQL),
    ("reach_revenue_sellers", lb.reach_revenue_sellers, lb.REACH_REVENUE_SELLERS_SQL),
    ("territory_year_rank", lb.territory_year_rank, lb.TERRITORY_YEAR_RANK_SQL),
    ("sales_by_year_wide", lb.sales_by_year_wide, lb.SALES_BY_YEAR_WIDE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, fn, sql, scale):
    d = f"{data_root}/{scale}"
    assert_same(fn(spark, d), sql, d)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_seller_pivot_matches_sql(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    assert_same(lb.sales_by_seller_wide(spark, d), lb.SALES_BY_SELLER_WIDE_SQL, d)
