import pytest

from orderlens.plans import baskets as bk
from orderlens.plans import customers as cu
from orderlens.plans import sales as sa
from tests.oracle import assert_same

CASES = [
    ("near_max_price", sa.near_max_price, sa.NEAR_MAX_PRICE_SQL),
    ("customer_order_summary", sa.customer_order_summary, sa.CUSTOMER_ORDER_SUMMARY_SQL),
    ("customer_daily_orders", sa.customer_daily_orders, sa.CUSTOMER_DAILY_ORDERS_SQL),
    ("repeat_order_territories", sa.repeat_order_territories, sa.REPEAT_ORDER_TERRITORIES_SQL),
    ("quantity_in_capped_years", sa.quantity_in_capped_years, sa.QUANTITY_IN_CAPPED_YEARS_SQL),
    ("territory_month_sales", sa.territory_month_sales, sa.TERRITORY_MONTH_SALES_SQL),
    ("territory_month_sales_by_channel", sa.territory_month_sales_by_channel, sa.TERRITORY_MONTH_SALES_BY_CHANNEL_SQL),
    ("wide_basket_sales", bk.wide_basket_sales, bk.WIDE_BASKET_SALES_SQL),
    ("territory_color_breadth", bk.territory_color_breadth, bk.TERRITORY_COLOR_BREADTH_SQL),
    ("bought_all_colors", bk.bought_all_colors, bk.BOUGHT_ALL_COLORS_SQL),
    ("color_spread_extremes", bk.color_spread_extremes, bk.COLOR_SPREAD_EXTREMES_SQL),
    ("peak_quarter_share", bk.peak_quarter_share, bk.PEAK_QUARTER_SHARE_SQL),
    ("colors_sold_every_month", bk.colors_sold_every_month, bk.COLORS_SOLD_EVERY_MONTH_SQL),
    ("every_month_buyers", bk.every_month_buyers, bk.EVERY_MONTH_BUYERS_SQL),
    ("products_sold_every_quarter", bk.products_sold_every_quarter, bk.PRODUCTS_SOLD_EVERY_QUARTER_SQL),
    ("frequency_segments", cu.frequency_segments, cu.FREQUENCY_SEGMENTS_SQL),
    ("frequency_segments_all", cu.frequency_segments_all, cu.FREQUENCY_SEGMENTS_ALL_SQL),
    ("customer_contacts", cu.customer_contacts, cu.CUSTOMER_CONTACTS_SQL),
    ("customer_full_name", cu.customer_full_name, cu.CUSTOMER_FULL_NAME_SQL),
    ("customer_name_table", cu.customer_name_table, cu.CUSTOMER_NAME_TABLE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, fn, sql, scale):
    d = f"{data_root}/{scale}"
    n = assert_same(fn(spark, d), sql, d, nonempty=False)
    print(name, scale, n)
