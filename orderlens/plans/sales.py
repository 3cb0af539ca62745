"""Order, territory and product reports over the current orders and their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import to_day
from orderlens.functions.money import integer_divide
from orderlens.operators.quality import not_in
from orderlens.plans.model import Sales, sales_sql


def near_max_price(spark: SparkSession, tables_dir: str, margin: int = 10) -> DataFrame:
    """Products priced strictly above the highest list price minus ``margin``, by sell-start day.

    The maximum is a scalar subquery: one global aggregate, no window."""
    product = Sales(spark, tables_dir).table("product")
    top = product.agg(F.max("list_price")).scalar()
    return (
        product.where(F.col("list_price") > top - F.lit(margin))
        .select("product_id", "name", "list_price", to_day("sell_start_date").alias("sell_start_day"))
        .orderBy("sell_start_day", "product_id")
    )


NEAR_MAX_PRICE_SQL = sales_sql("""
SELECT product_id, name, list_price, CAST(sell_start_date AS DATE) AS sell_start_day
FROM product WHERE list_price > (SELECT max(list_price) FROM product) - 10
""")


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count and latest order day per customer and account number, most orders first."""
    return (
        Sales(spark, tables_dir).orders()
        .groupBy("customer_id", "account_number")
        .agg(F.count(F.lit(1)).alias("order_count"), to_day(F.max("order_date")).alias("last_order_day"))
        .orderBy(F.col("order_count").desc(), "customer_id", "account_number")
    )


CUSTOMER_ORDER_SUMMARY_SQL = sales_sql("""
WITH {views}
SELECT customer_id, account_number, CAST(count(*) AS BIGINT) AS order_count,
       CAST(max(order_date) AS DATE) AS last_order_day
FROM orders GROUP BY 1, 2
""")


def customer_daily_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count per customer and order day, most orders first."""
    return (
        Sales(spark, tables_dir).orders()
        .groupBy("customer_id", to_day("order_date").alias("order_day"))
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy(F.col("order_count").desc(), "customer_id", "order_day")
    )


CUSTOMER_DAILY_ORDERS_SQL = sales_sql("""
WITH {views}
SELECT customer_id, CAST(order_date AS DATE) AS order_day, CAST(count(*) AS BIGINT) AS order_count
FROM orders GROUP BY 1, 2
""")


def repeat_order_territories(spark: SparkSession, tables_dir: str, min_ratio: int = 5) -> DataFrame:
    """Territories whose orders per distinct customer, truncated, reach ``min_ratio``."""
    sales = Sales(spark, tables_dir)
    stats = sales.orders().groupBy("territory_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.count_distinct("customer_id").alias("customer_count")
    )
    return (
        stats.join(sales.table("territory").select("territory_id", "name"), "territory_id", "inner")
        .withColumn("ratio", integer_divide("order_count", "customer_count"))
        .where(F.col("ratio") >= min_ratio)
        .select("territory_id", "name", "ratio")
    )


REPEAT_ORDER_TERRITORIES_SQL = sales_sql("""
WITH {views},
s AS (
  SELECT territory_id, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count
  FROM orders GROUP BY 1
)
SELECT s.territory_id, t.name, CAST(order_count // customer_count AS BIGINT) AS ratio
FROM s JOIN territory t USING (territory_id)
WHERE order_count // customer_count >= 5
""")


def quantity_in_capped_years(spark: SparkSession, tables_dir: str, cap: int = 150000) -> DataFrame:
    """Quantity sold per year, for years in which no order exceeds ``cap``, largest first.

    Years are excluded from the order headers, so an order without lines still
    disqualifies its year."""
    sales = Sales(spark, tables_dir)
    orders = sales.orders().withColumn("year", F.year("order_date"))
    capped = orders.where(F.col("total_due") > cap).select("year").distinct()
    qty = (
        sales.lines().join(orders.select("sales_order_id", "year"), "sales_order_id", "inner")
        .groupBy("year").agg(F.sum("order_qty").alias("quantity"))
    )
    return not_in(qty, "year", capped, "year").orderBy(F.col("quantity").desc(), "year")


def quantity_in_capped_years_sql(cap: int = 150000) -> str:
    return sales_sql(f"""
WITH {{views}}
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(sum(order_qty) AS BIGINT) AS quantity
FROM order_lines
WHERE year(order_date) NOT IN (SELECT year(order_date) FROM orders WHERE total_due > {cap})
GROUP BY 1
""")


QUANTITY_IN_CAPPED_YEARS_SQL = quantity_in_capped_years_sql()


def _territory_month(sales: Sales, by_channel: bool) -> DataFrame:
    per_order = sales.lines().groupBy("sales_order_id").agg(
        F.sum("order_qty").alias("qty"), F.sum("amount").alias("amt")
    )
    orders = sales.orders().select("sales_order_id", "territory_id", "order_date", "total_due", "sales_person_id")
    keys = [F.col("territory_id"), F.year("order_date").alias("year"), F.month("order_date").alias("month")]
    if by_channel:
        keys.append(F.when(F.col("sales_person_id").isNull(), "online").otherwise("reseller").alias("channel"))
    monthly = (
        orders.join(per_order, "sales_order_id", "left")
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("qty").alias("quantity"),
            F.sum("amt").cast("decimal(38,4)").alias("line_sales"),
            F.sum("total_due").alias("order_value"),
        )
    )
    cols = ["territory_id", "name", "year", "month", *(["channel"] if by_channel else []),
            "order_count", "quantity", "line_sales", "order_value"]
    return monthly.join(sales.table("territory").select("territory_id", "name"), "territory_id", "left").select(*cols)


def territory_month_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, quantity, line sales and order value per territory and month.

    Lines are summed per order first, on the partitioning the order join already
    has, so each order contributes one row to the territory-month aggregate."""
    return _territory_month(Sales(spark, tables_dir), by_channel=False)


def territory_month_sales_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The territory-month report split by sales channel: ``online`` orders have no
    salesperson, ``reseller`` orders have one."""
    return _territory_month(Sales(spark, tables_dir), by_channel=True)


TERRITORY_MONTH_SALES_BY_CHANNEL_SQL = sales_sql("""
WITH {views},
po AS (SELECT sales_order_id, sum(order_qty) AS qty, sum(amount) AS amt FROM lines GROUP BY 1)
SELECT o.territory_id, t.name, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CASE WHEN o.sales_person_id IS NULL THEN 'online' ELSE 'reseller' END AS channel,
       CAST(count(*) AS BIGINT) AS order_count, CAST(sum(qty) AS BIGINT) AS quantity,
       CAST(sum(amt) AS DECIMAL(38,4)) AS line_sales, CAST(sum(total_due) AS DECIMAL(29,4)) AS order_value
FROM orders o LEFT JOIN po USING (sales_order_id) LEFT JOIN territory t ON t.territory_id = o.territory_id
GROUP BY 1, 2, 3, 4, 5
""")


TERRITORY_MONTH_SALES_SQL = sales_sql("""
WITH {views},
po AS (SELECT sales_order_id, sum(order_qty) AS qty, sum(amount) AS amt FROM lines GROUP BY 1)
SELECT o.territory_id, t.name, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS order_count, CAST(sum(qty) AS BIGINT) AS quantity,
       CAST(sum(amt) AS DECIMAL(38,4)) AS line_sales, CAST(sum(total_due) AS DECIMAL(29,4)) AS order_value
FROM orders o LEFT JOIN po USING (sales_order_id) LEFT JOIN territory t ON t.territory_id = o.territory_id
GROUP BY 1, 2, 3, 4
""")


def approx_distinct(col: str, lg_k: int = 14):
    """Estimated distinct count of a column, as a double.

    A DataSketches HLL sketch is built per task and merged, so the shuffle
    carries one bounded sketch per group and task instead of every distinct
    value. Small groups stay in the sketch's exact list mode; large ones have a
    relative standard error of about 1.04 / sqrt(2 ** lg_k), 0.8% at 14."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_territory_month_customers(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Exact orders and estimated distinct customers per territory and month, for repeat-order
    ratios at a fraction of the cost of exact distinct counts."""
    return (
        Sales(spark, tables_dir).orders()
        .groupBy("territory_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            approx_distinct("customer_id", lg_k).alias("approx_customers"),
        )
    )


def approx_color_month_buyers(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Exact lines and estimated distinct buyers per colour and month, to screen colours
    before an exact every-month coverage check."""
    sales = Sales(spark, tables_dir)
    lines = sales.order_lines("customer_id", "order_date").join(
        sales.products().where(F.col("colour").isNotNull()).select("product_id", "colour"), "product_id", "inner"
    )
    return (
        lines.groupBy(F.col("colour").alias("color"), F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            approx_distinct("customer_id", lg_k).alias("approx_buyers"),
        )
    )


# Exact counts the estimates are measured against.
TERRITORY_MONTH_CUSTOMERS_EXACT_SQL = sales_sql("""
WITH {views}
SELECT territory_id, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS order_count, CAST(count(DISTINCT customer_id) AS DOUBLE) AS approx_customers
FROM orders GROUP BY 1, 2, 3
""")

COLOR_MONTH_BUYERS_EXACT_SQL = sales_sql("""
WITH {views}
SELECT p.colour AS color, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS line_count, CAST(count(DISTINCT customer_id) AS DOUBLE) AS approx_buyers
FROM order_lines l JOIN products p USING (product_id)
WHERE p.colour IS NOT NULL
GROUP BY 1, 2, 3
""")
