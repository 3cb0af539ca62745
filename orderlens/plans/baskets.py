"""Basket, colour and quarter reports: what orders hold, and which periods products cover.

Colour parameters go through the same key as the product colours (trimmed,
lower-cased), so "Black", "black" and "Black " all select the same products.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import after_day, on_calendar_day
from orderlens.functions.money import truncated_percent, whole
from orderlens.operators.ranking import rank_within, top_k_per_group
from orderlens.plans.model import Sales, order_lines, sales_sql


def _key(colour: str) -> str:
    return colour.strip().lower()


def _coloured_lines(sales: Sales, *order_cols: str) -> DataFrame:
    """Distinct lines of current orders with their product colour (NULL when uncoloured or unknown)."""
    products = sales.products().select("product_id", "colour")
    return sales.order_lines(*order_cols).join(products, "product_id", "left")


def wide_basket_sales(spark: SparkSession, tables_dir: str, colour: str = "black", min_products: int = 40,
                      month: int = 1, day: int = 1) -> DataFrame:
    """Whole order value per territory of the orders placed on a calendar day (any year) that
    hold a product of ``colour`` and more than ``min_products`` distinct products.

    The per-order test is one aggregate on the order partitioning: ``bool_or``
    for "holds the colour" and a distinct count of products; each qualifying
    order's value is then summed once."""
    sales = Sales(spark, tables_dir)
    day_orders = sales.orders().where(on_calendar_day("order_date", month, day))
    lines = order_lines(day_orders, sales.lines(), ["territory_id", "total_due"]).join(
        sales.products().select("product_id", "colour"), "product_id", "left")
    per_order = lines.groupBy("sales_order_id", "territory_id", "total_due").agg(
        F.bool_or(F.col("colour") == _key(colour)).alias("has_colour"),
        F.count_distinct("product_id").alias("n_products"),
    )
    qualifying = per_order.where(F.col("has_colour") & (F.col("n_products") > min_products))
    return qualifying.groupBy("territory_id").agg(whole(F.sum("total_due")).alias("total_sales"))


def wide_basket_sales_sql(colour: str = 'black', min_products: int = 40, month: int = 1, day: int = 1) -> str:
    return sales_sql(f"""
WITH {{views}},
po AS (
  SELECT sales_order_id, territory_id, total_due,
         bool_or(p.colour = '{colour}') AS has_colour, count(DISTINCT l.product_id) AS n_products
  FROM order_lines l LEFT JOIN products p USING (product_id)
  WHERE month(order_date) = {month} AND day(order_date) = {day}
  GROUP BY 1, 2, 3
)
SELECT territory_id, CAST(round(sum(total_due), 0) AS BIGINT) AS total_sales
FROM po WHERE has_colour AND n_products > {min_products}
GROUP BY 1
""")


WIDE_BASKET_SALES_SQL = wide_basket_sales_sql()


def territory_color_breadth(spark: SparkSession, tables_dir: str, colour: str = "black", min_products: int = 40,
                            month: int = 1, day: int = 1) -> DataFrame:
    """For territories that sold more than ``min_products`` distinct products of ``colour`` on
    a calendar day (any year), the whole value of that day's orders holding the colour,
    each order counted once however many of its lines match."""
    sales = Sales(spark, tables_dir)
    day_orders = (
        sales.orders().where(on_calendar_day("order_date", month, day))
        .join(sales.table("territory").select("territory_id"), "territory_id", "left_semi")
        .select("sales_order_id", "territory_id", "total_due")
    )
    colour_lines = (
        sales.lines(sales.products().where(F.col("colour") == _key(colour))).select("sales_order_id", "product_id")
        .join(day_orders, "sales_order_id", "inner")
    )
    # One row per order holding the colour, with its colour products (bounded by its lines);
    # exploding them again lets the first element carry the order's value, so one pass
    # gives both the distinct products and the value of each order counted once.
    per_order = colour_lines.groupBy("sales_order_id", "territory_id", "total_due").agg(
        F.collect_set("product_id").alias("products")
    )
    exploded = per_order.select("territory_id", "total_due", F.posexplode("products").alias("pos", "product_id"))
    per_territory = exploded.groupBy("territory_id").agg(
        F.count_distinct("product_id").alias("product_count"),
        whole(F.sum(F.when(F.col("pos") == 0, F.col("total_due")))).alias("total_sales"),
    )
    return per_territory.where(F.col("product_count") > min_products).select(
        "territory_id", "product_count", "total_sales"
    )


def territory_color_breadth_sql(colour: str = 'black', min_products: int = 40, month: int = 1, day: int = 1) -> str:
    return sales_sql(f"""
WITH {{views}},
cl AS (
  SELECT l.sales_order_id, l.product_id, l.territory_id, l.total_due
  FROM order_lines l JOIN products p USING (product_id)
  WHERE p.colour = '{colour}' AND month(order_date) = {month} AND day(order_date) = {day}
    AND l.territory_id IN (SELECT territory_id FROM territory)
),
b AS (SELECT territory_id, count(DISTINCT product_id) AS product_count FROM cl GROUP BY 1),
v AS (
  SELECT territory_id, CAST(round(sum(total_due), 0) AS BIGINT) AS total_sales
  FROM (SELECT DISTINCT sales_order_id, territory_id, total_due FROM cl) GROUP BY 1
)
SELECT territory_id, CAST(product_count AS BIGINT) AS product_count, total_sales
FROM b JOIN v USING (territory_id) WHERE product_count > {min_products}
""")


TERRITORY_COLOR_BREADTH_SQL = territory_color_breadth_sql()


def bought_all_colors(spark: SparkSession, tables_dir: str, colours: Sequence[str] = ("red", "yellow"),
                      after: str = "2024-05-01") -> DataFrame:
    """Customers who bought products of every listed colour in orders placed after a day.

    One pass: lines of the listed colours, then a distinct count of colours per
    customer compared with the number listed. This equals the intersection of
    the per-colour buyer sets without computing each set."""
    wanted = sorted({_key(c) for c in colours})
    sales = Sales(spark, tables_dir)
    orders = sales.orders().where(after_day("order_date", after)).select("sales_order_id", "customer_id")
    products = sales.products().where(F.col("colour").isin(wanted)).select("product_id", "colour")
    lines = sales.lines(products).select("sales_order_id", "product_id").join(products, "product_id", "inner")
    return (
        lines.join(orders, "sales_order_id", "inner")
        .select("customer_id", "colour").distinct()
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == len(wanted))
        .select("customer_id")
        .orderBy("customer_id")
    )


def bought_all_colors_sql(first: str = 'red', second: str = 'yellow', after: str = '2024-05-01') -> str:
    return sales_sql(f"""
WITH {{views}},
b AS (
  SELECT DISTINCT customer_id, p.colour
  FROM order_lines l JOIN products p USING (product_id)
  WHERE order_date > TIMESTAMP '{after} 00:00:00' AND p.colour IN ('{first}', '{second}')
)
SELECT customer_id FROM b WHERE colour = '{first}'
INTERSECT
SELECT customer_id FROM b WHERE colour = '{second}'
""")


BOUGHT_ALL_COLORS_SQL = bought_all_colors_sql()


def color_spread_extremes(spark: SparkSession, tables_dir: str, min_due: int = 65000,
                          round_first: bool = False) -> DataFrame:
    """Territories with the smallest and the largest gap between their best- and worst-selling
    colour, over lines of orders worth more than ``min_due``.

    ``round_first=True`` rounds the colour totals before taking the gap.
    Territories form a fixed dimension, so ranking their gaps in one window is
    bounded by the number of territories."""
    lines = _coloured_lines(Sales(spark, tables_dir), "territory_id", "total_due").where(
        (F.col("total_due") > min_due) & F.col("colour").isNotNull()
    )
    by_colour = lines.groupBy("territory_id", "colour").agg(F.sum("amount").alias("sales"))
    if round_first:
        by_colour = by_colour.withColumn("sales", F.round("sales", 0))
    spread = by_colour.groupBy("territory_id").agg(F.max("sales").alias("high"), F.min("sales").alias("low"))
    spread = spread.withColumn("gap", F.col("high") - F.col("low"))
    ranked = rank_within(spread, [], [F.col("gap").asc_nulls_last()], name="gap_rank")
    last = ranked.agg(F.max("gap_rank")).scalar()
    return ranked.where((F.col("gap_rank") == 1) | (F.col("gap_rank") == last)).select(
        "territory_id", whole("high").alias("highest"), whole("low").alias("lowest"),
        whole("gap").alias("difference"), "gap_rank",
    )


COLOR_SPREAD_EXTREMES_SQL = sales_sql("""
WITH {views},
bc AS (
  SELECT territory_id, p.colour, sum(amount) AS sales
  FROM order_lines l JOIN products p USING (product_id)
  WHERE total_due > 65000 AND p.colour IS NOT NULL
  GROUP BY 1, 2
),
s AS (SELECT territory_id, max(sales) AS high, min(sales) AS low, max(sales) - min(sales) AS gap FROM bc GROUP BY 1),
r AS (SELECT *, rank() OVER (ORDER BY gap ASC NULLS LAST) AS gap_rank FROM s)
SELECT territory_id, CAST(round(high, 0) AS BIGINT) AS highest, CAST(round(low, 0) AS BIGINT) AS lowest,
       CAST(round(gap, 0) AS BIGINT) AS difference, CAST(gap_rank AS INTEGER) AS gap_rank
FROM r WHERE gap_rank = 1 OR gap_rank = (SELECT max(gap_rank) FROM r)
""")


def peak_quarter_share(spark: SparkSession, tables_dir: str, k: int = 2, max_due: int = 45000,
                       max_lines: int = 5, per_line: bool = False) -> DataFrame:
    """For each product's k best quarters by sales (ties included), the largest line in orders
    below ``max_due`` as a percentage of the quarter's sales, where such a quarter has 1 to
    ``max_lines`` of those small lines.

    Sales, the small-line count and the largest small line come from one
    aggregate with conditional expressions; the ranking is cut before the
    small-line filter. ``per_line=True`` repeats each row once per small line."""
    sales = Sales(spark, tables_dir)
    lines = sales.order_lines("order_date", "total_due").where(F.col("product_id").isNotNull())
    small = F.col("total_due") < max_due
    quarterly = lines.groupBy(
        "product_id", F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter")
    ).agg(
        F.sum("amount").alias("sales"),
        F.count(F.when(small, F.lit(1))).alias("small_lines"),
        F.max(F.when(small, F.col("amount"))).alias("largest_small"),
    )
    best = top_k_per_group(quarterly, ["product_id"], [F.col("sales").desc_nulls_last()], k)
    shares = best.where(F.col("small_lines").between(1, max_lines)).withColumn(
        "share", truncated_percent("largest_small", "sales")
    )
    if per_line:
        shares = shares.withColumn("__rep", F.explode(F.sequence(F.lit(1), F.col("small_lines").cast("int")))).drop("__rep")
    products = sales.table("product").select("product_id", "name")
    return shares.join(products, "product_id", "inner").select("product_id", "name", "year", "quarter", "share")


def peak_quarter_share_sql(k: int = 2, max_due: int = 45000, max_lines: int = 5) -> str:
    return sales_sql(f"""
WITH {{views}},
q AS (
  SELECT product_id, CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
         sum(amount) AS sales, count(CASE WHEN total_due < {max_due} THEN 1 END) AS small_lines,
         max(CASE WHEN total_due < {max_due} THEN amount END) AS largest_small
  FROM order_lines WHERE product_id IS NOT NULL GROUP BY 1, 2, 3
),
b AS (SELECT * FROM q QUALIFY rank() OVER (PARTITION BY product_id ORDER BY sales DESC NULLS LAST) <= {k})
SELECT b.product_id, p.name, year, quarter,
       CASE WHEN sales <> 0 THEN CAST(
         CAST((CASE WHEN (largest_small < 0) <> (sales < 0) THEN -1 ELSE 1 END)
              * (CAST(abs(largest_small) * 100000000 AS HUGEINT) // CAST(abs(sales) * 10000 AS HUGEINT)) AS DECIMAL(38,0))
         / 100 AS DECIMAL(19,2)) END AS share
FROM b JOIN product p USING (product_id)
WHERE small_lines BETWEEN 1 AND {max_lines}
""")


PEAK_QUARTER_SHARE_SQL = peak_quarter_share_sql()


def _months(sales: Sales) -> DataFrame:
    return sales.orders().select(F.year("order_date").alias("year"), F.month("order_date").alias("month")).distinct()


def colors_sold_every_month(spark: SparkSession, tables_dir: str, min_customers: int = 4000) -> DataFrame:
    """Colours sold in every month that has any order, to more than ``min_customers`` customers.

    The universe of months comes from all order headers, with or without lines.
    Both distinct counts come from one aggregate, so the lines are read and
    shuffled once; each count is pre-reduced to distinct pairs in every task."""
    sales = Sales(spark, tables_dir)
    lines = _coloured_lines(sales, "customer_id", "order_date").where(F.col("colour").isNotNull())
    n_months = _months(sales).agg(F.count(F.lit(1))).scalar()
    per_colour = lines.groupBy(F.col("colour").alias("color")).agg(
        F.count_distinct("customer_id").alias("customer_count"),
        F.count_distinct(F.year("order_date"), F.month("order_date")).alias("month_count"),
    )
    return per_colour.where((F.col("customer_count") > min_customers) & (F.col("month_count") == n_months))


def colors_sold_every_month_sql(min_customers: int = 4000) -> str:
    return sales_sql(f"""
WITH {{views}},
cl AS (
  SELECT p.colour AS color, customer_id, year(order_date) AS y, month(order_date) AS m
  FROM order_lines l JOIN products p USING (product_id) WHERE p.colour IS NOT NULL
),
s AS (SELECT color, count(DISTINCT customer_id) AS customer_count, count(DISTINCT (y, m)) AS month_count FROM cl GROUP BY 1)
SELECT color, CAST(customer_count AS BIGINT) AS customer_count, CAST(month_count AS BIGINT) AS month_count
FROM s
WHERE customer_count > {min_customers}
  AND month_count = (SELECT count(*) FROM (SELECT DISTINCT year(order_date), month(order_date) FROM orders))
""")


COLORS_SOLD_EVERY_MONTH_SQL = colors_sold_every_month_sql()


def every_month_buyers(spark: SparkSession, tables_dir: str, min_customers: int = 4000) -> DataFrame:
    """One row per customer who bought a colour in every month that has any order, for colours
    with more than ``min_customers`` customers; the customer column is not output.

    One aggregate gives each (colour, customer) pair its month count; the
    per-colour customer counts are a second, small aggregate of those pairs."""
    sales = Sales(spark, tables_dir)
    lines = _coloured_lines(sales, "customer_id", "order_date").where(F.col("colour").isNotNull())
    n_months = _months(sales).agg(F.count(F.lit(1))).scalar()
    pairs = lines.groupBy(F.col("colour").alias("color"), "customer_id").agg(
        F.count_distinct(F.year("order_date"), F.month("order_date")).alias("months")
    )
    customers = pairs.groupBy("color").agg(F.count(F.lit(1)).alias("customer_count"))
    return (
        pairs.where(F.col("months") == n_months)
        .join(customers.where(F.col("customer_count") > min_customers), "color", "inner")
        .select("color", "customer_count")
    )


def every_month_buyers_sql(min_customers: int = 4000) -> str:
    return sales_sql(f"""
WITH {{views}},
cl AS (
  SELECT p.colour AS color, customer_id, year(order_date) AS y, month(order_date) AS m
  FROM order_lines l JOIN products p USING (product_id) WHERE p.colour IS NOT NULL
),
cc AS (SELECT color, count(DISTINCT customer_id) AS customer_count FROM cl GROUP BY 1),
pairs AS (SELECT color, customer_id, count(DISTINCT (y, m)) AS n FROM cl GROUP BY 1, 2)
SELECT color, CAST(customer_count AS BIGINT) AS customer_count
FROM pairs JOIN cc USING (color)
WHERE customer_count > {min_customers}
  AND n = (SELECT count(*) FROM (SELECT DISTINCT year(order_date), month(order_date) FROM orders))
""")


EVERY_MONTH_BUYERS_SQL = every_month_buyers_sql()


def products_sold_every_quarter(spark: SparkSession, tables_dir: str, min_customers: int = 2000) -> DataFrame:
    """Products sold in every calendar quarter that has any order, to more than
    ``min_customers`` distinct customers, with whole sales.

    Quarter coverage, distinct customers and sales come from one aggregate, so
    the lines are read and shuffled once."""
    sales = Sales(spark, tables_dir)
    lines = sales.order_lines("customer_id", "order_date").where(F.col("product_id").isNotNull())
    n_quarters = (
        sales.orders().select(F.year("order_date"), F.quarter("order_date")).distinct().agg(F.count(F.lit(1))).scalar()
    )
    stats = lines.groupBy("product_id").agg(
        F.count_distinct(F.year("order_date"), F.quarter("order_date")).alias("quarter_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("amount").alias("sales"),
    )
    return stats.where((F.col("quarter_count") == n_quarters) & (F.col("customer_count") > min_customers)).select(
        "product_id", "quarter_count", whole("sales").alias("sales")
    )


def products_sold_every_quarter_sql(min_customers: int = 2000) -> str:
    return sales_sql(f"""
WITH {{views}},
s AS (
  SELECT product_id, count(DISTINCT (year(order_date), quarter(order_date))) AS quarter_count,
         count(DISTINCT customer_id) AS customer_count, sum(amount) AS sales
  FROM order_lines WHERE product_id IS NOT NULL GROUP BY 1
)
SELECT product_id, CAST(quarter_count AS BIGINT) AS quarter_count, CAST(round(sales, 0) AS BIGINT) AS sales
FROM s
WHERE customer_count > {min_customers}
  AND quarter_count = (SELECT count(*) FROM (SELECT DISTINCT year(order_date), quarter(order_date) FROM orders))
""")


PRODUCTS_SOLD_EVERY_QUARTER_SQL = products_sold_every_quarter_sql()


def export_color_quarter_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quantity sold per product colour and calendar quarter (all years together), exported
    as a CSV file and as JSON documents; returns the rows read back from the CSV export."""
    from orderlens.sources.documents import export_colour_totals

    lines = _coloured_lines(Sales(spark, tables_dir), "order_date").where(F.col("colour").isNotNull())
    totals = lines.groupBy(F.col("colour").alias("color"), F.quarter("order_date").alias("quarter")).agg(
        F.sum("order_qty").alias("sold_quantity")
    )
    return export_colour_totals(spark, totals, out_dir)


EXPORT_COLOR_QUARTER_TOTALS_SQL = sales_sql("""
WITH {views}
SELECT p.colour AS color, CAST(quarter(order_date) AS INTEGER) AS quarter, CAST(sum(order_qty) AS BIGINT) AS sold_quantity
FROM order_lines l JOIN products p USING (product_id)
WHERE p.colour IS NOT NULL
GROUP BY 1, 2
""")
