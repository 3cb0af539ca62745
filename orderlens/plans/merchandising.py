"""Product reports for pricing, cross-selling and stock: deep discounts, products bought together, dead stock, stock
classes and reorder intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import to_day
from orderlens.operators.ranking import partition_aggregate, top_k_per_group
from orderlens.plans.model import Sales, sales_sql


def deep_discount_lines(spark: SparkSession, tables_dir: str, cut: int = 30) -> DataFrame:
    """Order lines sold at least ``cut`` percent below the best price of the same product in the same
    quarter, with the revenue given away.

    The best prices are aggregated and joined back, since one product can be on a tenth of all
    lines: a window would bring all of these to one task."""
    lines = Sales(spark, tables_dir).order_lines("order_date").where(F.col("product_id").isNotNull()).withColumns(
        {"year": F.year("order_date"), "quarter": F.quarter("order_date")}
    )
    period = ["product_id", "year", "quarter"]
    best = lines.groupBy(*period).agg(F.max("unit_price").alias("top_price"), F.count(F.lit(1)).alias("line_count"))
    cheap = F.col("unit_price") * 100 <= F.col("top_price") * (100 - cut)
    return lines.join(best.where(F.col("top_price") > 0), period).where(cheap).select(
        "sales_order_detail_id", "sales_order_id", *period, "unit_price", "top_price", "line_count",
        ((F.col("top_price") - F.col("unit_price")) * F.col("order_qty")).alias("lost_amount"),
    )


DEEP_DISCOUNT_LINES_SQL = sales_sql("""
WITH {views},
g AS (
  SELECT *, max(unit_price) OVER w AS top_price, count(*) OVER w AS line_count
  FROM order_lines WHERE product_id IS NOT NULL
  WINDOW w AS (PARTITION BY product_id, year(order_date), quarter(order_date))
)
SELECT sales_order_detail_id, sales_order_id, product_id, CAST(year(order_date) AS INTEGER) AS year,
       CAST(quarter(order_date) AS INTEGER) AS quarter, unit_price, top_price, line_count,
       CAST((top_price - unit_price) * order_qty AS DECIMAL(31,4)) AS lost_amount
FROM g WHERE top_price > 0 AND unit_price * 100 <= top_price * 70
""")


def products_bought_together(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each product, the ``k`` products that most often share an order with it, ties included, and the
    share of its orders that hold them.

    Pairs are formed within single orders, which hold few products, and counted in every task
    before the shuffle. Both directions of a pair have the same count, so each pair is formed and counted
    once. A product paired with itself counts the orders that hold it. No partner can be in more of them, so
    the product itself and its best partners are among its first ``k + 1`` counts, and only these are shuffled."""
    baskets = Sales(spark, tables_dir).order_lines().groupBy("sales_order_id").agg(F.collect_set("product_id").alias("products"))
    pairs = baskets.select(F.sort_array("products").alias("products")).select("products", F.posexplode("products").alias("at", "low")).select(
        "low", F.explode(F.slice("products", F.col("at") + 1, F.size("products"))).alias("high")
    )
    counted = pairs.groupBy("low", "high").agg(F.count(F.lit(1)).alias("together_count"))
    partner = F.when(F.col("product_id") == F.col("low"), F.col("high")).otherwise(F.col("low"))
    counts = counted.withColumn("product_id", F.explode(F.array_distinct(F.array("low", "high")))).select(
        "product_id", partner.alias("partner_id"), "together_count"
    )
    leading = top_k_per_group(counts, ["product_id"], [F.col("together_count").desc()], k + 1)
    itself = F.col("product_id") == F.col("partner_id")
    held = partition_aggregate(leading, ["product_id"], {"orders": F.max(F.when(itself, F.col("together_count")))})
    best = top_k_per_group(held.where(~itself), ["product_id"], [F.col("together_count").desc()], k, name="partner_rank")
    return best.select(
        "product_id", "partner_id", "together_count", (F.col("together_count") / F.col("orders")).alias("share"), "partner_rank"
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = sales_sql("""
WITH {views},
b AS (SELECT DISTINCT sales_order_id, product_id FROM order_lines WHERE product_id IS NOT NULL),
h AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
t AS (
  SELECT x.product_id, y.product_id AS partner_id, count(*) AS together_count
  FROM b x JOIN b y ON x.sales_order_id = y.sales_order_id AND x.product_id <> y.product_id GROUP BY 1, 2
)
SELECT t.product_id, partner_id, together_count, together_count / n AS share,
       CAST(rank() OVER (PARTITION BY t.product_id ORDER BY together_count DESC) AS INTEGER) AS partner_rank
FROM t JOIN h ON h.product_id = t.product_id
QUALIFY partner_rank <= 5
""")


def unsold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per territory and month with any order, the products on offer throughout that no order of the
    territory named, with the last time one did before.

    What was offered and what was sold become marks of one (territory, product, month), so one shuffle
    finds both the gaps and the sale before each of them."""
    sales = Sales(spark, tables_dir)
    orders = sales.orders()
    month_of = lambda date: F.date_trunc("month", date).cast("timestamp_ntz")
    months = orders.select(month_of("order_date").alias("start")).distinct()
    first, last = months.agg(F.min("start")).scalar(), months.agg(F.max("start")).scalar()
    one_month = F.expr("interval 1 month")
    product = sales.table("product").where("list_price > 0")
    # A product is offered from the first whole month after its start on.
    begin = month_of("sell_start_date")
    begin = F.greatest(F.when(begin == F.col("sell_start_date"), begin).otherwise(begin + one_month), first)
    final = F.least(F.coalesce(month_of("sell_end_date") - one_month, last), last)
    offered = product.where(begin <= final).select("product_id", F.explode(F.sequence(begin, final, one_month)).alias("start"))
    territories = sales.table("territory").agg(F.collect_list("territory_id")).scalar()
    offered = offered.join(months, "start", "left_semi").select(F.explode(territories).alias("territory_id"), "product_id", "start", F.lit(True).alias("offered"), F.lit(None).cast("timestamp_ntz").alias("sold"))
    named = sales.lines().where("product_id is not null").join(orders.where("territory_id is not null").select("sales_order_id", "territory_id", "order_date"), "sales_order_id")
    named = named.select("territory_id", "product_id", month_of("order_date").alias("start"), F.lit(False).alias("offered"), F.col("order_date").alias("sold"))
    marks = offered.unionByName(named).groupBy("territory_id", "product_id", "start").agg(F.bool_or("offered").alias("offered"), F.max("sold").alias("sold"))
    earlier = Window.partitionBy("territory_id", "product_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    unsold = marks.withColumn("last_sold", F.max("sold").over(earlier)).where("offered and sold is null")
    return unsold.join(product.select("product_id", "name", "list_price"), "product_id").select(
        "territory_id", F.year("start").alias("year"), F.month("start").alias("month"), "product_id", "name", "list_price", "last_sold")


UNSOLD_PRODUCTS_SQL = sales_sql("""
WITH {views},
m AS (SELECT DISTINCT date_trunc('month', order_date)::TIMESTAMP AS start FROM orders),
s AS (SELECT territory_id, product_id, date_trunc('month', order_date)::TIMESTAMP AS start, max(order_date) AS sold
      FROM order_lines WHERE product_id IS NOT NULL AND territory_id IS NOT NULL GROUP BY ALL),
o AS (
  SELECT t.territory_id, m.start, p.product_id, p.name, p.list_price
  FROM m, territory t, product p
  WHERE p.list_price > 0 AND p.sell_start_date <= m.start AND (p.sell_end_date IS NULL OR p.sell_end_date >= m.start + INTERVAL 1 MONTH)
),
g AS (SELECT o.* FROM o ANTI JOIN s USING (territory_id, product_id, start))
SELECT g.territory_id, CAST(year(g.start) AS INTEGER) AS year, CAST(month(g.start) AS INTEGER) AS month, g.product_id, g.name, g.list_price,
       max(s.sold) AS last_sold
FROM g LEFT JOIN s ON s.territory_id = g.territory_id AND s.product_id = g.product_id AND s.start < g.start
GROUP BY ALL
""")


def classify_products_abc(spark: SparkSession, tables_dir: str, top: int = 80, middle: int = 95) -> DataFrame:
    """Each year's products in classes by their part in revenue: A while dearer sellers make up less than ``top``
    percent of the year's revenue, B below ``middle`` percent, then C. Equal revenues share a class.

    Lines are summed per product and year first, so windows hold no more than the catalogue."""
    sold = Sales(spark, tables_dir).order_lines("order_date").where("product_id is not null").groupBy(
        F.year("order_date").alias("year"), "product_id").agg(F.sum("amount").cast("decimal(38,4)").alias("revenue")).where("revenue > 0")
    year = Window.partitionBy("year")
    by_revenue = year.orderBy(F.col("revenue").desc())
    upto = F.sum("revenue").over(by_revenue.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = sold.withColumns({"total": F.sum("revenue").over(year), "ahead": upto - F.sum("revenue").over(Window.partitionBy("year", "revenue"))})
    below = lambda percent: F.col("ahead") * 100 < F.col("total") * percent
    classed = ranked.withColumn("class", F.when(below(top), "A").when(below(middle), "B").otherwise("C"))
    years = Window.partitionBy("product_id").orderBy("year")
    previous = F.when(F.lag("year").over(years) == F.col("year") - 1, F.lag("class").over(years))
    return classed.select("year", "product_id", "revenue", (F.col("revenue").cast("double") / F.col("total").cast("double")).alias("share"),
                          "class", previous.alias("previous_class"))


PRODUCT_CLASSES_SQL = sales_sql("""
WITH {views},
r AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, product_id, sum(amount) AS revenue
  FROM order_lines WHERE product_id IS NOT NULL GROUP BY 1, 2 HAVING sum(amount) > 0
),
a AS (
  SELECT r.*, (SELECT sum(revenue) FROM r t WHERE t.year = r.year) AS total,
         coalesce((SELECT sum(revenue) FROM r d WHERE d.year = r.year AND d.revenue > r.revenue), 0) AS ahead
  FROM r
),
c AS (SELECT *, CASE WHEN ahead * 100 < total * 80 THEN 'A' WHEN ahead * 100 < total * 95 THEN 'B' ELSE 'C' END AS class FROM a)
SELECT c.year, c.product_id, c.revenue, CAST(c.revenue AS DOUBLE) / CAST(c.total AS DOUBLE) AS share, c.class, p.class AS previous_class
FROM c LEFT JOIN c p ON p.product_id = c.product_id AND p.year = c.year - 1
""")


def reorder_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product bought again by anybody, its buyers and the median number of days until the next purchase.

    Windows hold the days on which one customer bought one product, and the median is taken from counts of equal
    intervals, so a product on very many lines needs no more memory than there are days."""
    bought = Sales(spark, tables_dir).order_lines("customer_id", "order_date").where("product_id is not null").select(
        "customer_id", "product_id", to_day("order_date").alias("day")).distinct()
    purchases = Window.partitionBy("customer_id", "product_id").orderBy("day")
    waited = bought.select("product_id", F.row_number().over(purchases).alias("n"), F.date_diff("day", F.lag("day").over(purchases)).alias("days"))
    return waited.groupBy("product_id").agg(
        F.count_if(F.col("n") == 1).alias("buyers"), F.count_if(F.col("n") == 2).alias("repeat_buyers"),
        F.count("days").alias("interval_count"), F.median("days").alias("median_days")).where("interval_count > 0")


REORDER_INTERVALS_SQL = sales_sql("""
WITH {views},
b AS (SELECT DISTINCT customer_id, product_id, CAST(order_date AS DATE) AS day FROM order_lines WHERE product_id IS NOT NULL),
i AS (SELECT *, day - lag(day) OVER (PARTITION BY customer_id, product_id ORDER BY day) AS days FROM b)
SELECT product_id, count(DISTINCT customer_id) AS buyers, count(DISTINCT customer_id) FILTER (days IS NOT NULL) AS repeat_buyers,
       count(days) AS interval_count, CAST(median(days) AS DOUBLE) AS median_days
FROM i GROUP BY 1 HAVING count(days) > 0
""")
