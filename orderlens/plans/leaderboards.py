"""Tie-aware leaderboards over customers, salespeople, products and years.

Every ranking is computed on exact decimal sums, then rounded for display, so
two customers whose spend differs by a fraction of a cent never tie. Each
"keep the top k" is a filter directly on the ranking, which Spark plans as a
group-limited window: tasks forward only their local top k (plus ties) through
the shuffle, whatever the number of customers or products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import in_years
from orderlens.functions.money import money_text, whole
from orderlens.operators.ranking import rank_by_range, rank_within, top_k_on_all, top_k_per_group
from orderlens.operators.reshape import ordered_list, pivot
from orderlens.plans.model import Sales, sales_sql
from orderlens.sources.sinks import materialize, table_location


def _customer_year(sales: Sales) -> DataFrame:
    return (
        sales.orders()
        .groupBy(F.year("order_date").alias("year"), "customer_id")
        .agg(F.sum("total_due").alias("spend"), F.count(F.lit(1)).alias("order_count"))
    )


def _by_spend() -> list:
    return [F.col("spend").desc_nulls_last()]


def customer_year_spend(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Stores each customer's yearly spend, order count and rank within the year.

    This table is the shared base of the yearly leaderboards; it is written to
    ``out_path`` (by default the session's shared table folder), replacing the
    previous one, and returned as read back.
    """
    base = _customer_year(Sales(spark, tables_dir))
    # Every customer of a year is ranked, so the ranking is range-partitioned rather than
    # one window partition per year.
    ranked = rank_by_range(base, ["year"], "spend", name="spend_rank")
    out = ranked.select(
        "year", "customer_id", "spend", whole("spend").alias("whole_spend"), "order_count", "spend_rank"
    )
    return materialize(out, out_path or table_location(spark, "customer_year_spend"))


CUSTOMER_YEAR_SPEND_SQL = sales_sql("""
WITH {views},
cy AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, customer_id,
         sum(total_due) AS spend, count(*) AS order_count
  FROM orders GROUP BY 1, 2
)
SELECT year, customer_id, CAST(spend AS DECIMAL(29,4)) AS spend,
       CAST(round(spend, 0) AS BIGINT) AS whole_spend, CAST(order_count AS BIGINT) AS order_count,
       CAST(rank() OVER (PARTITION BY year ORDER BY spend DESC NULLS LAST) AS INTEGER) AS spend_rank
FROM cy
""")


def top_customers_by_year(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per year, the top-k customers by spend (ties included) as one string, and the sum
    of their individually rounded spend."""
    kept = top_k_per_group(_customer_year(Sales(spark, tables_dir)), ["year"], _by_spend(), k)
    return kept.groupBy("year").agg(
        F.sum(whole("spend")).alias("total_sales"),
        ordered_list(F.col("customer_id"), [F.col("spend").isNull(), -F.col("spend"), F.col("customer_id")])
        .alias("top_customers"),
    )


TOP_CUSTOMERS_BY_YEAR_SQL = sales_sql("""
WITH {views},
cy AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, customer_id, sum(total_due) AS spend
  FROM orders GROUP BY 1, 2
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY year ORDER BY spend DESC NULLS LAST) AS r FROM cy
)
SELECT year, CAST(sum(CAST(round(spend, 0) AS BIGINT)) AS BIGINT) AS total_sales,
       string_agg(CAST(customer_id AS VARCHAR), ', ' ORDER BY spend DESC NULLS LAST, customer_id) AS top_customers
FROM ranked WHERE r <= 3 GROUP BY year
""")


def top_customers_by_year_all(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per year, the top-k customers by spend as one string, next to the year's exact
    total spend over all customers."""
    base = _customer_year(Sales(spark, tables_dir))
    totals = base.groupBy("year").agg(F.sum("spend").cast("decimal(29,4)").alias("total_sales"))
    lists = top_k_per_group(base, ["year"], _by_spend(), k).groupBy("year").agg(
        ordered_list(F.col("customer_id"), [F.col("spend").isNull(), -F.col("spend"), F.col("customer_id")])
        .alias("top_customers")
    )
    return totals.join(lists, "year", "inner").select("year", "total_sales", "top_customers")


TOP_CUSTOMERS_BY_YEAR_ALL_SQL = sales_sql("""
WITH {views},
cy AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, customer_id, sum(total_due) AS spend
  FROM orders GROUP BY 1, 2
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY year ORDER BY spend DESC NULLS LAST) AS r FROM cy
)
SELECT year, CAST(sum(spend) AS DECIMAL(29,4)) AS total_sales,
       string_agg(CASE WHEN r <= 3 THEN CAST(customer_id AS VARCHAR) END, ', '
                  ORDER BY spend DESC NULLS LAST, customer_id) AS top_customers
FROM ranked GROUP BY year
""")


def top_customer_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest-spending customers of each year, ties included, with whole spend and order count.

    The ranking uses the exact spend, before rounding."""
    kept = top_k_per_group(_customer_year(Sales(spark, tables_dir)), ["year"], _by_spend(), 1)
    return kept.select("year", "customer_id", whole("spend").alias("total_sales"), "order_count")


TOP_CUSTOMER_PER_YEAR_SQL = sales_sql("""
WITH {views},
cy AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, customer_id, sum(total_due) AS spend,
         count(*) AS order_count
  FROM orders GROUP BY 1, 2
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY year ORDER BY spend DESC NULLS LAST) AS r FROM cy
)
SELECT year, customer_id, CAST(round(spend, 0) AS BIGINT) AS total_sales, CAST(order_count AS BIGINT) AS order_count
FROM ranked WHERE r = 1
""")


def _seller_orders(sales: Sales) -> tuple[DataFrame, DataFrame]:
    """Orders that have a salesperson, and the quantity of those among them with lines."""
    orders = sales.orders().where(F.col("sales_person_id").isNotNull()).select(
        "sales_order_id", "sales_person_id", "total_due"
    )
    qty = sales.lines().groupBy("sales_order_id").agg(F.sum("order_qty").alias("quantity"))
    with_lines = orders.join(qty, "sales_order_id", "inner")
    return orders, with_lines


def _lowest_values(orders: DataFrame, n: int, ties: str) -> DataFrame:
    """Per salesperson, the lowest order values as text, lowest first, then by order id."""
    valued = orders.where(F.col("total_due").isNotNull())
    # With unique positions the order id breaks ties; with ranks, ties with the n-th stay.
    order = [F.col("total_due").asc()] + ([F.col("sales_order_id").asc()] if ties == "row" else [])
    kept = top_k_per_group(valued, ["sales_person_id"], order, n, ties=ties)
    return kept.groupBy("sales_person_id").agg(
        ordered_list(money_text("total_due"), [F.col("total_due"), F.col("sales_order_id")]).alias("lowest_values")
    )


def largest_order_sellers(spark: SparkSession, tables_dir: str, k: int = 3, n: int = 3) -> DataFrame:
    """Salespeople who own one of the k largest orders by quantity, with their order count,
    smallest order quantity and n lowest order values (ties with the n-th included).

    Every branch derives from one frame of the salespeople's orders with their line
    quantity (NULL for an order without lines), so the order and line inputs are
    prepared once."""
    sales = Sales(spark, tables_dir)
    qty = sales.lines().groupBy("sales_order_id").agg(F.sum("order_qty").alias("quantity"))
    orders = (
        sales.orders().where(F.col("sales_person_id").isNotNull())
        .select("sales_order_id", "sales_person_id", "total_due")
        .join(qty, "sales_order_id", "left")
    )
    top = top_k_per_group(orders.where(F.col("quantity").isNotNull()), [], [F.col("quantity").desc()], k)
    owned = orders.join(top.select("sales_person_id").distinct(), "sales_person_id", "left_semi")
    stats = owned.groupBy("sales_person_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.min("quantity").alias("lowest_quantity")
    )
    values = _lowest_values(owned, n, "rank")
    return stats.join(values, "sales_person_id", "left").select(
        "sales_person_id", "order_count", "lowest_quantity", "lowest_values"
    )


LARGEST_ORDER_SELLERS_SQL = sales_sql("""
WITH {views},
so AS (SELECT sales_order_id, sales_person_id, total_due FROM orders WHERE sales_person_id IS NOT NULL),
qty AS (SELECT sales_order_id, sum(order_qty) AS quantity FROM lines GROUP BY 1),
wl AS (SELECT so.*, qty.quantity FROM so JOIN qty USING (sales_order_id)),
top AS (SELECT * FROM wl QUALIFY rank() OVER (ORDER BY quantity DESC NULLS LAST) <= 3),
sellers AS (SELECT DISTINCT sales_person_id FROM top),
cnt AS (SELECT sales_person_id, count(*) AS order_count FROM so WHERE sales_person_id IN (SELECT * FROM sellers) GROUP BY 1),
lq AS (SELECT sales_person_id, min(quantity) AS lowest_quantity FROM wl GROUP BY 1),
lv AS (
  SELECT sales_person_id,
         string_agg(CAST(CAST(round(total_due, 2) AS DECIMAL(19,2)) AS VARCHAR), ', ' ORDER BY total_due, sales_order_id) AS lowest_values
  FROM (SELECT * FROM so WHERE total_due IS NOT NULL
        QUALIFY rank() OVER (PARTITION BY sales_person_id ORDER BY total_due) <= 3)
  GROUP BY 1
)
SELECT cnt.sales_person_id, CAST(cnt.order_count AS BIGINT) AS order_count,
       CAST(lq.lowest_quantity AS BIGINT) AS lowest_quantity, lv.lowest_values
FROM cnt LEFT JOIN lq USING (sales_person_id) LEFT JOIN lv USING (sales_person_id)
""")


def seller_low_orders(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Every salesperson with order lines: count of such orders, smallest order quantity and
    at most n lowest order values (no ties beyond n)."""
    _, with_lines = _seller_orders(Sales(spark, tables_dir))
    stats = with_lines.groupBy("sales_person_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.min("quantity").alias("lowest_quantity")
    )
    values = _lowest_values(with_lines, n, "row")
    return stats.join(values, "sales_person_id", "left").select(
        "sales_person_id", "order_count", "lowest_quantity", "lowest_values"
    )


SELLER_LOW_ORDERS_SQL = sales_sql("""
WITH {views},
so AS (SELECT sales_order_id, sales_person_id, total_due FROM orders WHERE sales_person_id IS NOT NULL),
qty AS (SELECT sales_order_id, sum(order_qty) AS quantity FROM lines GROUP BY 1),
wl AS (SELECT so.*, qty.quantity FROM so JOIN qty USING (sales_order_id)),
st AS (SELECT sales_person_id, count(*) AS order_count, min(quantity) AS lowest_quantity FROM wl GROUP BY 1),
lv AS (
  SELECT sales_person_id,
         string_agg(CAST(CAST(round(total_due, 2) AS DECIMAL(19,2)) AS VARCHAR), ', ' ORDER BY total_due, sales_order_id) AS lowest_values
  FROM (SELECT * FROM wl WHERE total_due IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY sales_person_id ORDER BY total_due, sales_order_id) <= 3)
  GROUP BY 1
)
SELECT st.sales_person_id, CAST(order_count AS BIGINT) AS order_count,
       CAST(lowest_quantity AS BIGINT) AS lowest_quantity, lowest_values
FROM st LEFT JOIN lv USING (sales_person_id)
""")


def reach_revenue_products(spark: SparkSession, tables_dir: str, min_due: int = 1000, k: int = 10) -> DataFrame:
    """Products never sold in an order below ``min_due``, kept when ranked within k (with gaps)
    both by distinct ship-to states and by sales."""
    sales = Sales(spark, tables_dir)
    lines = sales.order_lines("ship_to_state_id", "total_due").where(F.col("product_id").isNotNull())
    # A product is dropped when any of its lines is in a small order; the flag comes from the
    # same aggregate as the metrics, so the lines are read and shuffled once.
    stats = (
        lines.groupBy("product_id")
        .agg(
            F.bool_or(F.col("total_due") < min_due).alias("in_small_order"),
            F.count_distinct("ship_to_state_id").alias("state_count"),
            F.sum("amount").alias("sales"),
        )
        .where(~F.coalesce(F.col("in_small_order"), F.lit(False)))
        .drop("in_small_order")
    )
    both = top_k_on_all(
        stats, ["product_id"], [],
        {"state_rank": F.col("state_count").desc_nulls_last(), "sales_rank": F.col("sales").desc_nulls_last()}, k,
    )
    return both.join(sales.table("product").select("product_id", "name"), "product_id", "inner").select(
        "product_id", "state_count", whole("sales").alias("sales"), "name", "state_rank", "sales_rank"
    )


REACH_REVENUE_PRODUCTS_SQL = sales_sql("""
WITH {views},
l AS (SELECT * FROM order_lines WHERE product_id IS NOT NULL),
st AS (
  SELECT product_id, count(DISTINCT ship_to_state_id) AS state_count, sum(amount) AS sales
  FROM l WHERE product_id NOT IN (SELECT product_id FROM l WHERE total_due < 1000)
  GROUP BY 1
),
r AS (
  SELECT *, rank() OVER (ORDER BY state_count DESC NULLS LAST) AS state_rank,
            rank() OVER (ORDER BY sales DESC NULLS LAST) AS sales_rank
  FROM st
)
SELECT r.product_id, CAST(state_count AS BIGINT) AS state_count, CAST(round(sales, 0) AS BIGINT) AS sales,
       p.name, CAST(state_rank AS INTEGER) AS state_rank, CAST(sales_rank AS INTEGER) AS sales_rank
FROM r JOIN product p USING (product_id)
WHERE state_rank <= 10 AND sales_rank <= 10
""")


def reach_revenue_products_dense(spark: SparkSession, tables_dir: str, min_due: int = 1000, k: int = 9) -> DataFrame:
    """Leaving out orders below ``min_due``, products within dense rank k both by distinct
    ship-to states and by sales."""
    sales = Sales(spark, tables_dir)
    lines = sales.order_lines("ship_to_state_id", "total_due").where(
        F.col("product_id").isNotNull() & (F.col("total_due") >= min_due)
    )
    stats = lines.groupBy("product_id").agg(
        F.count_distinct("ship_to_state_id").alias("state_count"), F.sum("amount").alias("sales")
    )
    both = top_k_on_all(
        stats, ["product_id"], [],
        {"state_rank": F.col("state_count").desc_nulls_last(), "sales_rank": F.col("sales").desc_nulls_last()},
        k, ties="dense",
    )
    return both.join(sales.table("product").select("product_id", "name"), "product_id", "inner").select(
        "product_id", "state_count", whole("sales").alias("sales"), "name"
    )


REACH_REVENUE_PRODUCTS_DENSE_SQL = sales_sql("""
WITH {views},
st AS (
  SELECT product_id, count(DISTINCT ship_to_state_id) AS state_count, sum(amount) AS sales
  FROM order_lines WHERE product_id IS NOT NULL AND total_due >= 1000
  GROUP BY 1
),
r AS (
  SELECT *, dense_rank() OVER (ORDER BY state_count DESC NULLS LAST) AS state_rank,
            dense_rank() OVER (ORDER BY sales DESC NULLS LAST) AS sales_rank
  FROM st
)
SELECT r.product_id, CAST(state_count AS BIGINT) AS state_count, CAST(round(sales, 0) AS BIGINT) AS sales, p.name
FROM r JOIN product p USING (product_id)
WHERE state_rank <= 9 AND sales_rank <= 9
""")


def reach_revenue_sellers(spark: SparkSession, tables_dir: str, min_due: int = 10, k: int = 5) -> DataFrame:
    """Per year, salespeople within rank k both by distinct ship-to states and by order value,
    leaving out anyone who ever had an order below ``min_due``."""
    orders = Sales(spark, tables_dir).orders().where(F.col("sales_person_id").isNotNull())
    tiny = orders.where(F.col("total_due") < min_due).select("sales_person_id")
    stats = (
        orders.join(tiny, "sales_person_id", "left_anti")
        .groupBy("sales_person_id", F.year("order_date").alias("year"))
        .agg(F.count_distinct("ship_to_state_id").alias("state_count"), F.sum("total_due").alias("value"))
    )
    both = top_k_on_all(
        stats, ["sales_person_id", "year"], ["year"],
        {"state_rank": F.col("state_count").desc_nulls_last(), "value_rank": F.col("value").desc_nulls_last()}, k,
    )
    return both.select(
        "sales_person_id", "year", "state_count", whole("value").alias("total_sales"), "state_rank", "value_rank"
    )


REACH_REVENUE_SELLERS_SQL = sales_sql("""
WITH {views},
so AS (SELECT * FROM orders WHERE sales_person_id IS NOT NULL),
st AS (
  SELECT sales_person_id, CAST(year(order_date) AS INTEGER) AS year,
         count(DISTINCT ship_to_state_id) AS state_count, sum(total_due) AS value
  FROM so WHERE sales_person_id NOT IN (SELECT sales_person_id FROM so WHERE total_due < 10)
  GROUP BY 1, 2
),
r AS (
  SELECT *, rank() OVER (PARTITION BY year ORDER BY state_count DESC NULLS LAST) AS state_rank,
            rank() OVER (PARTITION BY year ORDER BY value DESC NULLS LAST) AS value_rank
  FROM st
)
SELECT sales_person_id, year, CAST(state_count AS BIGINT) AS state_count, CAST(round(value, 0) AS BIGINT) AS total_sales,
       CAST(state_rank AS INTEGER) AS state_rank, CAST(value_rank AS INTEGER) AS value_rank
FROM r WHERE state_rank <= 5 AND value_rank <= 5
""")


def territory_year_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of each year within its territory by number of orders."""
    sales = Sales(spark, tables_dir)
    counts = (
        sales.orders()
        .groupBy("territory_id", F.year("order_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("order_count"))
        .join(sales.table("territory").select("territory_id", "name"), "territory_id", "inner")
    )
    ranked = rank_within(counts, ["territory_id"], [F.col("order_count").desc()], name="year_rank", ties="dense")
    return ranked.select("territory_id", "name", "year", "order_count", "year_rank")


TERRITORY_YEAR_RANK_SQL = sales_sql("""
WITH {views},
c AS (
  SELECT territory_id, t.name, CAST(year(order_date) AS INTEGER) AS year, count(*) AS order_count
  FROM orders JOIN territory t USING (territory_id) GROUP BY 1, 2, 3
)
SELECT territory_id, name, year, CAST(order_count AS BIGINT) AS order_count,
       CAST(dense_rank() OVER (PARTITION BY territory_id ORDER BY order_count DESC) AS INTEGER) AS year_rank
FROM c
""")


def sales_by_year_wide(spark: SparkSession, tables_dir: str, sellers: tuple[int, int] = (275, 278),
                       years: tuple[int, ...] = (2023, 2024), floor: int = 1500000) -> DataFrame:
    """Yearly sales of a range of salespeople, one row per salesperson and one whole-valued
    column per year; a cell exists only when the year's sales exceed ``floor``."""
    sales = Sales(spark, tables_dir)
    lo, hi = sellers
    spend = (
        sales.orders()
        .where(F.col("sales_person_id").between(lo, hi) & in_years("order_date", years))
        .groupBy("sales_person_id", F.year("order_date").alias("year"))
        .agg(F.sum("total_due").alias("spend"))
        .where(F.col("spend") > floor)
    )
    wide = pivot(spend, ["sales_person_id"], "year", list(years), F.first(whole("spend")))
    for y in years:
        wide = wide.withColumnRenamed(str(y), f"sales_{y}")
    people = sales.persons("first_name", "last_name").withColumnRenamed("person_id", "sales_person_id")
    return wide.join(people, "sales_person_id", "inner").select(
        "sales_person_id", "first_name", "last_name", *[f"sales_{y}" for y in years]
    )


SALES_BY_YEAR_WIDE_SQL = sales_sql("""
WITH {views},
s AS (
  SELECT sales_person_id, year(order_date) AS year, sum(total_due) AS spend
  FROM orders WHERE sales_person_id BETWEEN 275 AND 278 AND year(order_date) IN (2023, 2024)
  GROUP BY 1, 2 HAVING sum(total_due) > 1500000
),
w AS (
  SELECT sales_person_id,
         max(CASE WHEN year = 2023 THEN CAST(round(spend, 0) AS BIGINT) END) AS sales_2023,
         max(CASE WHEN year = 2024 THEN CAST(round(spend, 0) AS BIGINT) END) AS sales_2024
  FROM s GROUP BY 1
),
p AS (SELECT DISTINCT person_id, first_name, last_name FROM person)
SELECT w.sales_person_id, p.first_name, p.last_name, w.sales_2023, w.sales_2024
FROM w JOIN p ON p.person_id = w.sales_person_id
""")


def sales_by_seller_wide(spark: SparkSession, tables_dir: str, sellers: tuple[int, int] = (275, 278),
                         years: tuple[int, ...] = (2023, 2024), floor: int = 1500000) -> DataFrame:
    """Yearly sales of a range of salespeople, one row per year and one text column per
    salesperson labelled "id first last"; a cell holds the whole sales when they exceed
    ``floor`` and a single space otherwise, and a year without any such cell has no row.
    A missing first name is left out of the label.

    The columns are the persons of the id range, so the pivot values are collected
    from at most ``hi - lo + 1`` rows and no discovery job runs over the orders."""
    sales = Sales(spark, tables_dir)
    lo, hi = sellers
    people = (
        sales.persons("first_name", "last_name").where(F.col("person_id").between(lo, hi))
        .select(
            F.col("person_id").alias("sales_person_id"),
            F.concat_ws(" ", F.col("person_id").cast("string"), "first_name", "last_name").alias("label"),
        )
    )
    labels = sorted(r["label"] for r in people.collect())
    cells = (
        sales.orders()
        .where(F.col("sales_person_id").between(lo, hi) & in_years("order_date", years))
        .groupBy("sales_person_id", F.year("order_date").alias("year"))
        .agg(F.sum("total_due").alias("spend"))
        .where(F.col("spend") > floor)
        .join(people, "sales_person_id", "inner")
    )
    wide = pivot(cells, ["year"], "label", labels, F.max(whole("spend").cast("string")))
    # Quoted, since a name may hold a dot or a backtick.
    quoted = {label: "`" + label.replace("`", "``") + "`" for label in labels}
    return wide.select("year", *[F.coalesce(F.col(q), F.lit(" ")).alias(label) for label, q in quoted.items()])


_SELLER_CELLS_SQL = """
  SELECT CAST(year(o.order_date) AS INTEGER) AS year, p.label,
         CASE WHEN sum(o.total_due) > 1500000 THEN CAST(CAST(round(sum(o.total_due), 0) AS BIGINT) AS VARCHAR) END AS cell
  FROM (SELECT * FROM order_header
        QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY modified_at DESC) = 1) o
  JOIN (SELECT DISTINCT person_id, concat_ws(' ', CAST(person_id AS VARCHAR), first_name, last_name) AS label
        FROM person WHERE person_id BETWEEN 275 AND 278) p ON p.person_id = o.sales_person_id
  WHERE year(o.order_date) IN (2023, 2024)
  GROUP BY 1, 2
"""

# The pivot's columns are every person of the range, also those without sales.
SALES_BY_SELLER_WIDE_SQL = f"""
SELECT year, COALESCE(COLUMNS(* EXCLUDE (year)), ' ') FROM (
  PIVOT (
    {_SELLER_CELLS_SQL}
    UNION ALL
    SELECT DISTINCT NULL, concat_ws(' ', CAST(person_id AS VARCHAR), first_name, last_name), NULL
    FROM person WHERE person_id BETWEEN 275 AND 278
  ) ON label USING max(cell) GROUP BY year
)
WHERE year IN (SELECT year FROM ({_SELLER_CELLS_SQL}) WHERE cell IS NOT NULL)
"""
