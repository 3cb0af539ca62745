"""What became of orders over time, for the accounts: their versions, how months were restated, and values their lines don't bear out.

Also exports orders with their lines as nested documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.plans.model import Sales, sales_sql
from orderlens.sources.documents import read_documents
from orderlens.sources.sinks import materialize, run_id, shared_root, table_location


def order_versions(order_header: DataFrame) -> DataFrame:
    """Every version of each order with the time it was valid: from ``modified_at`` until that of the next one.

    Orders are clustered before exact repeats are dropped, so both steps share one shuffle."""
    versions = order_header.repartition("sales_order_id").dropDuplicates(["sales_order_id", "modified_at"])
    in_time = Window.partitionBy("sales_order_id").orderBy("modified_at")
    return versions.withColumns({
        "version": F.row_number().over(in_time), "valid_from": F.col("modified_at"), "valid_to": F.lead("modified_at").over(in_time),
        "value_change": F.col("total_due") - F.lag("total_due").over(in_time)})


def build_order_history(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Every version of each order with its span of validity, stored as the order history table.

    A report as of a past moment reads the rows with ``valid_from <= moment`` and ``valid_to`` later or NULL:
    exactly one for each order known by then."""
    history = order_versions(Sales(spark, tables_dir).table("order_header")).select(
        "sales_order_id", "version", "valid_from", "valid_to", "customer_id", "order_date", "status", "territory_id",
        "sales_person_id", "total_due", "value_change")
    return materialize(history, out_path or table_location(spark, "order_history"))


ORDER_HISTORY_SQL = """
SELECT sales_order_id, CAST(row_number() OVER w AS INTEGER) AS version, modified_at AS valid_from, lead(modified_at) OVER w AS valid_to,
       customer_id, order_date, status, territory_id, sales_person_id, total_due, total_due - lag(total_due) OVER w AS value_change
FROM (SELECT DISTINCT * FROM order_header)
WINDOW w AS (PARTITION BY sales_order_id ORDER BY modified_at)
"""


def _month_number(ts: Column | str) -> Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def restate_month_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number and value of each month's orders as they were known at the end of that month and of every later
    one, with what each month brought.

    A version adds its value in the month it becomes known and takes it away in the month the next one replaces it.
    These steps are summed per pair of months before anything is laid out over time, so the work doesn't grow with
    the number of months that an order stays unchanged."""
    header = Sales(spark, tables_dir).table("order_header")
    last = header.agg(F.max(_month_number("modified_at"))).scalar()
    ordered = _month_number("order_date")
    value = F.col("total_due")
    step = lambda known, sign: F.struct(
        F.greatest(_month_number(known), ordered).alias("seen"), F.lit(sign).alias("orders"), (value if sign > 0 else -value).alias("value"),
        F.when(value.isNotNull(), sign).otherwise(0).alias("valued"))
    steps = F.array(step("valid_from", 1), F.when(F.col("valid_to").isNotNull(), step("valid_to", -1)))
    steps = order_versions(header).select(ordered.alias("ordered"), F.explode(F.array_compact(steps)).alias("s")).groupBy("ordered", "s.seen").agg(
        *[F.sum(f"s.{c}").alias(c) for c in ("orders", "value", "valued")])
    months = steps.groupBy("ordered").agg(F.max("seen")).where(F.col("ordered") <= last).select("ordered", F.explode(F.sequence("ordered", last)).alias("seen"))
    so_far = Window.partitionBy("ordered").orderBy("seen")
    known = months.join(steps, ["ordered", "seen"], "left").select("ordered", "seen", *[F.sum(c).over(so_far).alias(c) for c in ("orders", "value", "valued")])
    total = F.when(F.col("valued") > 0, F.coalesce("value", F.lit(0)).cast("decimal(29,4)"))
    known = known.withColumn("order_value", total).withColumn("value_change", F.col("order_value") - F.lag("order_value").over(so_far))
    return known.where("orders > 0").select(
        F.floor(F.col("ordered") / 12).cast("int").alias("order_year"), (F.col("ordered") % 12 + 1).alias("order_month"),
        (F.col("seen") - F.col("ordered")).alias("months_after"), F.col("orders").alias("order_count"), "order_value", "value_change")


RESTATED_MONTH_VALUES_SQL = """
WITH v AS (
  SELECT *, lead(modified_at) OVER (PARTITION BY sales_order_id ORDER BY modified_at) AS valid_to
  FROM (SELECT DISTINCT * FROM order_header)
),
m AS (
  SELECT unnest(generate_series((SELECT date_trunc('month', min(least(order_date, modified_at))) FROM v),
                                (SELECT date_trunc('month', max(modified_at)) FROM v), INTERVAL 1 MONTH)) AS seen
),
k AS (
  SELECT year(order_date) AS y, month(order_date) AS mo, (year(seen) - year(order_date)) * 12 + month(seen) - month(order_date) AS months_after,
         count(*) AS order_count, CAST(sum(total_due) AS DECIMAL(29,4)) AS order_value
  FROM m JOIN v ON modified_at < seen + INTERVAL 1 MONTH AND (valid_to IS NULL OR valid_to >= seen + INTERVAL 1 MONTH)
               AND date_trunc('month', order_date) <= seen
  GROUP BY ALL
)
SELECT CAST(k.y AS INTEGER) AS order_year, CAST(k.mo AS INTEGER) AS order_month, CAST(k.months_after AS INTEGER) AS months_after,
       k.order_count, k.order_value, k.order_value - p.order_value AS value_change
FROM k LEFT JOIN k p ON p.y = k.y AND p.mo = k.mo AND p.months_after = k.months_after - 1
"""


def reconcile_order_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders without a value, without lines or with an unpriced line, and orders worth less than their lines.

    A recorded value also holds tax and freight, so one above the lines' total is as it should be."""
    sales = Sales(spark, tables_dir)
    lines = sales.lines().groupBy("sales_order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("amount").alias("line_total"), F.bool_or(F.col("unit_price").isNull()).alias("unpriced"))
    findings = {
        "no_value": F.col("total_due").isNull(), "no_lines": F.col("line_count").isNull(), "unpriced_line": F.col("unpriced"),
        "value_below_lines": F.col("total_due") < F.col("line_total")}
    return sales.orders().join(lines, "sales_order_id", "left").select(
        "sales_order_id", "total_due", F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"), "line_total",
        F.array_compact(F.array(*[F.when(found, F.lit(name)) for name, found in findings.items()])).alias("findings"),
    ).where(F.size("findings") > 0)


RECONCILED_ORDER_VALUES_SQL = sales_sql("""
WITH {views},
l AS (SELECT sales_order_id, count(*) AS n, sum(amount) AS line_total, count(*) - count(unit_price) AS unpriced FROM lines GROUP BY 1),
f AS (
  SELECT o.sales_order_id, total_due, coalesce(n, 0) AS line_count, line_total, list_filter([
    CASE WHEN total_due IS NULL THEN 'no_value' END, CASE WHEN n IS NULL THEN 'no_lines' END,
    CASE WHEN unpriced > 0 THEN 'unpriced_line' END, CASE WHEN total_due < line_total THEN 'value_below_lines' END
  ], lambda x: x IS NOT NULL) AS findings
  FROM orders o LEFT JOIN l USING (sales_order_id)
)
SELECT * FROM f WHERE len(findings) > 0
""")


def export_order_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every order with its lines as one nested JSON document, for the document store; returns them read back.

    Lines are grouped on the partitioning that the join to their orders needs, and written by as many tasks. Fields
    without a value are left out of a document, and an order without lines has an empty list. The files are compressed,
    since documents repeat the names of fields and products on every line."""
    sales = Sales(spark, tables_dir)
    line = F.struct(F.col("sales_order_detail_id").alias("line_id"), "product_id", "name", "order_qty", "unit_price")
    named = sales.lines().join(sales.table("product").select("product_id", "name"), "product_id", "left")
    lines = named.groupBy("sales_order_id").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    territories = sales.table("territory").select("territory_id", F.col("name").alias("territory_name"))
    documents = sales.orders().join(territories, "territory_id", "left").join(lines, "sales_order_id", "left").select(
        "sales_order_id", "order_date", "status", "customer_id", "territory_name", "total_due", F.coalesce("lines", F.array()).alias("lines"))
    path = out_dir or f"{shared_root(spark)}/exports/order_documents/run={run_id()}"
    documents.write.mode("errorifexists").json(path, compression="gzip")
    return read_documents(spark, path, documents.schema)


ORDER_DOCUMENTS_SQL = sales_sql("""
WITH {views},
l AS (
  SELECT sales_order_id, list({'line_id': sales_order_detail_id, 'product_id': product_id, 'name': p.name, 'order_qty': order_qty,
                               'unit_price': unit_price} ORDER BY sales_order_detail_id) AS lines
  FROM lines LEFT JOIN product p USING (product_id) GROUP BY 1
)
SELECT o.sales_order_id, order_date, status, customer_id, t.name AS territory_name, total_due, coalesce(lines, []) AS lines
FROM orders o LEFT JOIN territory t USING (territory_id) LEFT JOIN l ON l.sales_order_id = o.sales_order_id
""")
