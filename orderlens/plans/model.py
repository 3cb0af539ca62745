"""The sales model shared by every analysis: current orders, their lines, products and territories.

Raw order headers carry revisions and exact repeats, and raw lines carry exact
repeats and lines of unknown orders. Every report reads them through the three
views defined here, so all of them agree on what an order and a line are:

* current orders - per ``sales_order_id`` the header row with the latest ``modified_at``;
* distinct lines - one row per ``sales_order_detail_id``, with ``amount = unit_price * order_qty``;
* order lines    - distinct lines of current orders, carrying the order's columns.

Current orders come out of a window partitioned by ``sales_order_id``, and
lines are shuffled on ``sales_order_id`` before their repeats are dropped, so
the join of the two needs no further exchange: every report that joins lines to
orders and then groups by order runs on one hash partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.text import colour_key
from orderlens.sources.tables import scan_table, stored_bytes

# Orders and lines are sorted by order in one task for each so many bytes of their files.
TASK_BYTES = 8 << 20


def current_orders(order_header: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per order: the revision with the latest ``modified_at``.

    Rows equal in ``sales_order_id`` and ``modified_at`` are exact copies, so
    the choice is unique and exact repeats collapse into one row. ``tasks`` is how
    many tasks share the work; without it the session's settings decide.
    """
    if tasks:
        order_header = order_header.repartition(tasks, "sales_order_id")
    latest = Window.partitionBy("sales_order_id").orderBy(F.col("modified_at").desc())
    return (
        order_header.withColumn("__rev", F.row_number().over(latest))
        .where(F.col("__rev") == 1)
        .drop("__rev")
    )


def distinct_lines(order_detail: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per order line; rows equal in ``sales_order_detail_id`` are exact copies.

    The lines are clustered on ``sales_order_id`` first (a copy shares its
    order), so dropping repeats and the later join to orders share one shuffle if
    both have the same number of ``tasks``.
    """
    dealt = order_detail.repartition(tasks, "sales_order_id") if tasks else order_detail.repartition("sales_order_id")
    return dealt.dropDuplicates(["sales_order_id", "sales_order_detail_id"])


def with_amount(lines: DataFrame) -> DataFrame:
    """Adds the exact line amount ``unit_price * order_qty`` as ``decimal(30,4)``."""
    return lines.withColumn("amount", F.col("unit_price") * F.col("order_qty"))


def order_lines(orders: DataFrame, lines: DataFrame, order_cols: list[str]) -> DataFrame:
    """Distinct lines of known orders, with the listed order columns attached."""
    return lines.join(orders.select("sales_order_id", *order_cols), "sales_order_id", "inner")


def product_colours(product: DataFrame) -> DataFrame:
    """Products with the normalised colour key ``colour``."""
    return product.select("product_id", "name", "list_price", colour_key("color").alias("colour"))


@dataclass
class Sales:
    """Lazy access to the sales tables of one folder and to the shared views over them."""

    spark: SparkSession
    tables_dir: str

    def table(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.tables_dir, name)

    def order_tasks(self) -> int | None:
        """How many tasks share the orders and lines, so that a task's memory stays the same however large the
        tables are; None for small tables."""
        tasks = stored_bytes(self.spark, self.tables_dir, "order_header", "order_detail") // TASK_BYTES
        return max(tasks, self.spark.sparkContext.defaultParallelism) if tasks > 1 else None

    def orders(self) -> DataFrame:
        return current_orders(self.table("order_header"), self.order_tasks())

    def lines(self, products: DataFrame | None = None) -> DataFrame:
        """Distinct lines with their amount, or only those of some products.

        Copies of a line name the same product, so lines of other products go before
        repeats are dropped and never reach that shuffle."""
        detail = self.table("order_detail")
        if products is not None:
            detail = detail.join(products.select("product_id"), "product_id", "left_semi").select(detail.columns)
        return with_amount(distinct_lines(detail, self.order_tasks()))

    def order_lines(self, *order_cols: str) -> DataFrame:
        return order_lines(self.orders(), self.lines(), list(order_cols))

    def products(self) -> DataFrame:
        return product_colours(self.table("product"))

    def persons(self, *cols: str) -> DataFrame:
        """Person rows with exact repeats removed (rows equal in ``person_id`` are copies).

        Repeats are dropped after projecting ``cols``, so only the needed columns
        are read and shuffled."""
        wanted = ["person_id", *[c for c in cols if c != "person_id"]] if cols else self.table("person").columns
        return self.table("person").select(*wanted).dropDuplicates(["person_id"])


# Shared DuckDB definitions of the same views, used by the SQL statements that
# state what each report returns.
ORACLE_VIEWS_SQL = """
orders AS (
  SELECT * FROM order_header
  QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY modified_at DESC) = 1
),
lines AS (
  SELECT d.*, d.unit_price * d.order_qty AS amount
  FROM (SELECT DISTINCT * FROM order_detail) d
),
order_lines AS (
  SELECT l.*, o.customer_id, o.order_date, o.territory_id, o.ship_to_state_id,
         o.sales_person_id, o.total_due, o.status
  FROM lines l JOIN orders o USING (sales_order_id)
),
products AS (
  SELECT product_id, name, list_price, nullif(lower(trim(color)), '') AS colour FROM product
)
"""


def sales_sql(text: str) -> str:
    """A DuckDB statement over the raw tables with the shared views put in place of ``{views}``."""
    return text.replace("{views}", ORACLE_VIEWS_SQL.strip())
