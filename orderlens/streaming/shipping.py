"""Order shipping fees kept current while order-line changes arrive as a stream.

The stream keeps two tables of state, both filed in buckets of neighbouring ids: the order,
quantity and last applied change of each line, and the total quantity of each order. They begin with
the lines as they stood when the stream started. A micro-batch reads the buckets of the lines and orders
that it touches, adds the differences its changes make, and writes the new rows; newer rows replace older
ones when they are read. A change whose ``change_seq`` is not greater than the last one applied to its
line - a late or repeated change - has no effect. Fees are not stored: an order's value can be revised at any
time, so the rate is chosen when the fees are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.plans.fees import fees_of_quantities, latest_changes
from orderlens.plans.model import Sales, sales_sql
from orderlens.sources.sinks import cut_lineage
from orderlens.streaming.state import Epoch, read_epochs, run_available, stream_root, table_stream

LINE_STATE = T.StructType().add("sales_order_detail_id", "long").add("change_seq", "long").add("present", "boolean").add(
    "sales_order_id", "long").add("order_qty", "integer").add("bucket", "long")
# A total has no value when none of the order's lines has a quantity, so these are counted.
ORDER_STATE = T.StructType().add("sales_order_id", "long").add("quantity", "long").add("counted", "long").add("bucket", "long")
LINES_PER_BUCKET = 250_000
ORDERS_PER_BUCKET = 50_000


def _bucket(key: str, size: int) -> Column:
    return F.floor(F.col(key) / size).cast("bigint").alias("bucket")


def _in_buckets(state: DataFrame, touched: DataFrame) -> DataFrame:
    """The state rows of the touched buckets; their numbers go into the scan, which opens only their folders."""
    return state.where(F.col("bucket").isin([r.bucket for r in touched.select("bucket").distinct().collect()]))


def _newest_lines(state: DataFrame) -> DataFrame:
    newest = F.max(F.struct("change_seq", "present", "sales_order_id", "order_qty"))
    return state.groupBy("sales_order_detail_id").agg(newest.alias("old"))


def _newest_totals(state: DataFrame) -> DataFrame:
    newest = F.max(F.struct("epoch", "quantity", "counted"))
    return state.groupBy("sales_order_id").agg(newest.alias("t")).select("sales_order_id", "t.quantity", "t.counted")


def _totals(parts: DataFrame) -> DataFrame:
    totals = parts.groupBy("sales_order_id").agg(F.sum("quantity").alias("quantity"), F.sum("counted").alias("counted"))
    return totals.select("*", _bucket("sales_order_id", ORDERS_PER_BUCKET))


def _share(order: str, quantity: str, sign: int) -> list[Column]:
    """What a line adds to the totals of its order, or takes away from them."""
    return [F.col(order).alias("sales_order_id"), (sign * F.coalesce(quantity, F.lit(0))).cast("bigint").alias("quantity"),
            (sign * F.col(quantity).isNotNull().cast("bigint")).alias("counted")]


def _start(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Store the starting lines and totals once, as the stream's epoch -1."""
    start = Epoch(spark, root, -1)
    if start.done():
        return
    lines = Sales(spark, tables_dir).lines()
    state = lines.select("sales_order_detail_id", F.lit(None).cast("bigint").alias("change_seq"), F.lit(True).alias("present"),
                         "sales_order_id", "order_qty", _bucket("sales_order_detail_id", LINES_PER_BUCKET))
    start.write(state, f"{root}/lines", bucket="bucket")
    start.write(_totals(lines.select(*_share("sales_order_id", "order_qty", 1))), f"{root}/totals", bucket="bucket")
    start.commit()


def stream_shipping_fees(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                         state_dir: str | None = None, max_files_per_trigger: int | None = None,
                         threshold: int = 600) -> DataFrame:
    """Apply arriving line changes to the quantities of the orders each micro-batch touches; returns
    every order's current quantity and fee after everything available."""
    root = stream_root(spark, "shipping_fees", state_dir)
    lines_path, totals_path = f"{root}/lines", f"{root}/totals"
    _start(spark, tables_dir, root)

    def handle(batch: DataFrame, epoch: int) -> None:
        e = Epoch(batch.sparkSession, root, epoch)
        if e.done():
            return
        s = e.spark
        incoming = cut_lineage(latest_changes(batch).select(
            "sales_order_detail_id", "change_seq", (F.col("op") != "D").alias("present"), "sales_order_id", "order_qty",
            _bucket("sales_order_detail_id", LINES_PER_BUCKET)))
        lines = _in_buckets(read_epochs(s, root, lines_path, LINE_STATE, before=epoch), incoming)
        known = _newest_lines(lines.join(incoming.select("sales_order_detail_id"), "sales_order_detail_id", "left_semi"))
        effective = cut_lineage(incoming.join(known, "sales_order_detail_id", "left").where(
            F.col("old.change_seq").isNull() | (F.col("change_seq") > F.col("old.change_seq"))))
        # A line leaves the order it was in and joins the one the change names, often the same.
        left = effective.where("old.present").select(*_share("old.sales_order_id", "old.order_qty", -1))
        joined = effective.where("present").select(*_share("sales_order_id", "order_qty", 1))
        difference = cut_lineage(_totals(left.unionByName(joined)))
        totals = _in_buckets(read_epochs(s, root, totals_path, ORDER_STATE, before=epoch), difference)
        before = _newest_totals(totals.join(difference.select("sales_order_id"), "sales_order_id", "left_semi"))
        e.write(effective.drop("old"), lines_path, bucket="bucket")
        e.write(_totals(before.unionByName(difference.drop("bucket"))), totals_path, bucket="bucket")
        e.commit()

    run_available(table_stream(spark, tables_dir, "detail_change", source_dir, max_files_per_trigger), handle,
                  f"{root}/checkpoint")
    quantity = F.when(F.col("counted") > 0, F.col("quantity")).alias("total_quantity")
    totals = _newest_totals(read_epochs(spark, root, totals_path, ORDER_STATE)).select("sales_order_id", quantity)
    return fees_of_quantities(Sales(spark, tables_dir).orders(), totals, threshold)


# Fees over the lines after every change, for every current order.
STREAM_SHIPPING_FEES_SQL = sales_sql("""
WITH {views},
old AS (SELECT DISTINCT * FROM order_detail),
ch AS (
  SELECT * FROM (SELECT DISTINCT * FROM detail_change)
  QUALIFY row_number() OVER (PARTITION BY sales_order_detail_id ORDER BY change_seq DESC) = 1
),
new_lines AS (
  SELECT sales_order_id, order_qty FROM old WHERE sales_order_detail_id NOT IN (SELECT sales_order_detail_id FROM ch)
  UNION ALL
  SELECT sales_order_id, order_qty FROM ch WHERE op <> 'D'
),
q AS (SELECT sales_order_id, sum(order_qty) AS total_quantity FROM new_lines GROUP BY 1)
SELECT o.sales_order_id, CAST(q.total_quantity AS BIGINT) AS total_quantity,
       CAST(q.total_quantity * CASE WHEN o.total_due > 600 THEN 2 ELSE 4 END AS DECIMAL(19,4)) AS fee
FROM orders o LEFT JOIN q USING (sales_order_id)
""")
