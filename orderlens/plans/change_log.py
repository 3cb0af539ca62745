"""An audit trail of order-line changes: each change with the line's state before and after it."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.plans.model import Sales, sales_sql
from orderlens.sources.sinks import append_rows, shared_root

LOG_SCHEMA = (
    "change_seq bigint, sales_order_detail_id bigint, effect string, old_order_id bigint, new_order_id bigint, "
    "old_quantity int, new_quantity int, old_amount decimal(30,4), new_amount decimal(30,4)"
)


def line_history(order_detail: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per change: what it did to its line, and the line's order, quantity and amount
    before and after it (NULL while the line does not exist).

    A line starts as it stands in ``order_detail`` and takes its changes by ``change_seq``. The effect
    follows from whether the line existed before and after, whatever the change calls itself."""
    state = F.struct("sales_order_id", "order_qty", (F.col("unit_price") * F.col("order_qty")).alias("amount"))
    key = "sales_order_detail_id"
    changed = changes.dropDuplicates(["change_seq"]).select("change_seq", key, F.when(F.col("op") != "D", state).alias("new"))
    start = order_detail.join(changes.select(key), key, "left_semi").dropDuplicates([key]).select(
        F.lit(None).cast("bigint").alias("change_seq"), key, state.alias("new")
    )
    in_turn = Window.partitionBy(key).orderBy(F.col("change_seq").asc_nulls_first())
    steps = start.unionByName(changed).withColumn("old", F.lag("new").over(in_turn)).where(F.col("change_seq").isNotNull())
    before, after = F.col("old").isNotNull(), F.col("new").isNotNull()
    effect = F.when(before & after, "update").when(after, "insert").when(before, "delete").otherwise("none")
    return steps.select(
        "change_seq", key, effect.alias("effect"),
        F.col("old.sales_order_id").alias("old_order_id"), F.col("new.sales_order_id").alias("new_order_id"),
        F.col("old.order_qty").alias("old_quantity"), F.col("new.order_qty").alias("new_quantity"),
        F.col("old.amount").alias("old_amount"), F.col("new.amount").alias("new_amount"),
    )


def stored_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The changes logged so far; none before the first run."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(log_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def log_line_changes(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Append every change of the feed to the change log, unless it is logged already, and return the log.

    Without ``log_path``, each folder of tables has its own log under the shared root, which every run continues."""
    sales = Sales(spark, tables_dir)
    path = log_path or f"{shared_root(spark)}/logs/line_changes/{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"
    history = line_history(sales.table("order_detail"), sales.table("detail_change"))
    append_rows(history.join(stored_log(spark, path).select("change_seq"), "change_seq", "left_anti"), path)
    return stored_log(spark, path)


LOG_LINE_CHANGES_SQL = sales_sql("""
WITH s AS (
  SELECT DISTINCT change_seq, sales_order_detail_id, op <> 'D' AS present,
         CASE WHEN op <> 'D' THEN sales_order_id END AS order_id, CASE WHEN op <> 'D' THEN order_qty END AS quantity,
         CASE WHEN op <> 'D' THEN unit_price * order_qty END AS amount
  FROM detail_change
  UNION ALL
  SELECT DISTINCT NULL, sales_order_detail_id, true, sales_order_id, order_qty, unit_price * order_qty FROM order_detail
),
w AS (
  SELECT *, coalesce(lag(present) OVER v, false) AS was_present, lag(order_id) OVER v AS old_order_id,
         lag(quantity) OVER v AS old_quantity, lag(amount) OVER v AS old_amount
  FROM s WINDOW v AS (PARTITION BY sales_order_detail_id ORDER BY change_seq NULLS FIRST)
)
SELECT change_seq, sales_order_detail_id,
       CASE WHEN present AND was_present THEN 'update' WHEN present THEN 'insert' WHEN was_present THEN 'delete' ELSE 'none' END AS effect,
       old_order_id, order_id AS new_order_id, old_quantity, quantity AS new_quantity, old_amount, amount AS new_amount
FROM w WHERE change_seq IS NOT NULL
""")
