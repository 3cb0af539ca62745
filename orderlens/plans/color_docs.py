"""Colour-total documents: ingest the document-store export and average it per colour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.model import sales_sql
from orderlens.sources.sinks import materialize, table_location
from orderlens.sources.tables import scan_table

CURATED_COLUMNS = ["doc_id", "color", "quarter", "year", "store_code", "sold_quantity"]


def flatten_documents(docs: DataFrame) -> DataFrame:
    """Flatten the document id and reconcile the two quarter fields: ``quarter_v1`` when set,
    else ``quarter_v2``. Colour and every other field are kept as stored."""
    return docs.select(
        F.col("doc_id.oid").alias("doc_id"), "color",
        F.coalesce("quarter_v1", "quarter_v2").alias("quarter"), "year", "store_code", "sold_quantity",
    )


def ingest_color_documents(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Read the colour-total documents with their declared schema, flatten and reconcile them,
    and store the typed table (one row per document)."""
    curated = flatten_documents(scan_table(spark, tables_dir, "color_doc"))
    return materialize(curated, out_path or table_location(spark, "color_documents"))


INGEST_COLOR_DOCUMENTS_SQL = sales_sql("""
SELECT doc_id.oid AS doc_id, color, coalesce(quarter_v1, quarter_v2) AS quarter, year, store_code, sold_quantity
FROM color_doc
""")


def average_quantity_by_color(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean quarterly sold quantity per colour, colours compared exactly as stored; documents
    without a colour form one NULL group."""
    docs = scan_table(spark, tables_dir, "color_doc")
    return docs.groupBy("color").agg(F.avg("sold_quantity").alias("avg_quantity"))


AVERAGE_QUANTITY_BY_COLOR_SQL = sales_sql("""
SELECT color, avg(sold_quantity) AS avg_quantity FROM color_doc GROUP BY color
""")
