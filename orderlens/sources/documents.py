"""Colour-total exports: a CSV file and JSON documents, and their typed readers.

The document export drifted over time: older documents carry the quarter as
``quarter_v1``, newer ones as ``quarter_v2``, and the hand-made JSON export
spells it ``Quater``. Readers declare every variant in the schema and reconcile
them in one projection, so no field is ever inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources.sinks import run_id, shared_root

# Header of the colour-totals CSV file, in column order.
CSV_HEADER = ["Color", "Quarter", "Sold Quantity"]
# Field names of the colour-totals JSON documents ("Quater" is spelled as in the export).
JSON_FIELDS = ["color", "Quater", "Sold Quantity"]

CSV_SCHEMA = T.StructType([
    T.StructField("Color", T.StringType()),
    T.StructField("Quarter", T.IntegerType()),
    T.StructField("Sold Quantity", T.LongType()),
])

JSON_SCHEMA = T.StructType([
    T.StructField("_id", T.StructType([T.StructField("$oid", T.StringType())])),
    T.StructField("color", T.StringType()),
    T.StructField("Quater", T.LongType()),
    T.StructField("Sold Quantity", T.LongType()),
])


def read_csv(spark: SparkSession, path: str, schema: T.StructType = CSV_SCHEMA) -> DataFrame:
    """Read a CSV file with a header row against a declared schema."""
    return spark.read.schema(schema).option("header", True).csv(path)


def read_documents(spark: SparkSession, path: str, schema: T.StructType = JSON_SCHEMA,
                   multi_line: bool = False) -> DataFrame:
    """Read JSON documents against a declared schema.

    ``multi_line=True`` reads files that each hold one JSON array; such a file
    cannot be split, so its parallelism is one task per file.
    """
    return spark.read.schema(schema).option("multiLine", multi_line).json(path)


def colour_totals_from_csv(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("Color").alias("color"), F.col("Quarter").cast("int").alias("quarter"),
        F.col("`Sold Quantity`").cast("bigint").alias("sold_quantity"),
    )


def colour_totals_from_documents(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("color"), F.col("Quater").cast("int").alias("quarter"),
        F.col("`Sold Quantity`").cast("bigint").alias("sold_quantity"),
    )


def documents_with_ids(df: DataFrame) -> DataFrame:
    """Export documents with their object id flattened to ``doc_id``."""
    return df.select(
        F.col("_id").getField("$oid").alias("doc_id"), F.col("color"),
        F.col("Quater").cast("int").alias("quarter"), F.col("`Sold Quantity`").cast("bigint").alias("sold_quantity"),
    )


def export_colour_totals(spark: SparkSession, totals: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write (color, quarter, sold_quantity) rows as one CSV file and as JSON documents.

    The rows number at most colours x 4 quarters, so each export is written as
    a single file, in a new folder for each run. Returns the rows read back
    from the CSV file.
    """
    base = (out_dir or f"{shared_root(spark)}/exports/colour_totals/run={run_id()}").rstrip("/")
    csv_rows = totals.select(
        F.col("color").alias("Color"), F.col("quarter").alias("Quarter"), F.col("sold_quantity").alias("Sold Quantity")
    )
    csv_rows.coalesce(1).write.mode("errorifexists").option("header", True).csv(f"{base}/csv")
    doc_rows = totals.select(
        F.col("color"), F.col("quarter").cast("bigint").alias("Quater"), F.col("sold_quantity").alias("Sold Quantity")
    )
    doc_rows.coalesce(1).write.mode("errorifexists").json(f"{base}/json")
    return colour_totals_from_csv(read_csv(spark, f"{base}/csv"))


def read_exported_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """The JSON half of an export made by :func:`export_colour_totals`, as typed rows."""
    return colour_totals_from_documents(read_documents(spark, f"{out_dir.rstrip('/')}/json"))
