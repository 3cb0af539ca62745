"""Small tables built by the tests, stored as Parquet under the declared schemas."""

from __future__ import annotations

from pyspark.sql import SparkSession

from orderlens.sources.tables import SCHEMAS, table_path


def write_tables(spark: SparkSession, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write each table's rows (dicts; missing columns are NULL) to ``folder`` and return it."""
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(table_path(folder, name))
    return folder
