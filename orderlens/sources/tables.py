"""Declared schemas of the sales, manufacturing, campus and document tables, and the scan.

Every table is read with its declared schema rather than an inferred one, so a
drifted file fails loudly instead of silently changing a column type, and the
Parquet reader can prune columns and push filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "territory": _schema(
        ("territory_id", T.IntegerType()),
        ("name", T.StringType()),
        ("country_region_code", T.StringType()),
        ("group_name", T.StringType()),
    ),
    "product": _schema(
        ("product_id", T.LongType()),
        ("product_number", T.StringType()),
        ("name", T.StringType()),
        ("color", T.StringType()),
        ("list_price", MONEY),
        ("standard_cost", MONEY),
        ("make_flag", T.BooleanType()),
        ("sell_start_date", TS),
        ("sell_end_date", TS),
    ),
    "bom_edge": _schema(
        ("bill_of_materials_id", T.LongType()),
        ("product_assembly_id", T.LongType()),
        ("component_id", T.LongType()),
        ("per_assembly_qty", T.DecimalType(8, 2)),
        ("unit_measure_code", T.StringType()),
        ("start_date", TS),
        ("end_date", TS),
    ),
    "person": _schema(
        ("person_id", T.LongType()),
        ("person_type", T.StringType()),
        ("title", T.StringType()),
        ("first_name", T.StringType()),
        ("middle_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email_addresses", T.ArrayType(T.StringType())),
        ("date_of_birth", T.DateType()),
        ("modified_at", TS),
    ),
    "customer_account": _schema(
        ("customer_id", T.LongType()),
        ("person_id", T.LongType()),
        ("store_name", T.StringType()),
        ("territory_id", T.IntegerType()),
        ("account_number", T.StringType()),
        ("modified_at", TS),
    ),
    "order_header": _schema(
        ("sales_order_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("account_number", T.StringType()),
        ("order_date", TS),
        ("status", T.IntegerType()),
        ("territory_id", T.IntegerType()),
        ("ship_to_state_id", T.IntegerType()),
        ("sales_person_id", T.LongType()),
        ("total_due", MONEY),
        ("comment", T.StringType()),
        ("modified_at", TS),
    ),
    "order_detail": _schema(
        ("sales_order_detail_id", T.LongType()),
        ("sales_order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("order_qty", T.IntegerType()),
        ("unit_price", MONEY),
        ("carrier_tracking_number", T.StringType()),
        ("modified_at", TS),
    ),
    "detail_change": _schema(
        ("change_seq", T.LongType()),
        ("op", T.StringType()),
        ("sales_order_detail_id", T.LongType()),
        ("sales_order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("order_qty", T.IntegerType()),
        ("unit_price", MONEY),
        ("changed_at", TS),
    ),
    "order_fee": _schema(
        ("sales_order_id", T.LongType()),
        ("total_quantity", T.LongType()),
        ("fee", MONEY),
    ),
    "course_class": _schema(
        ("class_id", T.LongType()),
        ("course_code", T.StringType()),
        ("title", T.StringType()),
        ("department_id", T.IntegerType()),
        ("classroom_id", T.LongType()),
        ("building", T.StringType()),
        ("capacity", T.IntegerType()),
        ("semester", T.StringType()),
        ("status", T.StringType()),
    ),
    "student_fine": _schema(
        ("fine_id", T.LongType()),
        ("student_id", T.LongType()),
        ("amount", MONEY),
        ("reason", T.StringType()),
        ("issued_date", T.DateType()),
        ("paid_date", T.DateType()),
    ),
    "enrollment_request": _schema(
        ("request_id", T.LongType()),
        ("batch_id", T.LongType()),
        ("student_id", T.LongType()),
        ("class_id", T.LongType()),
        ("semester", T.StringType()),
        ("requested_at", TS),
    ),
    "color_doc": _schema(
        ("doc_id", T.StructType([T.StructField("oid", T.StringType(), True)])),
        ("color", T.StringType()),
        ("quarter_v1", T.LongType()),
        ("quarter_v2", T.LongType()),
        ("year", T.LongType()),
        ("store_code", T.StringType()),
        ("sold_quantity", T.LongType()),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a named table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stored_bytes(spark: SparkSession, tables_dir: str, *names: str) -> int:
    """The size of the files of some tables; a table that is not there counts as empty."""
    total = 0
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        total += files.getContentSummary(path).getLength() if files.exists(path) else 0
    return total
