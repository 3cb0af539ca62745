"""Data-quality checks: column rules, duplicate keys and orphan references.

Parquet tables enforce no NOT NULL, length, key or reference constraint, so the
declared rules are queries that report every offending row instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.quality import check_columns, check_foreign_keys, check_primary_key
from orderlens.plans.model import Sales, sales_sql

# Person column rules, in the order their names are reported.
PERSON_RULES = ["first_name_null", "last_name_null", "first_name_too_long", "last_name_too_long", "bad_person_type"]
# Person types the person table declares.
PERSON_TYPES = ["IN", "SP", "SC"]
NAME_LIMIT = 26


def check_person_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons breaking the declared column rules: required names, a 26-character limit
    (Unicode characters as stored, blanks included) and a known person type."""
    people = Sales(spark, tables_dir).persons("first_name", "last_name", "person_type")
    rules = {
        "first_name_null": F.col("first_name").isNull(),
        "last_name_null": F.col("last_name").isNull(),
        "first_name_too_long": F.length("first_name") > NAME_LIMIT,
        "last_name_too_long": F.length("last_name") > NAME_LIMIT,
        "bad_person_type": ~F.coalesce(F.col("person_type").isin(PERSON_TYPES), F.lit(False)),
    }
    return check_columns(people, ["person_id"], [(name, rules[name]) for name in PERSON_RULES], name="failed")


CHECK_PERSON_COLUMNS_SQL = sales_sql("""
WITH p AS (SELECT DISTINCT ON (person_id) * FROM person),
c AS (
  SELECT person_id, list_filter([
    CASE WHEN first_name IS NULL THEN 'first_name_null' END,
    CASE WHEN last_name IS NULL THEN 'last_name_null' END,
    CASE WHEN length(first_name) > 26 THEN 'first_name_too_long' END,
    CASE WHEN length(last_name) > 26 THEN 'last_name_too_long' END,
    CASE WHEN person_type IS NULL OR person_type NOT IN ('IN', 'SP', 'SC') THEN 'bad_person_type' END
  ], lambda x: x IS NOT NULL) AS failed
  FROM p
)
SELECT * FROM c WHERE len(failed) > 0
""")

# Tables whose first column should identify a row, with that column.
KEYED_TABLES = [
    ("order_header", "sales_order_id"),
    ("order_detail", "sales_order_detail_id"),
    ("person", "person_id"),
    ("detail_change", "change_seq"),
    ("enrollment_request", "request_id"),
]


def check_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values held by two or more rows, and NULL keys, per keyed table; every row counts."""
    sales = Sales(spark, tables_dir)
    out: DataFrame | None = None
    for table, key in KEYED_TABLES:
        found = check_primary_key(sales.table(table), key).select(
            F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key_value"), "row_count"
        )
        out = found if out is None else out.unionByName(found)
    assert out is not None
    return out


CHECK_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM {t} GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"
    for t, k in KEYED_TABLES
)

# Declared references: (child table, child key column, reference column, parent table, parent key).
REFERENCES = [
    ("order_detail", "sales_order_detail_id", "sales_order_id", "order_header", "sales_order_id"),
    ("order_detail", "sales_order_detail_id", "product_id", "product", "product_id"),
    ("bom_edge", "bill_of_materials_id", "product_assembly_id", "product", "product_id"),
    ("bom_edge", "bill_of_materials_id", "component_id", "product", "product_id"),
    ("order_header", "sales_order_id", "customer_id", "customer_account", "customer_id"),
    ("customer_account", "customer_id", "person_id", "person", "person_id"),
    ("enrollment_request", "request_id", "student_id", "person", "person_id"),
    ("enrollment_request", "request_id", "class_id", "course_class", "class_id"),
]


def check_orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose non-null reference names no parent row, for every declared relationship:
    relation (child.column), the child's first column and the missing value."""
    sales = Sales(spark, tables_dir)
    out: DataFrame | None = None
    for child, child_key, ref, parent, parent_key in REFERENCES:
        found = check_foreign_keys(sales.table(child), child_key, ref, sales.table(parent), parent_key).select(
            F.lit(f"{child}.{ref}").alias("relation"),
            F.col(child_key).cast("bigint").alias("child_key"),
            F.col(ref).cast("bigint").alias("ref_value"),
        )
        out = found if out is None else out.unionByName(found)
    assert out is not None
    return out


CHECK_ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{c}.{r}' AS relation, CAST({ck} AS BIGINT) AS child_key, CAST({r} AS BIGINT) AS ref_value "
    f"FROM {c} WHERE {r} IS NOT NULL AND {r} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)"
    for c, ck, r, p, pk in REFERENCES
)
