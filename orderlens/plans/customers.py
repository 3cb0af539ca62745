"""Customer lookups and segments: names, contacts and order-frequency labels.

Lookups that a database would answer one key at a time (a scalar or table
function per customer) are joins over the whole key set here, so one job
answers every customer at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import concat_text
from orderlens.plans.model import Sales, sales_sql


def _segment(order_count: Column) -> Column:
    """Order-frequency label: 0 No Order, 1 One Time, 2-5 Regular, 6-10 Often, more Loyal."""
    return (
        F.when(order_count == 0, "No Order")
        .when(order_count == 1, "One Time")
        .when(order_count.between(2, 5), "Regular")
        .when(order_count.between(6, 10), "Often")
        .when(order_count > 10, "Loyal")
    )


def _order_counts(sales: Sales) -> DataFrame:
    return sales.orders().groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))


def frequency_segments(spark: SparkSession, tables_dir: str, min_id: int = 25000,
                       include_inactive: bool = False) -> DataFrame:
    """Customers above ``min_id`` labelled by how many orders they placed.

    By default only customers with at least one order and a known person are
    listed; ``include_inactive=True`` lists every customer account above the id,
    with 0 orders labelled "No Order" and missing names left NULL."""
    sales = Sales(spark, tables_dir)
    customers = sales.table("customer_account").where(F.col("customer_id") > min_id).select(
        "customer_id", "person_id", "territory_id"
    )
    people = sales.persons("first_name", "last_name")
    how = "left" if include_inactive else "inner"
    out = customers.join(_order_counts(sales), "customer_id", how).join(people, "person_id", how)
    count = F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint")
    return out.select(
        "customer_id", "territory_id", "first_name", "last_name",
        count.alias("order_count"), _segment(count).alias("segment"),
    )


def frequency_segments_all(spark: SparkSession, tables_dir: str, min_id: int = 25000) -> DataFrame:
    """Every customer account above ``min_id`` labelled by order count, including customers
    without orders or without a person."""
    return frequency_segments(spark, tables_dir, min_id, include_inactive=True)


def _segments_sql(min_id: int, inactive: bool) -> str:
    join = "LEFT JOIN" if inactive else "JOIN"
    return sales_sql(f"""
WITH {{views}},
oc AS (SELECT customer_id, count(*) AS n FROM orders GROUP BY 1),
p AS (SELECT DISTINCT person_id, first_name, last_name FROM person),
c AS (
  SELECT ca.customer_id, ca.territory_id, p.first_name, p.last_name, CAST(coalesce(oc.n, 0) AS BIGINT) AS order_count
  FROM customer_account ca {join} oc USING (customer_id) {join} p ON p.person_id = ca.person_id
  WHERE ca.customer_id > {min_id}
)
SELECT customer_id, territory_id, first_name, last_name, order_count,
       CASE WHEN order_count = 0 THEN 'No Order' WHEN order_count = 1 THEN 'One Time'
            WHEN order_count <= 5 THEN 'Regular' WHEN order_count <= 10 THEN 'Often' ELSE 'Loyal' END AS segment
FROM c
""")


FREQUENCY_SEGMENTS_SQL = _segments_sql(25000, False)
FREQUENCY_SEGMENTS_ALL_SQL = _segments_sql(25000, True)


def customer_contacts(spark: SparkSession, tables_dir: str, lo: int = 25000, hi: int = 27000) -> DataFrame:
    """Name and e-mail addresses of customers with ``lo <= customer_id <= hi``, one row per
    address; a customer without a person or without addresses keeps one row of NULLs."""
    sales = Sales(spark, tables_dir)
    customers = sales.table("customer_account").where(F.col("customer_id").between(lo, hi)).select(
        "customer_id", "person_id"
    )
    people = sales.persons("first_name", "last_name", "email_addresses")
    return (
        customers.join(people, "person_id", "left")
        .select("customer_id", "first_name", "last_name", F.explode_outer("email_addresses").alias("email_address"))
        .orderBy("customer_id", "email_address")
    )


def _contacts_sql(lo: int, hi: int) -> str:
    return sales_sql(f"""
WITH p AS (SELECT DISTINCT ON (person_id) person_id, first_name, last_name, email_addresses FROM person),
c AS (
  SELECT ca.customer_id, p.first_name, p.last_name, p.email_addresses
  FROM customer_account ca LEFT JOIN p ON p.person_id = ca.person_id
  WHERE ca.customer_id BETWEEN {lo} AND {hi}
)
SELECT customer_id, first_name, last_name, unnest(email_addresses) AS email_address
FROM c WHERE len(email_addresses) > 0
UNION ALL
SELECT customer_id, first_name, last_name, NULL FROM c WHERE email_addresses IS NULL OR len(email_addresses) = 0
""")


CUSTOMER_CONTACTS_SQL = _contacts_sql(25000, 27000)


def customer_full_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's full name as "last first", exactly as stored; NULL when the customer
    has no person, names an unknown person, or a name part is NULL."""
    sales = Sales(spark, tables_dir)
    people = sales.persons("first_name", "last_name")
    return (
        sales.table("customer_account").select("customer_id", "person_id")
        .join(people, "person_id", "left")
        .select("customer_id", concat_text(F.col("last_name"), F.lit(" "), F.col("first_name")).alias("full_name"))
    )


CUSTOMER_FULL_NAME_SQL = sales_sql("""
WITH p AS (SELECT DISTINCT person_id, first_name, last_name FROM person)
SELECT ca.customer_id, p.last_name || ' ' || p.first_name AS full_name
FROM customer_account ca LEFT JOIN p ON p.person_id = ca.person_id
""")


def customer_name_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every distinct customer id named by an order, exactly one row with "first last";
    the empty string when the customer or its person is unknown, NULL when the person
    exists but a name part is NULL."""
    sales = Sales(spark, tables_dir)
    keys = sales.table("order_header").select("customer_id").distinct()
    customers = sales.table("customer_account").select("customer_id", "person_id")
    people = sales.persons("first_name", "last_name").withColumn("found", F.lit(True))
    joined = keys.join(customers, "customer_id", "left").join(people, "person_id", "left")
    name = F.when(F.col("found"), concat_text(F.col("first_name"), F.lit(" "), F.col("last_name"))).otherwise(F.lit(""))
    return joined.select("customer_id", name.alias("full_name"))


CUSTOMER_NAME_TABLE_SQL = sales_sql("""
WITH k AS (SELECT DISTINCT customer_id FROM order_header),
p AS (SELECT DISTINCT person_id, first_name, last_name FROM person)
SELECT k.customer_id,
       CASE WHEN p.person_id IS NULL THEN '' ELSE p.first_name || ' ' || p.last_name END AS full_name
FROM k LEFT JOIN customer_account ca USING (customer_id) LEFT JOIN p ON p.person_id = ca.person_id
""")
