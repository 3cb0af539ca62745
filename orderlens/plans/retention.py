"""Customer retention: cohorts by first order, and customers who stopped ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.ranking import partition_aggregate
from orderlens.plans.model import Sales, sales_sql


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For the customers who first ordered in the same quarter, how many order again in each
    later quarter, and what they spend.

    Orders are reduced to one row per customer and quarter first, so a customer with very many
    orders weighs no more than any other afterwards."""
    quarter = F.year("order_date") * 4 + F.quarter("order_date") - 1
    quarters = Sales(spark, tables_dir).orders().groupBy("customer_id", quarter.alias("ordered")).agg(
        F.sum("total_due").alias("spend")
    )
    since_first = partition_aggregate(quarters, ["customer_id"], {"cohort": F.min("ordered")}).withColumn(
        "quarters_since", F.col("ordered") - F.col("cohort")
    )
    active = since_first.groupBy("cohort", "quarters_since").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("spend").cast("decimal(29,4)").alias("spend")
    )
    # Every customer of a cohort is active in its first quarter.
    first_quarter = F.max(F.when(F.col("quarters_since") == 0, F.col("active_customers")))
    return partition_aggregate(active, ["cohort"], {"cohort_size": first_quarter}).select(
        F.floor(F.col("cohort") / 4).cast("int").alias("cohort_year"), (F.col("cohort") % 4 + 1).alias("cohort_quarter"),
        "quarters_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "spend",
    )


CUSTOMER_COHORT_RETENTION_SQL = sales_sql("""
WITH {views},
q AS (SELECT customer_id, year(order_date) * 4 + quarter(order_date) - 1 AS ordered, total_due FROM orders),
f AS (SELECT customer_id, min(ordered) AS cohort FROM q GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT CAST(cohort // 4 AS INTEGER) AS cohort_year, CAST(cohort % 4 + 1 AS INTEGER) AS cohort_quarter,
       CAST(ordered - cohort AS INTEGER) AS quarters_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention,
       CAST(sum(total_due) AS DECIMAL(29,4)) AS spend
FROM q JOIN f USING (customer_id) JOIN s USING (cohort)
GROUP BY cohort, ordered, cohort_size
""")


def lapsed_customers(spark: SparkSession, tables_dir: str, days: int = 365) -> DataFrame:
    """Customers whose last order is at least ``days`` older than the latest order of all, with their
    past spend and, where the customer names a known person, contact details for a win-back mailing."""
    sales = Sales(spark, tables_dir)
    customers = sales.orders().groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.count(F.lit(1)).alias("order_count"),
        F.sum("total_due").alias("spend"),
    )
    latest = customers.agg(F.max("last_order_date")).scalar()
    lapsed = customers.where(F.col("last_order_date") <= latest - F.make_dt_interval(F.lit(days)))
    accounts = sales.table("customer_account").select("customer_id", "person_id")
    people = sales.persons("first_name", "last_name", "email_addresses")
    return lapsed.join(accounts, "customer_id", "left").join(people, "person_id", "left").select(
        *customers.columns, "first_name", "last_name", "email_addresses"
    )


LAPSED_CUSTOMERS_SQL = sales_sql("""
WITH {views},
c AS (
  SELECT customer_id, max(order_date) AS last_order_date, count(*) AS order_count, CAST(sum(total_due) AS DECIMAL(29,4)) AS spend
  FROM orders GROUP BY 1
),
p AS (SELECT DISTINCT ON (person_id) person_id, first_name, last_name, email_addresses FROM person)
SELECT c.*, p.first_name, p.last_name, p.email_addresses
FROM c LEFT JOIN customer_account a USING (customer_id) LEFT JOIN p ON p.person_id = a.person_id
WHERE last_order_date <= (SELECT max(order_date) FROM orders) - INTERVAL 365 DAY
""")
