"""What assemblies need and cost through all levels of the bill of materials.

A purchased component is one that no current link names as an assembly. One unit of an assembly
needs, for every path of links down to a purchased component, the product of the quantities
along that path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.hierarchy import CycleError, between_cycles
from orderlens.plans.bom import current_links
from orderlens.plans.model import Sales, sales_sql
from orderlens.sources.sinks import cut_lineage


def unit_needs(links: DataFrame) -> DataFrame:
    """Rows (assembly_id, component_id, unit_measure_code, quantity): the purchased components in one
    unit of each assembly.

    The walk goes down one level per step and adds up all paths that meet in a component, so
    it holds one row per pair and measure, however many paths there are."""
    if not between_cycles(links, "product_assembly_id", "component_id").isEmpty():
        raise CycleError("the current links hold a cycle")
    edges = links.select(
        F.col("product_assembly_id").alias("within"), F.col("component_id").alias("part"), "unit_measure_code",
        F.col("per_assembly_qty").cast("double").alias("each"),
    )
    pair = ["assembly_id", "component_id", "unit_measure_code"]
    total = F.sum("quantity").alias("quantity")
    made = edges.select(F.col("within").alias("component_id")).distinct()
    level = cut_lineage(edges.select(
        F.col("within").alias("assembly_id"), F.col("part").alias("component_id"), "unit_measure_code", F.col("each").alias("quantity")
    ).groupBy(*pair).agg(total))
    purchased = level.join(made, "component_id", "left_anti").select(*pair, "quantity")
    while not level.isEmpty():
        below = level.drop("unit_measure_code").join(edges, F.col("component_id") == F.col("within")).select(
            "assembly_id", F.col("part").alias("component_id"), "unit_measure_code", (F.col("quantity") * F.col("each")).alias("quantity")
        )
        level = cut_lineage(below.groupBy(*pair).agg(total))
        purchased = purchased.unionByName(level.join(made, "component_id", "left_anti").select(*pair, "quantity"))
    return purchased.groupBy(*pair).agg(total)


_NEEDS_SQL = """
links AS (SELECT * FROM bom_edge WHERE end_date IS NULL AND product_assembly_id IS NOT NULL),
paths AS (
  SELECT product_assembly_id AS assembly_id, component_id, unit_measure_code, CAST(per_assembly_qty AS DOUBLE) AS quantity FROM links
  UNION ALL
  SELECT p.assembly_id, l.component_id, l.unit_measure_code, p.quantity * l.per_assembly_qty
  FROM paths p JOIN links l ON l.product_assembly_id = p.component_id
),
needs AS (SELECT * FROM paths WHERE component_id NOT IN (SELECT product_assembly_id FROM links))
"""


def roll_up_assembly_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each assembly's material cost from its purchased components, beside the standard cost on record.
    The cost is NULL where a purchased component, at any level, is no known product."""
    sales = Sales(spark, tables_dir)
    products = sales.table("product").select("product_id", "name", "standard_cost")
    needs = unit_needs(current_links(sales.table("bom_edge")))
    priced = needs.join(products.select(F.col("product_id").alias("component_id"), F.col("standard_cost").alias("cost")), "component_id", "left")
    costs = priced.groupBy("assembly_id").agg(
        F.when(~F.bool_or(F.col("cost").isNull()), F.sum(F.col("quantity") * F.col("cost").cast("double"))).alias("rolled_cost")
    )
    return costs.join(products, F.col("assembly_id") == F.col("product_id"), "left").select(
        "assembly_id", "name", "standard_cost", "rolled_cost"
    )


ROLL_UP_ASSEMBLY_COSTS_SQL = f"""
WITH RECURSIVE {_NEEDS_SQL},
c AS (
  SELECT assembly_id, CASE WHEN count(*) = count(p.product_id) THEN sum(quantity * CAST(standard_cost AS DOUBLE)) END AS rolled_cost
  FROM needs LEFT JOIN product p ON p.product_id = needs.component_id GROUP BY 1
)
SELECT c.assembly_id, p.name, p.standard_cost, c.rolled_cost FROM c LEFT JOIN product p ON p.product_id = c.assembly_id
"""


def plan_component_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each purchased component the products sold in each quarter needed.

    Sold units are added up per product and quarter before they meet the bill of materials."""
    sales = Sales(spark, tables_dir)
    sold = sales.order_lines("order_date").groupBy(
        F.col("product_id").alias("assembly_id"), F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter")
    ).agg(F.sum("order_qty").alias("units"))
    demand = sold.join(unit_needs(current_links(sales.table("bom_edge"))), "assembly_id").groupBy(
        "component_id", "unit_measure_code", "year", "quarter"
    ).agg(F.sum(F.col("units") * F.col("quantity")).alias("quantity"))
    names = sales.table("product").select(F.col("product_id").alias("component_id"), "name")
    return demand.join(names, "component_id", "left").select(
        "component_id", "unit_measure_code", "year", "quarter", "name", "quantity"
    )


PLAN_COMPONENT_DEMAND_SQL = sales_sql("WITH RECURSIVE {views}," + _NEEDS_SQL + """,
sold AS (
  SELECT product_id, CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter, sum(order_qty) AS units
  FROM order_lines GROUP BY ALL
),
unit AS (SELECT assembly_id, component_id, unit_measure_code, sum(quantity) AS quantity FROM needs GROUP BY ALL)
SELECT u.component_id, u.unit_measure_code, s.year, s.quarter, p.name, sum(s.units * u.quantity) AS quantity
FROM sold s JOIN unit u ON u.assembly_id = s.product_id LEFT JOIN product p ON p.product_id = u.component_id
GROUP BY ALL
""")


def compare_bom_dates(spark: SparkSession, tables_dir: str, old: dt.date = dt.date(2020, 7, 1), new: dt.date = dt.date(2021, 7, 1)) -> DataFrame:
    """Direct links of each assembly that were added, dropped or changed in quantity between the starts of two
    days, with the effect on material cost. The cost is NULL where the component is no known product."""
    sales = Sales(spark, tables_dir)

    def quantity(day: dt.date):
        moment = F.lit(dt.datetime(day.year, day.month, day.day)).cast("timestamp_ntz")
        in_force = (F.col("start_date") <= moment) & (F.col("end_date").isNull() | (F.col("end_date") > moment))
        return F.sum(F.when(in_force, F.col("per_assembly_qty")))

    links = sales.table("bom_edge").where("product_assembly_id is not null").groupBy(
        F.col("product_assembly_id").alias("assembly_id"), "component_id", "unit_measure_code"
    ).agg(quantity(old).alias("old_quantity"), quantity(new).alias("new_quantity"))
    change = F.when(F.col("old_quantity").isNull(), "added").when(F.col("new_quantity").isNull(), "dropped").otherwise("changed")
    more = F.coalesce("new_quantity", F.lit(0).cast("decimal(18,2)")) - F.coalesce("old_quantity", F.lit(0).cast("decimal(18,2)"))
    costs = sales.table("product").select(F.col("product_id").alias("component_id"), "standard_cost")
    return links.where("not old_quantity <=> new_quantity").join(costs, "component_id", "left").select(
        "assembly_id", "component_id", "unit_measure_code", change.alias("change"), "old_quantity", "new_quantity",
        (more * F.col("standard_cost")).cast("decimal(38,6)").alias("cost_change"))


BOM_DATES_COMPARED_SQL = """
WITH o AS (
  SELECT product_assembly_id, component_id, unit_measure_code, sum(per_assembly_qty) AS q FROM bom_edge
  WHERE product_assembly_id IS NOT NULL AND start_date <= '2020-07-01' AND (end_date IS NULL OR end_date > '2020-07-01') GROUP BY ALL
),
n AS (
  SELECT product_assembly_id, component_id, unit_measure_code, sum(per_assembly_qty) AS q FROM bom_edge
  WHERE product_assembly_id IS NOT NULL AND start_date <= '2021-07-01' AND (end_date IS NULL OR end_date > '2021-07-01') GROUP BY ALL
)
SELECT product_assembly_id AS assembly_id, component_id, unit_measure_code,
       CASE WHEN o.q IS NULL THEN 'added' WHEN n.q IS NULL THEN 'dropped' ELSE 'changed' END AS change, o.q AS old_quantity, n.q AS new_quantity,
       (coalesce(n.q, 0) - coalesce(o.q, 0)) * p.standard_cost AS cost_change
FROM o FULL JOIN n USING (product_assembly_id, component_id, unit_measure_code) LEFT JOIN product p ON p.product_id = component_id
WHERE o.q IS DISTINCT FROM n.q
"""
