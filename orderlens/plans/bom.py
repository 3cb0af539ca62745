"""Bill-of-materials explosion, dearest components per level, where-used and cycle checks.

Only current links count: rows with no end date that name an assembly. Top-level
assemblies (roots) are assemblies of current links that are not themselves a
component of any current link. Quantities are not multiplied down a path; each
row carries its own link's quantity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.hierarchy import between_cycles, expand_hierarchy, upward_closure
from orderlens.operators.ranking import top_k_per_group
from orderlens.sources.sinks import materialize, table_location
from orderlens.sources.tables import scan_table


def current_links(bom_edge: DataFrame) -> DataFrame:
    return bom_edge.where(F.col("end_date").isNull() & F.col("product_assembly_id").isNotNull())


def top_assemblies(links: DataFrame) -> DataFrame:
    assemblies = links.select(F.col("product_assembly_id").alias("root_id")).distinct()
    return assemblies.join(links.select(F.col("component_id").alias("root_id")), "root_id", "left_anti")


def _walk(links: DataFrame, merge: bool = False) -> DataFrame:
    return expand_hierarchy(
        links.select("bill_of_materials_id", "product_assembly_id", "component_id", "per_assembly_qty"),
        top_assemblies(links), "product_assembly_id", "component_id", merge,
    )


def explode_bom(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Every current component under every top-level assembly, one row per path, with its
    level and extended price, stored as the explosion table (replacing the previous one).

    A component missing from the product table loses its own row, but the walk
    continues below it."""
    links = current_links(scan_table(spark, tables_dir, "bom_edge"))
    products = scan_table(spark, tables_dir, "product").select(
        F.col("product_id").alias("component_id"), "name", "list_price"
    )
    paths = _walk(links).join(products, "component_id", "inner").select(
        "root_id", F.col("product_assembly_id").alias("assembly_id"), "component_id", "name", "list_price",
        "per_assembly_qty", (F.col("list_price") * F.col("per_assembly_qty")).alias("subtotal"),
        F.col("level").cast("int").alias("level"),
    )
    return materialize(paths, out_path or table_location(spark, "bom_explosion"))


# The explosion stated as a recursive query over the current links.
_BOM_PATHS_SQL = """
WITH RECURSIVE links AS (
  SELECT * FROM bom_edge WHERE end_date IS NULL AND product_assembly_id IS NOT NULL
),
roots AS (
  SELECT DISTINCT product_assembly_id AS root_id FROM links
  WHERE product_assembly_id NOT IN (SELECT component_id FROM links)
),
paths AS (
  SELECT r.root_id, l.product_assembly_id, l.component_id, l.per_assembly_qty, 0 AS level
  FROM roots r JOIN links l ON l.product_assembly_id = r.root_id
  UNION ALL
  SELECT p.root_id, l.product_assembly_id, l.component_id, l.per_assembly_qty, p.level + 1
  FROM paths p JOIN links l ON l.product_assembly_id = p.component_id
)"""

EXPLODE_BOM_SQL = _BOM_PATHS_SQL + """
SELECT p.root_id, p.product_assembly_id AS assembly_id, p.component_id, pr.name, pr.list_price, p.per_assembly_qty,
       CAST(pr.list_price * p.per_assembly_qty AS DECIMAL(28,6)) AS subtotal, CAST(p.level AS INTEGER) AS level
FROM paths p JOIN product pr ON pr.product_id = p.component_id
"""


def priciest_component_per_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each top-level assembly and level, the dearest components (ties included) among
    those with a positive price, one row per component however many paths reach it."""
    links = current_links(scan_table(spark, tables_dir, "bom_edge"))
    products = scan_table(spark, tables_dir, "product").select(
        F.col("product_id").alias("component_id"), "name", "list_price"
    )
    reached = (
        _walk(links, merge=True).select("root_id", F.col("level").cast("int").alias("level"), "component_id").distinct()
        .join(products, "component_id", "inner")
        .where(F.col("list_price") > 0)
    )
    return top_k_per_group(reached, ["root_id", "level"], [F.col("list_price").desc()], 1).select(
        "root_id", "level", "component_id", "name", "list_price"
    )


PRICIEST_COMPONENT_PER_LEVEL_SQL = _BOM_PATHS_SQL + """,
r AS (
  SELECT DISTINCT p.root_id, CAST(p.level AS INTEGER) AS level, p.component_id, pr.name, pr.list_price
  FROM paths p JOIN product pr ON pr.product_id = p.component_id WHERE pr.list_price > 0
)
SELECT * FROM r QUALIFY rank() OVER (PARTITION BY root_id, level ORDER BY list_price DESC) = 1
"""


def priciest_component_per_level_pruned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dearest reached links per top-level assembly and level, where the walk never passes
    through a link whose component is free (price 0) or unknown, dropping what lies only
    below it. Reports each link's assembly, component, quantity and price."""
    links = current_links(scan_table(spark, tables_dir, "bom_edge"))
    roots = top_assemblies(links)
    prices = scan_table(spark, tables_dir, "product").select(F.col("product_id").alias("component_id"), "list_price")
    priced = links.join(prices, "component_id", "inner").where(F.col("list_price") != 0)
    reached = expand_hierarchy(
        priced.select("bill_of_materials_id", "product_assembly_id", "component_id", "per_assembly_qty", "list_price"),
        roots, "product_assembly_id", "component_id", merge=True,
    )
    best = top_k_per_group(
        reached.select(
            "root_id", F.col("level").cast("int").alias("level"), F.col("product_assembly_id").alias("assembly_id"),
            "component_id", "per_assembly_qty", "list_price",
        ).distinct(),
        ["root_id", "level"], [F.col("list_price").desc()], 1,
    )
    return best.select("root_id", "level", "assembly_id", "component_id", "per_assembly_qty", "list_price")


PRICIEST_COMPONENT_PER_LEVEL_PRUNED_SQL = """
WITH RECURSIVE links AS (
  SELECT * FROM bom_edge WHERE end_date IS NULL AND product_assembly_id IS NOT NULL
),
roots AS (
  SELECT DISTINCT product_assembly_id AS root_id FROM links
  WHERE product_assembly_id NOT IN (SELECT component_id FROM links)
),
priced AS (
  SELECT l.*, p.list_price FROM links l JOIN product p ON p.product_id = l.component_id WHERE p.list_price <> 0
),
paths AS (
  SELECT r.root_id, l.product_assembly_id, l.component_id, l.per_assembly_qty, l.list_price, 0 AS level
  FROM roots r JOIN priced l ON l.product_assembly_id = r.root_id
  UNION ALL
  SELECT p.root_id, l.product_assembly_id, l.component_id, l.per_assembly_qty, l.list_price, p.level + 1
  FROM paths p JOIN priced l ON l.product_assembly_id = p.component_id
),
d AS (
  SELECT DISTINCT root_id, CAST(level AS INTEGER) AS level, product_assembly_id AS assembly_id, component_id,
         per_assembly_qty, list_price
  FROM paths
)
SELECT * FROM d QUALIFY rank() OVER (PARTITION BY root_id, level ORDER BY list_price DESC) = 1
"""


def bom_where_used(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every assembly that contains each component directly or through current links, with
    the number of links on the shortest such path."""
    links = current_links(scan_table(spark, tables_dir, "bom_edge"))
    return upward_closure(links, "product_assembly_id", "component_id").select(
        F.col("node").alias("component_id"), F.col("ancestor").alias("assembly_id"), F.col("depth").cast("int")
    )


BOM_WHERE_USED_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT product_assembly_id AS p, component_id AS c FROM bom_edge
  WHERE end_date IS NULL AND product_assembly_id IS NOT NULL
),
up(component_id, assembly_id, depth) AS (
  SELECT c, p, 1 FROM links
  UNION
  SELECT u.component_id, l.p, u.depth + 1 FROM up u JOIN links l ON l.c = u.assembly_id
  WHERE u.depth < (SELECT count(*) FROM links)
)
SELECT component_id, assembly_id, CAST(min(depth) AS INTEGER) AS depth FROM up GROUP BY 1, 2
"""


def bom_cycle_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current links that lie on a directed cycle of current links: a link from an assembly
    to a component is on a cycle when the assembly lies below the component (or is it).

    Only links that no removal of loose ends takes away are followed, none in sound data."""
    links = current_links(scan_table(spark, tables_dir, "bom_edge"))
    knots = between_cycles(links, "product_assembly_id", "component_id")
    below = upward_closure(knots, "product_assembly_id", "component_id").select(
        F.col("node").alias("product_assembly_id"), F.col("ancestor").alias("component_id")
    )
    self_loops = links.where(F.col("product_assembly_id") == F.col("component_id"))
    cyclic = links.join(below, ["product_assembly_id", "component_id"], "left_semi").unionByName(self_loops)
    return cyclic.select("bill_of_materials_id", "product_assembly_id", "component_id").distinct()


BOM_CYCLE_CHECK_SQL = """
WITH RECURSIVE links AS (
  SELECT * FROM bom_edge WHERE end_date IS NULL AND product_assembly_id IS NOT NULL
),
e AS (SELECT DISTINCT product_assembly_id AS p, component_id AS c FROM links),
down(a, d) AS (
  SELECT p, c FROM e
  UNION
  SELECT dn.a, e.c FROM down dn JOIN e ON e.p = dn.d
)
SELECT bill_of_materials_id, product_assembly_id, component_id FROM links l
WHERE l.product_assembly_id = l.component_id
   OR EXISTS (SELECT 1 FROM down WHERE down.a = l.component_id AND down.d = l.product_assembly_id)
"""
