"""Retention, merchandising, change log and material reports against SQL over the same tables."""

import datetime as dt
import re

import pytest

from orderlens.plans import change_log, materials, merchandising, retention
from tests.builders import write_tables
from tests.oracle import assert_same

CASES = [
    (retention.customer_cohort_retention, retention.CUSTOMER_COHORT_RETENTION_SQL),
    (retention.lapsed_customers, retention.LAPSED_CUSTOMERS_SQL),
    (merchandising.deep_discount_lines, merchandising.DEEP_DISCOUNT_LINES_SQL),
    (merchandising.products_bought_together, merchandising.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (merchandising.unsold_products, merchandising.UNSOLD_PRODUCTS_SQL),
    (change_log.log_line_changes, change_log.LOG_LINE_CHANGES_SQL),
    (materials.roll_up_assembly_costs, materials.ROLL_UP_ASSEMBLY_COSTS_SQL),
    (materials.plan_component_demand, materials.PLAN_COMPONENT_DEMAND_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, job, sql, scale):
    tables = f"{data_root}/{scale}"
    assert_same(job(spark, tables), sql, tables)


def test_changes_are_logged_once(spark, data_root, scratch):
    tables, log = f"{data_root}/odd", f"{scratch}/log"
    first = change_log.log_line_changes(spark, tables, log_path=log).count()
    assert first and change_log.log_line_changes(spark, tables, log_path=log).count() == first


def test_needs_add_up_over_shared_parts(spark):
    from orderlens.operators.hierarchy import CycleError

    # 1 holds two of 2 and one of 3; both hold 4, and 3 lists it twice.
    links = spark.createDataFrame([(1, 2, "EA", 2), (1, 3, "EA", 1), (2, 4, "OZ", 3), (3, 4, "OZ", 5), (3, 4, "OZ", 5)], "a long, b long, c string, d int")
    links = links.selectExpr("a product_assembly_id", "b component_id", "c unit_measure_code", "cast(d as decimal(8,2)) per_assembly_qty")
    assert sorted(map(tuple, materials.unit_needs(links).collect())) == [(1, 4, "OZ", 16.0), (2, 4, "OZ", 3.0), (3, 4, "OZ", 10.0)]
    assert materials.unit_needs(links.limit(0)).count() == 0
    with pytest.raises(CycleError):
        materials.unit_needs(links.unionByName(spark.sql("select 4L product_assembly_id, 1L component_id, 'EA' unit_measure_code, cast(1 as decimal(8,2)) per_assembly_qty")))


def test_only_the_best_partners_of_a_product_are_shuffled(spark, scratch):
    """A repeated line, a line without product and one of an unknown order; product 2 is in no order without product 1."""
    at = dt.datetime(2024, 1, 1)
    held = {1: [1, 2, 2, None], 2: [2, 1], 3: [3, 1], 9: [1, 4]}
    lines = [dict(sales_order_id=order, product_id=product, order_qty=1, modified_at=at) for order, products in held.items() for product in products]
    tables = write_tables(spark, scratch, {
        "order_header": [dict(sales_order_id=order, modified_at=at) for order in (1, 2, 3)],
        "order_detail": [line | {"sales_order_detail_id": n} for n, line in enumerate(lines)]})
    best = merchandising.products_bought_together(spark, tables, k=1)
    assert sorted(map(tuple, best.collect())) == [(1, 2, 2, 2 / 3, 1), (2, 1, 2, 1.0, 1), (3, 1, 1, 1.0, 1)]
    plan = merchandising.products_bought_together(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(product_id[^\n]*\n[^\n]*WindowGroupLimit", plan), plan
