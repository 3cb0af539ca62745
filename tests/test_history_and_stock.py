"""Order history, control totals and stock reports: against SQL, and their laws on small built tables."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderlens.plans import materials, order_history
from tests.builders import write_tables
from tests.oracle import canon


def order(key: int, ordered: str, known: str, value: str | None) -> dict:
    return {"sales_order_id": key, "customer_id": 1, "account_number": "a", "status": 5, "ship_to_state_id": 1,
            "order_date": dt.datetime.fromisoformat(ordered), "modified_at": dt.datetime.fromisoformat(known),
            "total_due": None if value is None else Decimal(value)}


def test_months_are_restated_as_orders_move_and_change(spark, scratch):
    write_tables(spark, scratch, {"order_header": [
        order(1, "2024-01-05", "2024-01-05", "10"), order(1, "2024-01-05", "2024-03-01", "12"), order(1, "2024-01-05", "2024-03-01", "12"),
        order(2, "2024-01-20", "2024-02-02", None), order(3, "2024-01-31", "2024-01-31", "5"), order(3, "2024-02-01", "2024-02-10", "5"),
        order(4, "2024-09-01", "2024-02-01", "7"),
    ]})
    got = {(r.order_month, r.months_after): (r.order_count, r.order_value, r.value_change) for r in order_history.restate_month_values(spark, scratch).collect()}
    d = Decimal
    assert got == {(1, 0): (2, d(15), None), (1, 1): (2, d(10), d(-5)), (1, 2): (2, d(12), d(2)), (2, 0): (1, d(5), None), (2, 1): (1, d(5), d(0))}


def test_exported_documents_take_little_room(spark, scratch):
    rows = [order(key, "2024-01-05", "2024-01-05", "10") for key in range(500)]
    lines = [{"sales_order_detail_id": i, "sales_order_id": i % 500, "product_id": 1, "order_qty": 2, "unit_price": Decimal(3)} for i in range(5000)]
    write_tables(spark, scratch, {"order_header": rows, "order_detail": lines, "product": [{"product_id": 1, "name": "Hélène's wheel"}],
                                  "territory": [{"territory_id": 1, "name": "north"}]})
    out = Path(scratch, "documents")
    documents = order_history.export_order_documents(spark, scratch, str(out)).collect()
    assert len(documents) == 500 and {len(d.lines) for d in documents} == {10} and {x.name for d in documents for x in d.lines} == {"Hélène's wheel"}
    assert sum(f.stat().st_size for f in out.glob("part-*")) < 20 * len(lines)


def test_swapped_dates_give_the_opposite_changes(spark, data_root):
    d, old, new = f"{data_root}/sf0.01", dt.date(2020, 7, 1), dt.date(2021, 7, 1)
    there = materials.compare_bom_dates(spark, d, old, new)
    back = materials.compare_bom_dates(spark, d, new, old).select(
        "assembly_id", "component_id", "unit_measure_code", F.replace(F.replace(F.replace("change", F.lit("added"), F.lit("x")), F.lit("dropped"), F.lit("added")), F.lit("x"), F.lit("dropped")),
        "new_quantity", "old_quantity", -F.col("cost_change"))
    assert sorted(map(canon, there.collect())) == sorted(map(canon, back.collect()))
