"""Stored versions, streams over whole tables, cycles, and names that need quoting."""

import datetime as dt
import os
import shutil
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderlens.operators.hierarchy import CycleError
from orderlens.operators.quality import not_in
from orderlens.plans import baskets, bom, change_log, leaderboards
from orderlens.sources.sinks import current_table, materialize, table_location
from orderlens.streaming import admission, orders
from tests.builders import write_tables


def test_an_empty_latest_version_reads_as_empty(spark):
    rows = spark.createDataFrame([(1,), (2,)], "k long")
    materialize(rows, table_location(spark, "versions_case"))
    materialize(rows.where("k > 5"), table_location(spark, "versions_case"))
    assert current_table(spark, "versions_case").count() == 0


def _edges(*links):
    return [dict(bill_of_materials_id=i, product_assembly_id=p, component_id=c, per_assembly_qty=Decimal(1), unit_measure_code="EA",
                 start_date=dt.datetime(2021, 1, 1)) for i, (p, c) in enumerate(links)]


@pytest.mark.parametrize("links, cyclic", [
    ([(1, 2), (5, 6), (6, 5)], {(5, 6), (6, 5)}),
    ([(1, 2), (2, 3), (2, 3), (3, 2), (3, 4)], {(2, 3), (3, 2)}),
    ([(1, 2), (2, 2)], {(2, 2)}),
    ([(1, 2), (2, 3), (3, 4), (1, 4)], set()),
])
def test_cycles_are_found_and_stop_the_explosion(spark, scratch, links, cyclic):
    product = [dict(product_id=i, name=f"p{i}", list_price=Decimal(1)) for i in range(1, 7)]
    d = write_tables(spark, scratch, {"bom_edge": _edges(*links), "product": product})
    assert {(r.product_assembly_id, r.component_id) for r in bom.bom_cycle_check(spark, d).collect()} == cyclic
    if cyclic:
        with pytest.raises(CycleError):
            bom.explode_bom(spark, d)
    else:
        assert bom.explode_bom(spark, d).count() == 4


def test_not_in_an_empty_list_keeps_every_row(spark):
    left = spark.createDataFrame([(1,), (None,)], "k int")
    assert not_in(left, "k", left.limit(0), "k").count() == 2


def test_a_rejected_batch_stays_rejected_when_more_of_it_arrives(spark, scratch):
    at = dt.datetime(2024, 1, 1)
    classes = [dict(class_id=c, department_id=1, building="A", capacity=cap, semester="Fall 2024", status="Active") for c, cap in ((1, 1), (2, 9))]
    d = write_tables(spark, f"{scratch}/tables", {"course_class": classes, "student_fine": []})
    os.makedirs(f"{scratch}/landing")
    # Two requests exceed the single seat of class 1; a third of the same batch comes later.
    for i, wanted in enumerate(([(1, 1), (2, 1)], [(3, 2)])):
        rows = [dict(request_id=r, batch_id=7, student_id=r, class_id=c, semester="Fall 2024", requested_at=at) for r, c in wanted]
        schema = pa.schema([("request_id", pa.int64()), ("batch_id", pa.int64()), ("student_id", pa.int64()), ("class_id", pa.int64()),
                            ("semester", pa.string()), ("requested_at", pa.timestamp("us"))])
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{scratch}/landing/{i}.parquet")
        verdicts = admission.stream_enrollment_admission(spark, d, f"{scratch}/landing", f"{scratch}/state").collect()
        assert [(v.batch_id, v.admitted, v.reason) for v in verdicts] == [(7, False, "capacity")]
        assert admission.stored_enrollments(spark, f"{scratch}/state").count() == 0
        assert admission.stored_audit(spark, f"{scratch}/state").count() == 1


def test_seller_names_with_dots_backticks_and_gaps(spark, scratch):
    people = [dict(person_id=275, first_name="J.", last_name="Doe"), dict(person_id=276, first_name="A`b", last_name="Roe"), dict(person_id=277, last_name="Poe")]
    sold = [dict(sales_order_id=i, customer_id=1, order_date=dt.datetime(2023, 5, 1), sales_person_id=275 + i, total_due=Decimal(2_000_000), modified_at=dt.datetime(2023, 5, 1)) for i in range(2)]
    d = write_tables(spark, scratch, {"person": people, "order_header": sold})
    row = leaderboards.sales_by_seller_wide(spark, d).first().asDict()
    assert row == {"year": 2023, "275 J. Doe": "2000000", "276 A`b Roe": "2000000", "277 Poe": " "}


def test_a_customer_of_every_month_is_found(spark, scratch):
    months = [dt.datetime(2021 + i // 12, i % 12 + 1, 3) for i in range(48)]
    header = [dict(sales_order_id=i, customer_id=1 if i < 48 else 2, order_date=months[i % 48], total_due=Decimal(5), status=5, territory_id=1, modified_at=months[i % 48]) for i in range(60)]
    detail = [dict(sales_order_detail_id=i, sales_order_id=i, product_id=1, order_qty=1, unit_price=Decimal(5)) for i in range(60)]
    account = [dict(customer_id=c, person_id=c, territory_id=1) for c in (1, 2)]
    person = [dict(person_id=c, first_name="A", last_name="B") for c in (1, 2)]
    product = [dict(product_id=1, name="p", color="Red", list_price=Decimal(5))]
    d = write_tables(spark, scratch, {"order_header": header, "order_detail": detail, "customer_account": account, "person": person, "product": product})
    assert [tuple(r) for r in baskets.every_month_buyers(spark, d, min_customers=1).collect()] == [("red", 2)]


def _order(i, at, **more):
    return dict(sales_order_id=i, customer_id=1, account_number="a", order_date=at, status=5, ship_to_state_id=1, total_due=Decimal(5), modified_at=at) | more


def _line(i, order, qty, price=1):
    return dict(sales_order_detail_id=i, sales_order_id=order, product_id=1, order_qty=qty, unit_price=Decimal(price), modified_at=dt.datetime(2024, 1, 1))


def _change(seq, op, line):
    return {k: v for k, v in line.items() if k != "modified_at"} | dict(change_seq=seq, op=op, changed_at=dt.datetime(2024, 4, 1))


def test_the_default_change_log_goes_on(spark, data_root, scratch):
    shutil.copytree(f"{data_root}/odd", f"{scratch}/tables")
    first = change_log.log_line_changes(spark, f"{scratch}/tables").count()
    assert first == change_log.log_line_changes(spark, f"{scratch}/tables").count() > 0


def test_paths_that_double_at_every_level_are_walked_as_one(spark, scratch):
    links = [pair for level in range(0, 60, 2) for a in (level, level + 1) for pair in ((a, level + 2), (a, level + 3))] + [(100, 0), (100, 1)]
    product = [dict(product_id=i, name=f"p{i}", list_price=Decimal(i)) for i in range(1, 101)]
    d = write_tables(spark, scratch, {"bom_edge": _edges(*links), "product": product})
    got = bom.priciest_component_per_level(spark, d).where("root_id = 100").collect()
    assert {r.level: r.component_id for r in got} == {level: 2 * level + 1 for level in range(31)}


def test_not_in_follows_nulls(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    values = spark.createDataFrame([(2,), (3,), (None,)], "v int")
    assert [r.k for r in not_in(left, "k", values.where("v is not null"), "v").collect()] == [1]
    assert not_in(left, "k", values, "v").count() == 0
