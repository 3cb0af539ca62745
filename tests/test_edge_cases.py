"""Hand-worked small inputs for ties, NULL rules, rounding, hierarchies and changes."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from orderlens.functions.money import integer_divide, money_text, whole
from orderlens.operators.hierarchy import CycleError, expand_hierarchy
from orderlens.operators.quality import check_foreign_keys, not_in
from orderlens.operators.ranking import extremes, top_k_per_group
from orderlens.plans import baskets, bom, customers, enrollment, leaderboards
from orderlens.sources.sinks import update_by_key
from tests.builders import write_tables

T0 = dt.datetime(2023, 1, 1)


def order(i, customer=1, due="100", when=T0, territory=1, seller=None, modified=T0, state=1):
    return dict(sales_order_id=i, customer_id=customer, account_number=f"A{customer}", order_date=when, status=5,
                territory_id=territory, ship_to_state_id=state, sales_person_id=seller,
                total_due=None if due is None else D(due), modified_at=modified)


def line(i, order_id, product=1, qty=1, price="1"):
    return dict(sales_order_detail_id=i, sales_order_id=order_id, product_id=product, order_qty=qty,
                unit_price=None if price is None else D(price), modified_at=T0)


def product(i, colour=None, price="10"):
    return dict(product_id=i, product_number=f"P{i}", name=f"product {i}", color=colour, list_price=D(price),
                standard_cost=D("1"), make_flag=True, sell_start_date=T0)


def test_tie_policies(spark):
    df = spark.createDataFrame([(v,) for v in [10, 10, 20, 20, 30, 40]], "v int")
    sizes = {t: top_k_per_group(df, [], [F.col("v").asc()], 3, ties=t).count() for t in ["row", "rank", "dense"]}
    assert sizes == {"row": 3, "rank": 4, "dense": 5}


def test_extremes_of_one_row(spark):
    assert extremes(spark.createDataFrame([(7,)], "v int"), "v").count() == 1


def test_money_rules(spark):
    df = spark.createDataFrame([(D("2.5"), 9, 2), (D("-2.5"), 0, 1), (D("3000000000"), 1, 0)],
                               "x decimal(19,4), a int, b int")
    got = [tuple(r) for r in df.select(whole("x"), integer_divide("a", "b")).collect()]
    assert got == [(3, 4), (-3, 0), (3000000000, None)]
    assert spark.createDataFrame([(D("1234.565"),)], "x decimal(19,4)").select(money_text("x")).first()[0] == "1234.57"


def test_not_in_and_anti_join(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    right = spark.createDataFrame([(1,), (None,)], "k int")
    assert not_in(left, "k", right, "k").count() == 0
    anti = sorted((r[0] for r in left.join(right, "k", "left_anti").collect()), key=lambda v: (v is None, v))
    assert anti == [2, None]


def test_orphans_skip_null_references(spark):
    child = spark.createDataFrame([(1, 1), (2, 9), (3, None)], "id int, ref int")
    parent = spark.createDataFrame([(1,)], "pk int")
    assert [tuple(r) for r in check_foreign_keys(child, "id", "ref", parent, "pk").collect()] == [(9, 2)]


def test_update_by_key_keeps_null_values(spark):
    target = spark.createDataFrame([(1, 5), (2, 6)], "k int, v int")
    updates = spark.createDataFrame([(1, None)], "k int, v int")
    assert sorted(tuple(r) for r in update_by_key(target, updates, ["k"], ["v"]).collect()) == [(1, None), (2, 6)]


def test_basket_counts_each_order_once(spark, scratch):
    d = write_tables(spark, scratch, {
        "order_header": [order(1, due="100")],
        "order_detail": [line(1, 1, product=1), line(2, 1, product=2)],
        "product": [product(1, "Black"), product(2, "black ")],
        "territory": [dict(territory_id=1, name="North", country_region_code="X", group_name="G")],
    })
    wide = baskets.wide_basket_sales(spark, d, min_products=1)
    assert [tuple(r) for r in wide.collect()] == [(1, 100)]
    breadth = baskets.territory_color_breadth(spark, d, min_products=1)
    assert [tuple(r) for r in breadth.collect()] == [(1, 2, 100)]


def test_frequency_labels(spark, scratch):
    counts = [0, 1, 2, 5, 6, 10, 11]
    orders, accounts, people = [], [], []
    oid = 0
    for i, n in enumerate(counts):
        cid = 100 + i
        accounts.append(dict(customer_id=cid, person_id=i, account_number=f"A{cid}", modified_at=T0))
        people.append(dict(person_id=i, person_type="IN", first_name="F", last_name="L", modified_at=T0))
        for _ in range(n):
            oid += 1
            orders.append(order(oid, customer=cid))
    d = write_tables(spark, scratch, {"order_header": orders, "customer_account": accounts, "person": people})
    active = {r["order_count"]: r["segment"] for r in customers.frequency_segments(spark, d, min_id=0).collect()}
    assert active == {1: "One Time", 2: "Regular", 5: "Regular", 6: "Often", 10: "Often", 11: "Loyal"}
    every = {r["order_count"]: r["segment"] for r in customers.frequency_segments_all(spark, d, min_id=0).collect()}
    assert every[0] == "No Order" and len(every) == 7


def test_top_customers_list_and_totals(spark, scratch):
    spends = ["30.4", "20.4", "10.4", "10.4", "1"]
    d = write_tables(spark, scratch, {"order_header": [order(i + 1, customer=i + 1, due=s) for i, s in enumerate(spends)]})
    top = leaderboards.top_customers_by_year(spark, d).first()
    assert (top["top_customers"], top["total_sales"]) == ("1, 2, 3, 4", 70)
    every = leaderboards.top_customers_by_year_all(spark, d).first()
    assert (every["top_customers"], every["total_sales"]) == ("1, 2, 3, 4", D("72.6"))


def _bom(extra=()):
    links = [(1, 2), (1, 3), (2, 4), (3, 4), (3, 5), *extra]
    rows = [dict(bill_of_materials_id=i, product_assembly_id=a, component_id=c, per_assembly_qty=D("1"),
                 unit_measure_code="EA", start_date=T0) for i, (a, c) in enumerate(links, 1)]
    rows.append(dict(bill_of_materials_id=99, product_assembly_id=2, component_id=6, per_assembly_qty=D("1"),
                     unit_measure_code="EA", start_date=T0, end_date=T0))
    return rows


def test_bom_paths_and_dearest(spark, scratch):
    prices = {1: "100", 2: "10", 3: "0", 4: "5", 5: "50", 6: "7"}
    d = write_tables(spark, scratch, {"bom_edge": _bom(), "product": [product(i, price=p) for i, p in prices.items()]})
    paths = sorted((r["level"], r["component_id"]) for r in bom.explode_bom(spark, d).collect())
    assert paths == [(0, 2), (0, 3), (1, 4), (1, 4), (1, 5)]
    dearest = sorted((r["level"], r["component_id"]) for r in bom.priciest_component_per_level(spark, d).collect())
    assert dearest == [(0, 2), (1, 5)]
    pruned = sorted((r["level"], r["component_id"]) for r in bom.priciest_component_per_level_pruned(spark, d).collect())
    assert pruned == [(0, 2), (1, 4)]
    used = {(r["component_id"], r["assembly_id"]): r["depth"] for r in bom.bom_where_used(spark, d).collect()}
    assert used[(4, 1)] == 2 and used[(4, 2)] == 1 and (6, 2) not in used
    assert bom.bom_cycle_check(spark, d).count() == 0


def test_bom_cycle(spark, scratch):
    d = write_tables(spark, scratch, {"bom_edge": _bom(extra=[(4, 1)]), "product": [product(i) for i in range(1, 7)]})
    links = bom.current_links(spark.read.parquet(f"{d}/bom_edge.parquet"))
    with pytest.raises(CycleError):
        expand_hierarchy(links, spark.createDataFrame([(1,)], "root_id long"), "product_assembly_id", "component_id")
    on_cycle = sorted((r[1], r[2]) for r in bom.bom_cycle_check(spark, d).collect())
    assert on_cycle == [(1, 2), (1, 3), (2, 4), (3, 4), (4, 1)]


def test_every_month_coverage(spark, scratch):
    jan, mar = dt.datetime(2023, 1, 5), dt.datetime(2023, 3, 5)
    d = write_tables(spark, scratch, {
        "order_header": [order(1, customer=1, when=jan), order(2, customer=2, when=mar)],
        "order_detail": [line(1, 1, product=1), line(2, 2, product=1)],
        "product": [product(1, "Red")],
    })
    assert [tuple(r) for r in baskets.colors_sold_every_month(spark, d, min_customers=0).collect()] == [("red", 2, 2)]
    assert baskets.every_month_buyers(spark, d, min_customers=0).count() == 0


def test_small_orders_drop_products_or_lines(spark, scratch):
    d = write_tables(spark, scratch, {
        "order_header": [order(1, due="500"), order(2, due="5000")],
        "order_detail": [line(1, 1, product=1), line(2, 2, product=1, price="7")],
        "product": [product(1)],
    })
    assert leaderboards.reach_revenue_products(spark, d, min_due=1000).count() == 0
    dense = leaderboards.reach_revenue_products_dense(spark, d, min_due=1000).collect()
    assert [(r["product_id"], r["sales"]) for r in dense] == [(1, 7)]


def test_peak_share_truncates(spark, scratch):
    d = write_tables(spark, scratch, {
        "order_header": [order(1, due="10"), order(2, due="10")],
        "order_detail": [line(1, 1, qty=2, price="1"), line(2, 2, qty=1, price="1")],
        "product": [product(1)],
    })
    assert [r["share"] for r in baskets.peak_quarter_share(spark, d).collect()] == [D("66.66")]
    assert baskets.peak_quarter_share(spark, d, per_line=True).count() == 2


def test_name_lookups_on_unknown_customer(spark, scratch):
    # The person is made up for the test.
    d = write_tables(spark, scratch, {
        "order_header": [order(1, customer=5), order(2, customer=6)],
        "customer_account": [dict(customer_id=6, person_id=1, account_number="A6", modified_at=T0)],
        "person": [dict(person_id=1, person_type="IN", first_name="Ann", last_name="Lee", modified_at=T0)],
    })
    assert {r[0]: r[1] for r in customers.customer_name_table(spark, d).collect()} == {5: "", 6: "Ann Lee"}
    assert {r[0]: r[1] for r in customers.customer_full_name(spark, d).collect()} == {6: "Lee Ann"}


def test_fine_gates(spark, scratch):
    fines = [dict(fine_id=1, student_id=2, amount=D("5"), reason="r", issued_date=T0.date(), paid_date=T0.date()),
             dict(fine_id=2, student_id=3, amount=D("5"), reason="r", issued_date=T0.date()),
             dict(fine_id=3, student_id=4, amount=D("0"), reason="r", issued_date=T0.date())]
    reqs = [dict(request_id=s, batch_id=1, student_id=s, class_id=1, requested_at=T0) for s in (1, 2, 3, 4)]
    d = write_tables(spark, scratch, {"student_fine": fines, "enrollment_request": reqs})
    by_sum = {r["student_id"]: r["admitted"] for r in enrollment.gate_enrollment_on_fines(spark, d).collect()}
    by_any = {r["student_id"]: r["admitted"] for r in enrollment.gate_enrollment_on_fines_any(spark, d).collect()}
    assert by_sum == {1: True, 2: True, 3: False, 4: True}
    assert by_any == {1: True, 2: True, 3: False, 4: False}


def test_rejected_batch_delivered_twice(spark, scratch):
    cls = [dict(class_id=1, course_code="C1", title="t", department_id=7, classroom_id=1, building="B", capacity=1,
                semester="Fall 2023", status="Active"),
           dict(class_id=2, course_code="C2", title="t", department_id=8, classroom_id=2, building="B", capacity=5,
                semester="Fall 2023", status="Active")]
    batch = [dict(request_id=i, batch_id=b, student_id=i, class_id=c, semester="Fall 2023", requested_at=T0)
             for b, (i, c) in [(1, (1, 1)), (1, (2, 1)), (1, (3, 2)), (2, (4, 1)), (2, (5, 1)), (2, (6, 2))]]
    d = write_tables(spark, scratch, {"course_class": cls, "enrollment_request": batch, "student_fine": []})
    verdicts = {r["batch_id"]: (r["admitted"], r["reason"]) for r in enrollment.admit_enrollment_batches(spark, d).collect()}
    assert verdicts == {1: (False, "capacity"), 2: (False, "capacity")}
    assert enrollment.admitted_enrollments(spark, d).count() == 0
    audit = sorted(tuple(r) for r in enrollment.audit_rejected_classes(spark, d).collect())
    assert audit == [(1, 7, 1), (2, 8, 1)]


def test_enrollment_ids_continue(spark, scratch):
    reqs = [dict(request_id=i, batch_id=1, student_id=1, class_id=1, requested_at=T0 + dt.timedelta(minutes=10 - i))
            for i in range(1, 11)]
    d = write_tables(spark, scratch, {"enrollment_request": reqs + reqs[:2]})
    ids = {r[0]: r[1] for r in enrollment.assign_enrollment_ids(spark, d, start=41).collect()}
    assert sorted(ids.values()) == list(range(42, 52))
    assert ids[10] == 42 and ids[1] == 51


def test_range_rank_equals_window_rank(spark):
    from orderlens.operators.ranking import rank_by_range, rank_within

    rows = [(g, v) for g in range(3) for v in [5, 5, None, 9, 1, 1, 1, 7, None] * 40]
    df = spark.createDataFrame(rows, "g int, v int").repartition(7)
    fast = rank_by_range(df, ["g"], "v", name="r")
    plain = rank_within(df, ["g"], [F.col("v").desc_nulls_last()], name="r")
    assert sorted(map(tuple, fast.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_partition_aggregate_attaches_group_values(spark):
    from orderlens.operators.ranking import partition_aggregate

    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", 2)], "g string, v int")
    out = partition_aggregate(df, ["g"], {"n": F.count(F.lit(1)), "top": F.max("v")})
    assert sorted(map(tuple, out.collect())) == [("a", 1, 2, 3), ("a", 3, 2, 3), ("b", 2, 1, 2)]


def test_money_functions_match_exact_arithmetic(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    from orderlens.functions.money import truncated_percent

    rnd = random.Random(11)

    def money():
        return Decimal(rnd.randint(-10**9, 10**9)) / 10000

    rows = [(money(), money()) for _ in range(400)] + [(D("2"), D("3")), (D("1"), D("0")), (D("0"), D("7"))]
    df = spark.createDataFrame(rows, "a decimal(19,4), b decimal(19,4)")
    got = df.select("a", "b", whole("a").alias("w"), money_text("a").alias("t"),
                    truncated_percent("a", "b").alias("p")).collect()
    for r in got:
        a, b = r["a"], r["b"]
        assert r["w"] == int(a.quantize(Decimal("1"), rounding=ROUND_HALF_UP))
        assert r["t"] == str(a.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        if b == 0:
            assert r["p"] is None
        else:
            units = abs(a * 10**8) // abs(b * 10**4)
            sign = -1 if (a < 0) != (b < 0) and units != 0 else 1
            assert r["p"] == Decimal(sign * int(units)) / 100
