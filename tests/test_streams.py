"""Streaming jobs equal their batch forms, whatever the micro-batch split, and survive restarts."""

import datetime as dt
import os
import re
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from orderlens.plans.enrollment import admitted_requests, audit_rows, judge_batches
from orderlens.sources.tables import SCHEMAS, scan_table
from orderlens.streaming import admission, documents, lines, orders, shipping
from orderlens.streaming.state import Epoch, read_epochs
from tests.builders import write_tables
from tests.oracle import assert_same, canon


def land(table: pa.Table, folder: str, parts: list[pa.Table]) -> str:
    """Write parts as separate files with increasing modification times, oldest first."""
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    return folder


def shuffled_parts(table: pa.Table, n: int, seed: int = 7) -> list[pa.Table]:
    import numpy as np

    idx = np.random.default_rng(seed).permutation(table.num_rows)
    t = table.take(pa.array(idx))
    step = (t.num_rows + n - 1) // n
    return [t.slice(i * step, step) for i in range(n)]


def rows(df):
    return sorted(tuple(canon(x) for x in r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shipping_stream_equals_batch(spark, data_root, scratch, scale):
    d = f"{data_root}/{scale}"
    changes = pq.read_table(f"{d}/detail_change.parquet")
    # Shuffled parts put older changes of a line into later micro-batches; the repeat of
    # the first part replays changes already applied.
    parts = shuffled_parts(changes, 4)
    src = land(changes, f"{scratch}/landing", parts + [parts[0]])
    state = f"{scratch}/state"
    got = shipping.stream_shipping_fees(spark, d, source_dir=src, state_dir=state, max_files_per_trigger=1)
    assert_same(got, shipping.STREAM_SHIPPING_FEES_SQL, d)
    again = shipping.stream_shipping_fees(spark, d, source_dir=src, state_dir=state, max_files_per_trigger=1)
    assert rows(again) == rows(got)


def test_shipping_stream_has_orders_that_came_after_it_started(spark, data_root, scratch):
    d, early = f"{data_root}/odd", f"{scratch}/early"
    os.makedirs(early)
    headers = pq.read_table(f"{d}/order_header.parquet")
    first_half = pc.less(headers["sales_order_id"], pc.quantile(headers["sales_order_id"], 0.5)[0])
    pq.write_table(headers.filter(first_half), f"{early}/order_header.parquet")
    pq.write_table(pq.read_table(f"{d}/order_detail.parquet"), f"{early}/order_detail.parquet")
    changes = pq.read_table(f"{d}/detail_change.parquet")
    src, state = land(changes, f"{scratch}/landing", [changes]), f"{scratch}/state"
    shipping.stream_shipping_fees(spark, early, source_dir=src, state_dir=state)
    assert_same(shipping.stream_shipping_fees(spark, d, source_dir=src, state_dir=state), shipping.STREAM_SHIPPING_FEES_SQL, d)


def test_shipping_stream_follows_revised_order_values(spark, scratch):
    at = dt.datetime(2024, 1, 1)
    order = dict(sales_order_id=1, customer_id=1, account_number="a", order_date=at, status=5, ship_to_state_id=1, total_due=Decimal(100), modified_at=at)
    lines = [dict(sales_order_detail_id=i, sales_order_id=1, product_id=1, order_qty=i, modified_at=at) for i in (1, 2)]
    change = dict(change_seq=1, op="U", sales_order_detail_id=2, sales_order_id=1, product_id=1, order_qty=4, changed_at=at)
    d = write_tables(spark, f"{scratch}/tables", {"order_header": [order], "order_detail": lines, "detail_change": [change]})
    fee = lambda tables: [tuple(r) for r in shipping.stream_shipping_fees(spark, tables, source_dir=f"{d}/detail_change.parquet", state_dir=f"{scratch}/state").collect()]
    assert fee(d) == [(1, 5, Decimal(20))]
    revised = write_tables(spark, f"{scratch}/revised", {"order_header": [order, order | dict(total_due=Decimal(900), modified_at=at + dt.timedelta(1))]})
    assert fee(revised) == [(1, 5, Decimal(10))]


def test_shipping_stream_reads_only_the_buckets_it_touches(spark, scratch, capsys):
    epoch, path = Epoch(spark, scratch, 0), f"{scratch}/totals"
    epoch.write(spark.range(500_000).selectExpr("id as sales_order_id", "id as quantity", "1L as counted", "id div 50000 as bucket"), path, bucket="bucket")
    epoch.commit()
    some = shipping._in_buckets(read_epochs(spark, scratch, path, shipping.ORDER_STATE), spark.createDataFrame([(3,), (3,)], "bucket bigint"))
    assert some.count() == 50_000
    some.explain()
    assert re.search(r"PartitionFilters: \[[^]]*bucket#\d+L? (= 3|IN \(3\))", capsys.readouterr().out)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_document_stream_equals_batch(spark, data_root, scratch, scale):
    from orderlens.plans.color_docs import INGEST_COLOR_DOCUMENTS_SQL

    d = f"{data_root}/{scale}"
    t = pq.read_table(f"{d}/color_doc.parquet")
    parts = shuffled_parts(t, 3)
    src = land(t, f"{scratch}/landing", parts + [parts[0]])
    state = f"{scratch}/state"
    got = documents.stream_color_document_ingest(spark, d, source_dir=src, state_dir=state, max_files_per_trigger=1)
    assert_same(got, INGEST_COLOR_DOCUMENTS_SQL, d)
    assert rows(documents.stream_color_document_ingest(spark, d, source_dir=src, state_dir=state)) == rows(got)


@pytest.mark.parametrize("scale,limit", [("sf0.01", 4), ("sf0.01", 50)])
def test_admission_stream_equals_batch(spark, data_root, scratch, scale, limit):
    d = f"{data_root}/{scale}"
    t = pq.read_table(f"{d}/enrollment_request.parquet")
    batches = sorted(set(t.column("batch_id").to_pylist()))
    cuts = [batches[0], batches[len(batches) // 3], batches[2 * len(batches) // 3], batches[-1] + 1]
    parts = [
        t.filter(pc.and_(pc.greater_equal(t["batch_id"], lo), pc.less(t["batch_id"], hi)))
        for lo, hi in zip(cuts, cuts[1:])
    ]
    src = land(t, f"{scratch}/landing", parts + [parts[0]])
    state = f"{scratch}/state"
    got = admission.stream_enrollment_admission(spark, d, source_dir=src, state_dir=state,
                                                max_files_per_trigger=1, limit=limit)
    classes = scan_table(spark, d, "course_class")
    j = judge_batches(scan_table(spark, d, "enrollment_request"), classes, scan_table(spark, d, "student_fine"), limit)
    # The replayed first file holds only requests already judged: it adds no verdict.
    assert rows(got) == rows(j.verdicts)
    assert rows(admission.stored_enrollments(spark, state)) == rows(admitted_requests(j))
    assert rows(admission.stored_audit(spark, state)) == rows(audit_rows(j, classes))


def test_admission_judges_every_micro_batch_adaptively(spark, scratch, monkeypatch):
    """The state store of delivered ids needs fixed partitions, the judging of what arrived does not."""
    at = dt.datetime(2024, 1, 1)
    ask = lambda request, batch, class_id, semester: dict(request_id=request, batch_id=batch, student_id=request, class_id=class_id, semester=semester, requested_at=at)
    room = dict(course_code="C", title="t", department_id=1, classroom_id=1, building="B", capacity=1, semester="Fall 2023", status="Active")
    first, later = [ask(1, 1, 1, "Fall 2023"), ask(1, 1, 1, "Fall 2023")], [ask(1, 1, 1, "Fall 2023"), ask(2, 2, 1, None), ask(3, 3, 9, None)]
    tables = write_tables(spark, f"{scratch}/tables", {"course_class": [room | {"class_id": 1}], "student_fine": []})
    schema = SCHEMAS["enrollment_request"]
    parts = [spark.createDataFrame([tuple(r[c] for c in schema.names) for r in part], schema).toArrow() for part in (first, later)]
    seen, judge = [], admission.judge_batches

    def watched(requests, *rest, **more):
        seen.append(requests.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        return judge(requests, *rest, **more)

    monkeypatch.setattr(admission, "judge_batches", watched)
    got = admission.stream_enrollment_admission(spark, tables, land(parts[0], f"{scratch}/landing", parts), f"{scratch}/state", 1)
    assert rows(got) == rows(spark.createDataFrame([(1, 1, True, None), (2, 1, False, "capacity"), (3, 1, True, None)], got.schema))
    assert seen == ["true", "true"]


def test_uncommitted_attempts_stay_invisible(spark, scratch):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.LongType())])
    root, path = f"{scratch}/state", f"{scratch}/state/out"
    failed = Epoch(spark, root, 0)
    failed.write(spark.createDataFrame([(1,), (2,)], schema), path)
    assert read_epochs(spark, root, path, schema).count() == 0 and not failed.done()
    retry = Epoch(spark, root, 0)
    retry.write(spark.createDataFrame([(1,), (2,)], schema), path)
    retry.commit()
    assert sorted(r[0] for r in read_epochs(spark, root, path, schema).collect()) == [1, 2]
    assert Epoch(spark, root, 0).done() and not Epoch(spark, root, 1).done()
    assert read_epochs(spark, root, path, schema, before=0).count() == 0
