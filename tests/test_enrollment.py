import re
from collections import defaultdict

import pytest

from orderlens.plans import enrollment as en
from orderlens.sources.tables import scan_table
from tests.oracle import assert_same

CASES = [
    ("unpaid_fine_balance", en.unpaid_fine_balance, en.UNPAID_FINE_BALANCE_SQL),
    ("gate_enrollment_on_fines", en.gate_enrollment_on_fines, en.GATE_ENROLLMENT_ON_FINES_SQL),
    ("gate_enrollment_on_fines_any", en.gate_enrollment_on_fines_any, en.GATE_ENROLLMENT_ON_FINES_ANY_SQL),
    ("check_class_capacity", en.check_class_capacity, en.CHECK_CLASS_CAPACITY_SQL),
    ("check_building_class_limit_4", lambda s, d: en.check_building_class_limit(s, d, limit=4),
     en.check_building_class_limit_sql(4)),
    ("assign_enrollment_ids", en.assign_enrollment_ids, en.ASSIGN_ENROLLMENT_IDS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, fn, sql, scale):
    d = f"{data_root}/{scale}"
    assert_same(fn(spark, d), sql, d)


def fold_in_order(requests, classes, fines, limit):
    """Judge batches one at a time, the plain sequential way, for comparison."""
    unpaid = {}
    for f in fines:
        if f["paid_date"] is None:
            prev = unpaid.get(f["student_id"], None)
            if f["amount"] is not None:
                unpaid[f["student_id"]] = (prev or 0) + f["amount"]
            else:
                unpaid.setdefault(f["student_id"], None)
    cls = {c["class_id"]: c for c in classes}
    seen = set()
    admitted = []
    verdicts = {}
    by_batch = defaultdict(list)
    for r in sorted(requests, key=lambda r: r["batch_id"]):
        by_batch[r["batch_id"]].append(r)

    def counts(r):
        c = cls.get(r["class_id"])
        return c is not None and c["status"].strip().lower() == "active" and r["semester"] == c["semester"]

    for b in sorted(by_batch):
        batch = []
        for r in by_batch[b]:
            if r["request_id"] not in seen:
                seen.add(r["request_id"])
                batch.append(r)
        reason = None
        if any(unpaid.get(r["student_id"]) not in (None, 0) for r in batch):
            reason = "unpaid_fine"
        if reason is None:
            groups = {(cls[r["class_id"]]["building"], cls[r["class_id"]]["semester"]) for r in batch if counts(r)}
            for g in groups:
                members = {r["class_id"] for r in admitted + batch
                           if counts(r) and (cls[r["class_id"]]["building"], cls[r["class_id"]]["semester"]) == g}
                if len(members) > limit:
                    reason = "building_limit"
                    break
        if reason is None:
            for c in {r["class_id"] for r in batch if r["class_id"] in cls}:
                n = sum(1 for r in admitted + batch if r["class_id"] == c)
                if n > cls[c]["capacity"]:
                    reason = "capacity"
                    break
        if reason is None:
            admitted.extend(batch)
        verdicts[b] = (len(batch), reason is None, reason)
    return verdicts, {r["request_id"] for r in admitted}


@pytest.mark.parametrize("scale,limit", [("sf0.01", 50), ("sf0.01", 4), ("odd", 5), ("sf0.01", 6)])
def test_admission_equals_sequential_fold(spark, data_root, scale, limit):
    d = f"{data_root}/{scale}"
    reqs = scan_table(spark, d, "enrollment_request")
    classes = scan_table(spark, d, "course_class")
    fines = scan_table(spark, d, "student_fine")
    j = en.judge_batches(reqs, classes, fines, limit)
    got = {r["batch_id"]: (r["request_count"], r["admitted"], r["reason"]) for r in j.verdicts.collect()}
    want, admitted_ids = fold_in_order(
        [r.asDict() for r in reqs.collect()], [r.asDict() for r in classes.collect()],
        [r.asDict() for r in fines.collect()], limit,
    )
    assert got == want
    assert {r["request_id"] for r in en.admitted_requests(j).collect()} == admitted_ids
    reasons = {v[2] for v in want.values()}
    print(scale, limit, sorted(reasons, key=str))


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_admission_on_random_conflicting_batches(spark, seed):
    import datetime as dt
    import random
    from decimal import Decimal

    from orderlens.sources.tables import SCHEMAS

    rnd = random.Random(seed)
    t0 = dt.datetime(2024, 1, 1)
    semesters = ["Fall 2023", "Spring 2024"]
    classes = [
        dict(class_id=c, course_code=f"C{c}", title="t", department_id=c % 3, classroom_id=c,
             building=f"B{c % 2}", capacity=rnd.randint(1, 4), semester=rnd.choice(semesters),
             status=rnd.choice(["Active", "active ", "Cancelled"]))
        for c in range(1, 8)
    ]
    fines = [dict(fine_id=1, student_id=3, amount=Decimal("5"), reason="r", issued_date=t0.date(), paid_date=None),
             dict(fine_id=2, student_id=4, amount=Decimal("0"), reason="r", issued_date=t0.date(), paid_date=None)]
    requests, rid = [], 0
    for b in range(1, 16):
        for _ in range(rnd.randint(1, 4)):
            rid += 1
            requests.append(dict(request_id=rid, batch_id=b, student_id=rnd.randint(1, 30),
                                 class_id=rnd.randint(1, 8), semester=rnd.choice(semesters + [None]),
                                 requested_at=t0 + dt.timedelta(minutes=rid)))
        if rnd.random() < 0.3:
            requests.append(dict(requests[-1]))

    def frame(name, rows):
        schema = SCHEMAS[name]
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)

    limit = rnd.randint(1, 2)
    j = en.judge_batches(frame("enrollment_request", requests), frame("course_class", classes),
                      frame("student_fine", fines), limit)
    got = {r["batch_id"]: (r["request_count"], r["admitted"], r["reason"]) for r in j.verdicts.collect()}
    want, _ = fold_in_order(requests, classes, fines, limit)
    assert got == want


def test_seats_and_audit_follow_the_stored_verdicts(spark, data_root, monkeypatch):
    d = f"{data_root}/odd"
    en.admit_enrollment_batches(spark, d, limit=5)
    # From here on the verdicts are only read.
    monkeypatch.setattr(en, "judge_batches", None)
    audited = {r.class_id for r in en.audit_rejected_classes(spark, d, limit=5).collect()}
    seats = en.class_seat_use(spark, d, limit=5).collect()
    asked = en.distinct_requests(scan_table(spark, d, "enrollment_request")).groupBy("class_id").count()
    asked = {r.class_id: r["count"] for r in asked.collect()}
    enrolled = en.admitted_enrollments(spark, d, limit=5).groupBy("class_id").count()
    enrolled = {r.class_id: r["count"] for r in enrolled.collect()}
    assert len(seats) == scan_table(spark, d, "course_class").count()
    for r in seats:
        assert r.admitted + r.refused_fine + r.refused_building + r.refused_capacity == asked.get(r.class_id, 0)
        assert r.admitted == enrolled.get(r.class_id, 0) and r.free_seats == r.capacity - r.admitted >= 0
        assert (r.class_id in audited) == (r.refused_building + r.refused_capacity > 0)


def test_verdicts_of_other_tables_are_not_reused(spark, data_root):
    tables = [scan_table(spark, f"{data_root}/odd", n) for n in ("enrollment_request", "course_class")]
    from orderlens.sources.sinks import fingerprint

    assert fingerprint(*tables) == fingerprint(*[t.orderBy(t.columns[-1]) for t in tables])
    assert fingerprint(*tables) != fingerprint(tables[0].where("request_id <> 7"), tables[1]) != fingerprint(*tables[::-1])


def test_passes_do_not_inflate_the_size_estimate(spark, monkeypatch, capsys):
    """Made-up batches that each want a second class in the building of the batch before. With one class allowed in a
    building, a batch is admitted only if that one was rejected, so every verdict needs a pass of its own."""
    import datetime as dt

    from orderlens.sources.tables import SCHEMAS

    batches, now = range(1, 5), dt.datetime(2024, 1, 1)
    classes = [(c, f"C{c}", "t", 1, c, f"B{c // 2}", 9, "Fall 2023", "Active") for c in range(1, 10)]
    requests = [(c, b, c, c, "Fall 2023", now) for b in batches for c in (2 * b - 1, 2 * b)]
    settle, estimates = en._settle, []

    def watched(pairs, *rest):
        capsys.readouterr()
        pairs.explain("cost")
        estimates.append(re.search(r"sizeInBytes=([^,)]+)", capsys.readouterr().out)[1])
        return settle(pairs, *rest)

    monkeypatch.setattr(en, "_settle", watched)
    tables = [spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in
              (("enrollment_request", requests), ("course_class", classes), ("student_fine", []))]
    verdicts = {r.batch_id: r.reason for r in en.judge_batches(*tables, 1).verdicts.collect()}
    assert verdicts == {b: None if b % 2 else "building_limit" for b in batches}
    assert len(estimates) >= 3
    assert all(e.endswith((" B", " KiB")) and "E+" not in e for e in estimates), estimates
