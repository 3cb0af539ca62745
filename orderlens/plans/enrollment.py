"""Campus enrollment: fine gates, class limits, batch admission, audit and surrogate ids.

Requests arrive in batches. A batch is admitted or rejected as a whole, judged
in ascending ``batch_id`` against the requests of the batches admitted before
it. Rules, in order; the first one violated gives the reason:

* ``unpaid_fine``    - a student of the batch has an unpaid balance that is neither NULL nor 0;
* ``building_limit`` - a (building, semester) group the batch touches would hold more than
  ``limit`` distinct active classes with counting requests (request semester equal to the
  class's, class status "active" in any case and spacing);
* ``capacity``       - a class of the batch would hold more requests than its room's capacity.

A request id seen in an earlier batch, or earlier in the same batch, is ignored.

The verdicts form a sequential fold, but both limits only tighten as more is
admitted. :func:`judge_batches` therefore bounds what a batch can find: at least
the requests admitted for certain before it, at most those and all undecided
ones. A batch that breaks a rule even in the first case is rejected, and one that
keeps all rules even in the second is admitted. Each pass settles the batches it
can and goes on with the rest alone, so settled batches are not read again.
Classes and buildings that all requests together cannot fill never enter a pass.
The earliest open batch has equal bounds, so every pass settles at least one
batch, usually a large part.

Verdicts are stored under a fingerprint of the tables they follow from; the reports
on admitted requests, audited classes and seats read them from there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators.quality import assign_keys
from orderlens.plans.model import Sales, sales_sql
from orderlens.sources.sinks import cut_lineage, fingerprint, materialize, new_snapshot_location, stored_table, table_location, write_version

CLASS_LIMIT = 50
# Rule names, in the order batches are checked against them.
RULES = ["unpaid_fine", "building_limit", "capacity"]


def unpaid_balances(student_fine: DataFrame) -> DataFrame:
    """Sum of unpaid fine amounts per student (NULL when every unpaid amount is NULL), as money."""
    return (
        student_fine.where(F.col("paid_date").isNull())
        .groupBy("student_id").agg(F.sum("amount").cast("decimal(19,4)").alias("unpaid_balance"))
    )


def unpaid_fine_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's total of unpaid fines; NULL without unpaid fines or when all their
    amounts are NULL. Students are persons of type SC; other ids' fines are ignored."""
    sales = Sales(spark, tables_dir)
    students = sales.table("person").where(F.col("person_type") == "SC").select(
        F.col("person_id").alias("student_id")
    ).distinct()
    return students.join(unpaid_balances(sales.table("student_fine")), "student_id", "left")


UNPAID_FINE_BALANCE_SQL = sales_sql("""
WITH s AS (SELECT DISTINCT person_id AS student_id FROM person WHERE person_type = 'SC'),
b AS (SELECT student_id, CAST(sum(amount) AS DECIMAL(19,4)) AS unpaid_balance FROM student_fine WHERE paid_date IS NULL GROUP BY 1)
SELECT s.student_id, b.unpaid_balance FROM s LEFT JOIN b USING (student_id)
""")


def distinct_requests(enrollment_request: DataFrame) -> DataFrame:
    """One request per id: its first occurrence (rows equal in ``request_id`` are copies)."""
    first = F.min(F.struct("batch_id", "student_id", "class_id", "semester", "requested_at"))
    return enrollment_request.groupBy("request_id").agg(first.alias("r")).select(
        "request_id", "r.batch_id", "r.student_id", "r.class_id", "r.semester", "r.requested_at"
    )


def gate_enrollment_on_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, the student's unpaid balance and whether it passes: NULL or exactly 0
    passes, as a check constraint that lets NULL through."""
    sales = Sales(spark, tables_dir)
    reqs = distinct_requests(sales.table("enrollment_request")).select("request_id", "student_id")
    out = reqs.join(unpaid_balances(sales.table("student_fine")), "student_id", "left")
    admitted = F.col("unpaid_balance").isNull() | (F.col("unpaid_balance") == 0)
    return out.select("request_id", "student_id", "unpaid_balance", admitted.alias("admitted"))


GATE_ENROLLMENT_ON_FINES_SQL = sales_sql("""
WITH r AS (SELECT DISTINCT request_id, student_id FROM enrollment_request),
b AS (SELECT student_id, CAST(sum(amount) AS DECIMAL(19,4)) AS unpaid_balance FROM student_fine WHERE paid_date IS NULL GROUP BY 1)
SELECT r.request_id, r.student_id, b.unpaid_balance,
       (b.unpaid_balance IS NULL OR b.unpaid_balance = 0) AS admitted
FROM r LEFT JOIN b USING (student_id)
""")


def gate_enrollment_on_fines_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, refused when the student has any unpaid fine at all, even of amount 0."""
    sales = Sales(spark, tables_dir)
    reqs = distinct_requests(sales.table("enrollment_request")).select("request_id", "student_id")
    owing = sales.table("student_fine").where(F.col("paid_date").isNull()).select("student_id").distinct().withColumn(
        "owes", F.lit(True)
    )
    return reqs.join(owing, "student_id", "left").select(
        "request_id", "student_id", F.col("owes").isNull().alias("admitted")
    )


GATE_ENROLLMENT_ON_FINES_ANY_SQL = sales_sql("""
WITH r AS (SELECT DISTINCT request_id, student_id FROM enrollment_request)
SELECT request_id, student_id,
       student_id NOT IN (SELECT student_id FROM student_fine WHERE paid_date IS NULL) AS admitted
FROM r
""")


def _is_active(status: Column) -> Column:
    return F.lower(F.trim(status)) == "active"


def class_attributes(course_class: DataFrame) -> DataFrame:
    return course_class.select(
        "class_id", "department_id", "building", "capacity",
        F.col("semester").alias("class_semester"), _is_active(F.col("status")).alias("active"),
    )


def _counting(req_semester: Column) -> Column:
    return F.coalesce(F.col("active") & (req_semester == F.col("class_semester")), F.lit(False))


def check_building_class_limit(spark: SparkSession, tables_dir: str, limit: int = CLASS_LIMIT) -> DataFrame:
    """(building, semester) groups with more than ``limit`` distinct active classes that hold
    a counting request (known class, request semester equal to the class's)."""
    sales = Sales(spark, tables_dir)
    reqs = distinct_requests(sales.table("enrollment_request")).select("class_id", "semester")
    counted = reqs.join(class_attributes(sales.table("course_class")), "class_id", "inner").where(
        _counting(F.col("semester"))
    )
    return (
        counted.select("building", "class_semester", "class_id").distinct()
        .groupBy("building", F.col("class_semester").alias("semester"))
        .agg(F.count(F.lit(1)).alias("class_count"))
        .where(F.col("class_count") > limit)
    )


def check_building_class_limit_sql(limit: int = CLASS_LIMIT) -> str:
    return sales_sql(f"""
WITH r AS (SELECT DISTINCT request_id, class_id, semester FROM enrollment_request)
SELECT c.building, c.semester, count(DISTINCT c.class_id) AS class_count
FROM r JOIN course_class c ON c.class_id = r.class_id
WHERE r.semester = c.semester AND lower(trim(c.status)) = 'active'
GROUP BY 1, 2 HAVING count(DISTINCT c.class_id) > {limit}
""")


CHECK_BUILDING_CLASS_LIMIT_SQL = check_building_class_limit_sql()


def check_class_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known classes holding more requests than their room's capacity, whatever the request's
    semester or the class's status."""
    sales = Sales(spark, tables_dir)
    counts = distinct_requests(sales.table("enrollment_request")).groupBy("class_id").agg(
        F.count(F.lit(1)).alias("request_count")
    )
    return (
        counts.join(sales.table("course_class").select("class_id", "capacity"), "class_id", "inner")
        .where(F.col("request_count") > F.col("capacity"))
        .select("class_id", "capacity", "request_count")
    )


CHECK_CLASS_CAPACITY_SQL = sales_sql("""
WITH r AS (SELECT DISTINCT request_id, class_id FROM enrollment_request)
SELECT c.class_id, c.capacity, count(*) AS request_count
FROM r JOIN course_class c USING (class_id)
GROUP BY 1, 2 HAVING count(*) > c.capacity
""")


def assign_enrollment_ids(spark: SparkSession, tables_dir: str, start: int = 0) -> DataFrame:
    """Consecutive enrollment ids ``start + 1 .. start + n`` for the distinct requests, increasing
    with (requested_at, request_id); pass a run's largest id as the next run's ``start``."""
    reqs = distinct_requests(Sales(spark, tables_dir).table("enrollment_request")).select("request_id", "requested_at")
    return assign_keys(reqs, ["requested_at", "request_id"], start, name="enrollment_id").select(
        "request_id", "enrollment_id"
    )


ASSIGN_ENROLLMENT_IDS_SQL = sales_sql("""
WITH r AS (SELECT DISTINCT request_id, requested_at FROM enrollment_request)
SELECT request_id, row_number() OVER (ORDER BY requested_at, request_id) AS enrollment_id FROM r
""")


# ---------------------------------------------------------------------------
# Batch admission


@dataclass
class Judgement:
    """Outcome of judging batches: one verdict per batch, and the requests it covered."""

    verdicts: DataFrame  # batch_id, request_count, admitted, reason
    requests: DataFrame  # non-ignored requests: request_id, batch_id, student_id, class_id, semester, requested_at


# What is admitted so far, per class: its requests, and whether one of them counts toward the class limit.
SEATS_SCHEMA = T.StructType().add("class_id", "long").add("taken", "long").add("counts", "boolean")
GROUP = ["building", "class_semester"]
PAIR = ["batch_id", "class_id", *GROUP, "capacity"]


def _class_requests(reqs: DataFrame, classes: DataFrame, by: list[str]) -> DataFrame:
    """Per batch and known class (``PAIR``) or per class alone: requests, and whether any of them counts toward
    the class limit."""
    return (
        reqs.join(classes, "class_id", "inner")
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("n"), F.bool_or(_counting(F.col("semester"))).alias("counts"))
    )


def _contested(pairs: DataFrame, slots: DataFrame, limit: int) -> DataFrame:
    """The pairs whose class could fill up, or whose group could exceed the class limit, if all were admitted.
    Pairs of other groups no longer count toward the limit."""
    wanted = pairs.where("counts").select(*GROUP, "class_id").union(slots.select(*GROUP, "class_id")).distinct()
    crowded = wanted.groupBy(*GROUP).count().where(F.col("count") > limit).select(*GROUP, F.lit(True).alias("crowded"))
    whole = F.sum("n").over(Window.partitionBy("class_id"))
    counts = F.col("counts") & F.coalesce("crowded", F.lit(False))
    marked = pairs.withColumn("whole", F.col("taken") + whole).join(crowded, GROUP, "left").withColumn("counts", counts)
    return marked.where((F.col("whole") > F.col("capacity")) | F.col("counts")).drop("whole", "crowded")


def _first_slots(*slots: DataFrame) -> DataFrame:
    """The first batch that gives each class a place in its group."""
    every = slots[0]
    for more in slots[1:]:
        every = every.unionByName(more)
    return every.groupBy(*GROUP, "class_id").agg(F.min("batch_id").alias("batch_id"))


def _over_limit(pairs: DataFrame, slots: DataFrame, limit: int) -> DataFrame:
    """Batches whose groups exceed the limit, given the classes admitted for certain (``sure``), and
    those that may exceed it if the undecided batches before them are admitted too."""
    asking = pairs.where("counts")
    undecided = asking.where("state = 'open'").select(*GROUP, "class_id", "batch_id")
    first = slots.withColumn("sure", F.lit(True)).unionByName(_first_slots(slots, undecided).withColumn("sure", F.lit(False)))
    asked = asking.select(*GROUP, "class_id", "batch_id", F.explode(F.array(F.lit(True), F.lit(False))).alias("sure"))
    held = first.withColumnRenamed("batch_id", "first_batch")
    own = asked.join(held, ["sure", *GROUP, "class_id"], "left").groupBy("sure", *GROUP, "batch_id").agg(
        F.count_if(F.col("first_batch").isNull() | (F.col("first_batch") >= F.col("batch_id"))).alias("own"))
    events = first.select("sure", *GROUP, "batch_id", F.lit(1).alias("slot"), F.lit(0).alias("own")).unionByName(own.withColumn("slot", F.lit(0)))
    before = Window.partitionBy("sure", *GROUP).orderBy("batch_id").rangeBetween(Window.unboundedPreceding, -1)
    over = events.withColumn("held", F.coalesce(F.sum("slot").over(before), F.lit(0))).where("slot = 0").where(F.col("held") + F.col("own") > limit)
    return over.groupBy("batch_id").agg(F.bool_or("sure").alias("over"), F.lit(True).alias("maybe_over"))


def _settle(pairs: DataFrame, slots: DataFrame | None, limit: int) -> DataFrame:
    """One pass over the undecided pairs: new ``state`` and ``reason`` of their batches.

    States are ``open``, ``out`` (rejected, but the building limit may yet be the reason), ``in``
    (admitted; kept for one more pass, which adds its requests to those of later batches) and ``done``.
    """
    earlier = Window.partitionBy("class_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda state: F.coalesce(F.sum(F.when(F.col("state") == state, F.col("n"))).over(earlier), F.lit(0))
    now = pairs.withColumns({"taken": F.col("taken") + before("in"), "undecided": before("open")}).where("state <> 'in'").drop("maybe_over")
    if slots is None:
        now = now.withColumns({"over": F.lit(False), "maybe_over": F.lit(False)})
    else:
        now = now.join(_over_limit(pairs.where("state <> 'in'"), slots, limit), "batch_id", "left").na.fill(False, ["over", "maybe_over"])
    batch, seats = Window.partitionBy("batch_id"), F.col("taken") + F.col("n")
    now = now.withColumns({"full": F.bool_or(seats > F.col("capacity")).over(batch),
                           "maybe_full": F.bool_or(seats + F.col("undecided") > F.col("capacity")).over(batch)})
    _, limit_rule, capacity_rule = RULES
    reason = F.when(F.col("over"), limit_rule).when(F.col("full") & ~F.col("maybe_over"), capacity_rule)
    state = F.when(reason.isNotNull(), "done").when(F.col("full"), "out").when(F.col("maybe_full") | F.col("maybe_over"), "open").otherwise("in")
    return now.select("batch_id", "class_id", *GROUP, "capacity", "n", "counts", "taken", state.alias("state"), reason.alias("reason"), "maybe_over")


def judge_batches(requests: DataFrame, classes: DataFrame, fines: DataFrame, limit: int = CLASS_LIMIT,
                  seats: DataFrame | None = None) -> Judgement:
    """Judge batches of raw requests in ascending ``batch_id``.

    ``seats`` tells what was admitted before all of these batches (see :func:`seats_taken`), so that a
    stream can judge its micro-batches without the requests of earlier ones.
    """
    reqs = cut_lineage(distinct_requests(requests))
    attrs = class_attributes(classes)
    balances = unpaid_balances(fines)
    owing = balances.where(F.col("unpaid_balance").isNotNull() & (F.col("unpaid_balance") != 0)).select("student_id")
    stats = (
        reqs.join(owing.withColumn("owes", F.lit(True)), "student_id", "left")
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("request_count"), (~F.bool_or(F.coalesce("owes", F.lit(False)))).alias("fine_ok"))
    )
    # A batch whose requests were all seen before still gets its (empty, admitted) verdict.
    static = cut_lineage(
        requests.select("batch_id").distinct().join(stats, "batch_id", "left").select(
            "batch_id",
            F.coalesce("request_count", F.lit(0)).alias("request_count"),
            F.coalesce("fine_ok", F.lit(True)).alias("fine_ok"),
        )
    )
    seats = seats if seats is not None else reqs.sparkSession.createDataFrame([], SEATS_SCHEMA)
    pairs = _class_requests(reqs.join(static.where("fine_ok"), "batch_id", "left_semi"), attrs, PAIR)
    pairs = pairs.join(seats.select("class_id", "taken"), "class_id", "left").na.fill(0, ["taken"])
    slots = seats.where("counts").join(attrs, "class_id").select(*GROUP, "class_id", F.lit(-1).cast("long").alias("batch_id"))
    # Every pass is stored as files. A checkpoint would carry on the size estimate of its plan, which the joins of
    # a pass square, until the estimate alone fills the driver.
    root, passes = new_snapshot_location(reqs.sparkSession, "admission"), ["pass-0"]
    pairs = write_version(_contested(pairs, slots, limit).withColumns(
        {"state": F.lit("open"), "reason": F.lit(None).cast("string"), "maybe_over": F.col("counts")}), f"{root}/pass-0")
    while True:
        open_pairs, limited = pairs.agg(F.count_if(F.col("state") != "in"), F.bool_or("maybe_over")).first()
        if not open_pairs:
            break
        # Most data never come near the class limit, and once no batch can exceed it, no later pass looks at it.
        if limited:
            admitted = pairs.where("state = 'in' and counts").select(*GROUP, "class_id", "batch_id")
            slots = write_version(_first_slots(slots, admitted), f"{root}/slots-{len(passes)}")
        passes.append(f"pass-{len(passes)}")
        pairs = write_version(_settle(pairs, slots if limited else None, limit), f"{root}/{passes[-1]}").where("state <> 'done'")
    settled = reqs.sparkSession.read.schema(pairs.schema).parquet(*[f"{root}/{name}" for name in passes]).where("state = 'done'")
    rejected = static.where("not fine_ok").select("batch_id", F.lit(RULES[0]).alias("reason")).unionByName(
        settled.select("batch_id", "reason").distinct())
    verdicts = static.join(rejected, "batch_id", "left").select("batch_id", "request_count", F.col("reason").isNull().alias("admitted"), "reason")
    return Judgement(verdicts=verdicts, requests=reqs)


def seats_taken(j: Judgement, classes: DataFrame, seats: DataFrame) -> DataFrame:
    """Per class, all requests admitted so far: those of ``seats`` and of the judged batches."""
    new = _class_requests(admitted_requests(j), class_attributes(classes), ["class_id"]).select("class_id", F.col("n").alias("taken"), "counts")
    return seats.unionByName(new).groupBy("class_id").agg(F.sum("taken").alias("taken"), F.bool_or("counts").alias("counts"))


def _judge_tables(spark: SparkSession, tables_dir: str, limit: int) -> Judgement:
    """The verdicts over the tables as they are: read back if an earlier run judged equal tables, stored otherwise."""
    sales = Sales(spark, tables_dir)
    tables = [sales.table(name) for name in ("enrollment_request", "course_class", "student_fine")]
    name = f"enrollment_verdicts_{fingerprint(*tables)}_{limit}"
    verdicts = stored_table(spark, name)
    if verdicts is None:
        judged = judge_batches(*tables, limit)
        return Judgement(materialize(judged.verdicts, table_location(spark, name)), judged.requests)
    return Judgement(verdicts, distinct_requests(tables[0]))


def admitted_requests(j: Judgement) -> DataFrame:
    return j.requests.join(j.verdicts.where(F.col("admitted")).select("batch_id"), "batch_id", "left_semi").select(
        "request_id", "batch_id", "student_id", "class_id", "semester", "requested_at"
    )


def audit_rows(j: Judgement, classes: DataFrame) -> DataFrame:
    """Each known class named in a batch rejected for building limit or capacity, once, with its
    department and the first such batch."""
    rejected = j.verdicts.where(F.col("reason").isin("building_limit", "capacity")).select("batch_id")
    return (
        j.requests.join(rejected, "batch_id", "left_semi")
        .join(classes.select("class_id", "department_id"), "class_id", "inner")
        .groupBy("class_id", "department_id").agg(F.min("batch_id").alias("batch_id"))
    )


def admit_enrollment_batches(spark: SparkSession, tables_dir: str, limit: int = CLASS_LIMIT,
                             enrollment_path: str | None = None, audit_path: str | None = None) -> DataFrame:
    """The verdict of every batch: request count, admitted, and the reason of a rejection.

    Writes the admitted requests to the enrollment table and the audit rows of
    rejected batches; nothing of a rejected batch reaches the enrollment table."""
    j = _judge_tables(spark, tables_dir, limit)
    materialize(admitted_requests(j), enrollment_path or table_location(spark, "enrollments"))
    materialize(audit_rows(j, Sales(spark, tables_dir).table("course_class")),
                audit_path or table_location(spark, "enrollment_audit"))
    return j.verdicts


def audit_rejected_classes(spark: SparkSession, tables_dir: str, limit: int = CLASS_LIMIT,
                           audit_path: str | None = None) -> DataFrame:
    """The audit log after judging every batch: each class named in a batch rejected for the
    building limit or capacity, once, with its department and the batch that logged it."""
    j = _judge_tables(spark, tables_dir, limit)
    return materialize(audit_rows(j, Sales(spark, tables_dir).table("course_class")),
                       audit_path or table_location(spark, "enrollment_audit"))


def admitted_enrollments(spark: SparkSession, tables_dir: str, limit: int = CLASS_LIMIT,
                         enrollment_path: str | None = None) -> DataFrame:
    """The enrollment table after judging every batch: the non-ignored requests of admitted batches."""
    j = _judge_tables(spark, tables_dir, limit)
    return materialize(admitted_requests(j), enrollment_path or table_location(spark, "enrollments"))


def class_seat_use(spark: SparkSession, tables_dir: str, limit: int = CLASS_LIMIT) -> DataFrame:
    """Per class, the requests that admission granted and those it refused, by the reason of their batch, with
    the seats still free. Classes nobody asked for are listed too; requests for unknown classes are not."""
    j = _judge_tables(spark, tables_dir, limit)
    asked = j.requests.select("batch_id", "class_id").join(j.verdicts.select("batch_id", "reason"), "batch_id")
    counts = asked.groupBy("class_id").agg(
        F.count_if(F.col("reason").isNull()).alias("admitted"),
        *[F.count_if(F.col("reason") == rule).alias(f"refused_{rule.split('_')[0].replace('unpaid', 'fine')}") for rule in RULES])
    names = ["admitted", "refused_fine", "refused_building", "refused_capacity"]
    classes = Sales(spark, tables_dir).table("course_class").select("class_id", "course_code", "department_id", "semester", "capacity")
    return classes.join(counts, "class_id", "left").na.fill(0, names).select(
        *classes.columns, *names, (F.col("capacity") - F.col("admitted")).alias("free_seats"))
