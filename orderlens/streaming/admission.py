"""Enrollment batches admitted or rejected as they arrive, against what was admitted before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlens.plans.enrollment import CLASS_LIMIT, SEATS_SCHEMA, Judgement, admitted_requests, audit_rows, judge_batches, seats_taken
from orderlens.sources.tables import SCHEMAS, scan_table
from orderlens.streaming.state import Epoch, planned_like, read_epochs, read_latest, run_available, stream_root, table_stream

VERDICT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("request_count", T.LongType()),
    T.StructField("admitted", T.BooleanType()),
    T.StructField("reason", T.StringType()),
])
AUDIT_SCHEMA = T.StructType([
    T.StructField("class_id", T.LongType()),
    T.StructField("department_id", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
])
ADMITTED_SCHEMA = SCHEMAS["enrollment_request"]


def stream_enrollment_admission(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                                state_dir: str | None = None, max_files_per_trigger: int | None = None,
                                limit: int = CLASS_LIMIT) -> DataFrame:
    """Judge arriving batches of enrollment requests in ascending ``batch_id`` against the
    requests admitted by earlier micro-batches: append admitted requests to the enrollment
    table and audit rows for classes of batches rejected for building limit or capacity.

    A request batch is judged with the requests that arrive in its first micro-batch, and a
    micro-batch may hold several batches. Requests of a batch judged before are ignored, so
    nothing of a rejected batch is ever enrolled. What earlier micro-batches admitted is kept as one row
    of counters per class, so their requests are not read again. Returns every verdict so far."""
    root = stream_root(spark, "enrollment_admission", state_dir)
    verdicts_path, admitted_path, audit_path = f"{root}/verdicts", f"{root}/enrollments", f"{root}/audit"
    seats_path = f"{root}/seats"
    # A request id seen before is ignored: delivered ids are kept in the stream's state store
    # (repeats of a request are exact copies), so no micro-batch re-reads earlier requests.
    fresh = table_stream(spark, tables_dir, "enrollment_request", source_dir, max_files_per_trigger).dropDuplicates(
        ["request_id"]
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        with planned_like(spark, batch.sparkSession):
            judge(batch, epoch)

    def judge(batch: DataFrame, epoch: int) -> None:
        e = Epoch(batch.sparkSession, root, epoch)
        if e.done():
            return
        s = e.spark
        classes = scan_table(s, tables_dir, "course_class")
        judged_before = read_epochs(s, root, verdicts_path, VERDICT_SCHEMA, before=epoch).select("batch_id")
        seats = read_latest(s, root, seats_path, SEATS_SCHEMA, before=epoch)
        judged = judge_batches(
            batch.join(judged_before, "batch_id", "left_anti").select(batch.columns), classes, scan_table(s, tables_dir, "student_fine"), limit,
            seats=seats,
        )
        logged = read_epochs(s, root, audit_path, AUDIT_SCHEMA, before=epoch).select("class_id")
        e.write(judged.verdicts, verdicts_path)
        judged = Judgement(e.written(verdicts_path, VERDICT_SCHEMA), judged.requests)
        e.write(admitted_requests(judged), admitted_path)
        e.write(audit_rows(judged, classes).join(logged, "class_id", "left_anti"), audit_path)
        e.write(seats_taken(judged, classes, seats), seats_path)
        e.commit()

    run_available(fresh, handle, f"{root}/checkpoint")
    return read_epochs(spark, root, verdicts_path, VERDICT_SCHEMA).drop("epoch")


def stored_enrollments(spark: SparkSession, state_dir: str) -> DataFrame:
    """The enrollment table the stream has written."""
    root = stream_root(spark, "enrollment_admission", state_dir)
    return read_epochs(spark, root, f"{root}/enrollments", ADMITTED_SCHEMA).drop("epoch")


def stored_audit(spark: SparkSession, state_dir: str) -> DataFrame:
    """The audit log the stream has written."""
    root = stream_root(spark, "enrollment_admission", state_dir)
    return read_epochs(spark, root, f"{root}/audit", AUDIT_SCHEMA).drop("epoch")
