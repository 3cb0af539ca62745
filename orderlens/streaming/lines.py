"""Order lines validated as they arrive: valid lines to the line table, the rest to quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.plans.curation import validate_lines
from orderlens.sources.sinks import cut_lineage
from orderlens.sources.tables import SCHEMAS, scan_table
from orderlens.streaming.state import Epoch, committed, read_epochs, run_available, stream_root, table_stream

CHECKED_SCHEMA = T.StructType(
    list(SCHEMAS["order_detail"].fields) + [T.StructField("reasons", T.ArrayType(T.StringType()))]
)
RELEASED_SCHEMA = T.StructType().add("sales_order_detail_id", "long")


def stream_curate_order_lines(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                              state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate arriving order lines against the order and product tables, appending valid lines
    to the line table and invalid ones, with their reasons, to the quarantine table. A line id
    already stored by an earlier micro-batch is not written again. Quarantined lines whose order or product has
    arrived since are released to the line table at the end. Returns the valid lines and those still in
    quarantine, with the reasons that hold now."""
    root = stream_root(spark, "curate_order_lines", state_dir)
    valid_path, quarantine_path = f"{root}/lines", f"{root}/quarantine"
    # Line ids already delivered are kept in the stream's state store (sharded by id and
    # restored with the checkpoint), so a repeat is dropped without reading stored lines.
    fresh = table_stream(spark, tables_dir, "order_detail", source_dir, max_files_per_trigger).dropDuplicates(
        ["sales_order_detail_id"]
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        e = Epoch(batch.sparkSession, root, epoch)
        if e.done():
            return
        s = e.spark
        checked = validate_lines(batch, scan_table(s, tables_dir, "product"), scan_table(s, tables_dir, "order_header"))
        checked.persist()
        e.write(checked.where(F.size("reasons") == 0), valid_path)
        e.write(checked.where(F.size("reasons") > 0), quarantine_path)
        checked.unpersist()
        e.commit()

    run_available(fresh, handle, f"{root}/checkpoint")
    # An order or product may have arrived after its lines, so quarantined lines, which are few, are
    # judged by the tables as they stand now.
    waiting = _quarantined(spark, root)
    rechecked = cut_lineage(validate_lines(waiting, scan_table(spark, tables_dir, "product"), scan_table(spark, tables_dir, "order_header")))
    released = rechecked.where(F.size("reasons") == 0)
    if not released.isEmpty():
        # Releases are numbered downward from -1, apart from the stream's own micro-batches.
        last = committed(spark, root).agg(F.least(F.min("epoch"), F.lit(0))).first()[0]
        e = Epoch(spark, root, last - 1)
        e.write(released, valid_path)
        e.write(released.select("sales_order_detail_id"), f"{root}/released")
        e.commit()
    return stored_lines(spark, root).unionByName(rechecked.where(F.size("reasons") > 0))


def stored_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """The line table the stream has written."""
    return read_epochs(spark, state_dir, f"{state_dir}/lines", CHECKED_SCHEMA).drop("epoch")


def _quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Lines in quarantine that have not been released to the line table."""
    released = read_epochs(spark, root, f"{root}/released", RELEASED_SCHEMA).drop("epoch")
    invalid = read_epochs(spark, root, f"{root}/quarantine", CHECKED_SCHEMA).drop("epoch", "reasons")
    return invalid.join(released, "sales_order_detail_id", "left_anti")
