"""The current order table kept up to date while raw order headers arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.model import current_orders
from orderlens.sources.tables import SCHEMAS
from orderlens.streaming.state import Epoch, read_epochs, run_available, stream_root, table_stream


def _snapshot(spark: SparkSession, root: str, path: str, before: int | None = None) -> DataFrame:
    """The committed snapshot of the latest micro-batch (before ``before`` if given)."""
    snaps = read_epochs(spark, root, path, SCHEMAS["order_header"], before)
    last = snaps.agg(F.max("epoch")).first()[0]
    return snaps.where(F.col("epoch") == F.lit(last)).drop("epoch")


def stream_order_header_upsert(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                               state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert arriving order header rows by ``sales_order_id``, the latest ``modified_at``
    winning, writing the current order table after each micro-batch as a new snapshot.
    Returns the current order table after everything available."""
    root = stream_root(spark, "order_header_upsert", state_dir)
    snapshots = f"{root}/current"

    def handle(batch: DataFrame, epoch: int) -> None:
        e = Epoch(batch.sparkSession, root, epoch)
        if e.done():
            return
        previous = _snapshot(e.spark, root, snapshots, before=epoch)
        e.write(current_orders(previous.unionByName(batch)), snapshots)
        e.commit()

    run_available(table_stream(spark, tables_dir, "order_header", source_dir, max_files_per_trigger), handle,
                  f"{root}/checkpoint")
    return _snapshot(spark, root, snapshots)
