"""Colour-total documents ingested as they arrive, each document id written once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlens.plans.color_docs import flatten_documents
from orderlens.streaming.state import Epoch, read_epochs, run_available, stream_root, table_stream

CURATED_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("quarter", T.LongType()),
    T.StructField("year", T.LongType()),
    T.StructField("store_code", T.StringType()),
    T.StructField("sold_quantity", T.LongType()),
])


def stream_color_document_ingest(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                                 state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Flatten and reconcile colour-total documents as they arrive, appending each document id
    once to the curated table; returns the curated table after everything available."""
    root = stream_root(spark, "color_document_ingest", state_dir)
    docs_path = f"{root}/documents"
    # Document ids already delivered are kept in the stream's state store (sharded by id and
    # restored with the checkpoint), so a repeat is dropped without reading stored documents.
    fresh = flatten_documents(
        table_stream(spark, tables_dir, "color_doc", source_dir, max_files_per_trigger)
    ).dropDuplicates(["doc_id"])

    def handle(batch: DataFrame, epoch: int) -> None:
        e = Epoch(batch.sparkSession, root, epoch)
        if e.done():
            return
        e.write(batch, docs_path)
        e.commit()

    run_available(fresh, handle, f"{root}/checkpoint")
    return read_epochs(spark, root, docs_path, CURATED_SCHEMA).drop("epoch")
