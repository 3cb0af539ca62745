"""Stored state of the streaming jobs: one folder per micro-batch attempt, and a commit table.

A micro-batch writes what it produces under ``<table>/epoch=<batch id>/attempt=<id>``,
always into new folders, and records ``(epoch, attempt)`` in the job's commit
table once every output is written. Readers see only committed attempts, so a
micro-batch that failed halfway leaves nothing visible, a replay of it writes a
fresh attempt, and a micro-batch already committed is skipped. Nothing is ever
overwritten or removed. State that a micro-batch needs from earlier ones is
read from the committed epochs before its own. Progress through the source
lives in the stream's checkpoint in the shared folder, so a restarted job
resumes after the last micro-batch the stream committed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources.sinks import run_id, shared_root
from orderlens.sources.tables import SCHEMAS


def stream_root(spark: SparkSession, job: str, state_dir: str | None = None) -> str:
    """State folder of a streaming job. Give ``state_dir`` to resume where an earlier call stopped;
    without it every call starts anew, in a new folder under the shared root."""
    return state_dir.rstrip("/") if state_dir else f"{shared_root(spark)}/streams/{job}/{run_id()}"


def table_stream(spark: SparkSession, tables_dir: str, name: str, source_dir: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream with its declared schema.

    By default the table in ``tables_dir``, one file or a folder of them, is the source; pass a
    landing folder as ``source_dir`` to stream every Parquet file that arrives there.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source_dir:
        return reader.parquet(source_dir)
    # As a pattern, the path may name a single file, which a stream does not take otherwise.
    return reader.parquet(f"{tables_dir}/{{{name}.parquet}}")


def missing_path(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been stored there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


COMMIT_SCHEMA = T.StructType([
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("epoch", T.LongType()),
    T.StructField("attempt", T.StringType()),
])


class Epoch:
    """One attempt at one micro-batch of a streaming job whose state lives under ``root``."""

    def __init__(self, spark: SparkSession, root: str, epoch: int):
        self.spark, self.root, self.epoch = spark, root, epoch
        self.attempt = uuid.uuid4().hex

    def done(self) -> bool:
        """True when an earlier attempt already committed this micro-batch."""
        return committed(self.spark, self.root).where(F.col("epoch") == self.epoch).limit(1).count() > 0

    def write(self, df: DataFrame, path: str, bucket: str | None = None) -> None:
        """Store this attempt's rows for one output table, in a folder no one wrote before.

        With ``bucket``, a column of the rows, each of its values gets a folder of its own, which
        readers can pick out."""
        writer = (df.repartition(bucket).write.partitionBy(bucket) if bucket else df.write).mode("errorifexists")
        writer.parquet(f"{path}/epoch={self.epoch}/attempt={self.attempt}")

    def written(self, path: str, schema: T.StructType) -> DataFrame:
        """The rows this attempt has stored for one output table."""
        return self.spark.read.schema(schema).parquet(f"{path}/epoch={self.epoch}/attempt={self.attempt}")

    def commit(self) -> None:
        """Make every output of this attempt visible at once."""
        row = self.spark.createDataFrame([(dt.datetime.now(),)], "committed_at timestamp_ntz")
        row.coalesce(1).write.mode("errorifexists").parquet(
            f"{self.root}/commits/epoch={self.epoch}/attempt={self.attempt}"
        )


def committed(spark: SparkSession, root: str) -> DataFrame:
    """The (epoch, attempt) pairs a job has committed; empty before its first commit."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/commits").select("epoch", "attempt")
    except AnalysisException as error:
        if not missing_path(error):
            raise
        return spark.createDataFrame([], "epoch bigint, attempt string")


def read_epochs(spark: SparkSession, root: str, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Committed rows of one output table (of the micro-batches before ``before`` if given),
    with their ``epoch``. An empty DataFrame of the schema when nothing is committed yet."""
    full = T.StructType(list(schema.fields) + [
        T.StructField("epoch", T.LongType()), T.StructField("attempt", T.StringType()),
    ])
    try:
        df = spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if not missing_path(error):
            raise
        df = spark.createDataFrame([], full)
    df = df.join(committed(spark, root), ["epoch", "attempt"], "left_semi").select(*schema.fieldNames(), "epoch")
    return df if before is None else df.where(F.col("epoch") < before)


def read_latest(spark: SparkSession, root: str, path: str, schema: T.StructType, before: int) -> DataFrame:
    """The rows that the last committed micro-batch before ``before`` wrote to one output table."""
    last = committed(spark, root).where(F.col("epoch") < before).agg(F.max("epoch")).first()[0]
    return read_epochs(spark, root, path, schema).where(F.col("epoch") == F.lit(last)).drop("epoch")


@contextmanager
def planned_like(caller: SparkSession, session: SparkSession) -> Iterator[None]:
    """Plan a micro-batch's own queries adaptively if the caller's session does.

    A stream with a state store turns adaptive execution off for its whole session, though only the
    plan that feeds the store needs fixed partitions. The setting is put back for the next micro-batch."""
    name = "spark.sql.adaptive.enabled"
    before = session.conf.get(name)
    session.conf.set(name, caller.conf.get(name))
    try:
        yield
    finally:
        session.conf.set(name, before)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available in the source, one ``handler`` call per micro-batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
