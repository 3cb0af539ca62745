"""Where jobs store their tables, and how they write them.

Stored tables live under the shared folder the cluster names in
``spark.checkpoint.dir``, so that every executor can read what another wrote and
a lost executor never takes a result with it. Only a local-mode session with no
such folder gets a fresh private one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Beside each stored table, a table of its finished versions has this ending.
FINISHED = "-finished"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before storing tables")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_id() -> str:
    """An identifier that sorts by creation time and is unique per call."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def table_location(spark: SparkSession, name: str) -> str:
    """A new folder for this run's version of a stored table.

    Versions sit side by side as ``run=<id>`` folders; the latest is the
    current table (:func:`current_table`). Nothing is overwritten or removed.
    """
    return f"{shared_root(spark)}/tables/{name}/run={run_id()}"


def current_table(spark: SparkSession, name: str) -> DataFrame:
    """The latest finished version of a table written under :func:`table_location`, with the parts
    replaced since (:func:`replace_parts`).

    Only the record of finished versions and the latest data themselves are read."""
    root = f"{shared_root(spark)}/tables/{name}"
    finished = spark.read.schema("run string, part string").parquet(f"{root}{FINISHED}")
    latest = finished.where("part is null").agg(F.max("run")).first()[0]
    table = spark.read.parquet(f"{root}/run={latest}")
    replaced = finished.where(F.col("part").isNotNull() & (F.col("run") > latest)).groupBy("part").agg(F.max("run").alias("run")).collect()
    if not replaced:
        return table
    name_of_part = part_name([piece.partition("=")[0] for piece in replaced[0].part.split("/")])
    current = table.where(~name_of_part.isin([r.part for r in replaced]))
    for run in sorted({r.run for r in replaced}):
        newer = spark.read.schema(table.schema).parquet(f"{root}/run={run}")
        current = current.unionByName(newer.where(name_of_part.isin([r.part for r in replaced if r.run == run])))
    return current


def part_name(by: list[str]) -> Column:
    """The name of a row's part, such as ``year=2024/month=3``."""
    return F.concat_ws("/", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in by])


def replace_parts(df: DataFrame, name: str, by: list[str], parts: DataFrame) -> None:
    """Put the rows of ``df`` in place of some parts of a stored table, leaving the files of the others alone.

    The table is partitioned by ``by``, and ``parts`` lists the values to replace; one without rows in ``df``
    becomes empty. Readers see all new parts at once."""
    path = table_location(df.sparkSession, name)
    df.hint("rebalance", *by).write.mode("errorifexists").partitionBy(*by).parquet(path)
    table, _, run = path.rpartition("/run=")
    parts.select(F.lit(run).alias("run"), part_name(by).alias("part")).distinct().coalesce(1).write.mode("append").parquet(f"{table}{FINISHED}")


def stored_table(spark: SparkSession, name: str) -> DataFrame | None:
    """:func:`current_table`, or None where no version has been finished."""
    try:
        return current_table(spark, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def fingerprint(*tables: DataFrame) -> str:
    """A digest of the rows of some tables, whatever their order: equal tables have equal digests."""
    totals = [t.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*t.columns).cast("decimal(38,0)")), F.bit_xor(F.xxhash64(F.lit(1), *t.columns))).first() for t in tables]
    return hashlib.sha256(repr([tuple(map(str, row)) for row in totals]).encode()).hexdigest()[:16]


def new_snapshot_location(spark: SparkSession, name: str) -> str:
    """A location no earlier run has used, for a snapshot that must not overwrite its input."""
    return f"{shared_root(spark)}/snapshots/{name}/run={run_id()}"


def write_version(df: DataFrame, path: str, by: list[str] | None = None) -> DataFrame:
    """Write a result to a new folder, partitioned by the columns ``by`` if given, and return it read back; an
    existing path is an error, never overwritten. A version of a stored table stays unseen until :func:`finish_version`."""
    writer = (df.hint("rebalance", *by).write.partitionBy(*by) if by else df.write).mode("errorifexists")
    writer.parquet(path)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(df.columns) if by else spark.read.parquet(path)


def finish_version(spark: SparkSession, path: str) -> None:
    """Make a complete version the current one of its stored table; other paths need no record."""
    table, version, run = path.rpartition("/run=")
    if version:
        spark.range(1).select(F.lit(run).alias("run")).coalesce(1).write.mode("append").parquet(f"{table}{FINISHED}")


def materialize(df: DataFrame, path: str, by: list[str] | None = None) -> DataFrame:
    """Store a result with :func:`write_version` and make it current at once."""
    written = write_version(df, path, by)
    finish_version(df.sparkSession, path)
    return written


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a stored table, creating it on first use."""
    df.write.mode("append").parquet(path)


def update_by_key(target: DataFrame, updates: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """Overwrite ``cols`` of target rows whose key matches an update row; keep the rest.

    A NULL in an update is a real new value, so the choice is made on whether a
    match exists, never by coalescing.
    """
    marked = updates.select(*key, *[F.col(c).alias(f"__new_{c}") for c in cols], F.lit(True).alias("__hit"))
    joined = target.join(marked, on=key, how="left")
    replaced: list[Column] = []
    for name in target.columns:
        if name in cols:
            replaced.append(F.when(F.col("__hit"), F.col(f"__new_{name}")).otherwise(F.col(name)).alias(name))
        else:
            replaced.append(F.col(name))
    return joined.select(*replaced)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame into the shared checkpoint folder to cut a long lineage."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return df.checkpoint(eager=True)
