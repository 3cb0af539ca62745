"""Shared steps of the corpus jobs: stored intermediate tables and streams of sorted groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.sinks import run_id, shared_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder of the shared storage and read it back.

    This cuts the lineage: a lost executor costs no more than the reading of a file.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/corpus/{name}-{run_id()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def by_group(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """Bring the rows of each key together, sorted by key, for :func:`sorted_groups`."""
    return df.repartition(*keys).sortWithinPartitions(*keys, *(order or []))


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Yield the rows of each key of a stream sorted by whole-number keys, one group at a time."""
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, dtype=bool)
        change[0] = True
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        starts = np.flatnonzero(change)
        for lo, hi in zip(starts, np.append(starts[1:], batch.num_rows)):
            key = tuple(c[lo] for c in columns)
            if held and key != held_key:
                yield pa.Table.from_batches(held)
                held = []
            held_key = key
            held.append(batch.slice(lo, hi - lo))
    if held:
        yield pa.Table.from_batches(held)


def side(df: DataFrame, most: int = 500_000) -> DataFrame:
    """The smaller side of a join: broadcast when it has ``most`` rows or fewer, shuffled otherwise."""
    return F.broadcast(df) if df.count() <= most else df
