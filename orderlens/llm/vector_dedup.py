"""Near-duplicate embeddings by cosine, found with random-hyperplane sign hashing.

Each of several tables hashes a vector to the signs of its products with random
hyperplanes. Vectors that share a bucket of any table are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.blocks import comparable, local_roots, pair_blocks
from orderlens.llm.components import connected_components
from orderlens.llm.groups import by_group, sorted_groups, stored

BLOCK_ROWS = 1000
BUCKET_ROWS = 64


def table_shape(rows: int, cosine: float, missed: float) -> tuple[int, int]:
    """(bits, tables) so that buckets of unrelated vectors stay small and a pair at the
    threshold is missed by all tables with probability ``missed`` at most."""
    bits = max(8, math.ceil(math.log2(max(rows, 1) / BUCKET_ROWS)) + 2)
    together = (1 - math.acos(min(cosine, 1.0)) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(missed) / math.log1p(-together))) if together < 1 else 1


def sign_codes(unit: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """The bucket of each unit vector in each table."""
    planes = np.random.default_rng(11).standard_normal((unit.shape[1], bits * tables))
    signs = (unit @ planes > 0).reshape(len(unit), tables, bits)
    return signs @ (np.int64(1) << np.arange(bits, dtype=np.int64))


def unit_vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The rows of a column of packed doubles, scaled to length one."""
    vectors = np.array([np.frombuffer(v.as_py(), dtype=np.float64) for v in column])
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for v in batch.column(1):
            x = np.array([math.nan if c is None else c for c in v.as_py() or ()], dtype=np.float64)
            top = np.abs(x).max(initial=0.0)
            good = len(x) and np.isfinite(x).all() and top > 0
            # Scaling by the largest component keeps squares of very large or small ones in range.
            packed.append((x / top).tobytes() if good else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["vec_id", "vector"])


def _bucket(bits: int, tables: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, 500):
                batch = whole.slice(lo, 500)
                lengths = np.array([len(v.as_py()) for v in batch.column("vector")])
                for length in np.unique(lengths):
                    same = batch.take(pa.array(np.flatnonzero(lengths == length)))
                    codes = sign_codes(unit_vectors(same.column("vector")), bits, tables)
                    rows = pa.array(np.tile(np.arange(same.num_rows), tables))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(rows), length // 8, dtype=np.int32)),
                        pa.array(np.repeat(np.arange(tables, dtype=np.int32), same.num_rows)),
                        pa.array(codes.T.ravel()), *[same.column(c).take(rows) for c in ("node", "copies", "vector")],
                    ], ["dims", "tbl", "code", "node", "copies", "vector"])

    return run


def _compare(bits: int, tables: int, cosine: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in sorted_groups(batches, ["dims", "tbl", "code", "low", "high"]):
            unit = unit_vectors(block["vector"])
            linked = comparable(block["part"].to_numpy(), block["low"][0].as_py(), block["high"][0].as_py())
            linked &= unit @ unit.T >= cosine
            some = np.flatnonzero(linked.any(axis=1))
            if not len(some):
                continue
            linked = linked[np.ix_(some, some)]
            roots = local_roots(linked)
            # A pair counts in the first table where it meets.
            codes = sign_codes(unit[some], bits, tables)
            for t in range(block["tbl"][0].as_py()):
                linked &= codes[:, t, None] != codes[None, :, t]
            node, copies = block["node"].to_numpy()[some], block["copies"].to_numpy()[some]
            yield pa.RecordBatch.from_arrays(
                [pa.array(node), pa.array(node[roots]), pa.array(linked @ copies)], ["node", "root", "links"])

    return run


def similar_vectors(vectors: DataFrame, cosine: float = 0.95, missed: float = 1e-5) -> DataFrame:
    """Rows (vec_id, n_links, component_id, kept), one per vector.

    ``n_links`` counts the other vectors with a cosine of ``cosine`` or more in double precision,
    ``component_id`` is the smallest vec_id that such links reach, and ``kept`` marks the vector
    that bears it. A pair right at the threshold is missed with probability ``missed`` at most,
    closer pairs far more rarely. Equal vectors are compared once and counted with their number.

    A vector that is null, empty or zero, or has a null or non-finite component, links with
    nothing. Vectors of different lengths do not link. Other columns are ignored. An empty table
    gives an empty result.
    """
    packed = stored(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).mapInArrow(_pack, "vec_id long, vector binary"), "vectors")
    distinct = packed.where("vector is not null").groupBy("vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    nodes = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    bits, tables = table_shape(nodes.count(), cosine, missed)
    buckets = nodes.select("node", "copies", "vector").mapInArrow(
        _bucket(bits, tables), "dims int, tbl int, code long, node long, copies long, vector binary")
    blocks = pair_blocks(buckets, ["dims", "tbl", "code"], F.col("node"), F.lit(1), BLOCK_ROWS)
    found = stored(by_group(blocks, ["dims", "tbl", "code", "low", "high"]).mapInArrow(
        _compare(bits, tables, cosine), "node long, root long, links long"), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))

    members = nodes.join(links, "node", "left").join(components, "node", "left").select(
        "vector", "first_id", F.coalesce("component", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "component").select("vector", "n_links", "component_id")
    result = packed.join(named, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("vector").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
