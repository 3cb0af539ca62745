"""Nearest vectors by balanced posting lists around centroids.

Centroids fitted to a sample divide the vectors into posting lists of similar length; a vector near a
boundary stands in several. A graph over the centroids, small enough for every task's memory, finds
the lists around a vector. A query reads the lists whose centroids are not much farther than its
nearest one, and compares itself exactly with what they hold.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.groups import stored

SAMPLE_VALUES = 1 << 22
MOST_LISTS = 4096
LIST_ROWS = 250
BLOCK_ROWS = 2048
SEARCH_ROWS = 256
EDGES = 16
BEAM = 8


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of ``a`` and ``b``, up to rounding."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0)


def balanced_centroids(sample: np.ndarray, lists: int, passes: int = 12) -> np.ndarray:
    """Centroids of a clustering in which crowded clusters grow dearer until sizes are alike."""
    centroids = sample[np.linspace(0, len(sample) - 1, lists).astype(int)].copy()
    price, mean = np.zeros(lists), len(sample) / lists
    for _ in range(passes):
        nearest = np.empty(len(sample), dtype=np.int64)
        cost = np.empty(len(sample))
        for lo in range(0, len(sample), 4096):
            costs = squares(sample[lo: lo + 4096], centroids) + price
            nearest[lo: lo + 4096], cost[lo: lo + 4096] = costs.argmin(1), costs.min(1)
        size = np.bincount(nearest, minlength=lists)
        order = np.argsort(nearest, kind="stable")
        full = np.flatnonzero(size)
        centroids[full] = np.add.reduceat(sample[order], np.searchsorted(nearest[order], full)) / size[full, None]
        price += 0.05 * cost.mean() * (np.minimum(size / mean, 4) - 1)
    return centroids


@dataclass
class Lists:
    """The centroids with their graph, and what the sample tells about each list."""

    centroids: np.ndarray
    neighbours: np.ndarray = field(init=False)
    entries: np.ndarray = field(init=False)
    held: np.ndarray = field(init=False)
    parts: np.ndarray = field(init=False)

    def __post_init__(self):
        n = len(self.centroids)
        edges = min(EDGES, n - 1)
        self.neighbours = np.empty((n, edges), dtype=np.int32)
        for lo in range(0, n, 1024):
            apart = squares(self.centroids[lo: lo + 1024], self.centroids)
            apart[np.arange(len(apart)), np.arange(lo, lo + len(apart))] = np.inf
            self.neighbours[lo: lo + 1024] = np.argpartition(apart, edges - 1, axis=1)[:, :edges] if edges else 0
        self.entries = np.arange(0, n, max(1, math.isqrt(n) // 4))

    def around(self, vectors: np.ndarray, ratio: float) -> np.ndarray:
        """Distances (infinite where not visited) to the centroids that the graph search reaches.

        The search starts at a few entries and goes on from every centroid within ``1 + ratio`` times the
        smallest distance so far, and from the few nearest ones in any case, until none is left.
        """
        rows, n = len(vectors), len(self.centroids)
        found = np.full((rows, n), np.inf)
        found[:, self.entries] = np.sqrt(squares(vectors, self.centroids[self.entries]))
        walked = np.zeros((rows, n), dtype=bool)
        while True:
            reach = np.maximum(found.min(1) * (1 + ratio), np.partition(found, min(BEAM, n) - 1, axis=1)[:, min(BEAM, n) - 1])
            row, node = np.nonzero((found <= reach[:, None]) & ~walked & np.isfinite(found))
            if not len(row):
                return found
            walked[row, node] = True
            fresh = np.zeros((rows, n), dtype=bool)
            fresh[np.repeat(row, self.neighbours.shape[1]), self.neighbours[node].ravel()] = True
            row, node = np.nonzero(fresh & np.isinf(found))
            for lo in range(0, len(row), 50_000):
                r, c = row[lo: lo + 50_000], node[lo: lo + 50_000]
                found[r, c] = np.sqrt(((vectors[r] - self.centroids[c]) ** 2).sum(1))

    def homes(self, vectors: np.ndarray, ratio: float, most: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, list) of the nearest list of each vector and of up to ``most - 1`` others almost as near."""
        apart = self.around(vectors, ratio)
        most = min(most, apart.shape[1])
        near = np.argsort(apart, axis=1, kind="stable")[:, :most]
        apart = np.take_along_axis(apart, near, 1)
        row, place = np.nonzero(apart <= apart[:, :1] * (1 + ratio))
        return row, near[row, place]

    def learn_sizes(self, sample: np.ndarray, rows: int, ratio: float, most: int) -> None:
        """Count the sample's vectors per list, and deal lists that will be long into parts."""
        self.held = np.zeros(len(self.centroids), dtype=np.int64)
        listed = self.held.copy()
        for lo in range(0, len(sample), SEARCH_ROWS):
            row, home = self.homes(sample[lo: lo + SEARCH_ROWS], ratio, most)
            np.add.at(listed, home, 1)
            np.add.at(self.held, home[np.append(True, row[1:] != row[:-1])], 1)
        self.parts = np.maximum(1, np.ceil(listed * (rows / len(sample)) / BLOCK_ROWS)).astype(np.int64)

    def probes(self, vectors: np.ndarray, ratio: float, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, list) of the lists that each query reads: by distance ratio, and on until ``least`` vectors are sure."""
        apart = self.around(vectors, ratio)
        chosen = apart <= apart.min(1, keepdims=True) * (1 + ratio)
        for row in np.flatnonzero(chosen @ self.held < least):
            nearest = np.argsort(squares(vectors[row: row + 1], self.centroids)[0], kind="stable")
            enough = np.searchsorted(np.cumsum(self.held[nearest]), least) + 1
            chosen[row, nearest[:enough]] = True
        return np.nonzero(chosen)


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def _file(lists: Lists, dims: int, ratio: float, most: int):
    """Put vectors into their posting lists."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, SEARCH_ROWS):
                batch = whole.slice(lo, SEARCH_ROWS)
                row, home = lists.homes(matrix(batch.column("embedding"), dims), ratio, most)
                ids = batch.column("id").to_numpy()[row]
                yield _posted(batch, row, home, ids % lists.parts[home], False)

    return run


def _ask(lists: Lists, dims: int, ratio: float, least: int):
    """Put queries beside all parts of the lists they read."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, SEARCH_ROWS):
                batch = whole.slice(lo, SEARCH_ROWS)
                row, home = lists.probes(matrix(batch.column("embedding"), dims), ratio, least)
                parts = lists.parts[home]
                part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                yield _posted(batch, np.repeat(row, parts), np.repeat(home, parts), part, True)

    return run


def _posted(batch: pa.RecordBatch, row: np.ndarray, home: np.ndarray, part: np.ndarray, asks: bool) -> pa.RecordBatch:
    rows = pa.array(row)
    return pa.RecordBatch.from_arrays(
        [pa.array(home.astype(np.int32)), pa.array(part.astype(np.int32)), pa.array(np.full(len(row), asks)), batch.column("id").take(rows), batch.column("embedding").take(rows)],
        ["list", "part", "asks", "id", "embedding"])


def closest(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, id, distance) of the ``k`` nearest vectors of each query, ties to the smaller id."""
    apart = squares(queries, vectors)
    if len(ids) > k:
        # A product finds the candidates; its rounding error leaves room for a few too many.
        slack = 1e-12 * ((queries * queries).sum(1) + (vectors * vectors).sum(1).max())
        query, at = np.nonzero(apart <= (np.partition(apart, k - 1, axis=1)[:, k - 1] + slack)[:, None])
    else:
        query, at = (x.ravel() for x in np.indices(apart.shape))
    exact = np.concatenate([np.sqrt(((queries[query[lo: lo + 50_000]] - vectors[at[lo: lo + 50_000]]) ** 2).sum(1)) for lo in range(0, len(query), 50_000)])
    order = np.lexsort((ids[at], exact, query))
    query, at, exact = query[order], at[order], exact[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], ids[at[kept]], exact[kept]


def _compare(dims: int, k: int):
    """Compare queries with one part of a list at a time; the part's vectors come first and stay in memory."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, vectors = None, [], []
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("list", "part", "asks")])
            starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0))) if batch.num_rows else []
            for lo, hi in zip(starts, np.append(starts[1:], batch.num_rows)):
                if block != tuple(keys[:2, lo]):
                    block, ids, vectors = tuple(keys[:2, lo]), [], []
                some = batch.slice(lo, hi - lo)
                if not keys[2, lo]:
                    ids.append(some.column("id").to_numpy())
                    vectors.append(matrix(some.column("embedding"), dims))
                elif ids:
                    ids, vectors = [np.concatenate(ids)], [np.concatenate(vectors)]
                    for at in range(0, some.num_rows, SEARCH_ROWS):
                        asked = some.slice(at, SEARCH_ROWS)
                        query, found, apart = closest(matrix(asked.column("embedding"), dims), ids[0], vectors[0], k)
                        yield pa.RecordBatch.from_arrays([asked.column("id").take(pa.array(query)), pa.array(found), pa.array(apart)], ["node", "vec_id", "score"])

    return run


def usable(dims: int | None = None) -> Column:
    """Whether a vector has only finite components, not all zero, and ``dims`` of them."""
    x = F.col("embedding")
    fits = F.forall(x, lambda c: c.isNotNull() & (F.abs(c) < 1e150)) & F.exists(x, lambda c: c != 0) & F.col("vec_id").isNotNull()
    return fits if dims is None else fits & (F.size(x) == dims)


def fit_lists(vectors: DataFrame, rows: int, dims: int, ratio: float, most: int) -> Lists:
    """Fit the posting lists to a sample of at most ``SAMPLE_VALUES`` components, the same at every run."""
    size = max(1, SAMPLE_VALUES // dims)
    drawn = F.xxhash64("id", F.lit("sample")) / 2.0**64 + 0.5 <= size / rows
    sample = vectors.where(drawn).select("id", "embedding").limit(2 * size).toArrow().sort_by("id")
    sample = matrix(sample["embedding"].combine_chunks(), dims) if sample.num_rows else np.ones((1, dims))
    lists = Lists(balanced_centroids(sample, max(1, min(math.ceil(rows / LIST_ROWS), len(sample) // 8, MOST_LISTS))))
    lists.learn_sizes(sample, rows, ratio, most)
    return lists


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 10, boundary: float = 0.02, most_lists: int = 4, reach: float = 0.2,
) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the ``k`` vectors found nearest to each query.

    Both tables have vec_id and embedding. ``score`` is the Euclidean distance in double precision, ranks
    start at 1 and ties go to the smaller vec_id. A vector with the query's own vec_id is left out. A vector
    is filed under its nearest centroid and under up to ``most_lists - 1`` more within ``1 + boundary`` times that
    distance; a query reads the lists within ``1 + reach`` times the distance of its nearest centroid. A larger
    ``reach`` finds more of the true neighbours and compares more. Every query gets ``k`` rows if there are as many
    other vectors.

    Vectors that are null, empty or zero, hold a null, non-finite or huge (1e150) component, or lack a vec_id take
    no part, nor do those of another length than most. Of equal vectors only those with the smallest ids can
    be among the nearest, so the others are left out of the lists; equal queries are searched once. Other
    columns are ignored. An empty table gives an empty result.
    """
    lengths = vectors.where(usable()).groupBy(F.size("embedding").alias("dims")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("dims")).first()
    dims = common.dims if common else 1
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    listed = vectors.where(usable(dims)).select(F.col("vec_id").cast("long").alias("id"), "vec_id", "embedding").withColumn("copy", copy)
    listed = stored(listed.where(F.col("copy") <= k + 1).select("id", "embedding"), "listed-vectors")
    asked = queries.where(usable(dims)).select(F.col("vec_id").cast("long").alias("query_id"), F.col("embedding").cast(listed.schema["embedding"].dataType).alias("embedding"))
    nodes = stored(asked.select("embedding").distinct().withColumn("id", F.monotonically_increasing_id()), "query-vectors")

    lists = fit_lists(listed, max(1, listed.count()), dims, boundary, most_lists)
    kind = f"list int, part int, asks boolean, id long, embedding {listed.schema['embedding'].dataType.simpleString()}"
    posted = listed.mapInArrow(_file(lists, dims, boundary, most_lists), kind).unionByName(nodes.mapInArrow(_ask(lists, dims, reach, k + 1), kind))
    found = posted.repartition("list", "part").sortWithinPartitions("list", "part", "asks").mapInArrow(_compare(dims, k + 1), "node long, vec_id long, score double")

    order = F.row_number().over(Window.partitionBy("node").orderBy("score", "vec_id"))
    best = found.distinct().withColumn("place", order).where(F.col("place") <= k + 1)
    best = best.groupBy("node").agg(F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("near"))
    answers = asked.join(nodes.join(best, nodes["id"] == best["node"]).select("embedding", "near"), "embedding")
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return answers.select("query_id", F.posexplode(others).alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), F.col("hit.score").alias("score"))
