"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join finds its candidates by enumerated partition signatures. Two sets of similar size
whose Jaccard similarity reaches the threshold differ in at most K shingles, so when the
space of all shingles is cut into enough partitions, some of them hold exactly the same
shingles in both sets. Every set emits one signature per chosen combination of partitions;
sufficiently similar sets are bound to share one.

A passage that many documents share can give unrelated ones a common signature. Each set therefore has a
profile: one bit for each of many parts of the shingles' space, set where the part holds an odd number of them.
Two sets differ in at least as many shingles as their profiles do in bits. Profiles are as long as the sets are
large, so nearly all pairs they let through are similar, and only these are compared exactly.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.blocks import comparable, local_roots, pair_blocks
from orderlens.llm.components import connected_components
from orderlens.llm.groups import by_group, sorted_groups, stored
from orderlens.llm.hashing import MULTIPLIER, documents_words, mix, shingle_set

SIZE_STEP = 1.4
SET_LOAD = 500_000
BROADCAST_ROWS = 500_000
COLUMNS = 4096
# Profiles have at most so many bits; longer ones would weigh too much in the shuffle.
PROFILE_BITS = 1 << 15
FEW_SETS = 8
HASHES_AT_ONCE = 200_000
# Where more sets share a signature, all of them stay candidates of each other.
PROFILED_SETS = 2048
PAIRS_AT_ONCE = 4096


class Bands:
    """Size bands of sets and the partitioning of each band, for one threshold in percent.

    Sets that can be similar lie in the same band or in neighbouring ones.
    """

    def __init__(self, percent: int, differing: int):
        self.percent, self.differing = percent, differing
        self.bounds = [1]
        self.shapes: dict[int, tuple[int, int, int, int]] = {}

    def band(self, size: int) -> int:
        while self.bounds[-1] <= size:
            b = self.bounds[-1]
            self.bounds.append(max(b + 1, int(b * SIZE_STEP), (b - 1) * 100 // self.percent + 1))
        return int(np.searchsorted(self.bounds, size, side="right")) - 1

    def shape(self, band: int) -> tuple[int, int, int, int]:
        """(groups, partitions per group, partitions that may differ, groups sure to agree) of a band."""
        if band not in self.shapes:
            self.shapes[band] = self._shape(band)
        return self.shapes[band]

    def _shape(self, band: int) -> tuple[int, int, int, int]:
        self.band(self.bounds[band])
        least, largest = self.bounds[band], self.bounds[band + 1] - 1
        most = 2 * largest * (100 - self.percent) // (100 + self.percent)
        spare = min(self.differing, most)
        parts = 1 if not spare else spare + 2
        lost = most // (spare + 1)
        groups = lost + 1
        while True:
            held = least * 0.8 * (parts - spare) / (parts * groups)
            empty = groups * min(1.0, math.comb(parts, spare) * math.exp(-held))
            if most == 0 or groups - lost > empty + 5 * math.sqrt(empty) or groups > 2 * lost + 8:
                return groups, parts, spare, groups - lost
            groups += 1


def signatures(shingles: np.ndarray, bands: Bands) -> np.ndarray:
    """The signatures of one set of shingle hashes, in its own band and, near its end, the next one."""
    size = len(shingles)
    if not size:
        return shingles
    own = bands.band(size)
    levels = [own] if size * 100 < bands.bounds[own + 1] * bands.percent else [own, own + 1]
    out = []
    for level in levels:
        groups, parts, spare, agreeing = bands.shape(level)
        cells = groups * parts
        cell = (mix(shingles + np.uint64(level)) % np.uint64(cells)).astype(np.int64)
        order = np.argsort(cell, kind="stable")
        filled, first = np.unique(cell[order], return_index=True)
        sums = np.zeros(cells, dtype=np.uint64)
        sums[filled] = np.add.reduceat(mix(shingles)[order], first)
        sums = sums.reshape(groups, parts)
        some = (np.bincount(cell, minlength=cells) > 0).reshape(groups, parts)
        marks, full = [], []
        for chosen in itertools.combinations(range(parts), parts - spare):
            seed = np.uint64(hash((level,) + chosen) & (2**63 - 1))
            mark = np.arange(groups, dtype=np.uint64) * MULTIPLIER + seed
            for c in chosen:
                mark = mix(mark + sums[:, c] * np.uint64(2 * c + 3))
            marks.append(mark)
            full.append(some[:, list(chosen)].any(axis=1))
        marks, full = np.array(marks), np.array(full)
        # Combinations without a shingle agree in many unrelated sets. They matter only
        # where they could be all that two similar sets have in common.
        if np.count_nonzero(~full.all(axis=0)) < agreeing:
            marks = marks[full]
        out.append(marks.ravel())
    return np.unique(np.concatenate(out))


def set_digest(shingles: np.ndarray) -> int:
    """A 64-bit name of a set; equal sets have the same one."""
    total = np.add.reduce(mix(shingles + np.uint64(1)), dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


def profile(shingles: np.ndarray) -> bytes:
    """One bit for each part of the shingles' space: whether it holds an odd number of them.

    The number of parts is a power of two, at least 64 and about the size of the set.
    """
    parts = min(PROFILE_BITS, max(64, 1 << (len(shingles) - 1).bit_length()))
    counts = np.bincount((shingles % np.uint64(parts)).astype(np.int64), minlength=parts)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


class Profiles:
    """The profiles of some sets, folded so that those of different lengths can be compared."""

    def __init__(self, column: pa.Array):
        values = column.to_pylist()
        self.words = np.array([len(v) // 8 for v in values])
        self.folded: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        rows, bits = np.zeros(0, dtype=np.int64), None
        for words in np.unique(self.words)[::-1]:
            own = np.flatnonzero(self.words == words)
            fresh = np.frombuffer(b"".join(values[i] for i in own), dtype=np.uint64).reshape(-1, words)
            if bits is not None:
                # Half as many parts hold the shingles of two former ones each.
                bits = np.bitwise_xor.reduce(bits.reshape(len(bits), -1, words), axis=1)
                fresh = np.concatenate([bits, fresh])
            rows, bits = np.append(rows, own), fresh
            place = np.zeros(len(values), dtype=np.int64)
            place[rows] = np.arange(len(rows))
            self.folded[int(words)] = place, bits

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """In how many shingles the sets in rows ``a`` and ``b`` differ at least."""
        words = np.minimum(self.words[a], self.words[b])
        out = np.zeros(len(a), dtype=np.int64)
        for length in np.unique(words):
            at = np.flatnonzero(words == length)
            place, bits = self.folded[int(length)]
            out[at] = np.bitwise_count(bits[place[a[at]]] ^ bits[place[b[at]]]).sum(axis=1, dtype=np.int64)
        return out


def _describe(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes, profiles = [], [], []
            for _, words in documents_words(batch.column(1)):
                shingles = shingle_set(words, width)
                digests.append(set_digest(shingles) if len(shingles) else None)
                sizes.append(len(shingles))
                profiles.append(profile(shingles))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.int64()), pa.array(sizes, pa.int64()), pa.array(profiles, pa.binary())],
                ["doc_id", "digest", "n_shingles", "profile"])

    return run


def _sign(width: int, percent: int, differing: int):
    """Rows (digest, mark) of all signatures; they are many, and go into a shuffle without being stored before."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent, differing)
        seen: set[int] = set()
        for batch in batches:
            digests, marks, waiting = [], [], 0
            for i, words in documents_words(batch.column(0)):
                shingles = shingle_set(words, width)
                digest = set_digest(shingles) if len(shingles) else None
                # Copies of a set would repeat its signatures; one copy in each task will do.
                if digest is not None and digest not in seen:
                    if len(seen) < 1_000_000:
                        seen.add(digest)
                    digests.append(digest)
                    marks.append(signatures(shingles, bands))
                    waiting += len(marks[-1])
                if digests and (waiting > HASHES_AT_ONCE or i == batch.num_rows - 1):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(np.array(digests, dtype=np.int64), [len(m) for m in marks])), pa.array(np.concatenate(marks).view(np.int64))],
                        ["digest", "mark"])
                    digests, marks, waiting = [], [], 0

    return run


def _plausible(percent: int):
    """Pairs of sets that share a signature and whose profiles allow the similarity, or fewer pairs that
    connect the same sets. The rows come sorted by signature."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None
        for batch in itertools.chain(batches, [None]):
            last = batch is None
            rows = held if last else batch if held is None else pa.concat_batches([held, batch])
            if rows is None or not rows.num_rows:
                continue
            mark = rows.column("mark").to_numpy()
            starts = np.flatnonzero(np.append(True, mark[1:] != mark[:-1]))
            # The last signature may go on in the next batch.
            whole = rows.num_rows if last else int(starts[-1])
            held = rows.slice(whole)
            if whole:
                yield _tie(rows.slice(0, whole), starts[starts < whole], percent)

    return run


def _tie(rows: pa.RecordBatch, starts: np.ndarray, percent: int) -> pa.RecordBatch:
    node, size = rows.column("digest").to_numpy(), rows.column("n_shingles").to_numpy()
    profiles = Profiles(rows.column("profile"))

    def near(a, b):
        return profiles.apart(a, b) * (100 + percent) <= (100 - percent) * (size[a] + size[b])

    ends = np.append(starts[1:], len(node))
    end_of = np.repeat(np.where(ends - starts <= FEW_SETS, ends, 0), ends - starts)
    ties = []
    for step in range(1, FEW_SETS):
        a = np.flatnonzero(np.arange(len(node)) + step < end_of)
        a = a[near(a, a + step)]
        ties.append((node[a], node[a + step]))
    for lo, hi in zip(starts[ends - starts > FEW_SETS], ends[ends - starts > FEW_SETS]):
        group = np.arange(lo, hi)
        some = max(1, PAIRS_AT_ONCE // len(group))
        linked = [near(np.repeat(group[i: i + some], len(group)), np.tile(group, len(group[i: i + some]))) for i in range(0, len(group), some)]
        roots = local_roots(np.concatenate(linked).reshape(len(group), len(group)))
        ties.append((node[lo:hi], node[lo:hi][roots]))
    a, b = (np.concatenate(x) for x in zip(*ties))
    pairs = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)])[:, a != b], axis=1)
    return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def _candidate_sets(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sets, waiting = [], [], 0
            expected = batch.column(1).to_numpy()
            for i, words in documents_words(batch.column(0)):
                shingles = shingle_set(words, width)
                if len(shingles) and set_digest(shingles) == expected[i]:
                    rows.append(i)
                    sets.append(shingles.tobytes())
                    waiting += len(shingles)
                if rows and (waiting > HASHES_AT_ONCE or i == batch.num_rows - 1):
                    kept = pa.array(rows, pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(1).take(kept), batch.column(2).take(kept), pa.array(sets, pa.binary())],
                        ["digest", "cluster", "shingles"])
                    rows, sets, waiting = [], [], 0

    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, by products of presence matrices."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, where, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    column = (np.cumsum(common) - 1)[where]
    keep = common[where]
    owner, column = owner[keep], column[keep]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts = np.zeros((n, n), dtype=np.float32)
    for at in range(0, int(np.count_nonzero(common)), COLUMNS):
        lo, hi = np.searchsorted(column, [at, at + COLUMNS])
        present = np.zeros((n, min(COLUMNS, int(column[hi - 1]) - at + 1)), dtype=np.float32)
        present[owner[lo:hi], column[lo:hi] - at] = 1
        counts += present @ present.T
    return counts.astype(np.int64)


def _compare(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in sorted_groups(batches, ["cluster", "level", "low", "high"]):
            sets = [np.frombuffer(s.as_py(), dtype=np.uint64) for s in block["shingles"]]
            sizes = np.array([len(s) for s in sets])
            part = block["part"].to_numpy()
            pairs = comparable(part, block["low"][0].as_py(), block["high"][0].as_py())
            shared = shared_counts(sets)
            linked = pairs & (shared * (100 + percent) >= percent * (sizes[:, None] + sizes[None, :]))
            roots = local_roots(linked)
            tied = np.flatnonzero(roots != np.arange(len(roots)))
            if len(tied):
                node = block["digest"].to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[roots[tied]])], ["a", "b"])

    return run


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 80, differing: int = 0) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id), one per document.

    Two documents link when their sets of ``width``-word shingles have a Jaccard similarity
    of ``percent`` or more; ``component_id`` is the smallest doc_id that links reach.
    ``differing`` is how many partitions of a combination's group may differ: more of them
    make signatures more numerous and, at high thresholds, more selective.

    No link is missed.

    A text of fewer than ``width`` words is one shingle. A null text or one without words has
    an empty set, links with nothing and forms its own component. Rows that repeat a doc_id are
    compared one by one. Other columns are ignored. An empty table gives an empty result.
    """
    described = stored(documents.select("doc_id", "text").mapInArrow(
        _describe(width), "doc_id long, digest long, n_shingles long, profile binary"), "shingle-sets")
    classes = described.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))

    by_mark = Window.partitionBy("mark")
    signed = documents.select("text").mapInArrow(_sign(width, percent, differing), "digest long, mark long")
    marks = signed.withColumns({"lowest": F.min("digest").over(by_mark), "highest": F.max("digest").over(by_mark), "sets": F.count("*").over(by_mark)})
    # Similar sets have many signatures in common; one of them will do for the same sets. A set of a larger group is a row of its own.
    alone = F.when(F.col("sets") > PROFILED_SETS, F.col("digest"))
    groups = marks.where("lowest < highest").groupBy("mark", "lowest", alone.alias("alone")).agg(F.sort_array(F.collect_set("digest")).alias("members"))
    groups = stored(groups.groupBy("lowest", "alone", "members").agg(F.min("mark").alias("mark")), "shared-signatures")
    profiles = described.where("digest is not null").dropDuplicates(["digest"]).select("digest", "n_shingles", "profile")
    few = groups.where("alone is null").select("mark", F.explode("members").alias("digest")).join(profiles, "digest")
    plausible = by_group(few, ["mark"], ["digest"]).mapInArrow(_plausible(percent), "a long, b long")
    shared = plausible.unionByName(groups.where("alone is not null").select(F.col("alone").alias("a"), F.col("lowest").alias("b")))
    clusters = connected_components(shared.where("a != b").distinct())
    clusters = stored(clusters.join(classes, F.col("node") == F.col("digest")).select("digest", "first_id", F.col("component").alias("cluster")), "clusters")

    wanted = clusters.select(F.col("first_id").alias("wanted_id"), "digest", "cluster")
    if clusters.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    texts = documents.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")))
    sets = stored(
        texts.select("text", "digest", "cluster").mapInArrow(_candidate_sets(width), "digest long, cluster long, shingles binary")
        .dropDuplicates(["digest"]), "candidate-sets")
    # Sets that can be similar lie on one level of sizes or on neighbouring ones, so each set is compared on its own
    # level and the next. That cuts clusters that one common passage holds together.
    size = F.length("shingles") / 8
    level = F.floor(F.log(size) / (1.001 * math.log(100 / percent))) if percent < 100 else size
    levelled = sets.withColumn("level", F.explode(F.array(level.cast("long"), level.cast("long") + 1)))
    blocks = pair_blocks(levelled, ["cluster", "level"], F.col("digest"), F.greatest(size, F.lit(SET_LOAD / 1000)), SET_LOAD)
    links = by_group(blocks, ["cluster", "level", "low", "high"]).mapInArrow(_compare(percent), "a long, b long")
    components = connected_components(links)

    members = classes.join(components, F.col("digest") == F.col("node"), "left").select(
        "digest", "first_id", F.coalesce("component", "digest").alias("component"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(smallest, "component").select("digest", "component_id")
    return described.select("doc_id", "digest", "n_shingles").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
