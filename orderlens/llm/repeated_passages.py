"""Find passages that repeat across documents, also with small changes, by collinear chaining.

Seeds are short runs of words, chosen so that any two equal stretches of ``WIDTH + WINDOW - 1`` words
share one, which leaves seeds between changes that are ten words apart. Each seed ties its documents to the one with the smallest id that has it, so that a
passage of thousands of documents gives thousands of ties and not their square. The seeds
that a document shares with another are chained where they follow in the same order in
both, at a cost for the gaps between them. A Fenwick tree finds the best seed to continue from.
Short runs also agree by chance, so a chain counts only with ``LEAST_SHARED`` equal words.
Each seed also carries a trace of the words around it, which shows how many words between two seeds are
equal, and how far a passage goes on beyond its outermost seeds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.groups import by_group, sorted_groups, stored
from orderlens.llm.hashing import documents_words, join_words

WIDTH = 6
WINDOW = 4
SEED_SCORE = 12
GAP_COST = 0.2
LONGEST_GAP = 36
LEAST_SHARED = 12
# A trace holds one digit for each of the words before and after a seed: 0 for none, or one of six values.
AROUND = 11
PLACES = 7 ** np.arange(2 * AROUND, dtype=np.int64)


def choose_seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a text's seeds: the smallest of every ``WINDOW`` neighbouring runs of words."""
    runs = join_words(words, WIDTH)
    if not len(runs):
        return np.zeros(0, dtype=np.int64), runs
    window = min(WINDOW, len(runs))
    lowest = np.lib.stride_tricks.sliding_window_view(runs, window).argmin(axis=1) + np.arange(len(runs) - window + 1)
    at = lowest[np.append(True, lowest[1:] != lowest[:-1])]
    return at, runs[at]


def traces(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Traces of the words around the seeds of a text, those next to a seed first on each side."""
    edge = np.zeros(AROUND, dtype=np.int64)
    digits = np.concatenate([edge, (words % np.uint64(6)).astype(np.int64) + 1, edge])
    step = np.arange(AROUND)
    return digits[at[:, None] + np.concatenate([AROUND - 1 - step, AROUND + WIDTH + step])] @ PLACES


def agreement(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which words before and after each seed are equal by the traces in both texts: (seed, side, distance)."""
    own, other = own[:, None] // PLACES % 7, other[:, None] // PLACES % 7
    return ((own == other) & (own > 0)).reshape(-1, 2, AROUND)


def reach(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words a passage goes on before and after each seed, and how many of them are equal: (seed, side) each.

    It goes on over a changed word where more than two equal ones follow.
    """
    gain = np.cumsum(np.where(same, 1, -2), axis=2)
    words = np.where(gain.max(axis=2) > 0, gain.argmax(axis=2) + 1, 0)
    return words, (same & (np.arange(AROUND) < words[:, :, None])).sum(axis=2)


def _seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, places, seeds, around = [], [], [], []
        for row, words in documents_words(batch.column(1)):
            at, runs = choose_seeds(words)
            rows.append(np.full(len(at), row))
            places.append(at)
            seeds.append(runs)
            around.append(traces(words, at))
        if rows:
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate(seeds).view(np.int64)), batch.column(0).take(pa.array(np.concatenate(rows))),
                pa.array(np.concatenate(places).astype(np.int32)), pa.array(np.concatenate(around))], ["seed", "doc_id", "at", "trace"])


def chain(own: np.ndarray, other: np.ndarray) -> list[np.ndarray]:
    """Best chains of seeds that ascend in both texts, as index lists, best first.

    Rows are sorted by ``own``. A chain scores ``SEED_SCORE`` for each seed and pays ``GAP_COST`` for each word it
    moves on in either text. The cost splits into a part of each seed, so the best seed to continue from is a
    maximum over all smaller places in the other text, which the tree keeps.
    """
    n = len(own)
    paid = (GAP_COST * (own + other)).tolist()
    score, came = [0.0] * n, [-1] * n
    if n == 1 or (np.diff(other) > 0).all() and (np.diff(own) > 0).all():
        # All in order: nothing beats going on from the seed before.
        for i in range(n):
            before = score[i - 1] + paid[i - 1] - paid[i] if i else 0.0
            score[i], came[i] = SEED_SCORE + max(before, 0.0), i - 1 if before > 0 else -1
    else:
        rank = (np.unique(other, return_inverse=True)[1] + 1).tolist()
        size = max(rank)
        best: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)
        starts = np.searchsorted(own, own, side="left").tolist()
        added = 0
        for i in range(n):
            while added < starts[i]:
                entry, k = (score[added] + paid[added], added), rank[added]
                while k <= size:
                    best[k] = max(best[k], entry)
                    k += k & -k
                added += 1
            top, k = (-np.inf, -1), rank[i] - 1
            while k > 0:
                top = max(top, best[k])
                k -= k & -k
            before = top[0] - paid[i]
            score[i], came[i] = SEED_SCORE + max(before, 0.0), top[1] if before > 0 else -1
    chains, used = [], [False] * n
    for i in sorted(range(n), key=lambda i: -score[i]):
        picked = []
        while i >= 0 and not used[i]:
            used[i] = True
            picked.append(i)
            i = came[i]
        if picked:
            # However good a chain is, a long stretch without seeds is not part of a passage.
            links = np.array(picked[::-1])
            wide = np.maximum(np.diff(own[links]), np.diff(other[links])) > LONGEST_GAP
            chains += np.split(links, np.flatnonzero(wide) + 1)
    return chains


def align(own: np.ndarray, other: np.ndarray, between: np.ndarray | int = 0) -> tuple[int, int]:
    """Length in words of a chain's stretch of the own text, and how many of them align with equal words.

    ``between`` is how many words next to the seeds are equal in each gap.
    """
    step = np.minimum(np.diff(own), np.diff(other))
    equal = np.minimum(step, WIDTH + between)
    return int(own[-1] - own[0]) + WIDTH, int(equal.sum()) + WIDTH


def _passages(least_words: int, least_equal: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for group in sorted_groups(batches, ["doc_id"]):
            partner, own, other = (group[c].to_numpy() for c in ("other_id", "at", "other_at"))
            order = np.lexsort((other, own, partner))
            partner, own, other = partner[order], own[order], other[order]
            same = agreement(*(group[c].to_numpy()[order] for c in ("trace", "other_trace")))
            runs = np.logical_and.accumulate(same, axis=2).sum(axis=2)
            more, more_equal = reach(same)
            cuts = np.flatnonzero(np.append(True, partner[1:] != partner[:-1]))
            found = []
            for lo, hi in zip(cuts, np.append(cuts[1:], len(partner))):
                for links in chain(own[lo:hi], other[lo:hi]):
                    links = links + lo
                    length, equal = align(own[links], other[links], runs[links[:-1], 1] + runs[links[1:], 0])
                    first, last = links[0], links[-1]
                    start, end = int(own[first] - more[first, 0]), int(own[first] + length + more[last, 1])
                    equal += int(more_equal[first, 0] + more_equal[last, 1])
                    if equal >= max(LEAST_SHARED, least_equal * (end - start)):
                        found.append((start, end, equal, int(partner[lo])))
            # One passage may be shared with several documents, each holding a part of it.
            doc, merged = group["doc_id"][0].as_py(), []
            for start, end, equal, with_id in sorted(found):
                if merged and start <= merged[-1][1] + 1:
                    last = merged[-1]
                    new = max(0, end - last[1])
                    merged[-1] = (last[0], max(last[1], end), last[2] + min(equal, new), last[3] | {with_id})
                else:
                    merged.append((start, end, equal, {with_id}))
            out += [(doc, a, b, equal, sorted(ids)) for a, b, equal, ids in merged if b - a >= least_words]
            if len(out) > 10_000:
                yield _rows(out)
                out = []
        if out:
            yield _rows(out)

    return run


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
    names = ["doc_id", "start_word", "end_word", "equal_words", "other_ids"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def repeated_passages(documents: DataFrame, least_words: int = 50, least_equal: float = 0.5) -> DataFrame:
    """Rows (doc_id, start_word, end_word, equal_words, other_ids), one per passage that an earlier document has too.

    A passage is a stretch of ``least_words`` words or more, words being counted from 0 and the end exclusive. ``other_ids``
    are the documents with smaller ids that hold it or parts of it, one for each seed. At least ``least_equal`` of its words are aligned
    with equal ones. The first document of a passage has no row for it and stands in the ``other_ids`` of the rest.

    Texts that are null or shorter than a seed have no passages, and neither have rows without a doc_id. Rows that repeat a
    doc_id count as one document. Other columns are ignored. An empty table gives an empty result.
    """
    seeds = stored(documents.select("doc_id", "text").where("doc_id is not null").mapInArrow(_seeds, "seed long, doc_id long, at int, trace long"), "seeds")
    # The first holder of each shared seed is stored, so that the join can split seeds of very many documents.
    first = seeds.groupBy("seed").agg(F.min(F.struct("doc_id", "at", "trace")).alias("first"), F.max("doc_id").alias("last_id"))
    first = first.where("first.doc_id < last_id").select(
        "seed", F.col("first.doc_id").alias("other_id"), F.col("first.at").alias("other_at"), F.col("first.trace").alias("other_trace"))
    placed = seeds.join(stored(first, "shared-seeds"), "seed").where("doc_id > other_id").drop("seed")
    return by_group(placed, ["doc_id"]).mapInArrow(
        _passages(least_words, least_equal), "doc_id long, start_word long, end_word long, equal_words long, other_ids array<long>")
