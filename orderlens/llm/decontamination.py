"""Find test items inside documents by MinHash containment search.

The items are small and the documents may be long, so their Jaccard similarity says nothing.
Containment does: if a document holds most of an item's shingles, it holds one of any few
of them. Each item, in a partition of items of like size, is known by the smallest hashes of
its shingles, just so many that a match cannot miss them all. Documents that hold one are
compared with the item's whole set.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.groups import stored
from orderlens.llm.hashing import documents_words, join_words, shingle_set

BLOCK_SHINGLES = 2_000_000
FILTER_BITS = 20


def _item_sets(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [words for _, words in documents_words(batch.column(1))]
            sets = [shingle_set(words, width) for words in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([min(width, len(words)) for words in texts], pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary()),
            ], ["item_id", "width", "item_shingles", "shingles"])

    return run


class ItemIndex:
    """The smallest hashes of a block of items, in partitions by item size."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        marks, owners, sizes = [], [], []
        for i, s in enumerate(sets):
            # So many shingles can be absent from a match, and one more cannot.
            sketch = s[: len(s) * (100 - percent) // 100 + 1]
            marks.append(sketch)
            owners.append(np.full(len(sketch), i))
            sizes.append(np.full(len(sketch), int(math.log2(len(s)))))
        marks, owners, sizes = (np.concatenate(x) for x in (marks, owners, sizes))
        self.partitions = []
        for size in np.unique(sizes):
            m, o = marks[sizes == size], owners[sizes == size]
            order = np.argsort(m, kind="stable")
            self.partitions.append((2**int(size) * percent / 100, m[order], o[order]))
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[marks >> np.uint64(64 - FILTER_BITS)] = True

    def matches(self, shingles: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, shared shingles) of every item that the shingles of a document contain."""
        probes = np.unique(shingles[self.filter[shingles >> np.uint64(64 - FILTER_BITS)]])
        if not len(probes):
            return
        found = []
        for least, marks, owners in self.partitions:
            if len(shingles) >= least:
                lo, hi = np.searchsorted(marks, probes, side="left"), np.searchsorted(marks, probes, side="right")
                found += [owners[a:b] for a, b in zip(lo, hi) if b > a]
        if found:
            own = np.unique(shingles)
            for i in np.unique(np.concatenate(found)):
                item = self.sets[i]
                at = np.minimum(np.searchsorted(own, item), len(own) - 1)
                shared = int(np.count_nonzero(own[at] == item))
                if 100 * shared >= self.percent * len(item):
                    yield int(i), shared


def _search(items, width: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, widths, sets = items.value
        sets = [np.frombuffer(s, dtype=np.uint64) for s in sets]
        # Items shorter than a shingle are looked up among document shingles of their own length.
        indexes = []
        for w in sorted(set(widths)):
            own = [i for i, of_item in enumerate(widths) if of_item == w]
            indexes.append((w, own, ItemIndex([sets[i] for i in own], percent)))
        for batch in batches:
            rows, found, shared, brief = [], [], [], []
            for row, words in documents_words(batch.column(1)):
                for w, own, index in indexes:
                    if len(words) >= w:
                        for i, n in index.matches(join_words(words, w)):
                            rows.append(row)
                            found.append(own[i])
                            shared.append(n)
                            brief.append(w < width and len(words) > w)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows, pa.int64())), pa.array([ids[i] for i in found], pa.int64()),
                pa.array([len(sets[i]) for i in found], pa.int64()), pa.array(shared, pa.int64()),
                pa.array(brief, pa.bool_()),
            ], ["doc_id", "item_id", "item_shingles", "shared_shingles", "brief"])

    return run


def contained_items(documents: DataFrame, items: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Rows (doc_id, item_id, item_shingles, shared_shingles, brief, containment) for every item found in a document.

    An item is found where ``percent`` or more of its distinct ``width``-word shingles occur in the
    document, anywhere and in any order. No such pair is missed. Items go out to the tasks in
    blocks of bounded size; more items than fit one block take further passes over the documents.

    An item of fewer than ``width`` words is one shingle, looked for among the document's runs of as many words.
    ``brief`` marks such an item in a longer document, where a few common words prove no leak. Null texts and those without words match nothing. Repeated rows give
    repeated pairs. Other columns are ignored. Without items or documents the result is empty.
    """
    spark = documents.sparkSession
    sets = stored(items.select("item_id", "text").mapInArrow(_item_sets(width), "item_id long, width long, item_shingles long, shingles binary").where("item_shingles > 0"), "item-sets")
    blocks = math.ceil((sets.agg(F.sum("item_shingles")).first()[0] or 0) / BLOCK_SHINGLES)
    schema = "doc_id long, item_id long, item_shingles long, shared_shingles long, brief boolean"
    found = spark.createDataFrame([], schema)
    for b in range(blocks):
        rows = sets.where(F.pmod(F.xxhash64("shingles"), F.lit(blocks)) == b).collect()
        if rows:
            block = spark.sparkContext.broadcast(([r.item_id for r in rows], [r.width for r in rows], [bytes(r.shingles) for r in rows]))
            found = found.unionByName(documents.select("doc_id", "text").mapInArrow(_search(block, width, percent), schema))
    return found.withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
