"""How quality filters overlap, for every order in which they can run.

Each filter keeps sorted posting lists of the documents that fail it, one per part of the corpus and
range of ids. What a filter removes after others is the difference between its list and the union of
theirs. Galloping merges find these sets inside each range, and only their sizes are summed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.groups import by_group, sorted_groups, stored

RANGE_IDS = 8192
WORD_GAP = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def gallop(postings: list[int], at: int, value: int) -> int:
    """The first place from ``at`` on whose posting is ``value`` or more, in steps that double."""
    step, end = 1, len(postings)
    while at + step < end and postings[at + step] < value:
        at += step
        step *= 2
    hi = min(at + step, end)
    while at < hi:
        middle = (at + hi) // 2
        if postings[middle] < value:
            at = middle + 1
        else:
            hi = middle
    return at


def union(lists: list[list[int]]) -> list[int]:
    """Merge sorted posting lists: the list with the smallest head hands on its whole run up to the next head."""
    heads = [0] * len(lists)
    merged: list[int] = []
    open_lists = [k for k, postings in enumerate(lists) if postings]
    while len(open_lists) > 1:
        open_lists.sort(key=lambda k: lists[k][heads[k]])
        first, second = open_lists[0], open_lists[1]
        stop = lists[second][heads[second]]
        postings, at = lists[first], heads[first]
        heads[first] = end = gallop(postings, at, stop)
        merged += postings[at:end]
        if end < len(postings) and postings[end] == stop:
            heads[first] = end = end + 1
        if end == len(postings):
            open_lists.pop(0)
    for k in open_lists:
        merged += lists[k][heads[k]:]
    return merged


def difference(postings: list[int], gone: list[int]) -> list[int]:
    """The postings that ``gone`` lacks, taken over in runs between its entries."""
    left: list[int] = []
    at = there = 0
    while at < len(postings):
        there = gallop(gone, there, postings[at])
        if there == len(gone):
            return left + postings[at:]
        end = gallop(postings, at, gone[there])
        left += postings[at:end]
        at = end + (end < len(postings) and postings[end] == gone[there])
    return left


def removals(fails: list[list[int]], good: np.ndarray, toxic: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """(set of earlier filters, filter, removed, good and toxic ones among them) for one range of ids.

    Sets of filters are bit masks, and postings are places in ``good`` and ``toxic``.
    """
    for earlier in range(2 ** len(fails)):
        gone = union([fails[k] for k in range(len(fails)) if earlier >> k & 1])
        for k, postings in enumerate(fails):
            if not earlier >> k & 1:
                removed = difference(postings, gone)
                yield earlier, k, len(removed), int(good[removed].sum()), int(toxic[removed].sum())


SIZES = "part string, earlier int, filter int, documents long, removed long, good_lost long, toxic_lost long"


def _count(filters: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in sorted_groups(batches, ["id_range"]):
            parts = block["part"].combine_chunks().dictionary_encode()
            codes, failing, marks = parts.indices.to_numpy(), block["failing"].to_numpy(), block["marks"].to_numpy()
            rows = []
            for code, part in enumerate(parts.dictionary.to_pylist()):
                mine = codes == code
                fails, marked = failing[mine], marks[mine]
                lists = [np.flatnonzero(fails >> k & 1).tolist() for k in range(filters)]
                rows += [(part, earlier, k, len(fails), *sizes) for earlier, k, *sizes in removals(lists, marked & 1, marked >> 1)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [f.split()[0] for f in SIZES.split(", ")]).cast(
                pa.schema([("part", pa.string()), ("earlier", pa.int32()), ("filter", pa.int32()), *[(c, pa.int64()) for c in ("documents", "removed", "good_lost", "toxic_lost")]]))

    return run


def audit_filters(checked: DataFrame, filters: dict[str, Column], part: Column, good: Column, toxic: Column) -> DataFrame:
    """Follow the filters through all their orders: one row per part, ``filter_order`` and ``step``.

    ``filters`` names the condition under which a document fails each filter, with one letter each. Rows
    count documents of the part: kept after the step, removed by it, redundant (failing its filter but
    removed earlier), unique_fails (failing no other filter), good_lost and toxic_lost among the removed, and
    shapley (what its filter removes, summed over all orders).

    A null condition does not fail, a null part is the empty string, and repeated rows count
    each. Rows without a doc_id are spread over ranges of their own. An empty table gives an empty result.
    """
    names = list(filters)
    bit = lambda condition, k: F.when(condition, 1 << k).otherwise(0)
    add = lambda bits: sum(bits[1:], bits[0]).cast("int")
    id_range = F.floor(F.coalesce("doc_id", F.monotonically_increasing_id()) / RANGE_IDS)
    rows = checked.select(id_range.alias("id_range"), F.col("doc_id"), F.coalesce(part, F.lit("")).alias("part"),
                          add([bit(c, k) for k, c in enumerate(filters.values())]).alias("failing"), add([bit(good, 0), bit(toxic, 1)]).alias("marks"))
    counted = by_group(rows, ["id_range"], ["doc_id"]).select("id_range", "part", "failing", "marks").mapInArrow(_count(len(names)), SIZES)
    sums = counted.groupBy("part", "earlier", "filter").agg(*[F.sum(c).alias(c) for c in ("documents", "removed", "good_lost", "toxic_lost")])
    sums = stored(sums, "filter-removals")

    # A filter stands after a given set of others in |set|! * |rest|! of all orders.
    others = len(names) - 1
    weights = F.array(*[F.lit(factorial(n) * factorial(others - n)) for n in range(len(names))])
    before = F.bit_count("earlier")
    whole = sums.groupBy("part", "filter").agg(
        F.sum(F.col("removed") * F.element_at(weights, before + 1)).alias("shapley"), F.max(F.when(before == 0, F.col("removed"))).alias("fails"),
        F.max(F.when(before == others, F.col("removed"))).alias("unique_fails"))

    steps = [("".join(names[k] for k in order), at + 1, sum(1 << k for k in order[:at]), k)
             for order in permutations(range(len(names))) for at, k in enumerate(order)]
    steps = F.broadcast(checked.sparkSession.createDataFrame(steps, "filter_order string, step int, earlier int, filter int"))
    so_far = F.sum("removed").over(Window.partitionBy("part", "filter_order").orderBy("step"))
    return sums.join(whole, ["part", "filter"]).join(steps, ["earlier", "filter"]).select(
        "part", "filter_order", "step", (F.col("documents") - so_far).alias("kept"), "removed", (F.col("fails") - F.col("removed")).alias("redundant"),
        "unique_fails", "good_lost", "toxic_lost", "shapley")


def check_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows (doc_id, lang, short, repetitive, shouting, marked, copied, good, toxic), one per document.

    The flags say that a text has under 200 words, under half of them distinct, over 3% capitals A-Z, one of
    the characters ``#$%&*|``, or equals the text of a smaller doc_id. ``good`` and ``toxic`` come from the labels.
    A null text is empty, and so fails the first filter alone, besides being a copy of other empty ones.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, WORD_GAP), lambda w: w != "")
    flags = documents.select("doc_id", "lang", text.alias("text"), words.alias("words")).select(
        "doc_id", "lang", F.sha2("text", 256).alias("digest"),
        (F.size("words") < 200).alias("short"),
        (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("repetitive"),
        (100 * (F.length("text") - F.length(F.translate("text", CAPITALS, ""))) > 3 * F.length("text")).alias("shouting"),
        F.col("text").rlike(r"[#$%&*|]").alias("marked"))
    flags = stored(flags, "filter-flags")
    # The join is by id, so that many copies of one text do not meet in one task.
    first = flags.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("digest", "doc_id", F.lit(True).alias("first"))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    joined = flags.join(first, ["doc_id", "digest"], "left").join(known, "doc_id", "left")
    return joined.withColumn("copied", F.col("first").isNull() & F.col("doc_id").isNotNull()).drop("digest", "first")
