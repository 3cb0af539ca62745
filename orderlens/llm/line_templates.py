"""Drop lines that recur across documents, also where they differ in a variable field.

Lines are filed in a log-template tree of fixed depth: by their number of words, then by
their leading words, then by a template of the rest. Words with a digit are fields and match
any such word. Besides, one stretch of the rest, a quarter of it, may vary: a line belongs to
the template of all its words and to those that leave one stretch open. Paths through
the tree are hashes, so templates are counted like words, without comparing lines.

Fields may also stand in several places, or in short lines. Among the lines of equal length and leading
words, a word that few documents have in its place is taken for a field. What is few depends on the
field, so each line is masked at several shares of the documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.groups import side, stored
from orderlens.llm.hashing import MULTIPLIER, SPACE, find_words, mix, powers, slices, text_buffers

LEADING = 2
STRETCHES = 4
FIELD = np.uint64(0x5851F42D4C957F2D)
# Words that fewer than this share of the documents have in a place are masked; 0 masks those of too few documents to recur.
SHARES = (0.0, 0.1, 0.5, 0.9)
# Lines with fewer fixed words than this also begin alike by chance, so they must recur in more documents.
FIRM_WORDS = 6
SHORT_FACTOR = 3
DIGIT = np.zeros(256, dtype=bool)
DIGIT[48:58] = True


def line_paths(words: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Template hashes of lines given by their first word and number of words: (line, template).

    A line whose rest has fewer words than there are stretches has only the template of all its words.
    """
    line = np.repeat(np.arange(len(first)), count)
    place = np.arange(len(line)) - np.repeat(np.cumsum(count) - count, count)
    value = mix(words[np.repeat(first, count) + place]) * powers(int(count.max(initial=1)))[place]
    rest = np.maximum(count - LEADING, 0)[line]
    stretch = np.where(place >= LEADING, (place - LEADING) * STRETCHES // np.maximum(rest, 1), STRETCHES)
    sums = np.zeros((len(first), STRETCHES + 1), dtype=np.uint64)
    cell = line * (STRETCHES + 1) + stretch
    filled, start = np.unique(cell, return_index=True)
    if len(cell):
        sums.ravel()[filled] = np.add.reduceat(value, start) if np.all(np.diff(cell) >= 0) else _sum_by(cell, value, filled)
    whole = sums.sum(axis=1, dtype=np.uint64)
    root = mix(count.astype(np.uint64) * MULTIPLIER)
    lines, paths = [np.arange(len(first))], [mix(root + whole)]
    long = np.flatnonzero(count - LEADING >= STRETCHES)
    for s, mark in enumerate(powers(STRETCHES + 1)[1:]):
        lines.append(long)
        paths.append(mix(root[long] + whole[long] - sums[long, s] + mark))
    return np.concatenate(lines), np.concatenate(paths)


def _sum_by(cell: np.ndarray, value: np.ndarray, filled: np.ndarray) -> np.ndarray:
    order = np.argsort(cell, kind="stable")
    return np.add.reduceat(value[order], np.searchsorted(cell[order], filled))


def _templates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_buffers(batch.column(1))
        keys = batch.column(0).to_numpy()
        for lo, hi in slices(bounds):
            own = bounds[lo: hi + 1]
            starts, lengths, words = find_words(data, own)
            if not len(starts):
                continue
            text = data[own[0]: own[-1]]
            digits = np.append(0, np.cumsum(DIGIT[text]))
            at = starts - own[0]
            words = np.where(digits[at + lengths] > digits[at], FIELD, words)
            # A line begins after each line feed and with each document.
            feeds = np.flatnonzero(text == 10) + 1
            begins = np.unique(np.concatenate([feeds, own[:-1] - own[0]]))
            first = np.searchsorted(at, begins)
            count = np.diff(np.append(first, len(at)))
            document = np.searchsorted(own - own[0], begins, side="right") - 1
            number = np.searchsorted(feeds, begins, side="right") - np.searchsorted(feeds, (own - own[0])[document], side="right")
            some = count > 0
            first, count, document, number = first[some], count[some], document[some], number[some]
            line, path = line_paths(words, first, count)
            second = np.where(count > 1, words[np.minimum(first + 1, len(words) - 1)], np.uint64(0))
            leaf = mix(mix(words[first] + count.astype(np.uint64) * MULTIPLIER) + second)
            lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(words)).astype(np.int32)), pa.array(words.astype(np.uint32).view(np.int32)))
            # A template counts once for each document, whose lines are all here.
            fresh = np.zeros(len(line), dtype=bool)
            fresh[np.unique(mix(path + document[line].astype(np.uint64) * MULTIPLIER), return_index=True)[1]] = True
            others = len(line) - len(first)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[lo + document[line]]), pa.array(number[line].astype(np.int32)), pa.array(path.view(np.int64)),
                 pa.concat_arrays([pa.array(leaf.view(np.int64)), pa.nulls(others, pa.int64())]), pa.concat_arrays([lists, pa.nulls(others, lists.type)]),
                 pa.array(fresh)],
                ["doc", "line", "template", "leaf", "words", "fresh"])


def _recurring(rows: DataFrame, keys: list[str], least: int) -> DataFrame:
    """The keys that occur in ``least`` documents or more, with their number of ``documents``."""
    return rows.groupBy(*keys, "doc").agg(F.lit(1).alias("one")).groupBy(*keys).agg(F.count("*").alias("documents")).where(F.col("documents") >= least)


def _recurring_templates(filed: DataFrame, documents: DataFrame, least: int) -> DataFrame:
    """The templates that occur in ``least`` of the ``documents`` (their ``doc``, once for each row) or more.

    A document's first line of each template is marked, so every task counts templates before the shuffle. Only those of
    documents that stand in several rows are compared by document."""
    repeated = side(stored(documents.groupBy("doc").count().where("count > 1").select("doc"), "repeated-documents"))
    firsts = filed.where("fresh").select("template", "doc")
    once = firsts.join(repeated, "doc", "left_anti").unionByName(firsts.join(repeated, "doc", "left_semi").distinct())
    return once.groupBy("template").count().where(F.col("count") >= least).select("template")


def _masked_hits(filed: DataFrame, worded: DataFrame, least: int) -> DataFrame:
    """Rows (doc, line) of the lines that recur once their fields are masked; half of the words or more must be fixed.

    Equal lines are masked as one, with the number of documents that hold them. Few lines get that far, so only their words
    are kept, taken from the texts once more (``worded``)."""
    lines = filed.where(F.col("leaf").isNotNull() & (F.col("length") > LEADING))
    leaves = side(stored(_recurring(lines, ["leaf"], least).select("leaf"), "line-leaves"))
    worded = worded.where(F.col("leaf").isNotNull() & (F.size("words") > LEADING))
    contents = worded.join(leaves, "leaf").groupBy("leaf", "template").agg(F.first("words").alias("words"), F.count_if("fresh").alias("copies"))
    contents = stored(contents, "line-contents")
    sizes = side(contents.groupBy("leaf").agg(F.sum("copies").alias("leaf_documents")))
    field = F.col("word") == int(FIELD & np.uint64(0xFFFFFFFF))
    # A cell is a word in its place; cells are many, so only their hash and that of their line are shuffled.
    cells = contents.join(sizes, "leaf").select("leaf", "template", "copies", "leaf_documents", F.posexplode("words").alias("place", "word")).select(
        F.xxhash64("leaf", "place", "word").alias("cell"), "template", "copies", "leaf_documents", field.alias("field"))
    common = cells.groupBy("cell").agg(F.sum("copies").alias("documents")).where(F.col("documents") >= least)
    # A word that stays fixed at one share of the documents does so at all smaller ones.
    shares = sum([(F.col("documents") >= share * F.col("leaf_documents")).cast("byte") for share in SHARES[1:]], F.lit(1).cast("byte"))
    fixed = cells.drop("copies").join(common, "cell").select("template", "cell", "field", shares.alias("shares")).repartition("template")
    masks = [F.struct(F.bit_xor(F.when(F.col("shares") > i, F.col("cell"))).alias("mask"),
                      F.count_if((F.col("shares") > i) & ~F.col("field")).alias("fixed")) for i in range(len(SHARES))]
    masked = fixed.groupBy("template").agg(F.array(*masks).alias("masks")).select("template", F.explode(F.array_distinct("masks")).alias("m")).select("template", "m.*")
    masked = lines.join(leaves, "leaf").select("doc", "line", "template", "length").join(masked, "template")
    masked = stored(masked.where("2 * fixed >= length").select("doc", "line", "mask", "fixed"), "masked-lines")
    enough = F.when(F.col("fixed") < FIRM_WORDS, SHORT_FACTOR * least).otherwise(least)
    recurring = _recurring(masked, ["mask", "fixed"], least).where(F.col("documents") >= enough)
    return masked.join(side(stored(recurring.select("mask", "fixed"), "recurring-masks")), ["mask", "fixed"]).select("doc", "line")


def drop_recurring_lines(documents: DataFrame, least_documents: int = 3) -> DataFrame:
    """Replace ``text`` by its lines whose templates occur in fewer than ``least_documents`` documents.

    Adds struct ``lines`` with the numbers of lines before (``total``) and of those ``dropped``. The kept lines stay in
    order, and lines without a word are always kept. Lines end with a line feed. A template counts once for each
    document that has it; rows equal in doc_id and text are one document. Lines with few fixed words and a field
    without digits must occur in ``SHORT_FACTOR`` times as many documents.

    A null text stays null with 0 lines, and an empty one has one empty line. All columns are kept, whatever their
    names, but one called ``lines`` is replaced. An empty table gives an empty result.
    """
    key = F.xxhash64("doc_id", "text")
    worded = documents.select(key.alias("doc"), "text").where("text is not null").mapInArrow(_templates, "doc long, line int, template long, leaf long, words array<int>, fresh boolean")
    filed = stored(worded.select("doc", "line", "template", "leaf", "fresh", F.size("words").alias("length")), "line-templates")
    recurring = _recurring_templates(filed, documents.where("text is not null").select(key.alias("doc")), least_documents)
    hits = filed.join(side(stored(recurring, "recurring-templates")), "template").select("doc", "line")
    hits = hits.unionByName(_masked_hits(filed, worded, least_documents))
    dropped = stored(hits.groupBy("doc").agg(F.collect_set("line").alias("__dropped")), "dropped-lines")
    return _without(documents.withColumn("__doc", key).join(side(dropped.withColumnRenamed("doc", "__doc")), "__doc", "left").drop("__doc"), F.split("text", "\n", -1))


def _without(marked: DataFrame, lines: Column) -> DataFrame:
    # As the one element of an array, the lines are split once and not for every place that is looked up.
    places = lambda held: F.array_except(F.sequence(F.lit(0), F.size(held) - 1), F.col("__dropped"))
    kept = F.transform(F.array(lines), lambda held: F.transform(places(held), lambda i: F.get(held, i)))[0]
    counts = F.struct(F.coalesce(F.size(lines), F.lit(0)).alias("total"), F.coalesce(F.size("__dropped"), F.lit(0)).alias("dropped"))
    counts = F.when(F.col("text").isNull(), F.struct(F.lit(0).alias("total"), F.lit(0).alias("dropped"))).otherwise(counts)
    return marked.withColumns({"lines": counts, "text": F.when(F.col("__dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))}).drop("__dropped")
