"""Toxicity of texts by a weighted finite-state grammar over clauses.

Small transducers read the words of a clause: one looks for insults, one for threats, one for
somebody they are aimed at, one for a negation before them and one for reported speech.
Their product reads them all at once and ends in a state that says what kind of clause it was.
Kinds have weights, and a text is scored by the clauses it has of each kind, not by single words.

Insults come from a short word list and from labelled texts: words, and stems that several
words share, which occur in toxic texts and hardly ever in others.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.groups import side, stored
from orderlens.llm.sampling import fold, labelled_sample

# Word lists of the grammar, in lower case.
INSULTS = ("clown", "coward", "disgusting", "dumb", "fool", "freak", "garbage", "idiot", "jerk", "loser", "moron",
           "pathetic", "scum", "stupid", "trash", "ugly", "vermin", "worthless")
THREATS = ("beat", "burn", "destroy", "hurt", "kill", "murder", "punch", "shoot", "stab", "strangle")
TARGETS = ("you", "your", "yours", "yourself", "they", "them", "he", "him", "she", "her", "these", "those")
NEGATIONS = ("not", "never", "no", "nobody", "without", "isn", "aren", "wasn", "don", "doesn", "didn", "won")
REPORTS = ("said", "says", "wrote", "writes", "claimed", "quoted", "reported", "called", "according", "alleged")

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
STEM_LENGTHS = range(3, 9)
TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")
BREAKS = frozenset(".!?;:\n")

# Transitions (state, symbol) -> state of the transducers; other symbols leave a state as it is.
PARTS = (
    {(0, INSULT): 1},
    {(0, THREAT): 1, (1, TARGET): 2},
    {(0, TARGET): 1},
    # A negation reaches the two words after it; once it has met an insult or threat it stays.
    {(0, NEGATION): 2, (1, NEGATION): 2, (2, NEGATION): 2, (2, OTHER): 1, (1, OTHER): 0, (2, TARGET): 1, (1, TARGET): 0,
     (2, INSULT): 3, (1, INSULT): 3, (2, THREAT): 3, (1, THREAT): 3},
    {(0, REPORT): 1},
)
STATES = (2, 3, 2, 4, 2)
# Kinds of clauses with their weights before anything is learned.
KINDS = {"insult": 2.0, "insult at somebody": 3.0, "threat": 0.5, "threat at somebody": 3.0, "negated": 0.5, "reported": 0.5}
BASE = -3.0


def compose() -> tuple[np.ndarray, np.ndarray]:
    """The product of the transducers: next state by (state, symbol), and the kind each state ends in (-1: none)."""
    states = list(itertools.product(*map(range, STATES)))
    number = {s: i for i, s in enumerate(states)}
    step = np.array([[number[tuple(p.get((x, symbol), x) for p, x in zip(PARTS, s))] for symbol in range(6)] for s in states])
    names = list(KINDS)

    def kind(insult: int, threat: int, target: int, negated: int, reported: int) -> int:
        if not insult and not threat:
            return -1
        if negated == 3:
            return names.index("negated")
        if reported:
            return names.index("reported")
        if threat == 2:
            return names.index("threat at somebody")
        if insult:
            return names.index("insult at somebody" if target else "insult")
        return names.index("threat")

    return step, np.array([kind(*s) for s in states])


class Grammar:
    """Counts the clauses of each kind in a text, given the learned insult words and stems."""

    def __init__(self, words: list[str], stems: list[str]):
        self.step, self.kind = (x.tolist() for x in compose())
        self.symbols = {w: s for s, ws in ((REPORT, REPORTS), (NEGATION, NEGATIONS), (TARGET, TARGETS), (THREAT, THREATS), (INSULT, (*INSULTS, *words))) for w in ws}
        self.stems = set(stems)
        whole = [re.escape(w) + r"(\PL|$)" for w in sorted({*INSULTS, *THREATS, *words})]
        marks = [*whole, *map(re.escape, sorted(self.stems))]
        # One expression cannot hold any number of marks.
        self.signs = [rf"(?i)(^|\PL)({'|'.join(marks[i:i + 1000])})" for i in range(0, len(marks), 1000)]

    def symbol(self, word: str) -> int:
        known = self.symbols.get(word)
        if known is None:
            known = INSULT if any(word[:n] in self.stems for n in STEM_LENGTHS) else OTHER
        return known

    def count(self, text: str) -> list[int]:
        counts = [0] * len(KINDS)
        state = 0
        for token in itertools.chain(TOKEN.findall(text.lower()), "."):
            if token in BREAKS:
                if self.kind[state] >= 0:
                    counts[self.kind[state]] += 1
                state = 0
            else:
                state = self.step[state][self.symbol(token)]
        return counts

    def features(self, texts: pa.Array) -> np.ndarray:
        """log(1 + clauses) of each kind for each text; texts without any insult or threat word are not parsed."""
        texts = pc.fill_null(texts, "")
        out = np.zeros((len(texts), len(KINDS)))
        signed = [pc.match_substring_regex(texts, s).to_numpy(zero_copy_only=False) for s in self.signs]
        for i in np.flatnonzero(np.any(signed, axis=0)):
            out[i] = np.log1p(self.count(texts[int(i)].as_py()))
        return out


def learn_insults(texts: DataFrame) -> tuple[list[str], list[str]]:
    """All words and stems that mark toxic texts, from rows (text, label).

    A mark stands in toxic texts at least 49 times out of 50, and so often that chance would hardly produce
    one like it among all candidates. In toxic texts it counts once after each different word, so that copies of
    one text add nothing. A stem makes the longer stems and words it begins redundant.
    """
    sizes = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return [], []
    words = texts.select("label", F.split(F.lower("text"), r"[^\p{L}]+").alias("word"))
    words = words.withColumn("before", F.concat(F.array(F.lit("")), "word"))
    words = words.select("label", F.explode(F.arrays_zip("word", "before")).alias("pair")).where("length(pair.word) >= 3")
    paired = words.groupBy("pair.word", "pair.before").agg(F.max("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    counted = stored(paired.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "toxic-words")
    begun = [F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in STEM_LENGTHS]
    marks = F.explode(F.array(F.struct(F.col("word").alias("mark"), F.lit(False).alias("stem")), *[F.struct(b.alias("mark"), F.lit(True).alias("stem")) for b in begun]))
    totals = counted.select(marks.alias("m"), "toxic", "clean").select("m.*", "toxic", "clean").where("mark is not null").groupBy("mark", "stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    chance = math.log((toxic + clean) / toxic)
    sure = math.log(100 * max(counted.count(), 1))
    good = totals.where((F.col("toxic") >= 49 * F.col("clean")) & (F.col("toxic") * chance >= sure))
    good = stored(good.select("mark", "stem"), "toxic-marks")
    # A stem covers the words it begins, itself among them, and all longer stems.
    shorter = [F.when(F.length("mark") - F.col("stem").cast("int") >= n, F.substring("mark", 1, n)) for n in STEM_LENGTHS]
    begun_by = good.select("mark", "stem", F.explode(F.array_compact(F.array(*shorter))).alias("start"))
    covered = begun_by.join(good.where("stem").select(F.col("mark").alias("start")), "start", "left_semi")
    marks = good.join(covered, ["mark", "stem"], "left_anti").collect()
    return sorted(r.mark for r in marks if not r.stem), sorted(r.mark for r in marks if r.stem)


def fit_weights(features: np.ndarray, labels: np.ndarray, firmness: float = 0.05) -> np.ndarray:
    """Base and kind weights by logistic regression, drawn towards those of the bare grammar."""
    prior = np.array([BASE, *KINDS.values()])
    x = np.column_stack([np.ones(len(features)), features])
    weights = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - firmness * (weights - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + firmness * np.eye(len(prior)), slope)
        weights = weights + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _features(model):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(*model.value)
        for batch in batches:
            counted = grammar.features(batch.column(0))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(list(counted), pa.list_(pa.float64()))], ["label", "features"])

    return run


def _score(model):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, stems, weights = model.value
        grammar = Grammar(words, stems)
        for batch in batches:
            score = 1 / (1 + np.exp(-(weights[0] + grammar.features(batch.column(1)) @ weights[1:])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return run


def score_toxicity(documents: DataFrame, training: DataFrame, per_label: int = 12_000) -> DataFrame:
    """Rows (doc_id, score, predicted), one per document; ``predicted`` is 1 where the score is 0.5 or more.

    ``training`` has doc_id and toxic (0 or 1). Up to ``per_label`` documents of each label teach the
    insults and the weights; labels that are null or of absent documents teach nothing, and a document
    with several labels is toxic if one says so. Without both labels the bare grammar scores.

    A null or empty text has no clauses and gets the lowest score. Other columns are ignored. An empty table
    gives an empty result.
    """
    spark = documents.sparkSession
    labels = training.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    sample = side(stored(labelled_sample(labels, per_label, 2 * per_label), "toxicity-sample"))
    texts = stored(documents.select("doc_id", "text").where("text is not null").join(sample, "doc_id").select("text", "label"), "toxicity-texts")
    words, stems = learn_insults(texts)
    rows = texts.mapInArrow(_features(spark.sparkContext.broadcast((words, stems))), "label int, features array<double>").groupBy("label", "features").count().collect()
    weights = np.array([BASE, *KINDS.values()])
    if len({r.label for r in rows}) == 2:
        times = [r["count"] for r in rows]
        weights = fit_weights(np.repeat([r.features for r in rows], times, axis=0), np.repeat([r.label for r in rows], times))
    model = spark.sparkContext.broadcast((words, stems, weights))
    return documents.select("doc_id", "text").mapInArrow(_score(model), "doc_id long, score double, predicted int")


def held_out_toxicity(documents: DataFrame, labels: DataFrame, folds: int = 5, held: int = 0) -> DataFrame:
    """Toxicity of all documents by a model that has not seen the labels of fold ``held``, marked ``held_out``."""
    is_held = F.coalesce(fold(F.col("doc_id"), folds) == held, F.lit(False))
    return score_toxicity(documents, labels.where(~is_held)).select("doc_id", is_held.alias("held_out"), "score", "predicted")
