"""Language identification with a string kernel.

Two texts are as similar as the sets of short byte runs they contain (a blended spectrum
kernel over presence, with runs of one to three bytes). Some training texts serve as
landmarks: the Nyström method expresses every text by its similarity to them, and kernel
ridge regression separates each language from all others. The kernel is an inner
product, so the landmarks and their coefficients fold into one matrix, and a batch of texts is scored
by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.hashing import text_buffers
from orderlens.llm.groups import side, stored
from orderlens.llm.sampling import fold, labelled_sample

BINS = 1 << 15
ROWS = 64
LOWER = np.arange(256, dtype=np.uint32)
LOWER[65:91] += 32
LETTER = np.zeros(256, dtype=bool)
LETTER[65:91] = LETTER[97:123] = True


def present_runs(text: np.ndarray, into: np.ndarray) -> None:
    """Set the bins of all runs of one to three bytes of a text."""
    c = LOWER[text]
    into[c] = 1
    if len(c) > 1:
        two = c[:-1] * np.uint32(257) + c[1:]
        into[(two * np.uint32(2654435761)) >> np.uint32(17)] = 1
    if len(c) > 2:
        three = two[:-1] * np.uint32(263) + c[2:]
        into[(three * np.uint32(2246822519)) >> np.uint32(17)] = 1


def has_letter(text: np.ndarray) -> bool:
    return bool(LETTER[text].any()) or any(ch.isalpha() for ch in text.tobytes().decode())


def _presence(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_buffers(batch.column(0))
        rows = []
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            bins = np.zeros(BINS, dtype=np.uint8)
            present_runs(data[lo:hi], bins)
            rows.append(np.packbits(bins).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(rows, pa.binary())], ["label", "bins"])


def fit_ridge(presence: np.ndarray, labels: np.ndarray, landmarks: int, ridge: float) -> np.ndarray:
    """Weights (bins x classes) of one-versus-rest kernel ridge regression on landmarks."""
    unit = presence / np.sqrt(np.maximum(presence.sum(axis=1, keepdims=True), 1))
    chosen = unit[np.linspace(0, len(unit) - 1, min(landmarks, len(unit))).astype(int)]
    goals = np.where(labels[:, None] == np.arange(labels.max() + 1)[None, :], 1.0, -1.0)
    near, own = (unit @ chosen.T).astype(np.float64), (chosen @ chosen.T).astype(np.float64)
    system = near.T @ near + ridge * own + 1e-6 * len(unit) * np.eye(len(own))
    return (chosen.T @ np.linalg.solve(system, near.T @ goals)).astype(np.float32)


def _classify(model):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, weights = model.value
        bins = np.zeros((ROWS, BINS), dtype=np.float32)
        for batch in batches:
            data, bounds = text_buffers(batch.column(1))
            found, scores = [], []
            for at in range(0, batch.num_rows, ROWS):
                texts = [data[lo:hi] for lo, hi in zip(bounds[at: at + ROWS], bounds[at + 1: at + ROWS + 1])]
                bins[:] = 0
                for i, text in enumerate(texts):
                    present_runs(text, bins[i])
                values = bins[: len(texts)] @ weights
                values /= np.sqrt(np.maximum(bins[: len(texts)].sum(axis=1), 1))[:, None]
                for text, value in zip(texts, values):
                    known = len(names) and len(text) and has_letter(text)
                    best = int(value.argmax()) if known else 0
                    found.append(names[best] if known else "und")
                    scores.append(float(np.clip((value[best] + 1) / 2, 0, 1)) if known else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    return run


def identify_languages(
    documents: DataFrame, training: DataFrame, per_language: int = 400, most: int = 4000, landmarks: int = 400, ridge: float = 0.1,
) -> DataFrame:
    """Rows (doc_id, lang_pred, score), one per document.

    ``training`` has doc_id, text and lang. The model is fitted on up to ``per_language`` texts of each
    language and ``most`` in all; rows without doc_id, text or lang teach nothing. ``score`` is 0 to 1,
    above one half where the language stands out from the others.

    A text that is null or has no letter is ``und`` with score 0, as is every text when there is nothing to
    learn from. Other columns are ignored. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    sample = side(stored(labelled_sample(training.where("text is not null").select("doc_id", F.col("lang").alias("label")), per_language, most), "language-sample"))
    chosen = training.select("doc_id", "text").join(sample, "doc_id").dropDuplicates(["doc_id"])
    rows = sorted(chosen.select("text", "label").mapInArrow(_presence, "label string, bins binary").collect())
    names = sorted({r.label for r in rows})
    weights = np.zeros((BINS, max(len(names), 1)), dtype=np.float32)
    if rows:
        presence = np.unpackbits(np.array([np.frombuffer(r.bins, dtype=np.uint8) for r in rows]), axis=1).astype(np.float32)
        weights = fit_ridge(presence, np.array([names.index(r.label) for r in rows]), landmarks, ridge)
    model = spark.sparkContext.broadcast((names, weights))
    return documents.select("doc_id", "text").mapInArrow(_classify(model), "doc_id long, lang_pred string, score double")


def held_out_languages(documents: DataFrame, folds: int = 4, held: int = 2) -> DataFrame:
    """Languages of all documents by a model that has not seen those of fold ``held``, marked ``held_out``."""
    is_held = F.coalesce(fold(F.col("doc_id"), folds) == held, F.lit(False))
    found = identify_languages(documents, documents.where(~is_held))
    return found.select("doc_id", is_held.alias("held_out"), "lang_pred", "score")
