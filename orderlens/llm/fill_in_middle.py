"""Fill-in-the-middle texts: the middle of a document moves to its end, in place.

A text is cut between lines into prefix, middle and suffix. The sentinels are inserted into one
buffer in reading order, and a rotation then exchanges two neighbouring segments: reversing each of
them and after that both together swaps them without a second buffer. Finding the sentinels again
and undoing the rotation restores the exact text.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.hashing import text_buffers

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SWAP_BYTES = 1 << 16
CUT_TYPE = "n long, form string, prefix_chars long, middle_chars long, output string"


def reverse(buffer: np.ndarray, lo: int, hi: int) -> None:
    """Reverse ``buffer[lo:hi]`` in place, exchanging pieces of bounded size from both ends."""
    while hi - lo > 1:
        size = min(SWAP_BYTES, (hi - lo) // 2)
        held = buffer[lo: lo + size].copy()
        buffer[lo: lo + size] = buffer[hi - size: hi][::-1]
        buffer[hi - size: hi] = held[::-1]
        lo, hi = lo + size, hi - size


def exchange(buffer: np.ndarray, lo: int, cut: int, hi: int) -> None:
    """Swap the segments ``buffer[lo:cut]`` and ``buffer[cut:hi]`` in place by three reversals."""
    reverse(buffer, lo, cut)
    reverse(buffer, cut, hi)
    reverse(buffer, lo, hi)


def characters(data: np.ndarray) -> int:
    """Code points of UTF-8 bytes."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def rotate_out(text: bytes, at: int, end: int, form: str) -> bytearray:
    """The text with its middle, ``text[at:end]``, moved to the end and sentinels before each part."""
    buffer = bytearray(text)
    buffer[end:end] = SUFFIX
    buffer[at:at] = MIDDLE
    buffer[0:0] = PREFIX
    middle, suffix = at + len(PREFIX), end + len(PREFIX) + len(MIDDLE)
    held = np.frombuffer(buffer, dtype=np.uint8)
    if form == "psm":
        exchange(held, middle, suffix, len(held))
    else:
        exchange(held, 0, suffix, len(held))
    return buffer


def rotate_back(output: bytes, form: str) -> bytearray:
    """The text that :func:`rotate_out` made ``output`` from."""
    buffer = bytearray(output)
    if form == "plain":
        return buffer
    held = np.frombuffer(buffer, dtype=np.uint8)
    if form == "psm":
        suffix, middle = buffer.index(SUFFIX), buffer.index(MIDDLE)
        exchange(held, suffix, middle, len(held))
        middle, suffix = suffix, suffix + len(held) - middle
    else:
        prefix = buffer.index(PREFIX)
        exchange(held, 0, prefix, len(held))
        middle, suffix = buffer.index(MIDDLE), len(held) - prefix
    del held  # An array that looks into the buffer would keep it from shrinking.
    del buffer[suffix: suffix + len(SUFFIX)], buffer[middle: middle + len(MIDDLE)], buffer[:len(PREFIX)]
    return buffer


def cut_text(text: np.ndarray, doc_id: int | None, seed: int, rate: int, spm: int) -> tuple:
    """(lines, form, prefix characters, middle characters, output) of one text of UTF-8 bytes."""
    raw = text.tobytes()
    ends = np.flatnonzero(text == 10) + 1
    if len(text) and (not len(ends) or ends[-1] < len(text)):
        ends = np.append(ends, len(text))
    n = len(ends)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i: i + 8], 16) for i in range(0, 32, 8)]
    if not n or draws[2] % 100 >= rate or any(mark in raw for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, raw
    at, end = (int(ends[k - 1]) if k else 0 for k in sorted(d % (n + 1) for d in draws[:2]))
    form = "spm" if draws[3] % 100 < spm else "psm"
    return n, form, characters(text[:at]), characters(text[at:end]), bytes(rotate_out(raw, at, end, form))


def fill_in_middle(documents: DataFrame, seed: int = 7, rate: int = 100, spm: int = 50) -> DataFrame:
    """Add struct ``fim`` to the documents: n (lines), form, prefix_chars, middle_chars and output.

    Both cuts fall between lines and follow from ``seed`` and doc_id, so that reruns agree. Of 100
    documents about ``rate`` are transformed, and of 100 such ones ``spm`` have the suffix before the
    prefix; the others keep the prefix in front.

    A null or empty text, and one that holds a sentinel, has form ``plain``: its output is the
    text itself ('' for null) and its lengths are null. A null doc_id counts as an empty one. Rows that
    repeat a doc_id are cut alike. All columns are kept, but one called ``fim`` is replaced.
    """

    @F.arrow_udf(CUT_TYPE)
    def cut(ids: pa.Array, texts: pa.Array) -> pa.Array:
        data, bounds = text_buffers(texts)
        rows = [cut_text(data[lo:hi], i, seed, rate, spm) for i, lo, hi in zip(ids.to_pylist(), bounds[:-1], bounds[1:])]
        columns = list(zip(*rows)) or [[]] * 5
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["n", "form", "prefix_chars", "middle_chars", "output"])

    return documents.withColumn("fim", cut(F.col("doc_id").cast("long"), F.col("text")))


def restored_text():
    """A column function of (output, form) that gives back the text before the transformation."""

    @F.arrow_udf("string")
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        data, bounds = text_buffers(outputs)
        return pa.array([bytes(rotate_back(data[lo:hi].tobytes(), form)) for form, lo, hi in zip(forms.to_pylist(), bounds[:-1], bounds[1:])], pa.string())

    return restore
