"""Words, word hashes and shingles of whole Arrow text columns, computed with array arithmetic.

Words are runs of anything but the six ASCII white-space characters (space and
``\\t`` to ``\\r``), with A-Z lower-cased. Everything works on the UTF-8 bytes, a few
documents at a time, so memory follows the longest document and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
FINISH = np.uint64(0xBF58476D1CE4E5B9)


CASED_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_VALUES = CASED_VALUES.copy()
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
MARK = np.zeros(256, dtype=bool)
MARK[list(b",.;:!?")] = True
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the multiplier, modulo 2**64."""
    out = np.full(max(n, 1), MULTIPLIER, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * FINISH
    x = (x ^ (x >> np.uint64(27))) * MULTIPLIER
    return x ^ (x >> np.uint64(31))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), bounds


def slices(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``SLICE_BYTES`` of text each."""
    lo, rows = 0, len(bounds) - 1
    while lo < rows:
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + SLICE_BYTES, side="right")) - 1)
        yield lo, min(hi, rows)
        lo = hi


def find_words(data: np.ndarray, bounds: np.ndarray, marks_apart: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of some rows start and how many bytes they have, with their hashes.

    With ``marks_apart`` a word also ends before ``,.;:!?`` that follow an ASCII letter or digit, and
    words that differ in case have different hashes.
    """
    first, last = int(bounds[0]), int(bounds[-1])
    text = data[first:last]
    inside = ~SPACE[text]
    before = np.zeros(len(text), dtype=bool)
    before[1:] = inside[:-1]
    cuts = bounds[:-1] - first
    before[cuts[cuts < len(text)]] = False
    fresh = inside & ~before
    if marks_apart:
        fresh[1:] |= MARK[text[1:]] & ALPHANUMERIC[text[:-1]]
    starts = np.flatnonzero(fresh)
    if not len(starts):
        return starts, starts, np.zeros(0, dtype=np.uint64)
    # No text has 2**31 bytes, so four bytes hold a place.
    packed = np.cumsum(inside, dtype=np.int32) - inside
    word_at = packed[starts]
    lengths = np.diff(np.append(word_at, np.count_nonzero(inside)))
    place = np.arange(int(lengths.sum()), dtype=np.int32)
    place -= np.repeat(word_at, lengths)
    values = (CASED_VALUES if marks_apart else BYTE_VALUES)[text[inside]]
    values *= powers(int(lengths.max()))[place]
    return starts + first, lengths, mix(np.add.reduceat(values, word_at))


def hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some rows, and where each row's words begin and end."""
    starts, _, hashes = find_words(data, bounds)
    return hashes, np.searchsorted(starts, bounds)


def join_words(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` words of one sequence."""
    n = len(words) - width + 1
    out = np.zeros(max(n, 0), dtype=np.uint64)
    if n > 0:
        for j in range(width):
            out = out * MULTIPLIER + words[j: j + n]
    return mix(out)


def documents_words(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and word hashes of each text of a column, in order."""
    data, bounds = text_buffers(column)
    for lo, hi in slices(bounds):
        words, at = hash_words(data, bounds[lo: hi + 1])
        for i in range(hi - lo):
            yield lo + i, words[at[i]: at[i + 1]]


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes: runs of ``width`` words, or the whole sequence when shorter."""
    if not len(words):
        return words
    return np.unique(join_words(words, min(width, len(words))))
