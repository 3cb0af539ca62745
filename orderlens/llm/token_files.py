"""Token ids of a corpus as Arrow files of equal-length sequences.

Documents are encoded in ascending doc_id order into one long run of ids, each followed by
an end id. The run is cut into sequences of a fixed length and stored in Arrow's file format:
a fixed-size list of ids and one of mask bits per sequence, so that any sequence can be read
in place from a memory-mapped file. An index table tells where each document lies.
"""

from __future__ import annotations

import os
import sys
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.groups import side, stored
from orderlens.llm.hashing import find_words, text_buffers
from orderlens.sources.sinks import run_id, shared_root

BATCH_SEQUENCES = 512
ENCODE_BYTES = 2 << 20
KNOWN_WORDS = 1_000_000


class WordIds:
    """Token ids of whole texts from the ids of their words.

    The tokenizer drops white space and never joins what stands on both sides of it, nor a
    letter or digit and the mark after it. The ids of a text are thus those of its words in a row,
    and each word is encoded once for as long as it is remembered.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.first = np.zeros(0, dtype=np.int64)
        self.count = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        count = np.array([len(x) for x in found], dtype=np.int64)
        first = np.cumsum(count) - count + len(self.ids)
        self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], dtype=np.uint32)])
        at = np.searchsorted(self.known, hashes)
        self.known, self.first, self.count = (
            np.insert(old, at, new) for old, new in ((self.known, hashes), (self.first, first), (self.count, count)))

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in a row, and where each row's ids begin and end."""
        starts, lengths, hashes = find_words(data, bounds, marks_apart=True)
        if not len(starts):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(bounds), dtype=np.int64)
        distinct, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), dtype=bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            s, n = starts[sample[new]].tolist(), lengths[sample[new]].tolist()
            self.learn(distinct[new], [data[a: a + k].tobytes().decode() for a, k in zip(s, n)])
            at = np.searchsorted(self.known, distinct)
        first, count = self.first[at][which], self.count[at][which]
        ends = np.cumsum(count)
        ids = self.ids[np.arange(int(ends[-1])) + np.repeat(first - (ends - count), count)]
        return ids, np.append(0, ends)[np.searchsorted(starts, bounds)]


def word_ids(path: str) -> WordIds:
    """The encoder of this process; later tasks of the same worker find its words known."""
    held = sys.__dict__.setdefault("_word_id_encoders", {})
    if path not in held:
        held[path] = WordIds(path)
    return held[path]


class SequenceFile:
    """Writes a run of ids as fixed-size lists of one Arrow file."""

    def __init__(self, path: str, length: int, end_id: int, small: bool):
        store, inner = fs.FileSystem.from_uri(path)
        store.create_dir(os.path.dirname(inner), recursive=True)
        self.length, self.end_id, self.size = length, end_id, 0
        self.kind = pa.uint16() if small else pa.uint32()
        self.schema = pa.schema([("ids", pa.list_(self.kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.sink = store.open_output_stream(inner)
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.held: list[np.ndarray] = []
        self.waiting = 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.size += len(ids)
        self.waiting += len(ids)
        if self.waiting >= self.length * BATCH_SEQUENCES:
            self._flush(False)

    def _flush(self, last: bool) -> None:
        run = np.concatenate(self.held) if self.held else np.zeros(0, dtype=np.uint32)
        step = self.length * BATCH_SEQUENCES
        # Every batch but the last is full, so a position names its batch.
        whole = len(run) // step * step
        for at in range(0, len(run) if last else whole, step):
            ids = run[at: at + step]
            padding = -len(ids) % self.length
            mask = np.ones(len(ids) + padding, dtype=bool)
            mask[len(ids):] = False
            ids = np.concatenate([ids, np.full(padding, self.end_id, dtype=ids.dtype)])
            self.writer.write_batch(pa.RecordBatch.from_arrays([
                pa.FixedSizeListArray.from_arrays(pa.array(ids.astype(self.kind.to_pandas_dtype())), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length)], schema=self.schema))
        self.held = [] if last else [run[whole:]]
        self.waiting = 0 if last else len(run) - whole

    def close(self) -> None:
        self._flush(True)
        self.writer.close()
        self.sink.close()


def open_sequences(path: str) -> pa.ipc.RecordBatchFileReader:
    """A file of sequences; a local one is memory-mapped, and its batches are read in place."""
    store, inner = fs.FileSystem.from_uri(path)
    return pa.ipc.open_file(pa.memory_map(inner) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(inner))


def read_ids(reader: pa.ipc.RecordBatchFileReader, at: int, count: int, held: dict[int, np.ndarray]) -> np.ndarray:
    """``count`` ids from position ``at`` of a file's run; ``held`` keeps the last batch at hand."""
    step = reader.schema.field("ids").type.list_size * BATCH_SEQUENCES
    parts = []
    while count > 0:
        k = at // step
        if k not in held:
            held.clear()
            held[k] = reader.get_batch(k).column("ids").flatten().to_numpy(zero_copy_only=True)
        parts.append(held[k][at % step: at % step + count])
        at, count = at + len(parts[-1]), count - len(parts[-1])
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint32)


def _write(folder: str, tokenizer: str, end_id: int, length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        small = max(encoder.tokenizer.get_vocab_size() - 1, end_id) < 2**16
        part = TaskContext.get().partitionId()
        # A task that runs twice writes two files. The index names those of the attempt that counts.
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.arrow"
        out = None
        for batch in batches:
            out = out or SequenceFile(path, length, end_id, small)
            data, bounds = text_buffers(batch.column(1))
            first, lengths = out.size, []
            lo = 0
            while lo < batch.num_rows:
                hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + ENCODE_BYTES, side="right")) - 1)
                hi = min(hi, batch.num_rows)
                ids, cuts = encoder.encode(data, bounds[lo: hi + 1])
                out.add(np.insert(ids, cuts[1:], end_id).astype(np.uint32))
                lengths.append(np.diff(cuts) + 1)
                lo = hi
            lengths = np.concatenate(lengths) if lengths else np.zeros(0, dtype=np.int64)
            at = first + np.cumsum(lengths) - lengths
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(n, part, dtype=np.int32)), pa.array([path] * n, pa.string()), pa.array(at), pa.array(lengths)],
                ["doc_id", "part", "file", "at", "n_tokens"])
        if out:
            out.close()

    return run


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int = 2, length: int = 2048) -> DataFrame:
    """Encode all texts into new files of the shared storage and return their index.

    The index has one row per document: doc_id, part (files follow one another by it), file,
    at (position of its first id in the file) and n_tokens (with the end id). The last
    sequence of a file is filled up with end ids under a zero mask.

    ``tokenizer`` is the path of a tokenizer file that every executor can read, of a kind that
    drops white space. A null or empty text has only the end id. Rows without a doc_id
    come last, and rows that repeat one follow each other. Other columns are ignored. An empty
    table writes no file and gives an empty index.
    """
    folder = f"{shared_root(documents.sparkSession)}/corpus/token-files-{run_id()}"
    ordered = documents.select("doc_id", "text").repartitionByRange(F.col("doc_id").asc_nulls_last())
    ordered = ordered.sortWithinPartitions(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return stored(ordered.mapInArrow(_write(folder, tokenizer, end_id, length), "doc_id long, part int, file string, at long, n_tokens long"), "token-index")


def _check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path, reader, held = None, None, {}
    for batch in batches:
        sums = []
        for file, at, count in zip(*(batch.column(c).to_pylist() for c in ("file", "at", "n_tokens"))):
            if file != path:
                path, reader, held = file, open_sequences(file), {}
            sums.append(zlib.crc32(read_ids(reader, at, count, held).astype("<u4").tobytes()))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                                         ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_digest(index: DataFrame) -> DataFrame:
    """Read the files of an index back: rows (doc_id, start, n_tokens, ids_crc32).

    ``start`` counts the ids of all documents before this one, and ``ids_crc32`` is the CRC-32
    of the document's ids as little-endian unsigned 32-bit integers.
    """
    before = F.expr("sum(size) over (order by part) - size")
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("size")).select("part", before.alias("before"))
    placed = index.join(side(parts), "part").withColumn("start", F.col("before") + F.col("at"))
    return placed.select("doc_id", "start", "n_tokens", "file", "at").mapInArrow(_check, "doc_id long, start long, n_tokens long, ids_crc32 long")
