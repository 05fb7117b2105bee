"""Token ids as Arrow files of equal-length sequences.

Documents are laid end to end in the order of their ids and cut into sequences
of one length. A file holds them as fixed-size lists, so a reader that maps the
file into memory gets any sequence, and the masks beside it, as a view of the
file's own bytes. Two bits a token make up the masks: ``mask`` is true for
tokens and false for padding, ``first`` is true where a document begins. Files follow each other in the order of their documents; each
starts with a whole document, and only its last sequence is padded.
"""

from __future__ import annotations

import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.staging import stage
from tidewater.llm.tokens import portions, word_encoder
from tidewater.session import work_dir

SEQUENCE = 2048
#: Sequences of a record batch. All batches of a file but the last hold as many, so a sequence's batch is known.
BATCH = 256
FILE_CHARACTERS = 2**25

FILES = "part int, path string, n_docs long, n_tokens long, n_sequences long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address and the path in it."""
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file:")


class SequenceWriter:
    """Appends documents to one file."""

    def __init__(self, path: str, dtype: np.dtype, length: int = SEQUENCE):
        files, inner = _open(path)
        files.create_dir(inner.rsplit("/", 1)[0], recursive=True)
        self.length = length
        self.schema = pa.schema([("input_ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
                                 ("mask", pa.list_(pa.bool_(), length)), ("first", pa.list_(pa.bool_(), length)),
                                 ("doc_ids", pa.list_(pa.int64()))])
        self.sink = files.open_output_stream(inner)
        self.out = pa.ipc.new_file(self.sink, self.schema)
        self.ids, self.first, self.docs = np.empty(0, dtype), np.empty(0, bool), []
        self.n_docs = self.n_tokens = self.n_sequences = 0

    def add(self, doc_ids: list[int | None], ids: np.ndarray, counts: np.ndarray) -> None:
        """Append documents given by their ids, their tokens end to end and their numbers of tokens."""
        first = np.zeros(len(ids), bool)
        first[np.cumsum(counts) - counts] = True
        self.ids, self.first = np.concatenate([self.ids, ids]), np.concatenate([self.first, first])
        self.docs += doc_ids
        self.n_docs, self.n_tokens = self.n_docs + len(doc_ids), self.n_tokens + len(ids)
        whole = len(self.ids) // (BATCH * self.length) * BATCH * self.length
        for at in range(0, whole, BATCH * self.length):
            self._write(self.ids[at:at + BATCH * self.length], self.first[at:at + BATCH * self.length])
        self.ids, self.first = self.ids[whole:], self.first[whole:]

    def _write(self, ids: np.ndarray, first: np.ndarray) -> None:
        gap = -len(ids) % self.length
        mask = np.arange(len(ids) + gap) < len(ids)
        ids, first = np.pad(ids, (0, gap)), np.pad(first, (0, gap))
        begun = np.count_nonzero(first.reshape(-1, self.length), axis=1)
        offsets = np.concatenate([[0], np.cumsum(begun)])
        docs, self.docs = self.docs[:offsets[-1]], self.docs[offsets[-1]:]
        self.out.write_batch(pa.RecordBatch.from_arrays([
            *[pa.FixedSizeListArray.from_arrays(pa.array(values), self.length) for values in (ids, mask, first)],
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(docs, pa.int64()))], schema=self.schema))
        self.n_sequences += len(begun)

    def close(self) -> None:
        if len(self.ids):
            self._write(self.ids, self.first)
        self.out.close()
        self.sink.close()


class SequenceFile:
    """Random access to the sequences of one file.

    A local file is mapped into memory: ``file[i]`` then returns the ids, ``mask``
    and ``first`` of a sequence as views of its bytes and reads nothing else.
    """

    def __init__(self, path: str):
        files, inner = _open(path)
        source = pa.memory_map(inner) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(inner)
        self.reader = pa.ipc.open_file(source)

    def __len__(self) -> int:
        last = self.reader.num_record_batches - 1
        return 0 if last < 0 else last * BATCH + self.reader.get_batch(last).num_rows

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.BooleanArray, pa.BooleanArray]:
        if not 0 <= i < len(self):
            raise IndexError(i)
        ids, mask, first = (column[i % BATCH].values for column in self.reader.get_batch(i // BATCH).columns[:3])
        return ids.to_numpy(), mask, first


class SequenceFiles:
    """Random access across files: sequence i of all, counted in the files' order."""

    def __init__(self, files: list[tuple[str, int]]):
        self.paths = [path for path, _ in files]
        self.ends = np.cumsum([n for _, n in files], dtype=np.int64).tolist()
        self.opened: dict[int, SequenceFile] = {}

    def __len__(self) -> int:
        return self.ends[-1] if self.ends else 0

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.BooleanArray, pa.BooleanArray]:
        if not 0 <= i < len(self):
            raise IndexError(i)
        k = bisect_right(self.ends, i)
        if k not in self.opened:
            self.opened[k] = SequenceFile(self.paths[k])
        return self.opened[k][i - (self.ends[k - 1] if k else 0)]


def write(docs: DataFrame, tokenizer_path: str, end_id: int = 2, length: int = SEQUENCE, id_col: str = "doc_id",
          text_col: str = "text", folder: str | None = None) -> DataFrame:
    """Encode all documents and write their tokens into files of a new or the given ``folder``; list the files.

    The result has a row per file with its place ``part`` in the order of all
    files. Documents lie in ascending order of their ids, NULL ids first, rows
    that share an id in the table's order; repeated rows are written as often as they
    occur. NULL texts are empty and hold the end id only. An empty table gives
    no file. Other columns are ignored. Only listed files count: a task that is
    run again writes a new file, and the one of the lost task is left unlisted.
    """
    folder = (folder or work_dir(docs.sparkSession, "token-files")).rstrip("/")
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                       F.col(f"`{text_col}`").alias("text"))
    characters = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    ordered = rows.repartitionByRange(characters // FILE_CHARACTERS + 1, "doc_id", "row")

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out = word_encoder(tokenizer_path), None
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            for own in portions(batch, 1):
                out = out or SequenceWriter(path, encoder.dtype, length)
                out.add(own.column(0).to_pylist(), *encoder.encode(own.column(1), end_id))
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_docs": out.n_docs, "n_tokens": out.n_tokens,
                                               "n_sequences": out.n_sequences}], _arrow(FILES))

    return stage(ordered.sortWithinPartitions("doc_id", "row").drop("row").mapInArrow(save, FILES), "token-file-list")


def read_documents(files: DataFrame) -> DataFrame:
    """Read listed files back: each document's place in the stream of all tokens, its length and a checksum.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is taken
    over its ids, end id included, as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first_token"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(*(c.to_pylist() for c in batch.columns)):
                yield from _documents(SequenceFile(path), first)

    return placed.repartition(max(files.count(), 1)).mapInArrow(read, DOCUMENTS)


def _documents(file: SequenceFile, start: int) -> Iterator[pa.RecordBatch]:
    """Documents of one file, batch by batch; one that goes on in the next batch is reported there."""
    open_doc, length, crc, schema = [], 0, 0, _arrow(DOCUMENTS)
    for i in range(file.reader.num_record_batches):
        ids, mask, first, docs = (column.flatten() for column in file.reader.get_batch(i).columns)
        used = mask.true_count
        data = memoryview(ids.to_numpy()[:used].astype("<u4").tobytes())
        firsts = np.flatnonzero(first.to_numpy(zero_copy_only=False)).tolist()
        crc, length = zlib.crc32(data[:4 * (firsts[0] if firsts else used)], crc), length + (firsts[0] if firsts else used)
        done = [(*open_doc, length, crc)] if open_doc and firsts else []
        begun = docs.to_pylist()
        done += [(doc, start + a, b - a, zlib.crc32(data[4 * a:4 * b]))
                 for doc, a, b in zip(begun, firsts, firsts[1:])]
        if firsts:
            open_doc, length = [begun[-1], start + firsts[-1]], used - firsts[-1]
            crc = zlib.crc32(data[4 * firsts[-1]:])
        start += used
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*done)] or [pa.array([], pa.int64())] * 4,
                                         schema=schema)
    if open_doc:
        yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in (*open_doc, length, crc)], schema=schema)


def _arrow(columns: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])
