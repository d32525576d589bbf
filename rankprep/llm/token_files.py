"""Token ids as Arrow files of equal-length sequences that can be read at random without copying.

The documents, in ascending ``doc_id`` order, form one line of ids cut into shards of whole
documents. A shard is two Arrow IPC files:

- ``sequences-N.arrow``: record batches of ``SEQUENCES_PER_BATCH`` rows; ``tokens`` and ``mask`` are
  fixed-size lists, so sequence ``i`` lies at a known place of a known batch. The mask, one bit an id,
  is true on ids of documents and false on the padding after the shard's last id.
- ``documents-N.arrow``: ``doc_id``, ``start`` (ids of the shard before it) and ``n_tokens``.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankprep.llm.tokens import encoder, tokenizer_file
from rankprep.runtime import fresh_dir, table_path, written

SEQUENCES_PER_BATCH = 256
END_OF_DOCUMENT = 0

_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def _sequence_schema(length: int, id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("tokens", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length))])


class _ArrowFile:
    """An IPC file that appears under its name only when complete, whichever attempt finishes it."""

    def __init__(self, folder: str, name: str, schema: pa.Schema):
        self._files, root = pafs.FileSystem.from_uri(folder)
        self._files.create_dir(root, recursive=True)
        self._path, self._draft = f"{root}/{name}", f"{root}/_{uuid.uuid4().hex}"
        self._out = self._files.open_output_stream(self._draft)
        self.write = (writer := pa.ipc.new_file(self._out, schema)).write
        self._writer = writer

    def close(self) -> None:
        self._writer.close()
        self._out.close()
        self._files.move(self._draft, self._path)


class _SequenceWriter:
    """Cuts a line of ids into full batches of sequences as they arrive."""

    def __init__(self, folder: str, shard: int, length: int, id_type: np.dtype):
        self._schema = _sequence_schema(length, pa.from_numpy_dtype(id_type))
        self._file = _ArrowFile(folder, f"sequences-{shard}.arrow", self._schema)
        self._length, self._id_type, self._waiting, self._size = length, id_type, [], 0

    def add(self, ids: np.ndarray) -> None:
        self._waiting.append(ids.astype(self._id_type))
        self._size += len(ids)
        full = self._length * SEQUENCES_PER_BATCH
        if self._size >= full:
            line = np.concatenate(self._waiting)
            whole = len(line) // full * full
            for at in range(0, whole, full):
                self._write(line[at:at + full], full)
            self._waiting, self._size = [line[whole:]], len(line) - whole

    def _write(self, ids: np.ndarray, size: int) -> None:
        tokens, mask = np.zeros(size, self._id_type), np.zeros(size, bool)
        tokens[:len(ids)], mask[:len(ids)] = ids, True
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self._length) for x in (tokens, mask)]
        self._file.write(pa.record_batch(columns, schema=self._schema))

    def close(self) -> None:
        if self._size:
            rest = np.concatenate(self._waiting)
            self._write(rest, -(-len(rest) // self._length) * self._length)
        self._file.close()


class TokenShard:
    """Random access to one shard: sequences and masks are views of the mapped file."""

    def __init__(self, folder: str, shard: int):
        files, root = pafs.FileSystem.from_uri(folder)
        if isinstance(files, pafs.LocalFileSystem):
            files = pafs.LocalFileSystem(use_mmap=True)
        self._sequences = pa.ipc.open_file(files.open_input_file(f"{root}/sequences-{shard}.arrow"))
        self._documents = pa.ipc.open_file(files.open_input_file(f"{root}/documents-{shard}.arrow"))
        self.length = self._sequences.schema.field("tokens").type.list_size

    def sequence(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Ids and mask of one sequence."""
        batch, row = divmod(number, SEQUENCES_PER_BATCH)
        tokens, mask = self._sequences.get_batch(batch).columns
        return tokens[row].values.to_numpy(zero_copy_only=True), mask[row].values

    def documents(self) -> Iterator[tuple[int, int, list[np.ndarray]]]:
        """``doc_id``, start in the shard and ids of every document, as views of one or more batches."""
        size, at, ids = self.length * SEQUENCES_PER_BATCH, -1, np.zeros(0)
        for number in range(self._documents.num_record_batches):
            for row in self._documents.get_batch(number).to_pylist():
                start, end, parts = row["start"], row["start"] + row["n_tokens"], []
                while start < end:
                    if start // size != at:
                        at = start // size
                        ids = self._sequences.get_batch(at).column(0).flatten().to_numpy(zero_copy_only=True)
                    stop = min(end, (at + 1) * size)
                    parts.append(ids[start - at * size:stop - at * size])
                    start = stop
                yield row["doc_id"], row["start"], parts


def write_token_files(documents: DataFrame, folder: str, vocabulary: str, sequence_length: int = 1024) -> DataFrame:
    """Encode whole texts, close each with id 0 and write them as shards; returns the table of shards.

    Shards follow ``doc_id``: each holds a range of it, sorted. Only ``doc_id`` and ``text`` of the
    input are read. A null text is written as an empty one, rows that share a ``doc_id`` are ordered by
    text and all written, and an empty table has no shards. The result has ``shard``, ``n_documents``
    and ``n_tokens``.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, shard = encoder(vocabulary), TaskContext.get().partitionId()
        id_type = np.dtype(np.uint16 if texts.vocabulary_size() <= 1 << 16 else np.uint32)
        sequences = index = None
        position = count = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if sequences is None:
                sequences = _SequenceWriter(folder, shard, sequence_length, id_type)
                index = _ArrowFile(folder, f"documents-{shard}.arrow", _DOCUMENTS)
            starts, sizes = [], []
            for text in batch.column(1):
                ids = np.frombuffer(texts.encode(text.as_py()), "<u4")
                sequences.add(np.append(ids, np.uint32(END_OF_DOCUMENT)))
                starts.append(position)
                sizes.append(len(ids) + 1)
                position += len(ids) + 1
            index.write(pa.record_batch([batch.column(0), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())],
                                        schema=_DOCUMENTS))
            count += batch.num_rows
        if sequences is not None:
            sequences.close()
            index.close()
            yield pa.record_batch([[shard], [count], [position]], names=["shard", "n_documents", "n_tokens"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return written(ordered.mapInArrow(write, "shard long, n_documents long, n_tokens long"), "token-shards")


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """Every document as the files hold it: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the CRC-32 of its ids as little-endian unsigned 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows: list[tuple[int, int, int, int]] = []
                for doc_id, start, parts in TokenShard(folder, shard).documents():
                    crc = 0
                    for part in parts:
                        crc = zlib.crc32(part.astype("<u4"), crc)
                    rows.append((doc_id, before + start, sum(map(len, parts)), crc))
                    if len(rows) == 10_000:
                        yield _columns(rows)
                        rows = []
                if rows:
                    yield _columns(rows)

    def _columns(rows: list) -> pa.RecordBatch:
        return pa.record_batch([pa.array(x, pa.int64()) for x in zip(*rows)],
                               names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per file, so the running total over all of them is small.
    in_order = Window.orderBy("shard")
    before = F.sum("n_tokens").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    places = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"),
                           (F.row_number().over(in_order) - 1).alias("task"))
    spread = places.repartitionById(max(1, shards.count()), "task")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def corpus_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the whole ``documents`` table as token files in the shared work folder and read them back."""
    folder = fresh_dir(spark, "tokens")
    shards = write_token_files(spark.read.parquet(table_path(tables, "documents")), folder, tokenizer_file())
    return read_token_files(shards, folder)
