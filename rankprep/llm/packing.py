"""Best-fit packing of documents into sequences of bounded length, planned over length counts.

How well documents fit together depends only on their lengths, and there are no more lengths than
tokens in a sequence. So best-fit decreasing runs over the counts of the lengths, whatever the
number of documents, and yields runs of slots; the n-th piece of a length takes the n-th slot of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankprep.llm.tokens import encoder, tokenizer_file
from rankprep.runtime import table_path, written

END_OF_TEXT = 2
SEQUENCE_LENGTH = 1024

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids", pa.binary()), ("part", pa.int32()), ("nth", pa.int64()),
                     ("document", pa.int64())])
_PIECES_SQL = "doc_id long, piece int, start long, length long, ids binary, part int, nth long, document long"


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over counts of lengths from 1 to ``capacity``.

    Returns runs of slots ``(length, first, count, sequence, offset)``: the pieces of that length with
    ranks ``first`` to ``first + count - 1`` go to consecutive sequences from ``sequence`` on, each at
    ``offset``. The work depends on the number of lengths, not of pieces.
    """
    slots: list[tuple[int, int, int, int, int]] = []
    open_runs: dict[int, list[tuple[int, int]]] = {}  # free room: runs of (first sequence, count)
    opened = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = min((r for r in open_runs if r >= length), default=capacity)
            each = min(room // length, left)
            if room in open_runs:
                sequence, available = open_runs[room].pop()
                if not open_runs[room]:
                    del open_runs[room]
            else:
                sequence, available = opened, left // each
                opened += available
            used = min(available, left // each)
            if used < available:
                open_runs.setdefault(room, []).append((sequence + used, available - used))
            for copy in range(each):
                slots.append((length, rank, used, sequence, capacity - room + copy * length))
                rank += used
            left -= each * used
            if rest := room - each * length:
                open_runs.setdefault(rest, []).append((sequence, used))
    return slots


def token_pieces(documents: DataFrame, vocabulary: str, sequence_length: int = SEQUENCE_LENGTH, id_bytes: int = 4) -> DataFrame:
    """Encode whole texts, close each with id 2 and cut those longer than a sequence; written once.

    A cut document's first piece takes the remainder, so all others are full. Only ``doc_id`` and
    ``text`` are read; a null text is an empty one and has one piece, rows that share a ``doc_id`` are
    separate documents, told apart by ``document``. ``ids`` holds little-endian unsigned integers of ``id_bytes`` bytes.
    ``nth`` numbers the pieces of a length within ``part``, the task that wrote them.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, part = encoder(vocabulary), TaskContext.get().partitionId()
        seen = [0] * (sequence_length + 1)
        end = np.uint32(END_OF_TEXT).tobytes()
        document = part << 33
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = texts.encode(text.as_py()) + end
                start, stop = 0, (len(ids) // 4 - 1) % sequence_length + 1
                piece = 0
                while start < len(ids) // 4:
                    own = ids[4 * start:4 * stop]
                    rows.append((doc_id, piece, start, stop - start, own if id_bytes == 4 else np.frombuffer(own, "<u4").astype(f"<u{id_bytes}").tobytes(),
                                 part, seen[stop - start], document))
                    seen[stop - start] += 1
                    start, stop, piece = stop, stop + sequence_length, piece + 1
                document += 1
                size += len(ids)
                if size > 8_000_000:
                    yield _pieces(rows)
                    rows, size = [], 0
            if rows:
                yield _pieces(rows)

    def _pieces(rows: list) -> pa.RecordBatch:
        return pa.record_batch([pa.array(x, kind.type) for x, kind in zip(zip(*rows), _PIECES)], schema=_PIECES)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return written(rows.mapInArrow(cut, _PIECES_SQL), "token-pieces")


def place_pieces(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces numbered as ``token_pieces`` does.

    Needs ``length``, ``part`` and ``nth`` and keeps all columns. The pieces join two tables of counts
    and slots, so no task gathers the pieces of a common length. Every sequence is filled without gaps
    from 0. An empty table stays empty.
    """
    spark = pieces.sparkSession
    # One row per task and length; the running total numbers the pieces of a length across tasks.
    counts = written(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-counts")
    totals = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(F.col("part").alias("_part"), F.col("length").alias("_length"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    # At most one run per length and free room, so the plan is small at any number of documents.
    slots = spark.createDataFrame(plan_best_fit(totals, sequence_length),
                                  "_size long, _first long, _count long, _sequence long, _offset long")
    ranked = pieces.join(before, (F.col("part") == F.col("_part")) & (F.col("length") == F.col("_length")))
    ranked = ranked.withColumn("_rank", F.col("_before") + F.col("nth"))
    fits = ((F.col("length") == F.col("_size")) & (F.col("_rank") >= F.col("_first"))
            & (F.col("_rank") < F.col("_first") + F.col("_count")))
    return ranked.join(F.broadcast(slots), fits).select(
        *[F.col(c) for c in pieces.columns],
        (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"), F.col("_offset").alias("offset"))


def packed_sequences(placed: DataFrame) -> DataFrame:
    """Join the ids of each sequence: ``sequence_id``, ``ids`` (packed as in the pieces) and ``pieces``, which
    says what lies at each offset. A sequence is bounded by its length, so each group is small."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "document", "piece", "start", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts.ids", F.lit(b""), lambda line, ids: F.concat(line, ids)).alias("ids"),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"))


def training_sequences(documents: DataFrame) -> DataFrame:
    """Pack every document and return the sequences with their token ids, as ``packed_sequences`` does.

    Until the sequences are joined, ids take two bytes where the vocabulary allows it.
    """
    vocabulary = tokenizer_file()
    id_bytes = 2 if encoder(vocabulary).vocabulary_size() <= 1 << 16 else 4
    packed = packed_sequences(place_pieces(token_pieces(documents, vocabulary, id_bytes=id_bytes)))
    if id_bytes == 4:
        return packed

    def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(line, "<u2").astype("<u4").tobytes() for line in batch.column("ids").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids", pa.array(ids, pa.binary()))

    return packed.mapInArrow(widen, packed.schema)


def corpus_packing(spark: SparkSession, tables: str) -> DataFrame:
    """Pack the whole ``documents`` table: one row per piece with its place and the CRC-32 of its ids."""
    return pack_documents(spark.read.parquet(table_path(tables, "documents")))


def pack_documents(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Place every document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``."""
    pieces = token_pieces(documents, vocabulary or tokenizer_file())
    light = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "part", "nth")
    return place_pieces(light).drop("part", "nth")
