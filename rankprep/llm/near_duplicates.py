"""Near-duplicate documents: SimHash fingerprints a few bits apart, found through Golay codeword indices.

A fingerprint is cut into three segments. If two fingerprints differ in at most 4 bits, two of the
segments differ in at most 2 bits together: either one is equal and the other at most 2 bits apart,
or each is 1 bit apart. Decoding a segment and its 1-bit neighbours to Golay codewords gives up to 6
indices that near segments share, so such pairs meet under a key of two segments, and the exact bit
distance then decides. Only distinct fingerprints are compared: copies of any number are one.

Every joined table has about a row per document, so joins are merged: nothing that grows with the documents is
broadcast through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankprep.llm.fingerprints import fingerprints
from rankprep.llm.golay import nearby_codewords, nearest_codeword
from rankprep.operators.components import connected_components
from rankprep.runtime import table_path, written

MOST_BITS = 4
SEGMENTS = ((0, 21), (21, 21), (42, 22))  # first bit and width


def segment_keys(values: np.ndarray, left: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of fingerprints, as pairs (positions in ``values``, keys).

    Of two fingerprints at most 4 bits apart, one's left keys and the other's right keys have one in
    common, in either order.
    """
    parts = [((values >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    own = [nearest_codeword(part) for part in parts]
    near = [nearby_codewords(part, width) for part, (_, width) in zip(parts, SEGMENTS)]
    for i in range(3):
        for j in range(3):
            if i == j:
                continue
            row, column = np.nonzero(near[j][1])
            yield row, (np.int64(3 * i + j) << 40) | parts[i][row] << 12 | near[j][0][row, column]
            if i < j:
                several, one = (i, j) if left else (j, i)
                row, column = np.nonzero(near[several][1])
                codes = {several: near[several][0][row, column], one: own[one][row]}
                yield row, (np.int64(9 + 3 * i + j) << 40) | codes[i] << 12 | codes[j]


def _keyed(distinct: DataFrame, left: bool, name: str) -> DataFrame:
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view("u8")
            for row, found in segment_keys(values, left):
                yield pa.record_batch([pa.array(found), pa.array(values[row].view("i8"))], names=["key", name])

    return distinct.select("fingerprint").mapInArrow(keys, f"key long, {name} long")


def near_fingerprints(distinct: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints at most 4 bits apart; a pair can occur repeatedly."""
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS)
    left, right = _keyed(distinct, True, "a"), _keyed(distinct, False, "b")
    return left.join(right.hint("merge"), (left["key"] == right["key"]) & close).select("a", "b")


def _with_components(distinct: DataFrame) -> DataFrame:
    """Add to distinct fingerprints the ``component`` that their links lead to."""
    groups = connected_components(near_fingerprints(distinct)).withColumnRenamed("node", "fingerprint")
    return distinct.join(groups.hint("merge"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    The component is the smallest ``doc_id`` that links of at most 4 differing bits lead to. Null and
    empty texts share fingerprint 0 and are linked like any others; rows that repeat a ``doc_id`` keep
    their own rows; an empty table gives an empty result. Only ``doc_id`` and ``text`` are read.
    """
    marked = written(fingerprints(documents, shingle_words), "fingerprints")
    distinct = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    placed = _with_components(distinct)
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = placed.join(smallest.hint("merge"), "component").select("fingerprint", "component_id")
    return marked.join(by_print.hint("merge"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _numbered(documents: DataFrame) -> DataFrame:
    """The whole rows as ``document``, their id and text, and ``_row``, which tells each row from all others.

    Rows read from files are told apart by file and place. Others are written first, as numbers given to them may
    differ when they are computed again.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")).alias("_row")
    columns = [F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("document"), "doc_id", "text", place]
    try:
        return documents.select(*columns)
    except AnalysisException:
        return written(documents, "documents").select(*columns)


def without_near_duplicates(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """One row of each group of near duplicates, with all its columns: the one with the smallest ``doc_id``.

    Rows are told apart by a number of their own, so ids may be missing or repeat: different texts with
    the same id or none all stay. A row without an id is kept only if its whole group has none.
    """
    rows = _numbered(documents)
    marked = fingerprints(rows, shingle_words, "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("first")
    distinct = written(marked.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    kept = _with_components(distinct).groupBy("component").agg(F.min("first").alias("first")).select("first._row.*")
    return rows.join(kept.hint("merge"), (F.col("_row.file") == kept["file"]) & (F.col("_row.at") == kept["at"]), "left_semi").select("document.*")


def corpus_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(table_path(tables, "documents")))
