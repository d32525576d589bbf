"""SimHash fingerprints of whole texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 42


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit fingerprint of a text: a bit is 1 if more than half of the hashed shingles set it.

    Words are runs of anything but ASCII white space, with A-Z in lower case; a shingle is
    ``shingle_words`` words in a row, repeats included. A shorter text is one shingle, a text without
    words (or null) has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *[end + 1 for end in ends[:-1]]]
    hashes = np.array([xxh64_intdigest(line[start:end], SEED) for start, end in zip(starts, ends[shingle_words - 1:])]
                      or [xxh64_intdigest(line, SEED)], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 4, *also: str) -> DataFrame:
    """``doc_id``, the columns ``also`` and ``fingerprint`` (the 64 bits as a signed long) of every row; reads
    only these and the text."""
    def batch_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(text.as_py(), shingle_words) for text in batch.column(1)], dtype="u8")
            yield pa.record_batch([batch.column(0), *batch.columns[2:], pa.array(found.view("i8"))],
                                  names=["doc_id", *also, "fingerprint"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *also)
    return rows.mapInArrow(batch_fingerprints, rows.drop("text").schema.add("fingerprint", "long"))
