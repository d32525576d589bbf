"""Quality rules for texts: fixed limits, then outliers among the texts of the same language and source.

A text fails the fixed limits if it is very short or much of it repeats. Of the others, those go whose
statistics lie far from what is usual for their language and source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankprep.llm.robust_outliers import quantile, robust_estimates, squared_distance
from rankprep.runtime import table_path, written

SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")

# The statistics of a text, and the standard deviation each is taken to have at least.
LEAST_SPREAD = {"word_length": 0.06, "symbols": 0.04, "repeated_lines": 0.1, "repeated_words": 0.08, "capitals": 0.04}


def repeated_words(words: list[bytes]) -> int:
    """Number of words in windows of 8 words that occur twice or more in the text, the first included."""
    count = len(words) - WINDOW + 1
    if count < 2:
        return 0
    with np.errstate(over="ignore"):
        mixed, factor = np.fromiter(map(hash, words), np.int64, len(words)).view("u8"), np.uint64(0x9E3779B97F4A7C15)
        for step in (1, 2, 4):  # hashes of 2, 4 and 8 words in a row
            mixed = mixed[:-step] * factor + mixed[step:]
            factor = factor * factor
    ordered = np.sort(mixed)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    # Equal hashes only propose windows; the words themselves decide.
    found: dict[tuple[bytes, ...], list[int]] = {}
    for at in np.flatnonzero(np.isin(mixed, twice)).tolist():
        found.setdefault(tuple(words[at:at + WINDOW]), []).append(at)
    starts = np.array([at for places in found.values() if len(places) > 1 for at in places], np.int64)
    return len(np.unique(starts[:, None] + np.arange(WINDOW))) if len(starts) else 0


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a whole text; all 0 for a null text."""
    data = (text or "").encode()
    words = data.split()  # for bytes, exactly at the six ASCII white-space characters
    lines = [line for line in data.split(b"\n") if line.strip(SPACE)]
    return (len(words), len(text or "") - (len(data) - len(data.translate(None, SPACE))), len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines), len(data) - len(data.translate(None, CAPITALS)))


def with_counts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the ``COUNTS`` of every document."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                counts = zip(*(text_counts(text.as_py()) for text in batch.column("text")))
                yield pa.record_batch([*batch.columns[:3], *(pa.array(column, pa.int64()) for column in counts)], names=["doc_id", "lang", "source", *COUNTS])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), *[F.col(c).cast("string").alias(c) for c in ("lang", "source", "text")])
    return rows.mapInArrow(count, "doc_id long, lang string, source string, " + ", ".join(f"{name} long" for name in COUNTS))


def _statistics() -> Column:
    """The transformed statistics in the order of ``LEAST_SPREAD``; none depends on how long the text is."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return F.array(F.log(share("word_chars", "n_words") + 1), F.sqrt(share("n_symbols", "word_chars")), share("n_dup_lines", "n_lines"),
                   share("n_repeat_words", "n_words"), F.sqrt(share("n_capitals", "word_chars")))


def judged_documents(documents: DataFrame, least_words: int = 20, most_repeated: int = 30, least_rows: int = 100, doubt: float = 1e-6) -> DataFrame:
    """``doc_id``, the counts of each text, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` texts have under ``least_words`` words or over ``most_repeated`` percent repeated ones. Others
    are kept unless their squared ``distance`` from their group's centre is one that a share of only ``doubt`` of
    normal vectors exceeds. A group is a language and source with ``least_rows`` texts that pass the fixed limits;
    smaller ones of a language form one group, and if that is still smaller, its texts are kept. Null languages and
    sources are like any others; null and empty texts have no words and fail; repeated rows are judged alike.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    counted = written(with_counts(documents).withColumn("base_failed", failed).withColumn("vector", _statistics()), "text-counts")
    passing = counted.filter("NOT base_failed")
    # Texts of small groups meet in a group of their language.
    large = written(passing.groupBy("lang", "source").count().filter(F.col("count") >= least_rows).select(F.struct("lang", "source").alias("own")), "large-groups")
    named = counted.withColumn("own", F.struct("lang", "source")).join(large.withColumn("is_large", F.lit(True)), "own", "left")
    alone = F.coalesce("is_large", F.lit(False))
    grouped = named.withColumn("group", F.struct("lang", F.when(alone, F.col("source")).alias("source"), alone.alias("alone")))
    rows = written(grouped.filter("NOT base_failed").select("group", "vector"), "text-statistics")
    enough = rows.groupBy("group").count().filter(F.col("count") >= least_rows).select("group")
    estimates = written(robust_estimates(rows, tuple(LEAST_SPREAD.values())).join(enough, "group", "left_semi"), "group-estimates")
    judged = grouped.join(estimates, "group", "left").withColumn("distance", squared_distance("vector", len(LEAST_SPREAD)))
    usual = F.coalesce(F.col("distance") <= quantile(1 - doubt, len(LEAST_SPREAD)), F.lit(True))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", (~F.col("base_failed") & usual).alias("kept"), "distance", "lang", "source")


def corpus_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every text of the ``documents`` table."""
    return judged_documents(spark.read.parquet(table_path(tables, "documents")))
