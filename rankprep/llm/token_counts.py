"""Token totals by source, language and tokenizer version, maintained from signed changes.

Totals are additive: an inserted document adds its tokens, a deleted one subtracts them, and a revised
count subtracts the old and adds the new one. A batch of changes is summed once and kept as a small
table of deltas; the totals are the sums over all committed batches, so the corpus is never recounted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankprep.llm.tokens import encoder
from rankprep.runtime import read_or_none

KEYS = ["source", "lang", "tokenizer"]


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``text_key`` (hash of the text) and ``n_tokens`` of every whole text.

    A null text has 0 tokens; null sources and languages stay null. Other columns are not read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(encoder(vocabulary).encode(text.as_py())) // 4 for text in batch.column("text")]
            kept = batch.select(["doc_id", "source", "lang", "text_key"])
            yield kept.append_column("n_tokens", pa.array(sizes, pa.int64()))

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"),
                            F.xxhash64("text").alias("text_key"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count, "doc_id long, source string, lang string, text_key long, n_tokens long")


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add documents; ``counts`` has the keys and ``n_tokens``."""
    return counts.select(*KEYS, F.lit(1).alias("sign"), "n_tokens")


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take documents away again."""
    return counts.select(*KEYS, F.lit(-1).alias("sign"), "n_tokens")


def revised(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes that replace counts, also under another source, language or tokenizer version."""
    return deleted(old).unionByName(inserted(new))


def commit_changes(changes: DataFrame, rollup: str, batch: str) -> bool:
    """Add a batch of changes to the roll-up in folder ``rollup``; returns whether it was new.

    A batch counts once, by its name: one that was committed is skipped, and one that stopped half-way
    is written anew and committed then. If two attempts commit at the same time, readers use one.
    """
    spark = changes.sparkSession
    commits = read_or_none(spark, f"{rollup}/commits")
    if commits is not None and not commits.filter(F.col("batch") == batch).isEmpty():
        return False
    attempt = uuid.uuid4().hex
    deltas = changes.groupBy(*KEYS).agg(F.sum("sign").cast("long").alias("n_documents"),
                                        F.sum(F.col("sign") * F.coalesce("n_tokens", F.lit(0))).cast("long").alias("n_tokens"))
    deltas.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{rollup}/deltas")
    spark.createDataFrame([(batch, attempt)], "batch string, attempt string").write.mode("append").parquet(f"{rollup}/commits")
    return True


def token_totals(spark: SparkSession, rollup: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer``, ``n_documents`` and ``n_tokens`` over all committed batches.

    Null sources and languages are groups of their own; a group without documents left is not listed.
    """
    counted = spark.read.parquet(f"{rollup}/commits").groupBy("batch").agg(F.min("attempt").alias("attempt"))
    deltas = spark.read.parquet(f"{rollup}/deltas").join(counted, "attempt", "left_semi")
    totals = deltas.groupBy(*KEYS).agg(F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
    return totals.filter("n_documents != 0 or n_tokens != 0")
