"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

FTRL-proximal learns the weights: every coordinate has its own learning rate, and the L1 term keeps
weights at zero until a feature has earned one. What remains is a short list of features that every
task can hold, whatever the size of the corpus.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankprep.runtime import table_path

FEATURE_BITS = 22
_WORD = re.compile(r"\w+")


class _WordCodes(dict):
    def __missing__(self, word: str) -> int:
        code = zlib.crc32(word.encode("utf-8", "replace"))
        if len(self) < 200_000:
            self[word] = code
        return code


_codes = _WordCodes()


def features(text: str | None) -> np.ndarray:
    """Hashed features of a whole text: its words, its word pairs, and its pairs with one word between.

    Repeats are kept. A null text or one without words has no features.
    """
    words = _WORD.findall((text or "").lower())
    codes = np.fromiter(map(_codes.__getitem__, words), np.uint64, len(words))
    mixed = codes * np.uint64(0x9E3779B97F4A7C15)
    pairs = (mixed[:-1] ^ (codes[1:] + np.uint64(1))) * np.uint64(0xC2B2AE3D27D4EB4F)
    skips = (mixed[:-2] ^ (codes[2:] + np.uint64(2))) * np.uint64(0x165667B19E3779F9)
    return (np.concatenate([mixed, pairs, skips]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse weights by feature, and the intercept."""

    places: np.ndarray
    weights: np.ndarray
    intercept: float

    def scorer(self):
        """A function from a text to a score in 0..1; a feature counts once however often it occurs."""
        dense = np.zeros(1 << FEATURE_BITS, np.float32)
        dense[self.places] = self.weights

        def score(text: str | None) -> float:
            found = features(text)
            found = np.unique(found[dense[found] != 0])
            return float(1 / (1 + np.exp(-np.clip(self.intercept + dense[found].sum(dtype=np.float64), -30, 30))))

        return score


def fit_ftrl(examples: list[tuple[np.ndarray, int]], rate: float = 2.0, smoothing: float = 1.0, l1: float = 8.0,
             l2: float = 1.0, passes: int = 4) -> ToxicityModel:
    """FTRL-proximal over examples ``(distinct features, label)`` in the given order."""
    size = (1 << FEATURE_BITS) + 1  # the last coordinate is the intercept, which has no L1 term
    gradient_sums, squares = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray) -> np.ndarray:
        z = gradient_sums[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - np.where(at == size - 1, 0.0, l1), 0.0)
        return -shrunk / ((smoothing + np.sqrt(squares[at])) / rate + l2)

    for _ in range(passes):
        for found, label in examples:
            at = np.append(found, size - 1)
            now = weights(at)
            error = 1 / (1 + np.exp(-np.clip(now.sum(), -30, 30))) - label
            root = np.sqrt(squares[at])
            squares[at] += error * error
            gradient_sums[at] += error - (np.sqrt(squares[at]) - root) / rate * now
    # Few features have earned a weight, so only theirs are worked out.
    places = np.flatnonzero((gradient_sums[:-1] > l1) | (gradient_sums[:-1] < -l1))
    return ToxicityModel(places, weights(places).astype(np.float32), float(weights(np.array([size - 1]))[0]))


def calibrated(model: ToxicityModel, examples: list[tuple[np.ndarray, int]]) -> ToxicityModel:
    """Move the intercept so that a score of 0.5 makes the fewest errors on examples not learned from.

    Toxic documents are few, which pulls the learned intercept too low. Of equally good places the middle
    one is taken; without examples of both labels the model stays as it is.
    """
    labels = np.array([label for _, label in examples])
    if len(set(labels.tolist())) < 2:
        return model
    dense = np.zeros(1 << FEATURE_BITS)
    dense[model.places] = model.weights
    sums = np.array([model.intercept + dense[found].sum() for found, _ in examples])
    order = np.argsort(sums, kind="stable")
    sums, labels = sums[order], labels[order]
    # Errors if everything from each place on counts as toxic.
    errors = np.append(0, np.cumsum(labels == 1)) + (labels == 0).sum() - np.append(0, np.cumsum(labels == 0))
    borders = np.concatenate([[sums[0] - 1], (sums[1:] + sums[:-1]) / 2, [sums[-1] + 1]])
    return ToxicityModel(model.places, model.weights, model.intercept - float(borders[errors == errors.min()].mean()))


def fit_toxicity(labelled: DataFrame, most_rows: int = 15_000) -> ToxicityModel:
    """Learn from ``doc_id``, ``text`` and ``toxic`` (0 or 1) of about ``most_rows`` labelled rows.

    The rows are chosen by a hash of ``doc_id``, so reruns learn the same. Features are extracted by all
    tasks; one task of bounded size learns from three quarters and calibrates on the rest. Rows without a label are left out; without any labelled
    row every text scores 0.5.
    """
    known = labelled.filter("toxic in (0, 1)").select(F.col("doc_id").cast("string").alias("doc_id"), "text", "toxic")
    share = min(1.0, most_rows / max(1, known.count()))
    order = F.xxhash64(F.lit("sample"), "doc_id")
    sample = known.filter(F.shiftrightunsigned(order, 11) < share * float(1 << 53))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(features(text.as_py())).astype("<i4").tobytes() for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.binary()), batch.column(2)],
                                  names=["place", "features", "toxic"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The features are read where Arrow holds them, without a copy.
        examples = [(np.frombuffer(found.as_buffer(), "<i4"), label) for batch in batches
                    for found, label in zip(batch.column(1), batch.column(2).to_pylist())]
        model = calibrated(fit_ftrl([e for i, e in enumerate(examples) if i % 4]), examples[::4])
        yield pa.record_batch([[model.places.astype("<i4").tobytes()], [model.weights.astype("<f4").tobytes()],
                               [model.intercept]], names=["places", "weights", "intercept"])

    extracted = sample.select(order.alias("place"), "text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(
        extract, "place long, features binary, toxic int")
    row = extracted.repartition(1).sortWithinPartitions("place", "features").mapInArrow(
        learn, "places binary, weights binary, intercept double").first()
    if row is None:
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0, np.float32), 0.0)
    return ToxicityModel(np.frombuffer(row.places, "<i4"), np.frombuffer(row.weights, "<f4"), row.intercept)


def with_toxicity(documents: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """Add the score of every whole text as the last column, replacing one of that name.

    A null or empty text has the score of a text without any known feature.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    loaded = {}

    @F.pandas_udf("double")
    def score(texts):
        if "scorer" not in loaded:
            loaded["scorer"] = shared.value.scorer()
        return texts.map(loaded["scorer"])

    return documents.withColumn(name, score(F.col("text").cast("string")))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a fifth of them, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learned_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the labelled documents that are not held out."""
    marks = labels.select(F.col("doc_id").alias("_labelled"), "toxic").filter(~held_out(F.col("_labelled")))
    known = documents.select("doc_id", "text").join(marks, F.col("doc_id") == F.col("_labelled"))
    return fit_toxicity(known.select("doc_id", "text", "toxic"))


def corpus_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score the whole ``documents`` table: ``doc_id``, ``held_out``, ``score`` and ``predicted``."""
    documents = spark.read.parquet(table_path(tables, "documents"))
    model = learned_model(documents, spark.read.parquet(table_path(tables, "labels")))
    scored = with_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
