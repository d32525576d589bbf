"""Hard negatives of anchors: rows of another label that score just below the anchor's positives.

Every row keeps its angle to the nearest of some reference directions. For an anchor at a known angle to
the same reference, the triangle inequality bounds the cosine, and with both lengths the score. Rows of a
reference lie in tiles by angle, so an anchor visits only tiles whose bounds overlap the scores it looks for,
and there only overlapping rows are scored, exactly, on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankprep.llm.vector_search import best_pairs
from rankprep.llm.vectors import evened, matrix
from rankprep.runtime import written

TILE = 2048
ASKED_TOGETHER = 4096
REFERENCES = 64
LONGEST = float(1 << 26)  # products of shorter vectors are exact in double precision
ANY_SCORE = 1 << 53
DOUBT = 1e-7  # more than angles and cosines lose to rounding, as a share of the lengths' product

_ROW = "vec_id long, label long, numbers array<int>, length double, cell int, angle double"
_WANTS = "array<struct<key:long,low:long,high:long>>"
_FOUND = "anchor_id long, key long, vec_id long, score long"


def _angles(vectors: np.ndarray, lengths: np.ndarray, references: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ references.T / np.maximum(lengths, 1)[:, None], -1, 1))


def _prepared(embeddings: DataFrame, scale: int) -> tuple[DataFrame, np.ndarray]:
    """Whole-number vectors with their nearest reference direction, and the directions."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    rows = evened(rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))), "embedding")
    some = matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCES).select("embedding").toArrow()["embedding"])
    some = some[np.linalg.norm(some, axis=1) > 0] if len(some) else np.ones((1, 1))
    if not len(some):
        some = np.ones((1, max(1, some.shape[1])))
    references = some / np.linalg.norm(some, axis=1, keepdims=True)
    shared = rows.sparkSession.sparkContext.broadcast(references)

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            numbers = np.floor(matrix(batch.column("embedding")) * scale)
            lengths = np.linalg.norm(numbers, axis=1)
            small = lengths < LONGEST
            numbers, lengths = numbers[small], lengths[small]
            angles = _angles(numbers, lengths, shared.value) if numbers.shape[1] else np.zeros((len(numbers), 1))
            cells = angles.argmin(axis=1)
            kept = batch.filter(pa.array(small))
            yield pa.record_batch([kept.column("vec_id"), kept.column("label"), pa.array(list(numbers.astype(np.int32)), pa.list_(pa.int32())), pa.array(lengths),
                                   pa.array(cells, pa.int32()), pa.array(angles[np.arange(len(cells)), cells])],
                                  names=["vec_id", "label", "numbers", "length", "cell", "angle"])

    return rows.mapInArrow(prepare, _ROW), references


def _scan(held: pa.Table, asked: pa.Table, same_label: bool, k: int) -> pa.Table:
    """The ``k`` best rows of one tile in each window of scores that an anchor wants."""
    names, kinds = ["anchor_id", "key", "vec_id", "score"], [pa.int64()] * 4
    found: list[tuple] = []
    if held.num_rows and asked.num_rows:
        # Repeated rows would take the places of others among the best.
        _, once = np.unique(np.rec.fromarrays([held[name].to_numpy() for name in ("vec_id", "label", "length", "angle")]), return_index=True)
        held = held.take(once)
        numbers, lengths, angles, ids, labels = (matrix(held["numbers"]), *(held[name].to_numpy() for name in ("length", "angle", "vec_id", "label")))
        for at in range(0, asked.num_rows, 256):
            part = asked.slice(at, 256)
            anchors, label, length, angle, low, high = (part[name].to_numpy()[:, None] for name in ("anchor_id", "label", "length", "from_reference", "low", "high"))
            reach = length * lengths
            most = reach * np.cos(np.abs(angle - angles)) + DOUBT * reach + 1
            least = reach * np.cos(np.minimum(np.pi, angle + angles)) - DOUBT * reach - 1
            open_rows = ((label == labels) == same_label) & (anchors != ids) & (most >= low) & (least <= high)
            needed = np.flatnonzero(open_rows.any(axis=0))
            if not len(needed):
                continue
            scores = np.where(open_rows[:, needed], matrix(part["numbers"]) @ numbers[needed].T, -np.inf)
            wants = part["wants"].to_pylist()
            for n in range(max(map(len, wants))):
                windows = [want[n] if n < len(want) else {"key": 0, "low": 1, "high": 0} for want in wants]
                lows, highs, keys = (np.array([window[name] for window in windows]) for name in ("low", "high", "key"))
                inside = np.where((scores >= lows[:, None]) & (scores <= highs[:, None]), scores, -np.inf)
                border = np.partition(inside, -k, axis=1)[:, -k] if len(needed) > k else np.full(len(wants), -np.inf)
                anchor, row = np.nonzero((inside >= border[:, None]) & (inside > -np.inf))
                anchor, near, score, _ = best_pairs(anchor, ids[needed][row], inside[anchor, row], k)
                found.append((anchors[anchor, 0], keys[anchor], near, score))
    columns = [np.concatenate(column).astype(np.int64) for column in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, kinds)], names=names)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


class _Tiles:
    """All rows in tiles of one reference and neighbouring angles, with the range of angles and lengths of each."""

    def __init__(self, rows: DataFrame):
        ordered = rows.repartitionByRange("cell", "angle").sortWithinPartitions("cell", "angle")
        self.rows = written(ordered.withColumn("tile", F.floor(F.monotonically_increasing_id() / TILE)), "angle-tiles")
        self.ranges = written(self.rows.groupBy("cell", "tile").agg(
            F.min("angle").alias("from_angle"), F.max("angle").alias("to_angle"), F.min("length").alias("shortest"), F.max("length").alias("longest")), "tile-ranges")

    def search(self, asked: DataFrame, angles: DataFrame, same_label: bool, k: int, only: Column | None = None) -> DataFrame:
        """The ``k`` best rows in every window of ``asked`` (``anchor_id``, ``label``, ``numbers``, ``length``, ``wants``).

        ``angles`` has the angle of each anchor to each reference (``cell``); ``only`` limits the tiles.
        """
        asked = asked.withColumns({"low": F.array_min("wants.low"), "high": F.array_max("wants.high")})
        parts = max(1, -(-asked.count() // ASKED_TOGETHER))
        apart = F.greatest(F.col("from_reference") - F.col("to_angle"), F.col("from_angle") - F.col("from_reference"), F.lit(0.0))
        farthest = F.least(F.col("from_reference") + F.col("to_angle"), F.lit(np.pi))
        margin = F.col("length") * F.col("longest") * DOUBT + 1
        length = lambda cosine, positive, negative: F.col("length") * F.when(cosine >= 0, F.col(positive)).otherwise(F.col(negative)) * cosine
        overlap = (length(F.cos(apart), "longest", "shortest") + margin >= F.col("low")) & (length(F.cos(farthest), "shortest", "longest") - margin <= F.col("high"))
        narrow = asked.select("anchor_id", "length", "low", "high").join(angles, "anchor_id")
        visits = narrow.join(self.ranges, "cell").filter(overlap if only is None else only).select("anchor_id", "cell", "tile", "from_reference")
        sent = asked.join(visits, "anchor_id").withColumn("part", F.pmod(F.xxhash64("anchor_id"), F.lit(parts)))
        held = self.rows.join(sent.select("cell", "tile", "part").distinct(), ["cell", "tile"])
        held = held.toDF(*held.columns)  # as columns of its own, apart from those of the other side
        keys = ["cell", "tile", "part"]
        found = held.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(lambda rows, anchors: _scan(rows, anchors, same_label, k), _FOUND)
        return written(_best(found, k), "scored-rows")


def hard_negatives(embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256) -> DataFrame:
    """Up to ``negatives`` rows for each of up to ``positives`` positives of every anchor.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; rows that fulfil ``anchors`` are the anchors. Components
    become ``floor(scale * x)``, and scores are inner products of those. An anchor's positives are its best other
    rows of the same label; a negative has another label and at least ``least_percent`` and at most 100 percent of
    the positive's score. The best come first, ties by ``vec_id``. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``. Rows with a null id or label, or a vector that is null
    or has null or non-finite components, take no part, nor do vectors whose scaled length reaches 2 ** 26; missing
    last components count as 0; repeated rows count once; an empty table gives an empty result.
    """
    prepared, references = _prepared(embeddings, scale)
    tiles = _Tiles(prepared)
    shared = prepared.sparkSession.sparkContext.broadcast(references)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                numbers = matrix(batch.column("numbers"))
                angles = _angles(numbers, batch.column("length").to_numpy(), shared.value) if numbers.shape[1] else np.zeros((len(numbers), 1))
                count = angles.shape[1]
                yield pa.record_batch([pa.array(np.repeat(batch.column("anchor_id").to_numpy(), count)), pa.array(np.tile(np.arange(count, dtype=np.int32), len(numbers))),
                                       pa.array(angles.ravel())], names=["anchor_id", "cell", "from_reference"])

    chosen = written(tiles.rows.filter(anchors).dropDuplicates(["vec_id"]).withColumnRenamed("vec_id", "anchor_id"), "anchors")
    angles = written(chosen.select("anchor_id", "numbers", "length").mapInArrow(measured, "anchor_id long, cell int, from_reference double"), "anchor-angles")
    fields = ["anchor_id", "label", "numbers", "length"]

    def wanted(low: Column) -> Column:
        return F.array(F.struct(F.lit(0).cast("long").alias("key"), low.cast("long").alias("low"), F.lit(ANY_SCORE).alias("high"))).cast(_WANTS).alias("wants")

    # A look at the anchor's own tile tells what score its positives reach at least.
    own = (F.col("from_reference") >= F.col("from_angle")) & (F.col("from_reference") <= F.col("to_angle"))
    first = tiles.search(chosen.select(*fields, wanted(F.lit(-ANY_SCORE))), angles, True, positives, own)
    reached = first.filter(F.col("rank") == positives).select("anchor_id", F.col("score").alias("reached"))
    known = chosen.join(reached, "anchor_id", "left").select(*fields, wanted(F.coalesce("reached", F.lit(-ANY_SCORE))))
    best = tiles.search(known, angles, True, positives)

    window = F.struct(F.col("vec_id").alias("key"), F.expr(f"({least_percent} * score + 99) div 100").alias("low"), F.col("score").alias("high"))
    windows = best.filter("score >= 0").groupBy("anchor_id").agg(F.collect_list(window).cast(_WANTS).alias("wants"))
    below = tiles.search(chosen.select(*fields).join(windows, "anchor_id"), angles, False, negatives)
    scores = best.select("anchor_id", F.col("vec_id").alias("key"), F.col("score").alias("positive_score"))
    return below.join(scores, ["anchor_id", "key"]).select("anchor_id", F.col("key").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                                                           "positive_score", F.col("score").alias("negative_score"))
