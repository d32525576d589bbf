"""Near-duplicate embeddings by sorted projection passes.

Each pass orders the vectors by 63 random hyperplane bits and compares each with its neighbours in that
order; near vectors share their first bits in some pass. Verified pairs are united across passes, and
passes are added until they connect nothing new. Within
each group found, all members are then compared tile by tile, so its links are counted exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankprep.llm.vectors import matrix, tiled, usable
from rankprep.operators.components import connected_components
from rankprep.runtime import table_path, written

SEED = 11
WINDOW = 1024
TILE = 2048


def passes_needed(vectors: int, cosine: float, recall: float = 0.995) -> int:
    """Passes until a pair at the threshold has met with probability ``recall`` among evenly spread vectors.

    A pair meets if it shares the bits that narrow the order down to a window. Their number grows with
    the logarithm of the table, so the passes grow with a small power of it.
    """
    same_bit = 1 - math.acos(cosine) / math.pi
    meeting = same_bit ** max(0.0, math.log2(max(vectors, 1) / WINDOW))
    return max(4, math.ceil(math.log(1 - recall) / math.log(1 - min(meeting, 0.9))))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _near_links(nodes: np.ndarray, units: np.ndarray, cosine: float, known: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Links among some vectors, as one link per node to the first node it leads to; the first ``known``
    are not compared with each other."""
    first = np.arange(len(nodes))
    later, earlier = np.nonzero(units[known:] @ units.T >= cosine)
    later += known
    later, earlier = later[earlier < later], earlier[earlier < later]
    changed = bool(len(later))
    while changed:
        before = first.copy()
        least = np.minimum(first[later], first[earlier])
        np.minimum.at(first, later, least)
        np.minimum.at(first, earlier, least)
        changed = bool((before != first).any())
    moved = np.flatnonzero(first != np.arange(len(nodes)))
    return nodes[moved], nodes[first[moved]]


def window_links(vectors: DataFrame, passes: range, cosine: float) -> DataFrame:
    """Links ``a``, ``b`` that connect the near vectors found by some passes; needs ``node`` and ``embedding``.

    Every vector is compared with at least ``WINDOW`` before it, also with those at the end of the task before.
    """
    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = matrix(batch.column(1))
                for number in passes:
                    planes = np.random.default_rng((SEED, number)).standard_normal((found.shape[1], 63))
                    bits = ((found @ planes) > 0) @ (np.int64(1) << np.arange(63, dtype=np.int64))
                    yield pa.record_batch([pa.array(np.full(len(found), number, np.int32)), pa.array(bits), *batch.columns],
                                          names=["pass", "bits", "node", "embedding"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    columns = f"a long, b long, border int, node long, embedding {kind}"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links within a task, and the rows at its two borders."""
        def edge(border: int, rows: pa.Table) -> Iterator[pa.RecordBatch]:
            none = pa.nulls(len(rows), pa.int64())
            yield from pa.table([none, none, pa.array(np.full(len(rows), border, np.int32)), *rows.columns], names=names).to_batches()

        names, task, head, held = ["a", "b", "border", "node", "embedding"], TaskContext.get().partitionId(), 0, None
        for batch in batches:
            for at in range(0, batch.num_rows, WINDOW):
                rows = pa.Table.from_batches([batch.slice(at, WINDOW)]).select(["node", "embedding"])
                if head < WINDOW:
                    yield from edge(task, rows.slice(0, WINDOW - head))
                    head += len(rows)
                known = len(held) if held else 0
                held = pa.concat_tables([held, rows]) if held else rows
                later, earlier = _near_links(held["node"].to_numpy(), _unit(matrix(held["embedding"])), cosine, known)
                none = [pa.nulls(len(later), field.type) for field in (pa.field("border", pa.int32()), *rows.schema)]
                yield pa.record_batch([pa.array(later), pa.array(earlier), *none], names=names)
                held = held.slice(max(0, len(held) - WINDOW))
        if held:
            yield from edge(task + 1, held)

    def across(rows: pa.Table) -> pa.Table:
        return pa.table(dict(zip("ab", _near_links(rows["node"].to_numpy(), _unit(matrix(rows["embedding"])), cosine))))

    signed = vectors.select("node", "embedding").mapInArrow(signatures, f"pass int, bits long, node long, embedding {kind}")
    ordered = signed.repartitionByRange("pass", "bits", "node").sortWithinPartitions("pass", "bits", "node")
    found = written(ordered.mapInArrow(compare, columns), "window-links")
    borders = found.filter("border is not null").select("border", "node", "embedding")
    return found.filter("a != b").select("a", "b").unionByName(
        borders.groupBy("border").applyInArrow(across, "a long, b long").filter("a != b"))


def near_groups(vectors: DataFrame, cosine: float) -> DataFrame:
    """``node`` and ``component`` of the vectors that links lead to others.

    Where many vectors point roughly the same way, a pass brings fewer of the near ones together than among
    evenly spread ones. So passes go on until as many as those would need connect nothing new.
    """
    each, done = passes_needed(vectors.count(), cosine), 0
    groups = vectors.sparkSession.createDataFrame([], "node long, component long")
    while True:
        links = window_links(vectors, range(done, done + each), cosine)
        for end in ("a", "b"):
            links = links.join(groups.toDF(end, "_component"), end, "left").withColumn(end, F.coalesce("_component", end)).drop("_component")
        links = written(links.filter("a != b").select("a", "b").distinct(), "new-links")
        if links.isEmpty():
            return groups
        groups = written(connected_components(groups.toDF("a", "b").unionByName(links)), "vector-groups")
        done += each


def _count_links(members: DataFrame, cosine: float) -> DataFrame:
    """``node`` and ``linked``: for every member the vectors at least ``cosine`` near in its group, with copies."""
    placed = tiled(members, "component", "node", TILE)
    every = F.sequence(F.lit(0), F.col("tiles") - 1)
    rows = placed.select("component", "tile", F.explode(every).alias("other"), "node", "copies", "embedding")
    # Renamed to themselves, as a table can't be grouped with itself.
    columns = placed.select("component", F.explode(every).alias("tile"), F.col("tile").alias("other"), "node", "copies", "embedding").toDF(*rows.columns)

    def count(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"node": pa.array([], pa.int64()), "linked": pa.array([], pa.int64())})
        near = _unit(matrix(left["embedding"])) @ _unit(matrix(right["embedding"])).T >= cosine
        return pa.table({"node": left["node"], "linked": pa.array(near @ right["copies"].to_numpy())})

    keys = ["component", "tile", "other"]
    pairs = rows.groupBy(*keys).cogroup(columns.groupBy(*keys)).applyInArrow(count, "node long, linked long")
    return pairs.groupBy("node").agg(F.sum("linked").alias("linked"))


def vector_duplicates(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vec_id`` and ``embedding``.

    Cosines are in double precision. Equal vectors are compared as one and counted as many. Vectors that
    are null, zero or not finite link with nothing and are kept; so are those of an empty table: none.
    Rows that repeat a ``vec_id`` count as copies of that vector. Other columns are not read.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    keyed = rows.withColumn("copy_key", F.when(usable(F.col("embedding")), F.struct(
        F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(SEED), "embedding").alias("b"))))
    keys = written(keyed.select("vec_id", "copy_key"), "vector-keys")
    firsts = written(keys.filter("copy_key is not null").groupBy("copy_key").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vector-copies")
    one_each = rows.join(firsts, F.col("vec_id") == F.col("node"), "inner").dropDuplicates(["node"])
    distinct = written(one_each.select("node", "copies", "embedding"), "distinct-vectors")
    groups = near_groups(distinct, cosine)
    members = distinct.join(groups, "node")
    counted = firsts.join(_count_links(members, cosine), "node", "left").join(groups, "node", "left").select(
        F.col("copy_key").alias("_key"), (F.coalesce("linked", "copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return keys.join(counted, F.col("copy_key") == F.col("_key"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def corpus_vector_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near duplicates among the whole ``embeddings`` table."""
    return vector_duplicates(spark.read.parquet(table_path(tables, "embeddings")))
