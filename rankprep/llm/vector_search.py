"""Approximate nearest neighbours by largest inner product, with an adaptive scan of dimensions.

Vectors are dealt to lists around centroids, and a query probes the lists nearest to it. Within a list
the vectors are rotated at random and scanned in blocks of columns: after each block a hypothesis test
on the partial products abandons candidates that would need an unlikely rest to reach the query's
nearest so far (at first, a product that enough sampled members of its lists are known to reach). The products of the survivors are computed in full on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankprep.llm.vectors import matrix, tiled, usable
from rankprep.runtime import table_path, written

SEED = 5
BLOCK = 16  # columns scanned between two tests
DOUBT = 3.0  # standard deviations below the expected partial product at which a candidate is abandoned
TILE = 2048
MEMBERS = 8000  # sampled vectors that give each query its first threshold


def hopeless(partial: np.ndarray, done: int, width: int, border: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the products of the first ``done`` columns make it unlikely that the whole products reach the border."""
    return partial < border * done / width - DOUBT * np.sqrt(done * (width - done) / width ** 3) * lengths


@dataclass(frozen=True)
class VectorIndex:
    """Centroids of the lists, the lists that each query probes, the rotation, and some members of the lists."""

    centroids: np.ndarray
    probes: int
    rotation: np.ndarray
    members: np.ndarray
    member_lists: np.ndarray

    def lists(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` lists nearest to each vector by direction."""
        return np.argsort(-(vectors @ self.centroids.T), axis=1, kind="stable")[:, :count]

    def probed(self, queries: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
        """Whether each query probes each list: the nearest ``probes``, and more until they hold ``k`` other vectors."""
        order = self.lists(queries, len(self.centroids))
        nearer = np.cumsum(sizes[order], axis=1) - sizes[order]
        chosen = (np.arange(len(self.centroids)) < self.probes) | (nearer <= k)
        probed = np.zeros(order.shape, bool)
        np.put_along_axis(probed, order, chosen, axis=1)
        return probed

    def borders(self, queries: np.ndarray, probed: np.ndarray, k: int) -> np.ndarray:
        """A product to ask of each query's candidates from the start: at least ``k`` of them reach it and pass the tests.

        It is the ``2 k``-th largest among the known members of the probed lists. Where the tests would abandon too
        many of those members, or too few are known, the query starts without a border.
        """
        border = np.full(len(queries), -np.inf)
        turned, norms, width = self.members @ self.rotation, np.linalg.norm(self.members, axis=1), self.members.shape[1]
        for at in range(0, len(queries) if len(self.members) > 2 * k else 0, 512):
            asked = queries[at:at + 512]
            products = np.where(probed[at:at + 512][:, self.member_lists], asked @ self.members.T, -np.inf)
            near = np.argpartition(-products, 2 * k, axis=1)[:, :2 * k + 1]
            least = np.take_along_axis(products, near, axis=1).min(axis=1)
            steps = (asked @ self.rotation)[:, None, :] * turned[near]
            lengths = np.linalg.norm(asked, axis=1)[:, None] * norms[near]
            passing = np.ones(near.shape, bool)
            for done in range(BLOCK, width, BLOCK):
                passing &= ~hopeless(steps[:, :, :done].sum(axis=2), done, width, least[:, None], lengths)
            border[at:at + 512] = np.where(passing.sum(axis=1) > k, least, -np.inf)  # one of them may be the query itself
        return border


def fit_index(sample: np.ndarray, vectors: int, k: int, target: float = 0.97) -> VectorIndex:
    """Cluster a sample by direction and choose the probes.

    There are about as many lists as the square root of the number of vectors, and no more than an eighth
    of the sample. Queries probe as many lists as hold the share ``target`` of the neighbours of vectors
    drawn from the whole sample, as its order can follow the source or the time of the vectors.
    """
    random = np.random.default_rng(SEED)
    units = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    count = int(max(1, min(np.sqrt(vectors), len(sample) // 8)))
    centroids = units[random.choice(len(units), count, replace=False)]
    for _ in range(8):
        nearest = np.argmax(units @ centroids.T, axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, units)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1e-300), centroids)
    rotation = np.linalg.qr(random.standard_normal((sample.shape[1],) * 2))[0]
    order = np.sort(units @ centroids.T, axis=1)
    # A vector halfway between two centroids may be dealt to either list, so it is no known member.
    clear = np.flatnonzero(order[:, -1] - order[:, -2] > 1e-9 if count > 1 else np.ones(len(units), bool))
    clear = random.permutation(clear)[:MEMBERS]
    members = sample[clear], np.argmax(units[clear] @ centroids.T, axis=1)
    index = VectorIndex(centroids, count, rotation, *members)
    asked = random.choice(len(sample), min(500, len(sample)), replace=False)
    products = sample[asked] @ sample.T
    products[np.arange(len(asked)), asked] = -np.inf
    found = np.argsort(-products, axis=1)[:, :k]
    place = np.argsort(index.lists(sample[asked], count), axis=1)  # rank of every list for each query
    own = np.argmax(units @ centroids.T, axis=1)
    ranks = np.sort(np.take_along_axis(place, own[found], axis=1).ravel())
    probes = int(ranks[min(len(ranks) - 1, int(target * len(ranks)))]) + 1 if len(ranks) else count
    return VectorIndex(centroids, min(count, probes), rotation, *members)


def best_pairs(query: np.ndarray, ids: np.ndarray, products: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` largest products of each query, ties to the smaller id and repeated rows once, with their rank from 0."""
    order = np.lexsort((ids, -products, query))
    query, ids, products = query[order], ids[order], products[order]
    again = np.zeros(len(query), bool)
    again[1:] = (query[1:] == query[:-1]) & (ids[1:] == ids[:-1]) & (products[1:] == products[:-1])
    query, ids, products = query[~again], ids[~again], products[~again]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], ids[rank < k], products[rank < k], rank[rank < k]


def scan_tile(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, border: np.ndarray, rotation: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The up to ``k`` nearest candidates of each query in one tile that reach its ``border``: queries, candidates, products.

    The first blocks of columns are multiplied as whole matrices; once few pairs are left, only those go on.
    """
    turned, asked, border = vectors @ rotation, queries @ rotation, border.copy()
    width = turned.shape[1]
    norms, query_norms = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)

    found = []
    for at in range(0, len(ids), 512):
        rows = slice(at, at + 512)
        alive = query_ids[:, None] != ids[None, rows]
        lengths = query_norms[:, None] * norms[None, rows]
        partial, done = np.zeros(alive.shape), 0
        while done < width and 8 * np.count_nonzero(alive) > alive.size:
            partial += asked[:, done:done + BLOCK] @ turned[rows, done:done + BLOCK].T
            done = min(width, done + BLOCK)
            alive &= ~hopeless(partial, done, width, border[:, None] - 1e-9 * lengths, lengths)
        query, candidate = np.nonzero(alive)
        partial, lengths = partial[query, candidate], lengths[query, candidate]
        while done < width and len(query):
            partial = partial + np.einsum("ij,ij->i", asked[query, done:done + BLOCK], turned[rows][candidate, done:done + BLOCK])
            done = min(width, done + BLOCK)
            left = ~hopeless(partial, done, width, border[query] - 1e-9 * lengths, lengths)
            query, candidate, partial, lengths = query[left], candidate[left], partial[left], lengths[left]
        exact = (queries[query] * vectors[rows][candidate]).sum(axis=1)
        query, near, exact, rank = best_pairs(query, ids[rows][candidate], exact, k)
        found.append((query, near, exact))
        last = rank == k - 1
        border[query[last]] = np.maximum(border[query[last]], exact[last])
    query, near, exact, _ = best_pairs(*(np.concatenate(parts) for parts in zip(*found)), k)
    return query_ids[query], near, exact


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, k: int = 20, most_sampled: int = 20_000) -> DataFrame:
    """The ``k`` nearest found of every query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and ``embedding``; a query's own id is no candidate of it. The score is the
    inner product of the original vectors in double precision, ties go to the smaller id. The index is
    fitted on about ``most_sampled`` vectors and holds every row; a query has fewer than ``k`` rows only if there are
    fewer candidates. Null, zero and non-finite vectors take no
    part, and rows repeating an id count once in a result. An empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    base = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter(usable(F.col("embedding")))
    asked = queries.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter(usable(F.col("embedding")))
    result = "query_id long, vec_id long, score double"
    total = base.count()
    share = min(1.0, most_sampled / max(1, total))
    sample = base.filter(F.shiftrightunsigned(F.xxhash64("vec_id"), 11) < share * float(1 << 53)).dropDuplicates(["vec_id"]).orderBy("vec_id").select("embedding").toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = spark.sparkContext.broadcast(fit_index(matrix(sample["embedding"]), total, k))

    def listed(rows: DataFrame, sizes: np.ndarray | None = None) -> DataFrame:
        """Rows by list: each in its own, or with the ``sizes`` of the lists, in all that a query probes."""
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    vectors = matrix(batch.column(1))
                    if sizes is None:
                        lists, border = list(index.value.lists(vectors, 1)), np.zeros(len(vectors))
                    else:
                        probed = index.value.probed(vectors, sizes, k)
                        lists, border = [np.flatnonzero(row) for row in probed], index.value.borders(vectors, probed, k)
                    yield pa.record_batch([*batch.columns, pa.array(border), pa.array([row.astype(np.int32) for row in lists], pa.list_(pa.int32()))],
                                          names=["vec_id", "embedding", "border", "lists"])

        kind = rows.schema["embedding"].dataType.simpleString()
        dealt = rows.mapInArrow(deal, f"vec_id long, embedding {kind}, border double, lists array<int>")
        return tiled(written(dealt.select("vec_id", "embedding", "border", F.explode("lists").alias("list")), "vector-lists"), "list", "vec_id", TILE)

    def scan(left: pa.Table, right: pa.Table) -> pa.Table:
        columns = scan_tile(left["vec_id"].to_numpy(), matrix(left["embedding"]), right["vec_id"].to_numpy(), matrix(right["embedding"]),
                            right["border"].to_numpy(), index.value.rotation, k) if left.num_rows and right.num_rows else ([], [], [])
        return pa.table([pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    held = listed(base)
    # There are at most an eighth as many lists as sampled vectors.
    sizes = np.zeros(len(index.value.centroids), np.int64)
    for row in held.groupBy("list").agg(F.countDistinct("vec_id").alias("n")).collect():
        sizes[row.list] = row.n
    probing = listed(asked, sizes)
    # Every tile of a list meets every tile of the queries that probe it.
    held_tiles = held.select("list", F.col("tiles").alias("_held")).distinct()
    asked_tiles = probing.select("list", F.col("tiles").alias("_asked")).distinct()
    left = held.join(asked_tiles, "list").select("list", "tile", F.explode(F.sequence(F.lit(0), F.col("_asked") - 1)).alias("other"), "vec_id", "embedding", "border")
    right = probing.join(held_tiles, "list").select("list", F.explode(F.sequence(F.lit(0), F.col("_held") - 1)).alias("tile"), F.col("tile").alias("other"), "vec_id", "embedding", "border").toDF(*left.columns)
    keys = ["list", "tile", "other"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(scan, result).distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def corpus_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest of every vector whose id is divisible by 20, among the whole ``embeddings`` table."""
    embeddings = spark.read.parquet(table_path(tables, "embeddings"))
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"))
