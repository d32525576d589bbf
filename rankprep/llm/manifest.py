"""A Merkle manifest of a dataset: one root hash for all documents, and proofs for single ones.

Each language has a tree over its documents in order of ``doc_id``; a last tree joins the languages. A
node hashes the digests of up to 8 children, and keeps the hash state before each child. To check a
document, hashing resumes from the state before it with the document's digest in its place, and only
the siblings to its right follow; so on up to the root.

Trees are built and checked in chunks of 4,096 neighbouring nodes, four levels at a time.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankprep.llm.sha_states import START, absorb, close, hex_block, packed, unpacked
from rankprep.runtime import written

FAN = 8
LEVELS = 4
CHUNK = FAN ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_LEVEL = "array<struct<nodes:binary,states:binary>>"
_STEP = pa.struct([("state", pa.binary()), ("left", pa.binary()), ("right", pa.binary())])
_STEP_SQL = "array<struct<state:binary,left:binary,right:binary>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values in order, each with its length in bytes, so that none can run into the next."""
    def described(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(described, values)).cast("binary"), 256))


def grow(digests: np.ndarray, levels: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """The nodes of each level below the top, with the hash state before each, and the top's digests."""
    grown = []
    for _ in range(levels):
        states, text = np.empty_like(digests), hex_block(digests)
        count = digests.shape[1]
        parents = np.repeat(START, -(-count // FAN), axis=1)
        for slot in range(min(FAN, count)):
            children = slice(slot, count, FAN)
            reached = slice(0, len(range(slot, count, FAN)))  # only the last parent can lack this child
            states[:, children] = parents[:, reached]
            parents[:, reached] = absorb(parents[:, reached], text[:, children])
        grown.append((digests, states))
        digests = close(parents, np.minimum(FAN, count - FAN * np.arange(parents.shape[1])))
    return grown, digests


def fold(nodes: np.ndarray, states: np.ndarray, at: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """The parents' digests if the nodes ``at`` had these digests: resume before them, then add right siblings."""
    text, first = hex_block(nodes), at - at % FAN
    size = np.minimum(FAN, nodes.shape[1] - first)
    folded = absorb(states[:, at], hex_block(digests))
    for step in range(1, FAN):
        more = np.flatnonzero(at + step < first + size)
        if len(more):
            folded[:, more] = absorb(folded[:, more], text[:, at[more] + step])
    return close(folded, size)


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``place`` (from 0, by ``order``) within ``series``, and ``series_size``; no task orders a whole series."""
    ordered = nodes.repartitionByRange("series", *order).sortWithinPartitions("series", *order)
    rows = written(ordered.withColumn("_row", F.monotonically_increasing_id()), "ordered-nodes")
    part = F.shiftright("_row", 33).alias("_part")
    counts = rows.groupBy("series", part).agg(F.min("_row").alias("_first"), F.count("*").alias("_count"))
    series = Window.partitionBy("series")
    counts = counts.select("series", "_part", "_first", F.sum("_count").over(series).alias("series_size"), F.coalesce(
        F.sum("_count").over(series.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    return rows.withColumn("_part", part).join(counts, ["series", "_part"]).withColumn(
        "place", F.col("_before") + F.col("_row") - F.col("_first")).drop("_part", "_row", "_first", "_before")


def _grow_chunk(chunk: pa.Table) -> pa.Table:
    chunk = chunk.sort_by("place")
    series, place, size = (chunk[name][0].as_py() for name in ("series", "place", "series_size"))
    levels = LEVELS
    if size <= CHUNK:
        levels = next(n for n in range(LEVELS + 1) if FAN ** n >= size)
    grown, top = grow(unpacked(b"".join(chunk["digest"].to_pylist())), levels)
    return pa.Table.from_pylist([{"series": series, "place": place // CHUNK, "series_size": -(-size // CHUNK), "digest": packed(top),
                                  "levels": [{"nodes": packed(nodes), "states": packed(states)} for nodes, states in grown]}],
                                pa.schema([("series", pa.string()), ("place", pa.int64()), ("series_size", pa.int64()), ("digest", pa.binary()),
                                           ("levels", pa.list_(pa.struct([("nodes", pa.binary()), ("states", pa.binary())])))]))


@dataclass(frozen=True)
class Trees:
    """One tree for each series: its chunks, from the leaves up, and its root in ``digest``."""

    rounds: list[DataFrame]
    roots: DataFrame


def _grown(nodes: DataFrame) -> Trees:
    rounds, more = [], True
    while more:
        chunk = F.floor(F.col("place") / CHUNK).alias("chunk")
        grown = nodes.select("series", "place", "series_size", "digest", chunk).groupBy("series", "chunk").applyInArrow(
            _grow_chunk, f"series string, place long, series_size long, digest binary, levels {_LEVEL}")
        rounds.append(written(grown, "tree-chunks"))
        nodes = rounds[-1].filter("series_size > 1")
        more = bool(nodes.take(1))
    roots = rounds[0].filter("series_size = 1")
    for chunks in rounds[1:]:
        roots = roots.unionByName(chunks.filter("series_size = 1"))
    return Trees(rounds, roots.select("series", "digest"))


def _paths_down(batches):
    """For each bottom node of a chunk: the states and siblings on its way to the root."""
    for batch in batches:
        for row in batch.to_pylist():
            levels = [(level["nodes"], level["states"]) for level in row["levels"]]
            count = len(levels[0][0]) // 32 if levels else 1
            paths = []
            for at in range(count):
                steps = []
                for nodes, states in levels:
                    first = at - at % FAN
                    steps.append({"state": states[32 * at:32 * at + 32], "left": nodes[32 * first:32 * at], "right": nodes[32 * at + 32:32 * (first + FAN)]})
                    at //= FAN
                paths.append(steps + row["above"])
            yield pa.record_batch([pa.array([row["series"]] * count, pa.string()), pa.array(range(row["place"] * CHUNK, row["place"] * CHUNK + count), pa.int64()),
                                   pa.array(paths, pa.list_(_STEP))], names=["series", "place", "above"])


def _with_way_up(trees: Trees, above: DataFrame) -> DataFrame:
    """The lowest chunks of the trees with ``above``: the steps from a chunk's top to the root over all series.

    ``above`` has the steps of each series' root."""
    known = None
    for chunks in reversed(trees.rounds):
        ended = chunks.filter("series_size = 1").join(above, "series")
        if known is not None:
            ended = ended.unionByName(chunks.filter("series_size > 1").join(known, ["series", "place"]))
        known = ended.mapInArrow(_paths_down, f"series string, place long, above {_STEP_SQL}")
    return ended


def _folded(leaves: pa.Table, chunks: pa.Table) -> pa.Table:
    chunk = chunks.to_pylist()[0]
    places = leaves["place"].to_numpy() % CHUNK
    digests = unpacked(b"".join(leaves["offered"].to_pylist()))
    proofs, at = [hashlib.sha256() for _ in places], places
    for level in chunk["levels"]:
        text = level["nodes"].hex().encode()
        for proof, own in zip(proofs, at.tolist()):
            first = own - own % FAN
            proof.update(text[64 * first:64 * own] + text[64 * own + 64:64 * (first + FAN)])
        digests = fold(unpacked(level["nodes"]), unpacked(level["states"]), at, digests)
        at = at // FAN
    for step in chunk["above"]:
        digests = absorb(unpacked(step["state"]), hex_block(digests))
        right = hex_block(unpacked(step["right"]))
        for sibling in range(right.shape[1]):
            digests = absorb(digests, right[:, sibling:sibling + 1])
        digests = close(digests, np.full(len(places), (len(step["left"]) + len(step["right"])) // 32 + 1))
    siblings = b"".join(step["left"] + step["right"] for step in chunk["above"]).hex().encode()
    for proof in proofs:
        proof.update(siblings)
    roots = packed(digests).hex()
    return pa.table([leaves["doc_id"], pa.array([leaf.hex() for leaf in leaves["digest"].to_pylist()], pa.string()),
                     pa.array([chunk["subroot"].hex()] * len(places), pa.string()), pa.array([proof.hexdigest() for proof in proofs], pa.string()),
                     pa.array([roots[64 * i:64 * i + 64] for i in range(len(places))], pa.string())],
                    names=["doc_id", "leaf", "subroot", "proof_sha256", "folded_root"])


def checked_against_manifest(leaves: DataFrame) -> DataFrame:
    """Build the manifest over ``leaf`` and check what is ``offered`` in place of each leaf.

    ``leaves`` has ``doc_id``, ``lang`` and the digests ``leaf`` and ``offered``, from ``leaf_digest``. Returns
    ``doc_id``, ``leaf``, ``subroot`` (of its language), ``root`` (of all), ``proof_sha256`` (over the siblings on the
    way up), ``folded_root`` (what the offered digest leads to) and ``verified`` (whether that is the root).
    Languages ascend by bytes, null first. Rows without a ``doc_id`` come first in their language, and rows
    that share one ascend by leaf. A language of one row has that leaf as its root; an empty table
    gives an empty result.
    """
    # A null language is a series of its own, before the empty text.
    series = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("")).alias("series")
    nodes = _placed(leaves.select(series, F.col("doc_id").cast("long").alias("doc_id"), F.col("leaf").alias("digest"), "offered"), "doc_id", "digest")
    trees = _grown(nodes)
    languages = _placed(trees.roots.select(F.lit("").alias("series"), F.col("series").alias("language"), "digest"), "language")
    top = _grown(languages)
    found = top.roots.first()
    nothing = F.array().cast(_STEP_SQL)
    # The chunks over the languages lead down to the steps of each language's root.
    down = _with_way_up(top, top.roots.select("series", nothing.alias("above"))).mapInArrow(_paths_down, f"series string, place long, above {_STEP_SQL}")
    above = languages.join(down, ["series", "place"]).select(F.col("language").alias("series"), "above", F.col("digest").alias("subroot"))
    chunks = _with_way_up(trees, above.select("series", "above")).join(above.select("series", "subroot"), "series")
    by_chunk = nodes.withColumn("chunk", F.floor(F.col("place") / CHUNK)).groupBy("series", "chunk")
    checked = by_chunk.cogroup(chunks.select("series", F.col("place").alias("chunk"), "levels", "above", "subroot").groupBy("series", "chunk")).applyInArrow(
        _folded, "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string")
    root = F.lit(found["digest"].hex() if found else None).cast("string")
    return checked.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
