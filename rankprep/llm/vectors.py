"""Shared steps of jobs on embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and all components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of equal-length vectors as a float64 matrix."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    rows = [chunk.flatten().to_numpy(zero_copy_only=False).reshape(len(chunk), -1) for chunk in chunks if len(chunk)]
    return np.concatenate(rows).astype(np.float64) if rows else np.zeros((0, 0))


def evened(rows: DataFrame, vector: str) -> DataFrame:
    """The rows with vectors of equal length: shorter ones are filled up with zeros, which changes no product."""
    least, most = rows.agg(F.min(F.size(vector)), F.max(F.size(vector))).first()
    if least == most:
        return rows
    kind = rows.schema[vector].dataType
    return rows.withColumn(vector, F.concat(vector, F.array_repeat(F.lit(0).cast(kind.elementType), F.lit(most) - F.size(vector))).cast(kind))


def tiled(rows: DataFrame, group: str, item: str, tile_rows: int) -> DataFrame:
    """Add ``tile`` and ``tiles``: each group is dealt by ``item`` to as many tiles as its size asks for.

    Work on all pairs of two groups then goes tile by tile, so no task holds a whole group.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles"))
    return rows.join(sizes, group).withColumn("tile", F.pmod(F.xxhash64(item), F.col("tiles")).cast("int"))
