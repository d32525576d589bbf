"""Upsert tables kept as change partitions (one per micro-batch) plus compacted snapshots.

A stream writes each micro-batch's new versions of its keys into ``<changes>/_batch=<id>``.
The current table is the newest version of every key. ``compact`` writes that current table
as a snapshot ``<snapshots>/upto=<id>`` covering all batches up to ``id``; readers then take
the newest snapshot and only the batches after it, so reading stays proportional to the
table plus recent changes. Nothing is deleted: old batches and snapshots stay until the
table's owner retires them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankprep.runtime import read_or_none

BATCH_COL = "_batch"
UPTO_COL = "upto"


def latest_versions(changes: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The newest version (highest batch) of every key."""
    newest = F.max_by(F.struct(*columns), F.col(BATCH_COL))
    return changes.groupBy(*keys).agg(newest.alias("_row")).select("_row.*")


def _newest_snapshot(spark: SparkSession, snapshots_path: str | None) -> tuple[DataFrame | None, int | None]:
    if snapshots_path is None:
        return None, None
    snapshots = read_or_none(spark, snapshots_path)
    if snapshots is None:
        return None, None
    upto = snapshots.select(F.max(UPTO_COL)).first()[0]
    return snapshots.where(F.col(UPTO_COL) == F.lit(upto)).drop(UPTO_COL), upto


def current_table(spark: SparkSession, changes_path: str, keys: list[str], columns: list[str],
                  snapshots_path: str | None = None) -> DataFrame:
    """The current upsert table: newest snapshot (if any) plus later batches, newest version per key."""
    changes = spark.read.parquet(changes_path)
    snapshot, upto = _newest_snapshot(spark, snapshots_path)
    if snapshot is not None:
        changes = changes.where(F.col(BATCH_COL) > F.lit(upto)).unionByName(snapshot.select(*columns, BATCH_COL))
    return latest_versions(changes, keys, columns)


def compact(spark: SparkSession, changes_path: str, snapshots_path: str, keys: list[str], columns: list[str]) -> int:
    """Write the current table as a new snapshot; returns the last batch it covers."""
    upto = spark.read.parquet(changes_path).select(F.max(BATCH_COL)).first()[0]
    changes = spark.read.parquet(changes_path).where(F.col(BATCH_COL) <= F.lit(upto))
    snapshot, previous = _newest_snapshot(spark, snapshots_path)
    if snapshot is not None:
        changes = changes.where(F.col(BATCH_COL) > F.lit(previous)).unionByName(snapshot.select(*columns, BATCH_COL))
    newest = F.max_by(F.struct(*columns, BATCH_COL), F.col(BATCH_COL))
    current = changes.groupBy(*keys).agg(newest.alias("_row")).select("_row.*")
    (current.withColumn(UPTO_COL, F.lit(upto)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(UPTO_COL).parquet(snapshots_path))
    return upto
