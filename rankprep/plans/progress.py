"""A progress log of finished work units (days or months) for resumable scheduled jobs.

The log is a Parquet table of ``(unit, finished_at)`` rows appended after a unit's output is
written. A unit is only recorded once its output partition is complete, and writing a unit's
partition again replaces it, so a run that stops anywhere can simply be started again.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankprep.plans.sinks import append_table
from rankprep.runtime import read_or_none


def finished_units(spark: SparkSession, log_path: str) -> set[str]:
    """Units recorded as finished (the log holds one short row per unit)."""
    log = read_or_none(spark, log_path)
    if log is None:
        return set()
    return {row.unit for row in log.select("unit").distinct().collect()}


def record_units(spark: SparkSession, log_path: str, units: list[str]) -> None:
    schema = T.StructType([T.StructField("unit", T.StringType(), False)])
    rows = spark.createDataFrame([(u,) for u in units], schema).withColumn("finished_at", F.current_timestamp())
    append_table(rows.coalesce(1), log_path)
