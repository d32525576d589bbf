"""Data-quality reports of the raw logs and quarantine lists of rows a job rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankprep.functions.search_attrs import names_where


def daily_quality(log: DataFrame, id_col: str, checks: dict[str, Column], day_col: str = "day") -> DataFrame:
    """Per day partition: ``rows``, ``distinct_rows``, ``repeated`` and, per check, distinct ids failing it.

    Copies of a row share the id and every other column, so the first aggregation (by day and
    id) collapses copies while keeping their number; the second one, by day, only sees distinct
    ids. Both aggregations combine partially before their shuffle.
    """
    flags = [F.max(F.when(test, F.lit(1)).otherwise(F.lit(0))).alias(name) for name, test in checks.items()]
    per_id = log.groupBy(day_col, id_col).agg(F.count(F.lit(1)).alias("_copies"), *flags)
    sums = [F.sum(name).cast("bigint").alias(name) for name in checks]
    return (per_id.groupBy(day_col)
            .agg(F.sum("_copies").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"), *sums)
            .withColumn("repeated", F.col("rows") - F.col("distinct_rows"))
            .select(day_col, "rows", "distinct_rows", "repeated", *checks))


def reasons(checks: list[tuple[str, Column]]) -> Column:
    """Names of the failed checks, in the order given; an empty list when all pass."""
    return names_where(checks)
