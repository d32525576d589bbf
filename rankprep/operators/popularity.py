"""Popularity within a group: log-scale a count, cap high outliers at the upper fence, scale to 0..1.

Per group, Q1 and Q3 are exact linearly interpolated quartiles of the log-scaled values and
the cap is ``min(Q3 + k * (Q3 - Q1), max)``. Values above the cap take the cap; the score is
the capped value divided by the cap, so the top of a group scores 1. There is no lower fence
and no row is removed.

The per-group statistics come from one aggregation: ``percentile`` keeps a count per distinct
value and merges partial buffers across tasks, so a very large group does not need its rows
in one place. The statistics, one row per group, join back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_FENCE = 1.5


def log_scale(count: Column) -> Column:
    """``log2(count + 1)``; NULL when the count is NULL or ``count + 1 <= 0``."""
    shifted = count + F.lit(1)
    return F.when(shifted > 0, F.log2(shifted))


def group_fences(df: DataFrame, keys: list[str], x: str, fence: float = DEFAULT_FENCE) -> DataFrame:
    """One row per group: ``rows``, ``scored`` (non-NULL x), ``q1``, ``q3``, ``max_x``, ``cap``, ``outliers``.

    Statistics are NULL for a group without a non-NULL value.
    """
    quartiles = F.percentile(F.col(x), [0.25, 0.75])
    stats = (df.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.count(F.col(x)).alias("scored"),
                  quartiles.alias("_q"),
                  F.max(F.col(x)).alias("max_x")))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    cap = F.when(F.col("max_x").isNotNull(), F.least(q3 + F.lit(fence) * (q3 - q1), F.col("max_x")))
    return (stats.withColumn("q1", q1).withColumn("q3", q3).withColumn("cap", cap).drop("_q")
            .select(*keys, "rows", "scored", "q1", "q3", "max_x", "cap"))


def count_outliers(df: DataFrame, keys: list[str], x: str, fences: DataFrame) -> DataFrame:
    """``fences`` with ``outliers``: rows whose value lies above the group's cap (0 if none)."""
    above = (df.join(fences.select(*keys, "cap"), keys)
             .where(F.col(x) > F.col("cap"))
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("outliers")))
    return (fences.join(above, keys, "left")
            .withColumn("outliers", F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint")))


def capped_scores(df: DataFrame, keys: list[str], x: str, log_col: str, norm_col: str,
                  fence: float = DEFAULT_FENCE) -> DataFrame:
    """Add the capped log value ``log_col`` and the 0..1 score ``norm_col`` to every row.

    Both are NULL when ``x`` is NULL; the score is NULL when the group's cap is 0.
    """
    fences = group_fences(df, keys, x, fence).select(*keys, F.col("cap").alias("_cap"))
    value = F.col(x)
    capped = F.when(value.isNotNull(), F.least(value, F.col("_cap")))
    return (df.join(fences, keys)
            .withColumn(log_col, capped)
            .withColumn(norm_col, F.try_divide(F.col(log_col), F.col("_cap")))
            .drop("_cap"))
