"""Recency weighting of bookings: age in days as of a date, weight by a curve, roll up per key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankprep.functions.decay import POLICIES, policy_weight


def age_days(day: Column, as_of: dt.date) -> Column:
    """Whole days from ``day`` to the as-of date; negative for later days."""
    return F.datediff(F.lit(as_of), day)


def with_age(df: DataFrame, as_of: dt.date, day_col: str = "day") -> DataFrame:
    return df.withColumn("age_days", age_days(F.col(day_col), as_of))


def policy_scores(df: DataFrame, keys: list[str], weight_of: dict[str, Column] | None = None,
                  policies: tuple[str, ...] = POLICIES) -> DataFrame:
    """Per key and policy: ``bookings`` (rows) and ``score`` (sum of the policy's weights).

    One aggregation computes every policy's sum; the policies are then unpivoted, so each
    key has a row for every policy.
    """
    weight_of = weight_of or {p: policy_weight(p, F.col("age_days")) for p in policies}
    sums = [F.sum(weight_of[p]).alias(f"_s{i}") for i, p in enumerate(policies)]
    totals = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("bookings"), *sums)
    pairs = F.array(*[F.struct(F.lit(p).alias("policy"), F.col(f"_s{i}").alias("score"))
                      for i, p in enumerate(policies)])
    return (totals.select(*keys, "bookings", F.explode(pairs).alias("_p"))
            .select(*keys, F.col("_p.policy").alias("policy"), "bookings", F.col("_p.score").alias("score")))
