"""Robust centres and spreads of groups of vectors, by minimum covariance determinants.

The estimate of a group rests on the half of its vectors whose covariance has the smallest determinant,
so up to nearly half may be junk without moving it. From two starting points, each step measures all distances
and keeps the nearest half, which never raises the determinant. A step sums the moments of all vectors by
bands of distance, so a group of any size is spread over tasks and only a few hundred sums meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankprep.runtime import written

BANDS = 16  # bands of squared distance for each doubling
SHARES = 32  # tasks that a large group is dealt over when its rows meet their estimate
_ESTIMATE = "center array<double>, whitening array<double>, log_determinant double"


def chi_square(degrees: int) -> tuple[np.ndarray, np.ndarray]:
    """Points and the shares of a chi-square distribution below them."""
    points = np.arange(1, 200_000) / 1000
    density = np.exp((degrees / 2 - 1) * np.log(points) - points / 2)
    return points, np.cumsum(density) / density.sum()


def quantile(share: float, degrees: int) -> float:
    points, below = chi_square(degrees)
    return float(points[np.searchsorted(below, share)])


def truncation(share: float, degrees: int) -> float:
    """What the covariance of the nearest ``share`` of normal vectors is multiplied by to be that of all."""
    points, below = chi_square(degrees + 2)
    return share / float(below[np.searchsorted(points, quantile(share, degrees))])


def squared_distance(vector: str, width: int) -> Column:
    """Squared Mahalanobis distance of ``vector`` under the row's ``center`` and ``whitening``."""
    apart = [F.get(vector, F.lit(i)) - F.get("center", F.lit(i)) for i in range(width)]
    along = lambda i: sum((F.get("whitening", F.lit(i * width + j)) * apart[j] for j in range(i + 1)), F.lit(0.0))
    return sum((along(i) * along(i) for i in range(width)), F.lit(0.0))


def _summed_moments(vector: str, width: int) -> Column:
    values = [F.get(vector, F.lit(i)) for i in range(width)]
    products = [values[i] * values[j] for i in range(width) for j in range(width)]
    return F.array(*[F.sum(value) for value in [F.lit(1.0), *values, *products]]).alias("moments")


def _estimated(moments: DataFrame, least_spread: np.ndarray, factor: float) -> DataFrame:
    """Centre and whitening matrix from the ``moments`` of each ``group`` and ``start``."""
    width = len(least_spread)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sums = np.array(batch.column("moments").to_pylist(), float)
            means = sums[:, 1:] / sums[:, :1]
            center = means[:, :width]
            spread = means[:, width:].reshape(-1, width, width) - center[:, :, None] * center[:, None, :]
            lower = np.linalg.cholesky(factor * spread + np.diag(least_spread ** 2))
            volume = 2 * np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(axis=1)
            yield pa.record_batch([batch.column("group"), batch.column("start"), pa.array(center.tolist()),
                                   pa.array(np.linalg.inv(lower).reshape(-1, width * width).tolist()), pa.array(volume)],
                                  names=["group", "start", "center", "whitening", "log_determinant"])

    group = moments.schema["group"].dataType.simpleString()
    return moments.select("group", "start", "moments").mapInArrow(solve, f"group {group}, start int, {_ESTIMATE}")


def _with_estimates(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Rows with their group's estimates. A large group is split by where its rows were read, never dealt to one task."""
    share = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))
    split = rows.withColumn("_share", F.spark_partition_id() % SHARES)
    return split.join(estimates.withColumn("_share", share), ["group", "_share"]).drop("_share")


def _nearest_half(rows: DataFrame, estimates: DataFrame, width: int) -> DataFrame:
    """Moments of the nearest half of each group under each estimate, in whole bands of distance."""
    band = F.floor(BANDS * F.log2(squared_distance("vector", width) + 1e-9)).alias("band")
    bands = _with_estimates(rows, estimates).groupBy("group", "start", band).agg(_summed_moments("vector", width))
    one = Window.partitionBy("group", "start")
    nearer = F.coalesce(F.sum(F.get("moments", F.lit(0))).over(one.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    total = F.sum(F.get("moments", F.lit(0))).over(one)
    half = bands.withColumns({"_nearer": nearer, "_total": total}).filter(F.col("_nearer") < F.col("_total") / 2)
    return half.groupBy("group", "start").agg(F.array(*[F.sum(F.get("moments", F.lit(i))) for i in range(1 + width + width * width)]).alias("moments"))


def robust_estimates(rows: DataFrame, least_spread: tuple[float, ...], most_steps: int = 30) -> DataFrame:
    """``group``, ``center`` and ``whitening`` of each group of ``rows`` (``group`` and ``vector``).

    ``least_spread`` is the standard deviation that each component is taken to have at least, so that groups in
    which one hardly varies still have an estimate. All rows count; null vectors must be left out before.
    """
    width, spread = len(least_spread), np.array(least_spread)
    middle = F.array(*[F.percentile_approx(F.get("vector", F.lit(i)), 0.5, 10_000) for i in range(width)])
    straight = F.array(*map(F.lit, np.diag(1 / spread).ravel().tolist()))
    around_middle = rows.groupBy("group").agg(middle.alias("center")).select(
        "group", F.lit(0).alias("start"), "center", straight.alias("whitening"), F.lit(None).cast("double").alias("log_determinant"))
    around_mean = _estimated(rows.groupBy("group").agg(_summed_moments("vector", width)).withColumn("start", F.lit(1)), spread, 1.0)
    estimates, before = written(around_middle.unionByName(around_mean), "estimates"), None
    factor = truncation(0.5, width)
    for _ in range(most_steps):
        estimates = written(_estimated(_nearest_half(rows, estimates, width), spread, factor), "estimates")
        after = estimates.agg(F.avg("log_determinant")).first()[0]
        if after is None or before is not None and before - after < 0.01:  # volumes that shrink by under 1 % have settled
            break
        before = after
    best = estimates.groupBy("group").agg(F.min_by(F.struct("center", "whitening"), F.struct("log_determinant", "start")).alias("best"))
    # Vectors that the half accepts as its like make the final estimate more exact.
    share = 0.975
    accepted = _with_estimates(rows, best.select("group", "best.*")).filter(squared_distance("vector", width) <= quantile(share, width))
    final = accepted.groupBy("group").agg(_summed_moments("vector", width)).withColumn("start", F.lit(0))
    return written(_estimated(final, spread, truncation(share, width)).select("group", "center", "whitening"), "estimates")
