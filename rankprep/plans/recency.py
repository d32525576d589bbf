"""Recency jobs: weight bookings by their age under decay curves and roll the weights up.

Ages are counted from the booking's ``day`` to an as-of date. Every job reads the booking
table once, drops re-delivered copies and evaluates the curve as one column expression.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankprep.functions.decay import CURRENT_RATE, Anchored, Logistic, Piecewise, fixed_rate, policy_weight
from rankprep.operators.popularity import capped_scores, group_fences, log_scale
from rankprep.operators.recency import policy_scores, with_age
from rankprep.plans.bookings import _LEDGER_ROWS_SQL, distinct_bookings, priced_bookings

AS_OF = dt.date(2026, 7, 1)

# Default curves of the single-curve jobs.
ANCHORED = Anchored(2, 0.5)
ANCHORED_FLOOR = Anchored(2, 0.5, floor=0.2)
LOGISTIC = Logistic(((365, 0.9), (730, 0.7), (1825, 0.25)))
LOGISTIC_HORIZON = Logistic(((365, 0.9), (730, 0.7), (1825, 0.25)), max_age=730)
PIECEWISE = Piecewise(((90, 0.99), (180, 0.5), (270, 0.5), (365, 0.75), (366, 0.1)))


def aged_bookings(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """All bookings, one per id, with ``age_days``."""
    return with_age(distinct_bookings(spark, tables_dir, "day", "voyagercityid", "voyagerhotelid"), as_of)


def _weighted(spark: SparkSession, tables_dir: str, weight, as_of: dt.date) -> DataFrame:
    aged = aged_bookings(spark, tables_dir, as_of)
    return aged.select("bookingid", "age_days", weight(F.col("age_days")).alias("weight"))


def recency_fixed_rate(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                       rate: float = CURRENT_RATE) -> DataFrame:
    """Per booking: fixed-rate exponential weight of its age."""
    return _weighted(spark, tables_dir, lambda a: fixed_rate(a, rate), as_of)


def recency_anchored(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                     curve: Anchored = ANCHORED) -> DataFrame:
    """Per booking: exponential weight through an anchor age and weight, capped at 1."""
    return _weighted(spark, tables_dir, curve.column, as_of)


def recency_anchored_floor(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                           curve: Anchored = ANCHORED_FLOOR) -> DataFrame:
    """Per booking: anchored exponential weight that never falls below a floor."""
    return _weighted(spark, tables_dir, curve.column, as_of)


def recency_logistic(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                     curve: Logistic = LOGISTIC) -> DataFrame:
    """Per booking: logistic weight with log-odds linear between anchor ages."""
    return _weighted(spark, tables_dir, curve.column, as_of)


def recency_logistic_horizon(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                             curve: Logistic = LOGISTIC_HORIZON) -> DataFrame:
    """Per booking: logistic weight with ages beyond the horizon evaluated at the horizon."""
    return _weighted(spark, tables_dir, curve.column, as_of)


def recency_piecewise(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                      curve: Piecewise = PIECEWISE) -> DataFrame:
    """Per booking: piecewise-linear weight through anchor ages."""
    return _weighted(spark, tables_dir, curve.column, as_of)


def booking_age_weights(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per booking: age and weight under each named policy, for weighted roll-ups."""
    age = F.col("age_days")
    return aged_bookings(spark, tables_dir, as_of).select(
        "bookingid", "voyagercityid", "voyagerhotelid", "age_days",
        policy_weight("current", age).alias("w_current"),
        policy_weight("pld", age).alias("w_pld"))


def hotel_recency_scores(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                         policies: tuple[str, ...] = ("current", "pld")) -> DataFrame:
    """Per hotel and policy: bookings and their recency-weighted count."""
    return policy_scores(aged_bookings(spark, tables_dir, as_of), ["voyagercityid", "voyagerhotelid"],
                         policies=policies)


CURVES = {
    "fixed_rate": lambda age: fixed_rate(age, CURRENT_RATE),
    "anchored": ANCHORED.column,
    "anchored_floor": ANCHORED_FLOOR.column,
    "logistic": LOGISTIC.column,
    "logistic_horizon": LOGISTIC_HORIZON.column,
    "piecewise": PIECEWISE.column,
}


def hotel_curve_scores(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                       curves: dict | None = None) -> DataFrame:
    """Per hotel and candidate curve: bookings and their weighted count, to compare curves.

    One pass over the bookings sums every curve's weights; the sums are then unpivoted.
    """
    curves = curves or CURVES
    age = F.col("age_days")
    return (policy_scores(aged_bookings(spark, tables_dir, as_of), ["voyagercityid", "voyagerhotelid"],
                          {name: curve(age) for name, curve in curves.items()}, tuple(curves))
            .withColumnRenamed("policy", "curve"))


def hotel_recency_gmv(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per hotel: tracked bookings, GMV, and GMV weighted by the current recency policy."""
    weight = policy_weight("current", F.col("age_days"))
    return (with_age(priced_bookings(spark, tables_dir), as_of)
            .groupBy("vcid", "vhid")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.sum("gmv").alias("gmv"),
                 F.sum(F.col("gmv") * weight).alias("gmv_weighted")))


def recency_weighted_popularity(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """0..1 popularity within a city from recency-weighted confirmed room nights."""
    weight = policy_weight("current", F.col("age_days"))
    nights = (with_age(priced_bookings(spark, tables_dir), as_of)
              .groupBy("vcid", "vhid")
              .agg(F.coalesce(F.sum(F.col("confirmed_bookings") * weight), F.lit(0.0)).alias("weighted_nights"))
              .withColumn("_x", log_scale(F.col("weighted_nights"))))
    scored = capped_scores(nights, ["vcid"], "_x", "score_log2", "score_norm")
    return scored.select("vcid", "vhid", "weighted_nights", "score_log2", "score_norm")


def city_curve_popularity(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                          curves: dict | None = None) -> DataFrame:
    """Per city, hotel and candidate curve: 0..1 popularity from weighted confirmed room nights.

    It shows how the choice of curve moves hotels within a city. One pass over the bookings sums the
    nights under every curve. Sums smaller than a millionth count as 0; the score is NULL unless the cap is positive.
    """
    curves = curves or CURVES
    age = F.col("age_days")
    sums = [F.coalesce(F.sum(F.col("confirmed_bookings") * curve(age)), F.lit(0.0)).alias(name) for name, curve in curves.items()]
    nights = (with_age(priced_bookings(spark, tables_dir), as_of).groupBy("vcid", "vhid").agg(*sums)
              .unpivot(["vcid", "vhid"], list(curves), "curve", "weighted_nights")
              .withColumn("_x", log_scale(F.when(F.abs("weighted_nights") < 1e-6, 0.0).otherwise(F.col("weighted_nights")))))
    caps = group_fences(nights, ["vcid", "curve"], "_x").select(F.col("vcid").alias("_city"), F.col("curve").alias("_curve"), "cap")
    capped = F.when(F.col("_x").isNotNull(), F.least("_x", "cap"))
    return (nights.join(caps, F.col("vcid").eqNullSafe(F.col("_city")) & (F.col("curve") == F.col("_curve")))
            .select("vcid", "vhid", "curve", "weighted_nights", capped.alias("score_log2"),
                    F.when(F.col("cap") > 0, capped / F.col("cap")).alias("score_norm")))


_AGED_SQL = """
SELECT *, CAST(DATE '2026-07-01' - day AS INTEGER) AS age_days
FROM (SELECT DISTINCT ON (bookingid) * FROM hotel_bookings)
"""

# Piecewise curve through (0, 1), (1, 0.95), (2, 0.9), (7, 0.3), (8, 0.01), written out by segment.
_PLD_SQL = """CASE WHEN age_days < 0 THEN 0.0
     WHEN age_days <= 1 THEN 1 + (0.95 - 1) * (age_days - 0) / 1.0
     WHEN age_days <= 2 THEN 0.95 + (0.9 - 0.95) * (age_days - 1) / 1.0
     WHEN age_days <= 7 THEN 0.9 + (0.3 - 0.9) * (age_days - 2) / 5.0
     WHEN age_days <= 8 THEN 0.3 + (0.01 - 0.3) * (age_days - 7) / 1.0
     ELSE 0.01 END"""

RECENCY_FIXED_RATE_SQL = f"SELECT bookingid, age_days, exp(-0.001 * age_days) AS weight FROM ({_AGED_SQL})"

RECENCY_ANCHORED_SQL = f"""
SELECT bookingid, age_days, least(1.0, exp(ln(0.5) / 2 * age_days)) AS weight FROM ({_AGED_SQL})
"""

RECENCY_ANCHORED_FLOOR_SQL = f"""
SELECT bookingid, age_days, least(1.0, greatest(exp(ln(0.5) / 2 * age_days), 0.2)) AS weight FROM ({_AGED_SQL})
"""


def _logistic_sql(horizon: int) -> str:
    z1, z2, z3 = "ln(1 / 0.9 - 1)", "ln(1 / 0.7 - 1)", "ln(1 / 0.25 - 1)"
    return f"""
WITH a AS (SELECT bookingid, age_days, least(age_days, {horizon}) AS t FROM ({_AGED_SQL})),
z AS (SELECT *, CASE
    WHEN t <= 365 THEN -11.5 + (t - 0) / 365.0 * ({z1} + 11.5)
    WHEN t <= 730 THEN {z1} + (t - 365) / 365.0 * ({z2} - {z1})
    WHEN t <= 1825 THEN {z2} + (t - 730) / 1095.0 * ({z3} - {z2})
    ELSE {z3} + (t - 1825) / 8174.0 * (11.5 - {z3}) END AS z FROM a)
SELECT bookingid, age_days, 1 / (1 + exp(z)) AS weight FROM z
"""


RECENCY_LOGISTIC_SQL = _logistic_sql(9999)
RECENCY_LOGISTIC_HORIZON_SQL = _logistic_sql(730)

RECENCY_PIECEWISE_SQL = f"""
SELECT bookingid, age_days, CASE WHEN age_days < 0 THEN 0.0
     WHEN age_days <= 90 THEN 1 + (0.99 - 1) * age_days / 90.0
     WHEN age_days <= 180 THEN 0.99 + (0.5 - 0.99) * (age_days - 90) / 90.0
     WHEN age_days <= 270 THEN 0.5
     WHEN age_days <= 365 THEN 0.5 + (0.75 - 0.5) * (age_days - 270) / 95.0
     WHEN age_days <= 366 THEN 0.75 + (0.1 - 0.75) * (age_days - 365) / 1.0
     ELSE 0.1 END AS weight
FROM ({_AGED_SQL})
"""

BOOKING_AGE_WEIGHTS_SQL = f"""
SELECT bookingid, voyagercityid, voyagerhotelid, age_days, exp(-0.001 * age_days) AS w_current,
       {_PLD_SQL} AS w_pld
FROM ({_AGED_SQL})
"""

HOTEL_RECENCY_SCORES_SQL = f"""
WITH t AS (SELECT voyagercityid, voyagerhotelid, count(*) AS bookings,
                  sum(exp(-0.001 * age_days)) AS s_current, sum({_PLD_SQL}) AS s_pld
           FROM ({_AGED_SQL}) GROUP BY voyagercityid, voyagerhotelid)
SELECT voyagercityid, voyagerhotelid, 'current' AS policy, bookings, s_current AS score FROM t
UNION ALL
SELECT voyagercityid, voyagerhotelid, 'pld' AS policy, bookings, s_pld AS score FROM t
"""

HOTEL_RECENCY_GMV_SQL = f"""
SELECT vcid, vhid, count(*) AS bookings, sum(gmv) AS gmv,
       sum(gmv * exp(-0.001 * (DATE '2026-07-01' - day))) AS gmv_weighted
FROM ({_LEDGER_ROWS_SQL}) GROUP BY vcid, vhid
"""

RECENCY_WEIGHTED_POPULARITY_SQL = f"""
WITH v AS (SELECT vcid, vhid,
                  coalesce(sum(confirmed_bookings * exp(-0.001 * (DATE '2026-07-01' - day))), 0.0) AS weighted_nights
           FROM ({_LEDGER_ROWS_SQL}) GROUP BY vcid, vhid),
x AS (SELECT *, CASE WHEN weighted_nights + 1 > 0 THEN log2(weighted_nights + 1) END AS x FROM v),
s AS (SELECT vcid, least(quantile_cont(x, 0.75) + 1.5 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)),
                         max(x)) AS cap FROM x GROUP BY vcid)
SELECT vcid, vhid, weighted_nights, CASE WHEN x IS NOT NULL THEN least(x, cap) END AS score_log2,
       CASE WHEN cap <> 0 AND x IS NOT NULL THEN least(x, cap) / cap END AS score_norm
FROM x JOIN s USING (vcid)
"""

HOTEL_CURVE_SCORES_SQL = f"""
WITH w AS (SELECT f.voyagercityid, f.voyagerhotelid, exp(-0.001 * f.age_days) AS w_fixed, a.weight AS w_anchored,
                  af.weight AS w_floor, l.weight AS w_logistic, lh.weight AS w_horizon, p.weight AS w_piecewise
           FROM ({_AGED_SQL}) f
           JOIN ({RECENCY_ANCHORED_SQL}) a USING (bookingid)
           JOIN ({RECENCY_ANCHORED_FLOOR_SQL}) af USING (bookingid)
           JOIN ({RECENCY_LOGISTIC_SQL}) l USING (bookingid)
           JOIN ({RECENCY_LOGISTIC_HORIZON_SQL}) lh USING (bookingid)
           JOIN ({RECENCY_PIECEWISE_SQL}) p USING (bookingid)),
t AS (SELECT voyagercityid, voyagerhotelid, count(*) AS bookings, sum(w_fixed) AS fixed_rate,
             sum(w_anchored) AS anchored, sum(w_floor) AS anchored_floor, sum(w_logistic) AS logistic,
             sum(w_horizon) AS logistic_horizon, sum(w_piecewise) AS piecewise
      FROM w GROUP BY voyagercityid, voyagerhotelid)
SELECT voyagercityid, voyagerhotelid, curve, bookings, score
FROM t UNPIVOT (score FOR curve IN (fixed_rate, anchored, anchored_floor, logistic, logistic_horizon, piecewise))
"""

CITY_CURVE_POPULARITY_SQL = f"""
WITH w AS (SELECT b.vcid, b.vhid, coalesce(sum(b.confirmed_bookings * f.weight), 0.0) AS fixed_rate,
                  coalesce(sum(b.confirmed_bookings * a.weight), 0.0) AS anchored,
                  coalesce(sum(b.confirmed_bookings * af.weight), 0.0) AS anchored_floor,
                  coalesce(sum(b.confirmed_bookings * l.weight), 0.0) AS logistic,
                  coalesce(sum(b.confirmed_bookings * lh.weight), 0.0) AS logistic_horizon,
                  coalesce(sum(b.confirmed_bookings * p.weight), 0.0) AS piecewise
           FROM ({_LEDGER_ROWS_SQL}) b
           JOIN ({RECENCY_FIXED_RATE_SQL}) f USING (bookingid)
           JOIN ({RECENCY_ANCHORED_SQL}) a USING (bookingid)
           JOIN ({RECENCY_ANCHORED_FLOOR_SQL}) af USING (bookingid)
           JOIN ({RECENCY_LOGISTIC_SQL}) l USING (bookingid)
           JOIN ({RECENCY_LOGISTIC_HORIZON_SQL}) lh USING (bookingid)
           JOIN ({RECENCY_PIECEWISE_SQL}) p USING (bookingid)
           GROUP BY b.vcid, b.vhid),
n AS (SELECT * FROM w UNPIVOT (weighted_nights FOR curve IN
                               (fixed_rate, anchored, anchored_floor, logistic, logistic_horizon, piecewise))),
x AS (SELECT *, CASE WHEN abs(weighted_nights) < 1e-6 THEN 0.0
                     WHEN weighted_nights > -1 THEN log2(weighted_nights + 1) END AS x FROM n),
c AS (SELECT vcid, curve, least(quantile_cont(x, 0.75) + 1.5 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)),
                                max(x)) AS cap FROM x GROUP BY vcid, curve)
SELECT x.vcid, vhid, x.curve, weighted_nights, CASE WHEN x IS NOT NULL THEN least(x, cap) END AS score_log2,
       CASE WHEN cap > 0 AND x IS NOT NULL THEN least(x, cap) / cap END AS score_norm
FROM x JOIN c ON x.vcid IS NOT DISTINCT FROM c.vcid AND x.curve = c.curve
"""
