"""Stays popularity jobs: 0..1 score of each hotel's confirmed stays within its city.

The stays export holds one row per city and hotel with a count of confirmed stays. Counts are
log-scaled (``log2(count + 1)``), capped at the city's upper fence and divided by the cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankprep.operators.popularity import capped_scores, count_outliers, group_fences, log_scale
from rankprep.sources.tables import read_table

STAYS_KEYS = ["voyagercityid", "hotel"]
TOP_HOTELS = 10


def scored_stays_input(stays: DataFrame) -> DataFrame:
    """Stays rows once each, NULL cities dropped, with the log-scaled count ``_x``."""
    return (stays.where(F.col("voyagercityid").isNotNull())
            .distinct()
            .withColumn("_x", log_scale(F.col("confirmedbookings"))))


def score_stays(stays: DataFrame) -> DataFrame:
    """Add ``confirmedbookings_log2`` (capped) and ``confirmedbookings_norm`` to the stays rows."""
    scored = capped_scores(scored_stays_input(stays), ["voyagercityid"], "_x",
                           "confirmedbookings_log2", "confirmedbookings_norm")
    return scored.select("voyagercityid", "hotel", "confirmedbookings",
                         "confirmedbookings_log2", "confirmedbookings_norm")


def stays_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and hotel: capped log-scaled stays and the 0..1 popularity score."""
    return score_stays(read_table(spark, tables_dir, "confirmed_stays"))


def popularity_city_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: hotels, scored hotels, quartiles, maximum, cap and outliers of log-scaled stays."""
    rows = scored_stays_input(read_table(spark, tables_dir, "confirmed_stays"))
    fences = group_fences(rows, ["voyagercityid"], "_x")
    stats = count_outliers(rows, ["voyagercityid"], "_x", fences)
    return stats.select("voyagercityid", F.col("rows").alias("hotels"), "scored", "q1", "q3",
                        F.col("max_x").alias("max_log2"), "cap", "outliers")


def top_popular_hotels(spark: SparkSession, tables_dir: str, top: int = TOP_HOTELS) -> DataFrame:
    """The ``top`` most popular hotels of each city by score, then stays, then hotel id.

    The rank filter over a window lets Spark keep only the leading rows of each city within
    every task before the shuffle, so a large city never moves whole.
    """
    order = Window.partitionBy("voyagercityid").orderBy(
        F.col("confirmedbookings_norm").desc(), F.col("confirmedbookings").desc(), F.col("hotel").asc())
    ranked = (stays_popularity(spark, tables_dir)
              .where(F.col("confirmedbookings_norm").isNotNull())
              .withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= top))
    return ranked.select("voyagercityid", F.col("rank").cast("int").alias("rank"), "hotel",
                         "confirmedbookings", "confirmedbookings_norm")


def approx_popularity_quartiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per city: approximate quartiles and cap of log-scaled stays, from mergeable quantile sketches.

    Rank error is at most about ``scored / accuracy``; the count and maximum are exact.
    """
    rows = scored_stays_input(read_table(spark, tables_dir, "confirmed_stays"))
    stats = (rows.groupBy("voyagercityid")
             .agg(F.count(F.col("_x")).alias("scored"),
                  F.max("_x").alias("max_log2"),
                  F.percentile_approx("_x", [0.25, 0.75], accuracy).alias("_q")))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    cap = F.when(F.col("max_log2").isNotNull(), F.least(q3 + F.lit(1.5) * (q3 - q1), F.col("max_log2")))
    return stats.select("voyagercityid", "scored", "max_log2", q1.alias("q1_est"), q3.alias("q3_est"),
                        cap.alias("cap_est"))


_STAYS_X_SQL = """
SELECT *, CASE WHEN confirmedbookings + 1 > 0 THEN log2(confirmedbookings + 1) END AS x
FROM (SELECT DISTINCT ON (voyagercityid, hotel) * FROM confirmed_stays WHERE voyagercityid IS NOT NULL)
"""

_STAYS_FENCES_SQL = f"""
SELECT voyagercityid, count(*) AS hotels, count(x) AS scored, quantile_cont(x, 0.25) AS q1,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_log2,
       least(quantile_cont(x, 0.75) + 1.5 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)), max(x)) AS cap
FROM ({_STAYS_X_SQL}) GROUP BY voyagercityid
"""

STAYS_POPULARITY_SQL = f"""
SELECT voyagercityid, hotel, confirmedbookings, CASE WHEN x IS NOT NULL THEN least(x, cap) END AS confirmedbookings_log2,
       CASE WHEN cap <> 0 AND x IS NOT NULL THEN least(x, cap) / cap END AS confirmedbookings_norm
FROM ({_STAYS_X_SQL}) JOIN ({_STAYS_FENCES_SQL}) USING (voyagercityid)
"""

POPULARITY_CITY_STATS_SQL = f"""
SELECT f.voyagercityid, hotels, scored, q1, q3, max_log2, cap,
       (SELECT count(*) FROM ({_STAYS_X_SQL}) r WHERE r.voyagercityid = f.voyagercityid AND r.x > f.cap) AS outliers
FROM ({_STAYS_FENCES_SQL}) f
"""

TOP_POPULAR_HOTELS_SQL = f"""
SELECT voyagercityid, CAST(rank AS INTEGER) AS rank, hotel, confirmedbookings, confirmedbookings_norm
FROM (SELECT *, row_number() OVER (PARTITION BY voyagercityid ORDER BY confirmedbookings_norm DESC,
                                    confirmedbookings DESC, hotel ASC) AS rank
      FROM ({STAYS_POPULARITY_SQL}) WHERE confirmedbookings_norm IS NOT NULL)
WHERE rank <= 10
"""
