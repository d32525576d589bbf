"""One table of all that is known about each hotel, merged from the jobs that measure it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankprep.plans.bookings import BOOKING_POPULARITY_SQL, HOTEL_CONFIRMED_NIGHTS_SQL, booking_popularity, hotel_confirmed_nights
from rankprep.plans.details import HOTEL_DETAIL_VIEWS_SQL, hotel_detail_views
from rankprep.plans.popularity import STAYS_POPULARITY_SQL, stays_popularity
from rankprep.plans.recency import HOTEL_RECENCY_GMV_SQL, RECENCY_WEIGHTED_POPULARITY_SQL, hotel_recency_gmv, recency_weighted_popularity
from rankprep.plans.search_stats import HOTEL_IMPRESSIONS_SQL, hotel_impressions

COUNTS = ("impressions", "views", "bookings", "confirmed_nights")
SCORES = ("gmv", "stays_norm", "nights_norm", "recency_norm")


def merged(parts: list[DataFrame]) -> DataFrame:
    """One row per city and hotel over all parts, each with some of ``COUNTS`` and ``SCORES``.

    The parts are stacked and grouped once, so the hotels are shuffled once instead of once for each part. Absent
    counts are 0 and absent scores NULL; rows without a city or hotel are dropped.
    """
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return (stacked.where(F.col("vcid").isNotNull() & F.col("vhid").isNotNull())
            .groupBy("vcid", "vhid")
            .agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS], *[F.max(c).alias(c) for c in SCORES]))


def hotel_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and hotel: search exposure, detail views, bookings, revenue and popularity scores."""
    def part(job, hotel: str = "vhid", city: str = "vcid", **columns: str) -> DataFrame:
        return job(spark, tables_dir).select(F.col(city).alias("vcid"), F.col(hotel).alias("vhid"), *[F.col(c).alias(name) for name, c in columns.items()])

    return merged([
        part(hotel_impressions, "hotel", impressions="impressions"),
        part(hotel_detail_views, views="views"),
        part(hotel_confirmed_nights, bookings="bookings", confirmed_nights="confirmed_nights"),
        part(hotel_recency_gmv, gmv="gmv"),
        part(stays_popularity, "hotel", "voyagercityid", stays_norm="confirmedbookings_norm"),
        part(booking_popularity, nights_norm="nights_norm"),
        part(recency_weighted_popularity, recency_norm="score_norm"),
    ])


HOTEL_SCORECARD_SQL = f"""
WITH i AS (SELECT vcid, hotel AS vhid, impressions FROM ({HOTEL_IMPRESSIONS_SQL})),
v AS (SELECT vcid, vhid, views FROM ({HOTEL_DETAIL_VIEWS_SQL})),
c AS (SELECT vcid, vhid, bookings, confirmed_nights FROM ({HOTEL_CONFIRMED_NIGHTS_SQL})),
g AS (SELECT vcid, vhid, gmv FROM ({HOTEL_RECENCY_GMV_SQL})),
s AS (SELECT voyagercityid AS vcid, hotel AS vhid, confirmedbookings_norm AS stays_norm FROM ({STAYS_POPULARITY_SQL})),
n AS (SELECT vcid, vhid, nights_norm FROM ({BOOKING_POPULARITY_SQL})),
r AS (SELECT vcid, vhid, score_norm AS recency_norm FROM ({RECENCY_WEIGHTED_POPULARITY_SQL})),
hotels AS (SELECT vcid, vhid FROM i UNION SELECT vcid, vhid FROM v UNION SELECT vcid, vhid FROM c UNION SELECT vcid, vhid FROM s)
SELECT vcid, vhid, coalesce(impressions, 0) AS impressions, coalesce(views, 0) AS views, coalesce(bookings, 0) AS bookings,
       coalesce(confirmed_nights, 0) AS confirmed_nights, gmv, stays_norm, nights_norm, recency_norm
FROM hotels LEFT JOIN i USING (vcid, vhid) LEFT JOIN v USING (vcid, vhid) LEFT JOIN c USING (vcid, vhid)
     LEFT JOIN g USING (vcid, vhid) LEFT JOIN s USING (vcid, vhid) LEFT JOIN n USING (vcid, vhid) LEFT JOIN r USING (vcid, vhid)
WHERE vcid IS NOT NULL AND vhid IS NOT NULL
"""
