"""Detail-view jobs: the flat details table, per-hotel view counts and the log's quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankprep.functions.timecols import utc_date
from rankprep.operators.extract import DETAIL_COLUMNS, detail_rows, extract_details
from rankprep.operators.quality import daily_quality
from rankprep.operators.scope import ALL, Scope
from rankprep.sources.tables import read_table


def details(spark: SparkSession, tables_dir: str, scope: Scope = ALL) -> DataFrame:
    """Flat detail views: one row per tracked view, city and hotel ids as decimal text."""
    return extract_details(read_table(spark, tables_dir, "detail_log"), scope).select(*DETAIL_COLUMNS)


def kept_details(spark: SparkSession, tables_dir: str, *columns: str, scope: Scope = ALL) -> DataFrame:
    """Kept detail views with ``view_id`` and the given flat columns only, one row per view."""
    return detail_rows(read_table(spark, tables_dir, "detail_log"), scope).select("view_id", *columns).distinct()


def hotel_detail_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and hotel: views, distinct visitors and distinct active days."""
    return (kept_details(spark, tables_dir, "vcid", "vhid", "trackingId", "detailTime")
            .groupBy("vcid", "vhid")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.countDistinct("trackingId").alias("trackers"),
                 F.countDistinct(F.to_date("detailTime")).alias("days")))


def _sketch_key(col: str) -> F.Column:
    """The value behind a fixed prefix: sketches skip empty strings, which are visitors here."""
    return F.concat(F.lit("v:"), F.col(col))


def approx_hotel_viewers(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Per city and hotel: exact views and estimated distinct visitors from mergeable
    HyperLogLog sketches (exact list mode for small groups)."""
    return (kept_details(spark, tables_dir, "vcid", "vhid", "trackingId")
            .groupBy("vcid", "vhid")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_key("trackingId"), lg_k)).cast("double").alias("viewers_est")))


def detail_log_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily quality report of the detail log: repeats, untracked views, missing ids, late rows."""
    d = F.col("detailsDataLog")
    checks = {
        "untracked": d["trackingID"].isNull(),
        "null_city": d["cityId"].isNull(),
        "null_hotel": d["hotelId"].isNull(),
        "late": F.col("day") > utc_date(F.col("eventTime")),
    }
    return daily_quality(read_table(spark, tables_dir, "detail_log"), "view_id", checks)


DETAIL_EXTRACT_SQL = """
SELECT view_id, make_timestamp(epoch_us(eventTime) + 19800000000) AS detailTime,
       CAST(detailsDataLog.cityId AS VARCHAR) AS vcid, detailsDataLog.flavour AS flavour,
       detailsDataLog.checkIn AS checkIn, detailsDataLog.checkOut AS checkOut, detailsDataLog.pax AS pax,
       detailsDataLog.userId AS userId, detailsDataLog.email AS email, detailsDataLog.trackingID AS trackingId,
       CAST(detailsDataLog.hotelId AS VARCHAR) AS vhid
FROM (SELECT DISTINCT ON (view_id) * FROM detail_log WHERE detailsDataLog.trackingID IS NOT NULL)
"""

HOTEL_DETAIL_VIEWS_SQL = f"""
SELECT vcid, vhid, count(*) AS views, count(DISTINCT trackingId) AS trackers,
       count(DISTINCT CAST(detailTime AS DATE)) AS days
FROM ({DETAIL_EXTRACT_SQL}) GROUP BY vcid, vhid
"""

DETAIL_LOG_QUALITY_SQL = """
WITH d AS (SELECT day, view_id, count(*) AS copies,
                  max(CASE WHEN detailsDataLog.trackingID IS NULL THEN 1 ELSE 0 END) AS untracked,
                  max(CASE WHEN detailsDataLog.cityId IS NULL THEN 1 ELSE 0 END) AS null_city,
                  max(CASE WHEN detailsDataLog.hotelId IS NULL THEN 1 ELSE 0 END) AS null_hotel,
                  max(CASE WHEN day > CAST(eventTime AT TIME ZONE 'UTC' AS DATE) THEN 1 ELSE 0 END) AS late
           FROM detail_log GROUP BY day, view_id)
SELECT day, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated,
       CAST(sum(untracked) AS BIGINT) AS untracked, CAST(sum(null_city) AS BIGINT) AS null_city,
       CAST(sum(null_hotel) AS BIGINT) AS null_hotel, CAST(sum(late) AS BIGINT) AS late
FROM d GROUP BY day
"""
