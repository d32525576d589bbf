"""Booking jobs: the bookings extract, the revenue ledger and its roll-ups, and validation.

Every job function takes a Spark session and the folder holding the input tables, and
returns a DataFrame; the ``*_SQL`` constants state the same result in DuckDB SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankprep.functions.ledger_rules import DEFAULT_RATES, RateCard
from rankprep.operators.extract import BOOKING_COLUMNS, PRICED_SOURCE, extract_bookings, scoped_bookings
from rankprep.operators.ledger import LEDGER_COLUMNS, price_bookings
from rankprep.operators.popularity import capped_scores, count_outliers, group_fences, log_scale
from rankprep.operators.quality import reasons
from rankprep.operators.scope import ALL, Scope
from rankprep.sources.tables import read_table

# Last day the booking table is complete for; later bookings are quarantined as "future".
LOAD_DATE = dt.date(2026, 6, 30)

# Statuses the ledger knows how to price.
KNOWN_STATUSES = ("to deliver", "manual", "hotel reserved", "cancel reserved", "cancelled",
                  "partial refund", "refunded", "pending")

AMOUNT_COLUMNS = ("grand_total", "netamt", "bookingcharges", "vendor_amount", "totaltaxcharges")


def distinct_bookings(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """All bookings, one row per ``bookingid``, with the given columns (all when none given).

    Copies repeat every column, so dropping repeated rows of the selected columns keeps one
    row per booking.
    """
    bookings = read_table(spark, tables_dir, "hotel_bookings")
    if columns:
        bookings = bookings.select("bookingid", *columns)
    return bookings.distinct()


def booking_extract(spark: SparkSession, tables_dir: str, scope: Scope = ALL) -> DataFrame:
    """Tracked bookings of a city and date range with conformed id names and types."""
    return extract_bookings(read_table(spark, tables_dir, "hotel_bookings"), scope).select(*BOOKING_COLUMNS)


def priced_bookings(spark: SparkSession, tables_dir: str, scope: Scope = ALL,
                    rates: RateCard = DEFAULT_RATES) -> DataFrame:
    """Tracked bookings in scope with the columns that pricing uses and the ledger columns."""
    scoped = scoped_bookings(read_table(spark, tables_dir, "hotel_bookings"), PRICED_SOURCE, scope)
    return price_bookings(scoped, read_table(spark, tables_dir, "listed_hotels"), rates)


def booking_ledger(spark: SparkSession, tables_dir: str, scope: Scope = ALL,
                   rates: RateCard = DEFAULT_RATES) -> DataFrame:
    """The ledger: margin, payable amounts, room nights, GMV and margin per tracked booking."""
    return priced_bookings(spark, tables_dir, scope, rates).select(*LEDGER_COLUMNS)


def _nights(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def hotel_confirmed_nights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hotel: tracked bookings and their confirmed and cancelled room nights."""
    return (priced_bookings(spark, tables_dir)
            .groupBy("vcid", "vhid")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 _nights("confirmed_bookings").alias("confirmed_nights"),
                 _nights("cancelled_bookings").alias("cancelled_nights")))


def booking_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0..1 popularity of each hotel within its city from confirmed room nights, outliers capped."""
    nights = (hotel_confirmed_nights(spark, tables_dir)
              .select("vcid", "vhid", "confirmed_nights")
              .withColumn("_x", log_scale(F.col("confirmed_nights"))))
    scored = capped_scores(nights, ["vcid"], "_x", "nights_log2", "nights_norm")
    return scored.select("vcid", "vhid", "confirmed_nights", "nights_log2", "nights_norm")


def booking_popularity_city_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: hotels, quartiles, maximum, cap and outliers of log-scaled confirmed room nights,
    the statistics behind ``booking_popularity``."""
    nights = (hotel_confirmed_nights(spark, tables_dir)
              .withColumn("_x", log_scale(F.col("confirmed_nights"))))
    stats = count_outliers(nights, ["vcid"], "_x", group_fences(nights, ["vcid"], "_x"))
    return stats.select("vcid", F.col("rows").alias("hotels"), "q1", "q3", F.col("max_x").alias("max_log2"),
                        "cap", "outliers")


def city_daily_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and booking day: bookings, confirmed/cancelled room nights, GMV and margin."""
    return (priced_bookings(spark, tables_dir)
            .groupBy("vcid", "day")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 _nights("confirmed_bookings").alias("confirmed_nights"),
                 _nights("cancelled_bookings").alias("cancelled_nights"),
                 F.sum("gmv").alias("gmv"),
                 F.sum("margin").alias("margin")))


def vendor_monthly_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor code as stored and month: bookings, GMV, supply margin and margin."""
    return (priced_bookings(spark, tables_dir)
            .groupBy("vendor", "month")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.sum("gmv").alias("gmv"),
                 F.sum("supply_margin").alias("supply_margin"),
                 F.sum("margin").alias("margin")))


def vendor_cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor and month: confirmed and cancelled room nights and the cancelled share."""
    totals = (priced_bookings(spark, tables_dir)
              .groupBy("vendor", "month")
              .agg(_nights("confirmed_bookings").alias("confirmed_nights"),
                   _nights("cancelled_bookings").alias("cancelled_nights")))
    share = F.try_divide(F.col("cancelled_nights").cast("double"),
                         (F.col("confirmed_nights") + F.col("cancelled_nights")).cast("double"))
    return totals.withColumn("cancel_share", share)


def booking_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw status value and month: distinct bookings and room nights, to watch status drift."""
    return (distinct_bookings(spark, tables_dir, "status", "month", "room_nights")
            .groupBy("status", "month")
            .agg(F.count(F.lit(1)).alias("bookings"), _nights("room_nights").alias("room_nights")))


def booking_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and month: bookings, mean days booked ahead, mean stay, longest lead."""
    lead = F.datediff(F.col("checkin"), F.col("day"))
    stay = F.datediff(F.col("checkout"), F.col("checkin"))
    return (distinct_bookings(spark, tables_dir, "voyagercityid", "month", "day", "checkin", "checkout")
            .groupBy("voyagercityid", "month")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.avg(lead).alias("mean_lead"),
                 F.avg(stay).alias("mean_stay"),
                 F.max(lead).alias("max_lead")))


def quarantine_reasons(bookings: DataFrame, load_date: dt.date = LOAD_DATE) -> F.Column:
    """Why the ledger cannot price a booking cleanly, in a fixed order; empty when it can."""
    checks = [
        ("untracked", F.col("tid").isNull()),
        ("unknown_status", ~F.coalesce(F.col("status").isin(*KNOWN_STATUSES), F.lit(False))),
        ("missing_amount", F.greatest(*[F.col(c).isNull() for c in AMOUNT_COLUMNS])),
        ("missing_nights", F.col("room_nights").isNull()),
        ("future", F.col("day") > F.lit(load_date)),
    ]
    return reasons(checks)


def split_quarantine(bookings: DataFrame, load_date: dt.date = LOAD_DATE) -> tuple[DataFrame, DataFrame]:
    """(clean bookings unchanged, quarantined bookings with ``bookingid``, ``month``, ``reasons``)."""
    tagged = bookings.withColumn("_reasons", quarantine_reasons(bookings, load_date))
    clean = tagged.where(F.size("_reasons") == 0).drop("_reasons")
    held = tagged.where(F.size("_reasons") > 0).select("bookingid", "month", F.col("_reasons").alias("reasons"))
    return clean, held


def booking_quarantine(spark: SparkSession, tables_dir: str, load_date: dt.date = LOAD_DATE) -> DataFrame:
    """Every booking the ledger cannot price cleanly, with all its reasons."""
    needed = ("month", "day", "tid", "status", "room_nights", *AMOUNT_COLUMNS)
    return split_quarantine(distinct_bookings(spark, tables_dir, *needed), load_date)[1]


_LEDGER_ROWS_SQL = """
WITH b AS (SELECT DISTINCT ON (bookingid) * FROM hotel_bookings WHERE tid IS NOT NULL),
p AS (
  SELECT b.*, coalesce(totaltaxcharges_pah, 0) AS h, coalesce(paymode IN (1, 5), false) AS pah,
         coalesce(vendor = 'trust' AND substr(CAST(voyagerhotelid AS VARCHAR), 1, 15)
                  IN (SELECT hotel_prefix FROM listed_hotels), false) AS listed,
         coalesce(lower(hotel_country) = 'india', false) AS dom,
         hotel_country IS NOT NULL AND NOT coalesce(lower(hotel_country) = 'india', false) AS intl
  FROM b),
m AS (
  SELECT p.*,
    CASE WHEN vendor = 'bkg' THEN grand_total * 0.0636
         WHEN vendor = 'ihg' THEN grand_total * 0.088
         WHEN vendor = 'exp' THEN (grand_total - netamt - bookingcharges) * 0.65 / 1.18
         ELSE (grand_total - CASE WHEN lower(vendor) = 'inhouse' AND pah THEN netamt + h ELSE netamt END
               - bookingcharges) / 1.18 END AS supply_margin,
    CASE WHEN pah THEN netamt + h ELSE netamt END AS final_amt,
    CASE WHEN status IN ('to deliver', 'manual') OR status LIKE '%reserved' THEN room_nights ELSE 0 END
      AS confirmed_bookings,
    CASE WHEN status LIKE '%cancel%' OR status LIKE '%refund' THEN room_nights ELSE 0 END AS cancelled_bookings
  FROM p),
n AS (
  SELECT m.*,
    CASE WHEN vendor = 'bkg' THEN (vendor_amount - (totaltaxcharges - bookingcharges)) * 0.95
                                  + (totaltaxcharges - bookingcharges)
         WHEN vendor IN ('ihg', 'tbo') THEN (vendor_amount - (totaltaxcharges - bookingcharges)) * 0.90
                                  + (totaltaxcharges - bookingcharges)
         WHEN vendor = 'exp' THEN (vendor_amount - (totaltaxcharges - bookingcharges)) * 0.91
                                  + (totaltaxcharges - bookingcharges)
         WHEN vendor = 'trust' THEN (vendor_amount - (totaltaxcharges - bookingcharges))
                                  * CASE WHEN listed THEN 0.85 ELSE 0.90 END + (totaltaxcharges - bookingcharges)
         ELSE final_amt END AS final_net_amt
  FROM m)
SELECT n.*, CAST(voyagercityid AS VARCHAR) AS vcid, CAST(voyagerhotelid AS VARCHAR) AS vhid,
  CASE WHEN coalesce(confirmed_bookings > 0, false) AND dom THEN vendor_amount + bookingcharges
       WHEN coalesce(confirmed_bookings > 0, false) AND intl THEN grand_total - bookingcharges
       ELSE 0 END AS gmv,
  CASE WHEN coalesce(confirmed_bookings > 0, false) AND dom AND coalesce(is_akb = 0, false)
         THEN (vendor_amount - final_net_amt) / 1.18
       WHEN coalesce(confirmed_bookings > 0, false) AND intl THEN supply_margin
       ELSE 0 END AS margin
FROM n
"""

BOOKING_EXTRACT_SQL = """
SELECT bookingid, bookingdate AS bookingTime, CAST(voyagercityid AS VARCHAR) AS vcid,
       CAST(voyagerhotelid AS VARCHAR) AS vhid, flavour, checkin, checkout, rooms, adults, children,
       uid AS userId, email, tid AS trackingId, status, paymode
FROM (SELECT DISTINCT ON (bookingid) * FROM hotel_bookings WHERE tid IS NOT NULL)
"""

BOOKING_LEDGER_SQL = f"""
SELECT bookingid, vcid, vhid, vendor, status, paymode, supply_margin, final_amt, final_net_amt,
       CAST(confirmed_bookings AS INTEGER) AS confirmed_bookings,
       CAST(cancelled_bookings AS INTEGER) AS cancelled_bookings, gmv, margin
FROM ({_LEDGER_ROWS_SQL})
"""

HOTEL_CONFIRMED_NIGHTS_SQL = f"""
SELECT vcid, vhid, count(*) AS bookings,
       CAST(coalesce(sum(confirmed_bookings), 0) AS BIGINT) AS confirmed_nights,
       CAST(coalesce(sum(cancelled_bookings), 0) AS BIGINT) AS cancelled_nights
FROM ({_LEDGER_ROWS_SQL}) GROUP BY vcid, vhid
"""

BOOKING_POPULARITY_SQL = f"""
WITH h AS (SELECT vcid, vhid, confirmed_nights,
                  CASE WHEN confirmed_nights + 1 > 0 THEN log2(confirmed_nights + 1) END AS x
           FROM ({HOTEL_CONFIRMED_NIGHTS_SQL})),
s AS (SELECT vcid, least(quantile_cont(x, 0.75) + 1.5 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)),
                         max(x)) AS cap
      FROM h GROUP BY vcid)
SELECT vcid, vhid, confirmed_nights, CASE WHEN x IS NOT NULL THEN least(x, cap) END AS nights_log2,
       CASE WHEN cap <> 0 AND x IS NOT NULL THEN least(x, cap) / cap END AS nights_norm
FROM h JOIN s USING (vcid)
"""

CITY_DAILY_LEDGER_SQL = f"""
SELECT vcid, day, count(*) AS bookings,
       CAST(coalesce(sum(confirmed_bookings), 0) AS BIGINT) AS confirmed_nights,
       CAST(coalesce(sum(cancelled_bookings), 0) AS BIGINT) AS cancelled_nights,
       sum(gmv) AS gmv, sum(margin) AS margin
FROM ({_LEDGER_ROWS_SQL}) GROUP BY vcid, day
"""

VENDOR_MONTHLY_MARGIN_SQL = f"""
SELECT vendor, month, count(*) AS bookings, sum(gmv) AS gmv, sum(supply_margin) AS supply_margin,
       sum(margin) AS margin
FROM ({_LEDGER_ROWS_SQL}) GROUP BY vendor, month
"""

VENDOR_CANCELLATION_RATE_SQL = f"""
WITH t AS (SELECT vendor, month,
                  CAST(coalesce(sum(confirmed_bookings), 0) AS BIGINT) AS confirmed_nights,
                  CAST(coalesce(sum(cancelled_bookings), 0) AS BIGINT) AS cancelled_nights
           FROM ({_LEDGER_ROWS_SQL}) GROUP BY vendor, month)
SELECT *, CASE WHEN confirmed_nights + cancelled_nights <> 0
               THEN cancelled_nights / (confirmed_nights + cancelled_nights) END AS cancel_share
FROM t
"""

BOOKING_STATUS_SUMMARY_SQL = """
SELECT status, month, count(*) AS bookings, CAST(coalesce(sum(room_nights), 0) AS BIGINT) AS room_nights
FROM (SELECT DISTINCT ON (bookingid) * FROM hotel_bookings) GROUP BY status, month
"""

BOOKING_LEAD_TIME_SQL = """
SELECT voyagercityid, month, count(*) AS bookings, avg(checkin - day) AS mean_lead,
       avg(checkout - checkin) AS mean_stay, CAST(max(checkin - day) AS INTEGER) AS max_lead
FROM (SELECT DISTINCT ON (bookingid) * FROM hotel_bookings) GROUP BY voyagercityid, month
"""

BOOKING_QUARANTINE_SQL = """
WITH r AS (
  SELECT bookingid, month, list_filter([
      CASE WHEN tid IS NULL THEN 'untracked' END,
      CASE WHEN status IS NULL OR status NOT IN ('to deliver', 'manual', 'hotel reserved', 'cancel reserved',
                'cancelled', 'partial refund', 'refunded', 'pending') THEN 'unknown_status' END,
      CASE WHEN grand_total IS NULL OR netamt IS NULL OR bookingcharges IS NULL OR vendor_amount IS NULL
                OR totaltaxcharges IS NULL THEN 'missing_amount' END,
      CASE WHEN room_nights IS NULL THEN 'missing_nights' END,
      CASE WHEN day > DATE '2026-06-30' THEN 'future' END], lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT DISTINCT ON (bookingid) * FROM hotel_bookings))
SELECT * FROM r WHERE len(reasons) > 0
"""

BOOKING_POPULARITY_CITY_STATS_SQL = f"""
WITH h AS (SELECT vcid, log2(confirmed_nights + 1) AS x FROM ({HOTEL_CONFIRMED_NIGHTS_SQL})),
s AS (SELECT vcid, count(*) AS hotels, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
             max(x) AS max_log2,
             least(quantile_cont(x, 0.75) + 1.5 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)), max(x)) AS cap
      FROM h GROUP BY vcid)
SELECT s.*, (SELECT count(*) FROM h WHERE h.vcid = s.vcid AND h.x > s.cap) AS outliers FROM s
"""
