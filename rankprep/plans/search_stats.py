"""Search-log roll-ups: what results showed, how sessions went, and how clean the log is.

Per-search roll-ups read the flat searches table; per-session roll-ups read the session
roll-up, which carries each session's page count next to its hotels. All aggregations combine
partially before their shuffle, so a city or tracker holding a large share of the rows does
not gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankprep.functions.timecols import utc_date
from rankprep.operators.extract import search_rows
from rankprep.operators.quality import daily_quality, reasons
from rankprep.operators.scope import ALL, Scope
from rankprep.operators.sessions import session_ids, session_rollup
from rankprep.plans.searches import SEARCH_EXTRACT_SQL, _CONTEXT_SQL, _SESSION_ROWS_SQL, kept_searches
from rankprep.sources.tables import read_table

TOP_SHOWN = 20


def session_pages(spark: SparkSession, tables_dir: str, scope: Scope = ALL, searches_filter=None, extra: tuple = ()) -> DataFrame:
    """Session roll-up: context, ``sessionId``, ``searchTime``, ``pages`` and ``hotels``.

    ``searches_filter`` may restrict the flat searches on context columns only; a session
    lies inside one context, so such a filter keeps the remaining sessions exact. ``extra`` adds aggregate columns.
    """
    rows = search_rows(read_table(spark, tables_dir, "search_log"), scope)
    if searches_filter is not None:
        rows = rows.where(searches_filter)
    return session_rollup(session_ids(rows), extra=extra)


def _shown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hotel shown on a page: search columns plus ``hotel`` and 1-based ``position``."""
    return kept_searches(spark, tables_dir, "vcid", "pid", "ranks").select(
        "*", F.posexplode("ranks").alias("_pos", "hotel")).withColumn("position", F.col("_pos") + 1)


def hotel_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and hotel: impressions, searches showing it and sessions showing it.

    All three come from the session roll-up, so the result pages are read and shuffled for it alone. A page counts towards
    ``searches`` at the first position the hotel holds on it: the few further ones are collected as ``repeats``.
    """
    repeats = F.filter("ranks", lambda hotel, at: ~F.coalesce(F.array_position("ranks", hotel) == at + 1, F.lit(False)))
    sessions = session_pages(spark, tables_dir, extra=(F.flatten(F.collect_list(repeats)).alias("repeats"),))
    entry = lambda first, repeat: lambda hotel: F.struct(hotel.alias("hotel"), F.lit(first).alias("session"), F.lit(repeat).alias("repeat"))
    shown = F.concat(F.transform("hotels", entry(0, 0)), F.transform(F.array_distinct("hotels"), entry(1, 0)), F.transform("repeats", entry(0, 1)))
    is_impression = (F.col("shown.session") == 0) & (F.col("shown.repeat") == 0)
    return (sessions.select("vcid", F.explode(shown).alias("shown")).groupBy("vcid", "shown.hotel")
            .agg(F.count(F.when(is_impression, 1)).alias("impressions"),
                 (F.count(F.when(is_impression, 1)) - F.sum("shown.repeat")).alias("searches"),
                 F.sum("shown.session").cast("bigint").alias("sessions")))


def hotel_rank_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and hotel: appearances, mean and best 1-based position, appearances on first pages."""
    return (_shown(spark, tables_dir)
            .groupBy("vcid", "hotel")
            .agg(F.count(F.lit(1)).alias("appearances"),
                 F.avg("position").alias("mean_position"),
                 F.min("position").cast("int").alias("best_position"),
                 F.sum(F.when(F.col("pid") == 0, 1).otherwise(0)).cast("bigint").alias("first_page")))


def _sketch_key(col: str) -> F.Column:
    """The value behind a fixed prefix: sketches skip empty strings, which are visitors here."""
    return F.concat(F.lit("v:"), F.col(col))


def approx_top_hotel_impressions(spark: SparkSession, tables_dir: str, top: int = TOP_SHOWN) -> DataFrame:
    """Up to ``top`` most shown hotels per city with their impressions.

    Counts per hotel come from a partially combined aggregation (exact, so within any error
    bound); the top rows per city come from a rank filter that Spark applies inside each task
    before the shuffle. Ties are broken by hotel id.
    """
    counts = _shown(spark, tables_dir).groupBy("vcid", "hotel").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy("vcid").orderBy(F.col("_n").desc(), F.col("hotel").asc())
    return (counts.withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") <= top)
            .select("vcid", "hotel", F.col("_n").cast("double").alias("impressions_est")))


def session_depth_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: number of sessions with each number of result pages."""
    return (session_pages(spark, tables_dir)
            .groupBy("vcid", "pages")
            .agg(F.count(F.lit(1)).alias("sessions")))


def approx_session_depth_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per city: sessions and approximate median and 90th percentile of pages per session."""
    stats = (session_pages(spark, tables_dir)
             .groupBy("vcid")
             .agg(F.count(F.lit(1)).alias("sessions"),
                  F.percentile_approx("pages", [0.5, 0.9], accuracy).alias("_q")))
    return stats.select("vcid", "sessions", F.col("_q")[0].cast("bigint").alias("median_pages"),
                        F.col("_q")[1].cast("bigint").alias("p90_pages"))


def algo_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ranking algorithm and day: searches, distinct visitors and impressions."""
    return (kept_searches(spark, tables_dir, "algo", "searchDay", "trackingId", "ranks")
            .groupBy("algo", "searchDay")
            .agg(F.count(F.lit(1)).alias("searches"),
                 F.countDistinct("trackingId").alias("trackers"),
                 F.sum(F.size("ranks")).cast("bigint").alias("impressions")))


def sort_order_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and sort order: searches and their share of the city's searches."""
    counts = (kept_searches(spark, tables_dir, "vcid", "sort")
              .groupBy("vcid", "sort").agg(F.count(F.lit(1)).alias("searches")))
    city_total = F.sum("searches").over(Window.partitionBy("vcid"))
    return counts.withColumn("share", F.col("searches") / city_total)


def filter_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search filter: searches using it and their share of all searches.

    Every search also contributes one NULL entry, whose count is the total; the handful of
    resulting rows is then turned into shares.
    """
    entries = F.concat(F.col("filters"), F.array(F.lit(None).cast("string")))
    counts = (kept_searches(spark, tables_dir, "filters")
              .select(F.explode(entries).alias("filter"))
              .groupBy("filter").agg(F.count(F.lit(1)).alias("searches")))
    total = F.max(F.when(F.col("filter").isNull(), F.col("searches"))).over(Window.partitionBy())
    return (counts.withColumn("share", F.col("searches") / total)
            .where(F.col("filter").isNotNull()))


def city_daily_search_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and day: searches, distinct visitors, distinct logged-in users, impressions."""
    return (kept_searches(spark, tables_dir, "vcid", "searchDay", "trackingId", "userId", "ranks")
            .groupBy("vcid", "searchDay")
            .agg(F.count(F.lit(1)).alias("searches"),
                 F.countDistinct("trackingId").alias("trackers"),
                 F.countDistinct("userId").alias("users"),
                 F.sum(F.size("ranks")).cast("bigint").alias("impressions")))


def approx_city_searchers(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Per city and day: exact searches and estimated distinct visitors.

    Visitors are counted with mergeable HyperLogLog sketches (``lg_k`` sets their size: about
    1.04 / 2^(lg_k/2) relative error for large groups); small groups stay in the sketch's
    exact list mode, so their counts do not drift.
    """
    return (kept_searches(spark, tables_dir, "vcid", "searchDay", "trackingId")
            .groupBy("vcid", "searchDay")
            .agg(F.count(F.lit(1)).alias("searches"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_key("trackingId"), lg_k)).cast("double").alias("trackers_est")))


def search_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and hour of the day (UTC+05:30 wall clock): searches."""
    return (kept_searches(spark, tables_dir, "vcid", "searchTime")
            .groupBy("vcid", F.hour("searchTime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("searches")))


def user_session_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged-in user: sessions, searches and distinct cities searched.

    The user id is part of the search context, so anonymous searches are dropped before
    sessions are built without changing any logged-in user's sessions.
    """
    return (session_pages(spark, tables_dir, searches_filter=F.col("userId").isNotNull())
            .groupBy("userId")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum("pages").cast("bigint").alias("searches"),
                 F.countDistinct("vcid").alias("cities")))


def session_repeat_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: sessions, impressions, distinct impressions per session summed, repeated share."""
    totals = (session_pages(spark, tables_dir)
              .groupBy("vcid")
              .agg(F.count(F.lit(1)).alias("sessions"),
                   F.sum(F.size("hotels")).cast("bigint").alias("impressions"),
                   F.sum(F.size(F.array_distinct("hotels"))).cast("bigint").alias("distinct_impressions")))
    share = F.lit(1.0) - F.try_divide(F.col("distinct_impressions").cast("double"),
                                      F.col("impressions").cast("double"))
    return totals.withColumn("repeat_share", share)


def _session_day_stats(spark: SparkSession, tables_dir: str, key: str, single_page: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("sessions"),
            F.avg("pages").alias("mean_pages"),
            F.avg(F.size("hotels")).alias("mean_hotels")]
    if single_page:
        aggs.append(F.sum(F.when(F.col("pages") == 1, 1).otherwise(0)).cast("bigint").alias("single_page"))
    return (session_pages(spark, tables_dir)
            .groupBy(key, F.to_date("searchTime").alias("day"))
            .agg(*aggs))


def flavour_daily_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client platform and session day: sessions, mean pages and mean hotels per session."""
    return _session_day_stats(spark, tables_dir, "flavour", single_page=False)


def algo_session_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ranking algorithm and session day: sessions, mean depth and width, one-page sessions."""
    return _session_day_stats(spark, tables_dir, "algo", single_page=True)


def _no_results():
    ranks = F.col("outputData.rankList.ranks")
    return ranks.isNull() | (F.size(ranks) == 0)


def search_log_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily quality report of the search log: repeats, untracked, empty and late searches."""
    checks = {
        "untracked": F.col("inputData.trackingId").isNull(),
        "empty_tracking": F.col("inputData.trackingId") == F.lit(""),
        "no_results": _no_results(),
        "null_page": F.col("pid").isNull(),
        "null_city": F.col("vcid_key").isNull(),
        "late": F.col("day") > utc_date(F.col("eventTime")),
    }
    return daily_quality(read_table(spark, tables_dir, "search_log"), "search_id", checks)


def search_quarantine_split(search_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted log rows, rejected searches with ``search_id``, ``day``, ``reasons``).

    Copies of a rejected search give equal rows; callers drop them with ``distinct``.
    """
    tagged = search_log.withColumn("_reasons", reasons([
        ("untracked", F.col("inputData.trackingId").isNull()),
        ("no_results", _no_results()),
    ]))
    accepted = tagged.where(F.size("_reasons") == 0).drop("_reasons")
    rejected = tagged.where(F.size("_reasons") > 0).select("search_id", "day", F.col("_reasons").alias("reasons"))
    return accepted, rejected


def search_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct search the session job rejects, with its reasons."""
    return search_quarantine_split(read_table(spark, tables_dir, "search_log"))[1].distinct()


def late_search_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day partition and non-zero delay in days: distinct searches that landed there."""
    lag = F.datediff(F.col("day"), utc_date(F.col("eventTime")))
    return (read_table(spark, tables_dir, "search_log")
            .select("day", "search_id", lag.alias("lag_days"))
            .where(F.col("lag_days") != 0)
            .groupBy("day", "lag_days")
            .agg(F.countDistinct("search_id").alias("searches")))


_SESSION_PAGES_SQL = f"""
SELECT {_CONTEXT_SQL}, sessionId, min(searchTime) AS searchTime, count(*) AS pages,
       flatten(list(ranks ORDER BY currentSearchTime, pid NULLS FIRST, search_id)) AS hotels
FROM ({_SESSION_ROWS_SQL}) GROUP BY {_CONTEXT_SQL}, sessionId
"""

_SHOWN_SQL = f"""
SELECT x.*, u.hotel, u.position
FROM ({SEARCH_EXTRACT_SQL}) x,
     LATERAL (SELECT unnest(x.ranks) AS hotel, generate_subscripts(x.ranks, 1) AS position) u
"""

HOTEL_IMPRESSIONS_SQL = f"""
WITH p AS (SELECT vcid, hotel, count(*) AS impressions, count(DISTINCT search_id) AS searches
           FROM ({_SHOWN_SQL}) GROUP BY vcid, hotel),
s AS (SELECT vcid, hotel, count(*) AS sessions
      FROM (SELECT vcid, unnest(list_distinct(hotels)) AS hotel FROM ({_SESSION_PAGES_SQL}))
      GROUP BY vcid, hotel)
SELECT p.vcid, p.hotel, p.impressions, p.searches, s.sessions
FROM p JOIN s ON p.vcid IS NOT DISTINCT FROM s.vcid AND p.hotel = s.hotel
"""

HOTEL_RANK_POSITION_SQL = f"""
SELECT vcid, hotel, count(*) AS appearances, avg(position) AS mean_position,
       CAST(min(position) AS INTEGER) AS best_position, count(*) FILTER (WHERE pid = 0) AS first_page
FROM ({_SHOWN_SQL}) GROUP BY vcid, hotel
"""

SESSION_DEPTH_HISTOGRAM_SQL = f"""
SELECT vcid, pages, count(*) AS sessions FROM ({_SESSION_PAGES_SQL}) GROUP BY vcid, pages
"""

ALGO_DAILY_USAGE_SQL = f"""
SELECT algo, searchDay, count(*) AS searches, count(DISTINCT trackingId) AS trackers,
       CAST(sum(len(ranks)) AS BIGINT) AS impressions
FROM ({SEARCH_EXTRACT_SQL}) GROUP BY algo, searchDay
"""

SORT_ORDER_USAGE_SQL = f"""
SELECT vcid, sort, count(*) AS searches,
       count(*) / sum(count(*)) OVER (PARTITION BY vcid) AS share
FROM ({SEARCH_EXTRACT_SQL}) GROUP BY vcid, sort
"""

FILTER_USAGE_SQL = f"""
SELECT filter, count(*) AS searches, count(*) / (SELECT count(*) FROM ({SEARCH_EXTRACT_SQL})) AS share
FROM (SELECT unnest(filters) AS filter FROM ({SEARCH_EXTRACT_SQL})) GROUP BY filter
"""

CITY_DAILY_SEARCH_VOLUME_SQL = f"""
SELECT vcid, searchDay, count(*) AS searches, count(DISTINCT trackingId) AS trackers,
       count(DISTINCT userId) AS users, CAST(sum(len(ranks)) AS BIGINT) AS impressions
FROM ({SEARCH_EXTRACT_SQL}) GROUP BY vcid, searchDay
"""

SEARCH_HOURLY_PROFILE_SQL = f"""
SELECT vcid, CAST(hour(searchTime) AS INTEGER) AS hour, count(*) AS searches
FROM ({SEARCH_EXTRACT_SQL}) GROUP BY vcid, hour(searchTime)
"""

USER_SESSION_COUNTS_SQL = f"""
SELECT userId, count(*) AS sessions, CAST(sum(pages) AS BIGINT) AS searches, count(DISTINCT vcid) AS cities
FROM ({_SESSION_PAGES_SQL}) WHERE userId IS NOT NULL GROUP BY userId
"""

SESSION_REPEAT_IMPRESSIONS_SQL = f"""
WITH t AS (SELECT vcid, count(*) AS sessions, CAST(sum(len(hotels)) AS BIGINT) AS impressions,
                  CAST(sum(len(list_distinct(hotels))) AS BIGINT) AS distinct_impressions
           FROM ({_SESSION_PAGES_SQL}) GROUP BY vcid)
SELECT *, CASE WHEN impressions <> 0 THEN 1 - distinct_impressions / impressions END AS repeat_share FROM t
"""

FLAVOUR_DAILY_SESSIONS_SQL = f"""
SELECT flavour, CAST(searchTime AS DATE) AS day, count(*) AS sessions, avg(pages) AS mean_pages,
       avg(len(hotels)) AS mean_hotels
FROM ({_SESSION_PAGES_SQL}) GROUP BY flavour, CAST(searchTime AS DATE)
"""

ALGO_SESSION_DEPTH_SQL = f"""
SELECT algo, CAST(searchTime AS DATE) AS day, count(*) AS sessions, avg(pages) AS mean_pages,
       avg(len(hotels)) AS mean_hotels, count(*) FILTER (WHERE pages = 1) AS single_page
FROM ({_SESSION_PAGES_SQL}) GROUP BY algo, CAST(searchTime AS DATE)
"""

SEARCH_LOG_QUALITY_SQL = """
WITH d AS (SELECT day, search_id, count(*) AS copies,
                  max(CASE WHEN inputData.trackingId IS NULL THEN 1 ELSE 0 END) AS untracked,
                  max(CASE WHEN inputData.trackingId = '' THEN 1 ELSE 0 END) AS empty_tracking,
                  max(CASE WHEN coalesce(len(outputData.rankList.ranks), 0) = 0 THEN 1 ELSE 0 END) AS no_results,
                  max(CASE WHEN pid IS NULL THEN 1 ELSE 0 END) AS null_page,
                  max(CASE WHEN vcid_key IS NULL THEN 1 ELSE 0 END) AS null_city,
                  max(CASE WHEN day > CAST(eventTime AT TIME ZONE 'UTC' AS DATE) THEN 1 ELSE 0 END) AS late
           FROM search_log GROUP BY day, search_id)
SELECT day, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated,
       CAST(sum(untracked) AS BIGINT) AS untracked, CAST(sum(empty_tracking) AS BIGINT) AS empty_tracking,
       CAST(sum(no_results) AS BIGINT) AS no_results, CAST(sum(null_page) AS BIGINT) AS null_page,
       CAST(sum(null_city) AS BIGINT) AS null_city, CAST(sum(late) AS BIGINT) AS late
FROM d GROUP BY day
"""

SEARCH_LOG_QUARANTINE_SQL = """
WITH r AS (
  SELECT search_id, day, list_filter([
      CASE WHEN inputData.trackingId IS NULL THEN 'untracked' END,
      CASE WHEN coalesce(len(outputData.rankList.ranks), 0) = 0 THEN 'no_results' END],
      lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT DISTINCT ON (search_id) * FROM search_log))
SELECT * FROM r WHERE len(reasons) > 0
"""

LATE_SEARCH_ROWS_SQL = """
SELECT day, CAST(day - CAST(eventTime AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS lag_days,
       count(DISTINCT search_id) AS searches
FROM search_log WHERE day <> CAST(eventTime AT TIME ZONE 'UTC' AS DATE)
GROUP BY ALL
"""
