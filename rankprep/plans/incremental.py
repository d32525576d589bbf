"""Scheduled jobs that process one day (sessions) or one month (ledger) partition at a time.

Each run finds the partitions present in the source, skips those its progress log lists as
finished from the same input files, computes the pending ones in a single Spark job (the partition value is part of the
grouping key, so partitions never mix), overwrites only their output partitions and then
records them as finished. A stopped run resumes where it left off, in any order, without gaps
or doubles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankprep.functions.ledger_rules import DEFAULT_RATES, RateCard
from rankprep.operators.extract import CONTEXT, PRICED_SOURCE, search_rows
from rankprep.operators.ledger import LEDGER_COLUMNS, price_bookings
from rankprep.operators.scope import filter_tracked
from rankprep.operators.sessions import DEFAULT_GAP_MS, chunk_windows, ids_from_chunks, keep, session_rollup
from rankprep.plans.bookings import _LEDGER_ROWS_SQL
from rankprep.plans.progress import finished_units, record_units
from rankprep.plans.searches import _CONTEXT_SQL, session_rows_sql
from rankprep.plans.sinks import write_partitioned
from rankprep.runtime import fresh_dir
from rankprep.sources.tables import read_table

SESSION_OUTPUT = ["runDay", *CONTEXT, "sessionId", "searchTime", "hotels"]
LEDGER_OUTPUT = ["runMonth", *LEDGER_COLUMNS]


def _partition_units(df: DataFrame, col: str) -> dict:
    """Partition values of the source in order, each with the text that records it as finished.

    The text names the value and a digest of the files that hold it, so a partition whose files changed
    is pending again. One short row per partition is collected.
    """
    files = df.select(col, "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    digest = F.sum(F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)"))
    found = files.where(F.col(col).isNotNull()).groupBy(col).agg(digest.alias("files")).collect()
    return {value: f"{value} {digest}" for value, digest in sorted(found, key=lambda row: row[0])}


def _pending(units: dict, done: set[str], limit: int | None) -> list:
    todo = [value for value, unit in units.items() if unit not in done]
    return todo[:limit] if limit else todo


def _groups(values: list, size: int) -> list[list]:
    """Partitions to process and record together: a stopped run loses at most one group."""
    return [values[i:i + size] for i in range(0, len(values), size)]


DAYS_AT_ONCE, MONTHS_AT_ONCE = 14, 12
DAY_KEYS = ["runDay", *CONTEXT]


def daily_session_windows(search_log: DataFrame, days: list[dt.date], gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Windowed search rows of the listed day partitions, sessions keyed by day and context."""
    rows = search_rows(search_log.where(F.col("day").isin(*days))).withColumn("runDay", F.col("searchDay"))
    return chunk_windows(rows, gap_ms, context=DAY_KEYS)


def daily_sessions(windowed: DataFrame, gap_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Sessions of each day partition on its own, tagged ``runDay``."""
    return session_rollup(ids_from_chunks(windowed, gap_ms), DAY_KEYS).select(*SESSION_OUTPUT)


def run_daily_sessions(spark: SparkSession, tables_dir: str, out_path: str, progress_path: str,
                       max_days: int | None = None, gap_ms: int = DEFAULT_GAP_MS) -> list[dt.date]:
    """Process day partitions not yet finished; returns the days processed by this run."""
    log = read_table(spark, tables_dir, "search_log")
    units = _partition_units(log, "day")
    todo = _pending(units, finished_units(spark, progress_path), max_days)
    for days in _groups(todo, DAYS_AT_ONCE):
        windowed = keep(daily_session_windows(log, days, gap_ms))
        try:
            write_partitioned(daily_sessions(windowed, gap_ms), out_path, ["runDay"])
        finally:
            windowed.unpersist()
        record_units(spark, progress_path, [units[d] for d in days])
    return todo


def monthly_ledger(bookings: DataFrame, listed: DataFrame, months: list[int],
                   rates: RateCard = DEFAULT_RATES) -> DataFrame:
    """Ledger rows of each listed month partition, tagged ``runMonth``."""
    scoped = filter_tracked(bookings.where(F.col("month").isin(*months)), "tid").select(*PRICED_SOURCE).distinct()
    return price_bookings(scoped, listed, rates).withColumn("runMonth", F.col("month")).select(*LEDGER_OUTPUT)


def run_monthly_ledger(spark: SparkSession, tables_dir: str, out_path: str, progress_path: str,
                       max_months: int | None = None, rates: RateCard = DEFAULT_RATES) -> list[int]:
    """Process month partitions not yet finished; returns the months processed by this run."""
    bookings = read_table(spark, tables_dir, "hotel_bookings")
    units = _partition_units(bookings, "month")
    todo = _pending(units, finished_units(spark, progress_path), max_months)
    listed = read_table(spark, tables_dir, "listed_hotels")
    for months in _groups(todo, MONTHS_AT_ONCE):
        write_partitioned(monthly_ledger(bookings, listed, months, rates), out_path, ["runMonth"])
        record_units(spark, progress_path, [units[m] for m in months])
    return todo


def search_sessions_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily sessions job over every day partition into a fresh table and read it back."""
    base = fresh_dir(spark, "daily-sessions")
    run_daily_sessions(spark, tables_dir, f"{base}/sessions", f"{base}/progress")
    out = spark.read.parquet(f"{base}/sessions")
    return out.withColumn("runDay", F.col("runDay").cast("date")).select(*SESSION_OUTPUT)


def booking_ledger_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the monthly ledger job over every month partition into a fresh table and read it back."""
    base = fresh_dir(spark, "monthly-ledger")
    run_monthly_ledger(spark, tables_dir, f"{base}/ledger", f"{base}/progress")
    out = spark.read.parquet(f"{base}/ledger")
    return out.withColumn("runMonth", F.col("runMonth").cast("int")).select(*LEDGER_OUTPUT)


SEARCH_SESSIONS_INCREMENTAL_SQL = f"""
SELECT searchDay AS runDay, {_CONTEXT_SQL}, sessionId, min(searchTime) AS searchTime,
       flatten(list(ranks ORDER BY currentSearchTime, pid NULLS FIRST, search_id)) AS hotels
FROM ({session_rows_sql("searchDay, " + _CONTEXT_SQL)})
GROUP BY searchDay, {_CONTEXT_SQL}, sessionId
"""

BOOKING_LEDGER_INCREMENTAL_SQL = f"""
SELECT month AS runMonth, bookingid, vcid, vhid, vendor, status, paymode, supply_margin, final_amt,
       final_net_amt, CAST(confirmed_bookings AS INTEGER) AS confirmed_bookings,
       CAST(cancelled_bookings AS INTEGER) AS cancelled_bookings, gmv, margin
FROM ({_LEDGER_ROWS_SQL})
"""
