"""Command line for running the jobs and writing their tables.

    python -m rankprep <job> --tables <input folder> --out <output path> [options]

Scoped jobs take ``--city``, ``--first`` and ``--last``; the session and extract jobs default
both days to today at UTC+05:30, like a daily run. Partitioned outputs are replaced
partition by partition, so re-running a range replaces its output.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rankprep.operators.extract import (BOOKING_COLUMNS, EXTRACT_SOURCE, PRICED_SOURCE, SEARCH_COLUMNS,
                                        conform_booking_ids, extract_details, scoped_bookings, search_rows)
from rankprep.operators.ledger import LEDGER_COLUMNS, price_bookings
from rankprep.operators.scope import Scope, filter_day_range, month_number, today_in_india
from rankprep.plans import bookings, details, examples, identities, incremental, popularity, recency, search_stats
from rankprep.plans.preparation import LOGS, publish_ranking_data, sessions_by_day
from rankprep.plans.published import publish
from rankprep.plans.searches import kept_searches
from rankprep.plans.sinks import write_city, write_partitioned, write_table
from rankprep.runtime import build_session
from rankprep.sources.stays_csv import read_stays_csv
from rankprep.sources.tables import read_table
from rankprep.streaming import jobs as streams
from rankprep.streaming import sessions_stream
from rankprep.streaming.upserts import compact


def _scope(args) -> Scope:
    return Scope(args.city, args.first, args.last)


def _today(args) -> Scope:
    """The given days, or today: sessions are built daily."""
    today = today_in_india()
    return Scope(args.city, args.first or today, args.last or today)


def _whole_months(args) -> Scope:
    """The months that the given days touch, since a run replaces whole month partitions."""
    first, last = _scope(args).first_day, _scope(args).last_day
    next_month = (last.replace(day=1) + dt.timedelta(days=32)).replace(day=1) if last else None
    return Scope(args.city, first.replace(day=1) if first else None, next_month - dt.timedelta(days=1) if last else None)


def _days(scope: Scope, day: str) -> Column:
    """Whether a written day partition lies in the scope's days."""
    first, last = scope.first_day or dt.date.min, scope.last_day or dt.date.max
    return F.col(day).between(F.lit(first.isoformat()).cast("date"), F.lit(last.isoformat()).cast("date"))


def _months(scope: Scope) -> Column:
    return F.col("month").between(month_number(scope.first_day or dt.date.min), month_number(scope.last_day or dt.date.max))


def run_search_extract(spark: SparkSession, args) -> None:
    df = kept_searches(spark, args.tables, *SEARCH_COLUMNS[1:], scope=_scope(args))
    write_city(df, args.out, ["searchDay"], args.city, _days(_scope(args), "searchDay"))


def run_search_sessions(spark: SparkSession, args) -> None:
    log = read_table(spark, args.tables, "search_log")
    done = publish(spark, args.out, _today(args), lambda days: {"sessions": (sessions_by_day(log, days), "day")})
    print(f"published sessions of {done.first_day} to {done.last_day}")


def run_prepare(spark: SparkSession, args) -> None:
    done = publish_ranking_data(spark, args.out, args.search_log, args.detail_log, args.hotel_bookings, _scope(args))
    print(f"published ranking data of {done.first_day} to {done.last_day}")


def run_detail_extract(spark: SparkSession, args) -> None:
    df = extract_details(read_table(spark, args.tables, "detail_log"), _scope(args), keep_day=True)
    write_city(df, args.out, ["day"], args.city, _days(_scope(args), "day"))


def run_booking_extract(spark: SparkSession, args) -> None:
    scoped = scoped_bookings(read_table(spark, args.tables, "hotel_bookings"), EXTRACT_SOURCE, _whole_months(args))
    write_city(conform_booking_ids(scoped, keep_month=True).select(*BOOKING_COLUMNS, "month"),
               args.out, ["month"], args.city, _months(_whole_months(args)))


def run_booking_ledger(spark: SparkSession, args) -> None:
    scoped = scoped_bookings(read_table(spark, args.tables, "hotel_bookings"), PRICED_SOURCE, _whole_months(args))
    priced = price_bookings(scoped, read_table(spark, args.tables, "listed_hotels"))
    write_city(priced.select(*LEDGER_COLUMNS, "month"), args.out, ["month"], args.city, _months(_whole_months(args)))


def run_booking_quarantine(spark: SparkSession, args) -> None:
    clean, held = bookings.split_quarantine(bookings.distinct_bookings(spark, args.tables), args.load_date)
    write_partitioned(held, args.out, ["month"])
    if args.clean_out:
        write_partitioned(clean, args.clean_out, ["month"])


def run_search_quarantine(spark: SparkSession, args) -> None:
    accepted, rejected = search_stats.search_quarantine_split(
        filter_day_range(read_table(spark, args.tables, "search_log"), _scope(args)))
    write_partitioned(rejected.distinct(), args.out, ["day"])
    if args.clean_out:
        flat = search_rows(accepted, _scope(args)).distinct()
        write_partitioned(flat.select(*SEARCH_COLUMNS), args.clean_out, ["searchDay"])


def run_detail_log_quality(spark: SparkSession, args) -> None:
    write_partitioned(details.detail_log_quality(spark, args.tables), args.out, ["day"])


def run_stays_popularity(spark: SparkSession, args) -> None:
    stays = read_stays_csv(spark, args.stays_csv) if args.stays_csv else read_table(spark, args.tables, "confirmed_stays")
    write_table(popularity.score_stays(stays), args.out)


def run_recency_scores(spark: SparkSession, args) -> None:
    policies = tuple(args.policies.split(","))
    write_table(recency.hotel_recency_scores(spark, args.tables, args.as_of, policies), args.out)


def run_search_log_quality(spark: SparkSession, args) -> None:
    write_partitioned(search_stats.search_log_quality(spark, args.tables), args.out, ["day"])


def run_ranking_examples(spark: SparkSession, args) -> None:
    write_partitioned(examples.examples(spark, args.tables), args.out, ["day"])


def run_visitor_identities(spark: SparkSession, args) -> None:
    write_table(identities.visitor_identities(spark, args.tables), args.out)


def run_daily_sessions(spark: SparkSession, args) -> None:
    done = incremental.run_daily_sessions(spark, args.tables, args.out, args.progress, args.max_units)
    print(f"processed {len(done)} day partitions")


def run_monthly_ledger(spark: SparkSession, args) -> None:
    done = incremental.run_monthly_ledger(spark, args.tables, args.out, args.progress, args.max_units)
    print(f"processed {len(done)} month partitions")


def _stream_options(args) -> streams.StreamOptions:
    return streams.StreamOptions(max_files_per_trigger=args.max_files, processing_time=args.processing_time)


def run_stream_searches(spark: SparkSession, args) -> None:
    streams.start_search_extract(spark, args.tables, args.out, args.checkpoint, _stream_options(args)).awaitTermination()


def run_stream_details(spark: SparkSession, args) -> None:
    streams.start_detail_extract(spark, args.tables, args.out, args.checkpoint, _stream_options(args)).awaitTermination()


def run_stream_ledger(spark: SparkSession, args) -> None:
    streams.start_booking_ledger(spark, args.tables, args.out, args.checkpoint, _stream_options(args)).awaitTermination()


def run_stream_hourly(spark: SparkSession, args) -> None:
    streams.start_city_hourly_searches(spark, args.tables, args.out, args.staging, args.checkpoint,
                                       _stream_options(args)).awaitTermination()


def run_stream_sessions(spark: SparkSession, args) -> None:
    streams.start_search_sessions(spark, args.tables, args.out, args.checkpoint,
                                  _stream_options(args)).awaitTermination()


def run_compact_ledger(spark: SparkSession, args) -> None:
    upto = compact(spark, args.out, args.snapshots, ["bookingid"], LEDGER_COLUMNS)
    print(f"ledger snapshot covers batches up to {upto}")


def run_compact_hourly(spark: SparkSession, args) -> None:
    upto = compact(spark, args.out, args.snapshots, ["vcid", "window_start"], streams.HOURLY_COLUMNS)
    print(f"hourly snapshot covers batches up to {upto}")


def run_compact_sessions(spark: SparkSession, args) -> None:
    upto = sessions_stream.compact(spark, args.out)
    print(f"session snapshot covers batches up to {upto}")


JOBS = {
    "search-extract": run_search_extract,
    "search-sessions": run_search_sessions,
    "detail-extract": run_detail_extract,
    "prepare-ranking-data": run_prepare,
    "booking-extract": run_booking_extract,
    "booking-ledger": run_booking_ledger,
    "booking-quarantine": run_booking_quarantine,
    "stays-popularity": run_stays_popularity,
    "recency-scores": run_recency_scores,
    "search-log-quality": run_search_log_quality,
    "search-log-quarantine": run_search_quarantine,
    "detail-log-quality": run_detail_log_quality,
    "ranking-examples": run_ranking_examples,
    "visitor-identities": run_visitor_identities,
    "daily-sessions": run_daily_sessions,
    "monthly-ledger": run_monthly_ledger,
    "stream-searches": run_stream_searches,
    "stream-details": run_stream_details,
    "stream-ledger": run_stream_ledger,
    "stream-hourly-searches": run_stream_hourly,
    "stream-sessions": run_stream_sessions,
    "compact-ledger": run_compact_ledger,
    "compact-hourly-searches": run_compact_hourly,
    "compact-sessions": run_compact_sessions,
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="rankprep", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("--tables", help="folder holding the input tables, or catalog:<schema>")
    for name in LOGS:
        p.add_argument(f"--{name.replace('_', '-')}", default=name, help=f"catalog name of {name} for prepare-ranking-data")
    p.add_argument("--out", required=True, help="output table path")
    p.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    p.add_argument("--city", default=None)
    p.add_argument("--first", type=dt.date.fromisoformat, default=None)
    p.add_argument("--last", type=dt.date.fromisoformat, default=None)
    p.add_argument("--as-of", type=dt.date.fromisoformat, default=recency.AS_OF)
    p.add_argument("--policies", default="current,pld")
    p.add_argument("--load-date", type=dt.date.fromisoformat, default=bookings.LOAD_DATE)
    p.add_argument("--clean-out", default=None, help="where the quarantine jobs write the accepted rows")
    p.add_argument("--stays-csv", default=None, help="stays export CSV to score instead of the table")
    p.add_argument("--progress", default=None, help="progress log of the daily/monthly jobs")
    p.add_argument("--max-units", type=int, default=None, help="days or months per run")
    p.add_argument("--checkpoint", default=None, help="stream checkpoint folder")
    p.add_argument("--staging", default=None, help="staged searches of the hourly stream")
    p.add_argument("--max-files", type=int, default=None, help="input files per micro-batch")
    p.add_argument("--processing-time", default=None, help="run continuously with this trigger interval")
    p.add_argument("--snapshots", default=None, help="snapshot folder of an upsert table (compact jobs)")
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    if args.tables is None and args.job != "prepare-ranking-data":
        raise SystemExit("--tables is required")
    if args.job in ("daily-sessions", "monthly-ledger") and not args.progress:
        raise SystemExit("--progress is required for the daily and monthly jobs")
    if args.job.startswith("stream-") and not args.checkpoint:
        raise SystemExit("--checkpoint is required for streams")
    if args.job in ("compact-ledger", "compact-hourly-searches") and not args.snapshots:
        raise SystemExit("--snapshots is required for compaction")
    if args.job == "stream-hourly-searches" and not args.staging:
        raise SystemExit("--staging is required for this stream")
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    JOBS[args.job](spark, args)
