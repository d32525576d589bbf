"""Flat extracts of the search, detail-view and booking logs.

Each extract scopes the log (day range first, so day partitions are pruned), keeps tracked
rows, derives its attributes with built-in expressions and gives all sources the same id
names and text type. Re-delivered log rows repeat their id with all other columns equal, so
dropping repeated whole rows keeps one row per id. Spark plans that as a hash aggregate over
the row with a map-side combine; deduplicating on the id alone would carry every text and
array column through ``first()``, which needs a sort-based aggregate on both sides of the
shuffle. Roll-ups select the columns they need before dropping copies, so only those are
read and hashed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankprep.functions.search_attrs import active_filters, algorithm, sort_order
from rankprep.functions.timecols import wall_clock
from rankprep.operators.scope import (
    ALL, Scope, filter_city, filter_day_range, filter_has_results, filter_month_range,
    filter_tracked)
from rankprep.sources.tables import FILTER_INPUT

# The search context: a session belongs to one value of these columns (NULL equals NULL).
CONTEXT = ["vcid", "flavour", "checkIn", "checkOut", "pax", "userId", "email", "trackingId",
           "sort", "filters", "filterInput", "algo"]

SEARCH_COLUMNS = ["search_id", "searchDay", "searchTime", "currentSearchTime", *CONTEXT[:8],
                  "sort", "filters", "filterInput", "algo", "pid", "ranks"]

LOCAL_OFFSET = "+05:30"


def scoped_searches(search_log: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Search-log rows in scope that the session job accepts: tracked and with results."""
    df = filter_day_range(search_log, scope)
    df = filter_city(df, "vcid_key", scope.city)
    df = filter_tracked(df, "inputData.trackingId")
    return filter_has_results(df, "outputData.rankList.ranks")


def search_rows(search_log: DataFrame, scope: Scope = ALL, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Flat search rows (one per log row, copies included) with sort, filters and algorithm."""
    inp = F.col("inputData")
    return scoped_searches(search_log, scope).select(
        F.col("search_id"),
        F.col("day").alias("searchDay"),
        wall_clock(F.col("eventTime"), offset).alias("searchTime"),
        F.col("currentTime").alias("currentSearchTime"),
        F.col("vcid_key").alias("vcid"),
        inp["flavour"].alias("flavour"),
        inp["checkIn"].alias("checkIn"),
        inp["checkOut"].alias("checkOut"),
        inp["pax"].alias("pax"),
        inp["userId"].alias("userId"),
        inp["email"].alias("email"),
        inp["trackingId"].alias("trackingId"),
        sort_order(inp["params"]).alias("sort"),
        active_filters(inp["filterInput"], FILTER_INPUT).alias("filters"),
        inp["filterInput"].alias("filterInput"),
        algorithm(F.col("outputData.rankingConfigId")).alias("algo"),
        F.col("pid"),
        F.col("outputData.rankList.ranks").alias("ranks"),
    )


def extract_searches(search_log: DataFrame, scope: Scope = ALL, offset: str = LOCAL_OFFSET) -> DataFrame:
    """The flat searches table: one row per kept ``search_id``.

    Rows are shuffled by id before copies are dropped. Otherwise each task that reads the log would first hold all
    its wide rows in memory to look for copies, and a small file unfolds to very many rows.
    """
    return search_rows(search_log, scope, offset).repartition("search_id").distinct()


DETAIL_COLUMNS = ["view_id", "detailTime", "vcid", "flavour", "checkIn", "checkOut", "pax",
                  "userId", "email", "trackingId", "vhid"]


def detail_rows(detail_log: DataFrame, scope: Scope = ALL, offset: str = LOCAL_OFFSET,
                keep_day: bool = False) -> DataFrame:
    """Flat detail views in scope (copies included), ids as decimal text; ``day`` kept on request."""
    df = filter_day_range(detail_log, scope)
    df = filter_city(df, "detailsDataLog.cityId", scope.city)
    df = filter_tracked(df, "detailsDataLog.trackingID")
    d = F.col("detailsDataLog")
    return df.select(
        F.col("view_id"),
        wall_clock(F.col("eventTime"), offset).alias("detailTime"),
        d["cityId"].cast("string").alias("vcid"),
        d["flavour"].alias("flavour"),
        d["checkIn"].alias("checkIn"),
        d["checkOut"].alias("checkOut"),
        d["pax"].alias("pax"),
        d["userId"].alias("userId"),
        d["email"].alias("email"),
        d["trackingID"].alias("trackingId"),
        d["hotelId"].cast("string").alias("vhid"),
        *([F.col("day")] if keep_day else []),
    )


def extract_details(detail_log: DataFrame, scope: Scope = ALL, offset: str = LOCAL_OFFSET,
                    keep_day: bool = False) -> DataFrame:
    """The flat details table: one row per ``view_id``."""
    return detail_rows(detail_log, scope, offset, keep_day).distinct()


BOOKING_COLUMNS = ["bookingid", "bookingTime", "vcid", "vhid", "flavour", "checkin", "checkout",
                   "rooms", "adults", "children", "userId", "email", "trackingId", "status", "paymode"]


# Columns that the ledger rules and the roll-ups of priced bookings use.
PRICED_SOURCE = ["bookingid", "month", "day", "voyagercityid", "voyagerhotelid", "status", "paymode", "vendor",
                 "hotel_country", "is_akb", "room_nights", "grand_total", "netamt", "bookingcharges", "vendor_amount",
                 "totaltaxcharges", "totaltaxcharges_pah"]
EXTRACT_SOURCE = ["bookingid", "month", "bookingdate", "voyagercityid", "voyagerhotelid", "flavour", "checkin", "checkout",
                  "rooms", "adults", "children", "uid", "email", "tid", "status", "paymode"]


def scoped_bookings(bookings: DataFrame, columns: list[str], scope: Scope = ALL) -> DataFrame:
    """Tracked bookings in scope, one per ``bookingid``, with the given columns (``bookingid`` among them).

    Copies repeat every column, so they are dropped as repeated rows of the needed columns alone. Both the month and the day bounds are applied, so month partitions are pruned too.
    """
    df = filter_month_range(bookings, scope)
    df = filter_day_range(df, scope)
    df = filter_city(df, "voyagercityid", scope.city)
    df = filter_tracked(df, "tid")
    return df.select(*columns).distinct()


def conform_booking_ids(bookings: DataFrame, keep_month: bool = False) -> DataFrame:
    """Booking columns under the names and types the other extracts use; ``month`` kept on request."""
    return bookings.select(
        F.col("bookingid"),
        F.col("bookingdate").alias("bookingTime"),
        F.col("voyagercityid").cast("string").alias("vcid"),
        F.col("voyagerhotelid").cast("string").alias("vhid"),
        "flavour", "checkin", "checkout", "rooms", "adults", "children",
        F.col("uid").alias("userId"),
        "email",
        F.col("tid").alias("trackingId"),
        "status", "paymode",
        *([F.col("month")] if keep_month else []),
    )


def extract_bookings(bookings: DataFrame, scope: Scope = ALL) -> DataFrame:
    """The bookings extract: tracked bookings, no status filter and no time-zone shift."""
    return conform_booking_ids(scoped_bookings(bookings, EXTRACT_SOURCE, scope))
