"""Scoped runs: a city and an inclusive day range, compared as the jobs define them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rankprep.operators.scope import Scope, filter_city, month_number
from rankprep.plans import bookings, details
from rankprep.sources.tables import read_table
from tests.oracle import assert_same


def busiest_city(spark, tables):
    row = (read_table(spark, tables, "detail_log").groupBy("detailsDataLog.cityId").count()
           .orderBy(F.desc("count")).first())
    return str(row[0])


def test_numeric_city_ids_compare_as_decimal_text(spark, odd_tables):
    log = read_table(spark, odd_tables, "detail_log")
    city = busiest_city(spark, odd_tables)
    for text in [city, "0" + city, city + " ", "abc", "99999999999999999999", "-" + city]:
        got = filter_city(log, "detailsDataLog.cityId", text).count()
        want = log.where(F.col("detailsDataLog.cityId").cast("string") == F.lit(text)).count()
        assert got == want, text


def test_scoped_details_and_bookings(spark, odd_tables):
    city = busiest_city(spark, odd_tables)
    scope = Scope(city, dt.date(2026, 6, 5), dt.date(2026, 6, 20))
    got = details.details(spark, odd_tables, scope)
    sql = details.DETAIL_EXTRACT_SQL.rstrip() + f" WHERE vcid = '{city}'"
    sql = sql.replace("FROM detail_log WHERE", "FROM detail_log WHERE day BETWEEN DATE '2026-06-05' AND "
                      "DATE '2026-06-20' AND", 1)
    assert assert_same(got, f"SELECT * FROM ({sql})", odd_tables) > 0

    booking_scope = Scope(None, dt.date(2024, 2, 10), dt.date(2024, 5, 3))
    ledger = bookings.booking_ledger(spark, odd_tables, booking_scope)
    months = (month_number(booking_scope.first_day), month_number(booking_scope.last_day))
    sql = bookings.BOOKING_LEDGER_SQL.replace(
        "FROM hotel_bookings WHERE tid IS NOT NULL",
        f"FROM hotel_bookings WHERE tid IS NOT NULL AND month BETWEEN {months[0]} AND {months[1]} "
        "AND day BETWEEN DATE '2024-02-10' AND DATE '2024-05-03'", 1)
    assert assert_same(ledger, sql, odd_tables) > 0
