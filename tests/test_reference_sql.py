"""Every job equals its DuckDB reference SQL on the odd tables (nulls, copies, repeated keys)
and on the smallest scale."""

import pytest

from tests.catalog import WITH_SQL
from tests.oracle import assert_same


@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_matches_reference_on_odd_tables(spark, odd_tables, name):
    job, sql = WITH_SQL[name]
    assert_same(job(spark, odd_tables), sql, odd_tables)


@pytest.mark.parametrize("name", [ "booking_ledger", "stays_popularity",
                                  "hotel_impressions", "hotel_recency_scores", "search_sessions_incremental"])
def test_matches_reference_on_small_tables(spark, small_tables, name):
    job, sql = WITH_SQL[name]
    assert assert_same(job(spark, small_tables), sql, small_tables) > 0
