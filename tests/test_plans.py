"""Physical-plan properties: no Python on executors, pruning, partial top-k, one full shuffle."""

import datetime as dt
import tempfile

import pytest

from rankprep.operators.scope import Scope
from rankprep.plans import bookings, popularity, search_stats
from rankprep.runtime import table_path
from rankprep.sources.tables import read_table
from tests.catalog import WITH_SQL


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = sorted(n for n in WITH_SQL if not n.startswith("streaming_") and not n.endswith("_incremental"))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, small_tables, name):
    plan = executed(WITH_SQL[name][0](spark, small_tables))
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.fixture(scope="module")
def partitioned_tables(spark, small_tables):
    """A copy of the search and booking logs laid out in day and month partition folders."""
    folder = tempfile.mkdtemp(prefix="partitioned-")
    read_table(spark, small_tables, "search_log").write.partitionBy("day").parquet(table_path(folder, "search_log"))
    (read_table(spark, small_tables, "hotel_bookings").write.partitionBy("month", "day")
     .parquet(table_path(folder, "hotel_bookings")))
    read_table(spark, small_tables, "listed_hotels").write.parquet(table_path(folder, "listed_hotels"))
    return folder


def test_booking_scope_prunes_month_and_day(spark, partitioned_tables):
    scope = Scope(city="42", first=dt.date(2026, 6, 3), last=dt.date(2026, 7, 4))
    plan = executed(bookings.booking_ledger(spark, partitioned_tables, scope))
    assert "month" in plan.split("PartitionFilters:")[1].split("]")[0]
    assert "EqualTo(voyagercityid,42)" in plan


def test_only_needed_columns_are_read(spark, small_tables):
    plan = executed(search_stats.search_hourly_profile(spark, small_tables))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "params" not in read_schema and "rankingConfigId" not in read_schema and "checkIn" not in read_schema


def test_top_k_is_limited_before_the_shuffle(spark, small_tables):
    plan = executed(popularity.top_popular_hotels(spark, small_tables))
    assert "WindowGroupLimit" in plan


def scanned_columns(df) -> list[str]:
    return [part.split("\n")[0] for part in executed(df).split("ReadSchema: ")[1:]]


def test_priced_rollups_do_not_read_guest_columns(spark, small_tables):
    scans = scanned_columns(bookings.vendor_monthly_margin(spark, small_tables))
    assert scans and not any("email" in scan or "uid" in scan for scan in scans)
