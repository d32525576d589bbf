"""The command line writes partitioned tables; re-running a range replaces its output."""

import tempfile

from pyspark.sql import functions as F

from rankprep.cli import main
from rankprep.plans.bookings import BOOKING_LEDGER_SQL, booking_ledger
from rankprep.sources.tables import read_table
from tests.oracle import assert_same


def test_booking_quarantine_splits_every_booking_once(spark, odd_tables):
    base = tempfile.mkdtemp(prefix="cli-")
    main(["booking-quarantine", "--tables", odd_tables, "--out", f"{base}/held", "--clean-out", f"{base}/clean"])
    held = spark.read.parquet(f"{base}/held").select("bookingid")
    clean = spark.read.parquet(f"{base}/clean").select("bookingid")
    ids = read_table(spark, odd_tables, "hotel_bookings").select("bookingid").distinct()
    assert held.count() + clean.count() == ids.count()
    assert held.union(clean).distinct().count() == ids.count()
    assert clean.where(F.col("bookingid").isNull()).count() == 0


def test_search_quarantine_and_accepted_extract_cover_every_search(spark, odd_tables):
    base = tempfile.mkdtemp(prefix="cli-")
    main(["search-log-quarantine", "--tables", odd_tables, "--out", f"{base}/held", "--clean-out", f"{base}/flat",
          "--first", "2026-06-01", "--last", "2026-07-01"])
    held = spark.read.parquet(f"{base}/held").select("search_id")
    flat = spark.read.parquet(f"{base}/flat").select("search_id")
    ids = read_table(spark, odd_tables, "search_log").select("search_id").distinct()
    assert held.count() + flat.count() == ids.count()
    assert held.union(flat).distinct().count() == ids.count()


def test_a_single_day_does_not_cut_its_month(spark, odd_tables):
    out = tempfile.mkdtemp(prefix="cli-") + "/ledger"
    main(["booking-ledger", "--tables", odd_tables, "--out", out])
    everything = spark.read.parquet(out).count()
    main(["booking-ledger", "--tables", odd_tables, "--out", out, "--first", "2026-06-15", "--last", "2026-06-15"])
    assert spark.read.parquet(out).count() == everything


def test_a_day_gets_few_files(spark, odd_tables):
    out = tempfile.mkdtemp(prefix="cli-") + "/extract"
    main(["search-extract", "--tables", odd_tables, "--out", out])
    files = spark.read.parquet(out).select("searchDay", F.input_file_name().alias("file")).distinct()
    assert files.groupBy("searchDay").count().agg(F.max("count")).first()[0] == 1


def test_catalog_tables_give_the_same_rows(spark, odd_tables):
    for name in ("hotel_bookings", "listed_hotels"):
        read_table(spark, odd_tables, name).createOrReplaceTempView(name)
    assert_same(booking_ledger(spark, "catalog:"), BOOKING_LEDGER_SQL, odd_tables)
