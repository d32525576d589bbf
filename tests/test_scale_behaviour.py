"""How the jobs spread hot keys and bound what they broadcast."""

import datetime as dt

from pyspark.sql import functions as F

from rankprep.functions.id_lists import packed_ids, unpacked_ids
from rankprep.plans.bookings import BOOKING_LEDGER_SQL, booking_ledger
from tests.oracle import assert_same


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_is_the_same_when_the_listed_hotels_are_too_large_to_broadcast(spark, odd_tables):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        ledger = booking_ledger(spark, odd_tables)
        assert "BroadcastHashJoin" not in plan_of(ledger)
        assert_same(ledger, BOOKING_LEDGER_SQL, odd_tables)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10485760")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_plain_decimal_ids_are_shuffled_as_numbers_and_all_ids_come_back(spark):
    plain = [["310091371463666638", "-5"], [None, "7"], []]
    other = [["012"], ["a", "1"], [" 1"], ["9" * 20], ["+3"], ["-0"], ["1.0"], [""], None]
    lists = spark.createDataFrame(list(enumerate(plain + other)), "place int, ids array<string>").repartition(2)
    packed = lists.select("place", "ids", packed_ids(F.col("ids")).alias("packed"))
    rows = packed.select("*", unpacked_ids(F.col("packed")).alias("back")).orderBy("place").collect()
    assert [r.back for r in rows] == plain + other
    assert [r.packed.numbers is not None for r in rows] == [True] * len(plain) + [False] * len(other)
