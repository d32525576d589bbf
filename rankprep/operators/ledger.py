"""The booking ledger: revenue columns added to every tracked booking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankprep.functions import ledger_rules as R

LEDGER_COLUMNS = ["bookingid", "vcid", "vhid", "vendor", "status", "paymode", "supply_margin",
                  "final_amt", "final_net_amt", "confirmed_bookings", "cancelled_bookings", "gmv", "margin"]

PREFIX_DIGITS = 15


def mark_listed(bookings: DataFrame, listed_prefixes: DataFrame, rates: R.RateCard = R.DEFAULT_RATES) -> DataFrame:
    """Add ``_listed``: the preferred-list vendor's booking is at a hotel whose id prefix is listed.

    Spark broadcasts the list when its measured size allows. Only that vendor's rows can match; the others
    get one of many keys that no prefix equals, so a shuffle join spreads them.
    """
    prefixes = listed_prefixes.select(F.col("hotel_prefix").alias("_prefix")).distinct()
    key = F.when(F.col("vendor") == F.lit(rates.listed_vendor),
                 F.substring(F.col("voyagerhotelid").cast("string"), 1, PREFIX_DIGITS))
    key = F.coalesce(key, F.concat(F.lit("unlisted "), F.pmod(F.xxhash64("bookingid"), F.lit(10_000)).cast("string")))
    keyed = bookings.withColumn("_key", key)
    return (keyed.join(prefixes, keyed["_key"] == prefixes["_prefix"], "left")
            .withColumn("_listed", F.col("_prefix").isNotNull())
            .drop("_key", "_prefix"))


def price_bookings(bookings: DataFrame, listed_prefixes: DataFrame, rates: R.RateCard = R.DEFAULT_RATES) -> DataFrame:
    """Add the ledger columns to booking-table rows (all original columns kept)."""
    c = F.col
    df = mark_listed(bookings, listed_prefixes, rates)
    df = (df
          .withColumn("supply_margin", R.supply_margin(c("vendor"), c("paymode"), c("grand_total"), c("netamt"),
                                                       c("bookingcharges"), c("totaltaxcharges_pah"), rates))
          .withColumn("final_amt", R.final_amount(c("paymode"), c("netamt"), c("totaltaxcharges_pah"), rates))
          .withColumn("final_net_amt", R.final_net_amount(c("vendor"), c("_listed"), c("vendor_amount"),
                                                          c("totaltaxcharges"), c("bookingcharges"), c("final_amt"), rates))
          .withColumn("confirmed_bookings", R.confirmed_nights(c("status"), c("room_nights"), rates))
          .withColumn("cancelled_bookings", R.cancelled_nights(c("status"), c("room_nights"), rates))
          .withColumn("gmv", R.gmv(c("confirmed_bookings"), c("hotel_country"), c("vendor_amount"),
                                   c("bookingcharges"), c("grand_total"), rates))
          .withColumn("margin", R.margin(c("confirmed_bookings"), c("hotel_country"), c("is_akb"), c("vendor_amount"),
                                         c("final_net_amt"), c("supply_margin"), rates)))
    return (df.withColumn("vcid", c("voyagercityid").cast("string"))
            .withColumn("vhid", c("voyagerhotelid").cast("string"))
            .drop("_listed"))
