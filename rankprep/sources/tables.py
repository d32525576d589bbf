"""Declared schemas of the input tables and their batch and stream readers.

Every reader takes the folder that holds the tables; a table named ``t`` lives at
``<folder>/t.parquet`` (a file, or a folder of part files partitioned by day or month). In place of a
folder, ``catalog:<schema>`` names a schema of the session's catalog that holds the tables, and
``catalog:`` alone its current schema and temporary views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rankprep.runtime import stream_glob, table_path

PARAM = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StructType([T.StructField("value", T.ArrayType(T.StringType()))])),
])

FILTER_INPUT = T.StructType([
    T.StructField("stars", T.ArrayType(T.IntegerType())),
    T.StructField("maxPrice", T.IntegerType()),
    T.StructField("freeCancel", T.BooleanType()),
])

SEARCH_LOG = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("eventTime", T.TimestampType()),
    T.StructField("currentTime", T.LongType()),
    T.StructField("vcid_key", T.StringType()),
    T.StructField("pid", T.IntegerType()),
    T.StructField("inputData", T.StructType([
        T.StructField("trackingId", T.StringType()),
        T.StructField("flavour", T.StringType()),
        T.StructField("checkIn", T.StringType()),
        T.StructField("checkOut", T.StringType()),
        T.StructField("pax", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("params", T.ArrayType(PARAM)),
        T.StructField("filterInput", FILTER_INPUT),
    ])),
    T.StructField("outputData", T.StructType([
        T.StructField("rankingConfigId", T.StringType()),
        T.StructField("rankList", T.StructType([T.StructField("ranks", T.ArrayType(T.StringType()))])),
    ])),
])

DETAIL_LOG = T.StructType([
    T.StructField("view_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("eventTime", T.TimestampType()),
    T.StructField("detailsDataLog", T.StructType([
        T.StructField("cityId", T.LongType()),
        T.StructField("hotelId", T.LongType()),
        T.StructField("trackingID", T.StringType()),
        T.StructField("flavour", T.StringType()),
        T.StructField("checkIn", T.StringType()),
        T.StructField("checkOut", T.StringType()),
        T.StructField("pax", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("email", T.StringType()),
    ])),
])

HOTEL_BOOKINGS = T.StructType([
    T.StructField("bookingid", T.LongType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.DateType()),
    T.StructField("bookingdate", T.TimestampType()),
    T.StructField("voyagercityid", T.LongType()),
    T.StructField("voyagerhotelid", T.LongType()),
    T.StructField("flavour", T.StringType()),
    T.StructField("checkin", T.DateType()),
    T.StructField("checkout", T.DateType()),
    T.StructField("rooms", T.IntegerType()),
    T.StructField("adults", T.IntegerType()),
    T.StructField("children", T.IntegerType()),
    T.StructField("uid", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("tid", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("paymode", T.IntegerType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("hotel_country", T.StringType()),
    T.StructField("is_akb", T.IntegerType()),
    T.StructField("room_nights", T.IntegerType()),
    T.StructField("grand_total", T.DoubleType()),
    T.StructField("netamt", T.DoubleType()),
    T.StructField("bookingcharges", T.DoubleType()),
    T.StructField("vendor_amount", T.DoubleType()),
    T.StructField("totaltaxcharges", T.DoubleType()),
    T.StructField("totaltaxcharges_pah", T.DoubleType()),
])

CONFIRMED_STAYS = T.StructType([
    T.StructField("voyagercityid", T.StringType()),
    T.StructField("hotel", T.StringType()),
    T.StructField("confirmedbookings", T.LongType()),
])

LISTED_HOTELS = T.StructType([
    T.StructField("hotel_prefix", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("listed_on", T.DateType()),
])

CATALOG = "catalog:"

SCHEMAS = {
    "search_log": SEARCH_LOG,
    "detail_log": DETAIL_LOG,
    "hotel_bookings": HOTEL_BOOKINGS,
    "confirmed_stays": CONFIRMED_STAYS,
    "listed_hotels": LISTED_HOTELS,
}


def _catalog_name(tables_dir: str, name: str) -> str | None:
    """The catalog name of a table, or ``None`` when the tables lie in a folder."""
    if not tables_dir.startswith(CATALOG):
        return None
    return ".".join(filter(None, [tables_dir[len(CATALOG):], name]))


def read_named(spark: SparkSession, catalog_name: str, name: str) -> DataFrame:
    """An input table that the catalog knows under a name of its own."""
    return spark.table(catalog_name).select(*SCHEMAS[name].names)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema (no schema inference)."""
    known = _catalog_name(tables_dir, name)
    if known:
        return read_named(spark, known, name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream read of one input table: new files under the table are picked up as they land."""
    known = _catalog_name(tables_dir, name)
    reader = spark.readStream if known else spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if known:
        return reader.table(known).select(*SCHEMAS[name].names)
    return reader.parquet(stream_glob(table_path(tables_dir, name)))
