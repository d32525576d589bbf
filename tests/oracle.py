"""Compare a Spark result with a DuckDB query over the same parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankprep.functions.timecols import wall_clock

TABLES = ["search_log", "detail_log", "hotel_bookings", "confirmed_stays", "listed_hotels"]


def tables_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value, places: int = 6):
    """A hashable, engine-neutral form of a value: rows and structs become tuples."""
    if value is None:
        return None
    if isinstance(value, Row):
        return tuple(canon(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(canon(v, places) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v, places) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        value = float(value)
        if math.isnan(value):
            return "nan"
        rounded = round(value, places)
        return 0.0 if rounded == 0 else rounded
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def multiset(rows, places: int = 6) -> Counter:
    return Counter(canon(r, places) for r in rows)


def assert_same(spark_df: DataFrame, sql: str, tables: str, places: int = 6) -> int:
    """Assert equal column names and equal rows; returns the row count."""
    con = duck(tables)
    rel = con.sql(sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in rel.columns], (spark_df.columns, rel.columns)
    # Instants come back from Spark as naive local times of this process; compare them as UTC.
    utc = [wall_clock(F.col(f.name), "+00:00").alias(f.name) if isinstance(f.dataType, T.TimestampType)
           else F.col(f.name) for f in spark_df.schema.fields]
    got = multiset(spark_df.select(*utc).collect(), places)
    want = multiset(rel.fetchall(), places)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"spark-only rows: {extra}\nexpected-only rows: {missing}")
    return sum(want.values())
