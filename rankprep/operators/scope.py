"""Which rows a job reads: a city and an inclusive range of day partitions."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INDIA_OFFSET = dt.timezone(dt.timedelta(hours=5, minutes=30))


def today_in_india() -> dt.date:
    """Today's date at UTC+05:30, the default day of the daily jobs."""
    return dt.datetime.now(INDIA_OFFSET).date()


def _as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class Scope:
    """A city (text id, ``None`` for all) and first/last day (inclusive, ``None`` for open)."""

    city: str | None = None
    first: dt.date | str | None = None
    last: dt.date | str | None = None

    @property
    def first_day(self) -> dt.date | None:
        return _as_date(self.first)

    @property
    def last_day(self) -> dt.date | None:
        return _as_date(self.last)

    @classmethod
    def today(cls, city: str | None = None) -> "Scope":
        day = today_in_india()
        return cls(city, day, day)


ALL = Scope()


def month_number(day: dt.date) -> int:
    """``yyyyMM`` of a date, as stored in the bookings' month partition column."""
    return day.year * 100 + day.month


def filter_day_range(df: DataFrame, scope: Scope, day_col: str = "day") -> DataFrame:
    """Keep ``first <= day <= last``; bounds are literals so partitions are pruned."""
    if scope.first_day is not None:
        df = df.where(F.col(day_col) >= F.lit(scope.first_day))
    if scope.last_day is not None:
        df = df.where(F.col(day_col) <= F.lit(scope.last_day))
    return df


def filter_month_range(df: DataFrame, scope: Scope, month_col: str = "month") -> DataFrame:
    """Keep the ``yyyyMM`` month partitions that cover the day range."""
    if scope.first_day is not None:
        df = df.where(F.col(month_col) >= F.lit(month_number(scope.first_day)))
    if scope.last_day is not None:
        df = df.where(F.col(month_col) <= F.lit(month_number(scope.last_day)))
    return df


def city_matches(col: Column, col_type: T.DataType, city: str) -> Column:
    """``col`` written as decimal text equals ``city``.

    For a numeric column the text is turned into a number once, so the comparison stays a
    plain equality that the Parquet reader can use to skip row groups.
    """
    if isinstance(col_type, T.StringType):
        return col == F.lit(city)
    if isinstance(col_type, (T.LongType, T.IntegerType)):
        try:
            number = int(city)
        except ValueError:
            return F.lit(False)
        if str(number) != city or not -(2 ** 63) <= number < 2 ** 63:
            return F.lit(False)
        return col == F.lit(number).cast(col_type)
    return col.cast("string") == F.lit(city)


def filter_city(df: DataFrame, col_name: str, city: str | None) -> DataFrame:
    """Keep one city; ``None`` keeps all cities."""
    if city is None:
        return df
    field = df.select(col_name).schema.fields[0]
    return df.where(city_matches(F.col(col_name), field.dataType, city))


def filter_tracked(df: DataFrame, col_name: str) -> DataFrame:
    """Drop rows without a tracking id; an empty tracking id stays."""
    return df.where(F.col(col_name).isNotNull())


def filter_has_results(df: DataFrame, col_name: str) -> DataFrame:
    """Drop searches whose ranked list is NULL or empty."""
    return df.where(F.coalesce(F.size(F.col(col_name)) > 0, F.lit(False)))
