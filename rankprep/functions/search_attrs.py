"""Attributes derived from the nested search request and response.

The expressions avoid higher-order functions (``filter``, ``transform``, ``array_compact``),
which Spark evaluates outside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sort_order(params: Column, key: str = "s") -> Column:
    """First value of the first request parameter whose key is exactly ``key``.

    NULL when no parameter has that key, or when that parameter's value or value list is
    NULL or empty. Later parameters with the same key are ignored.
    """
    position = F.array_position(params["key"], F.lit(key)).cast("int")
    first = F.get(params, position - F.lit(1))
    return F.get(first["value"]["value"], 0)


def active_filters(filter_input: Column, fields: T.StructType) -> Column:
    """Names of the filter fields that are set, in schema order.

    A field is set unless it is NULL or an empty array; ``false``, ``0`` and ``''`` count as
    set. A NULL struct gives an empty list.
    """
    checks = []
    for field in fields.fields:
        value = filter_input[field.name]
        active = value.isNotNull()
        if isinstance(field.dataType, T.ArrayType):
            active = active & (F.size(value) > 0)
        checks.append((field.name, active))
    return names_where(checks)


def names_where(checks: list[tuple[str, Column]]) -> Column:
    """The names whose test holds (a NULL test does not), in the order given."""
    empty = F.array().cast("array<string>")
    parts = [F.when(F.coalesce(test, F.lit(False)), F.array(F.lit(name))).otherwise(empty) for name, test in checks]
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def algorithm(config_id: Column) -> Column:
    """Ranking algorithm: the text after the last ``_`` of the ranking config id.

    The whole id when it has no ``_``, ``''`` after a trailing ``_``, NULL for NULL.
    """
    return F.substring_index(config_id, "_", -1)
