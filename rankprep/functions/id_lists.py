"""Lists of text ids in a form that takes less room in a shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def packed_ids(ids: Column) -> Column:
    """A list of text ids as numbers, if writing those as text gives the same list again, else as it is."""
    numbers = ids.try_cast("array<bigint>")
    same = F.coalesce(numbers.cast("array<string>") == ids, F.lit(False))
    return F.struct(F.when(same, numbers).alias("numbers"), F.when(~same, ids).alias("texts"))


def unpacked_ids(packed: Column) -> Column:
    """The list of text ids given to ``packed_ids``."""
    return F.coalesce(packed["numbers"].cast("array<string>"), packed["texts"])
