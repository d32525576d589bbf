"""Reader for the confirmed-stays export, a headed CSV file (or folder of CSV part files).

City and hotel ids are 18-19 digit numbers that must never pass through a floating-point
type, so the schema is declared: ids as text, the count as a 64-bit integer. The header is
checked against the schema, so a file missing a column fails instead of shifting columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankprep.sources.tables import CONFIRMED_STAYS


def read_stays_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the stays export: empty fields become NULL, malformed rows fail the read."""
    return (spark.read.schema(CONFIRMED_STAYS)
            .option("header", "true")
            .option("enforceSchema", "false")
            .option("mode", "FAILFAST")
            .csv(path))
