"""Who is who: one person behind the tracking ids, user ids and e-mail addresses of all three logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankprep.operators.components import connected_components
from rankprep.runtime import written
from rankprep.sources.tables import read_table

# Each log's columns for tracking id, user id and e-mail address.
SOURCES = {
    "search_log": ("inputData.trackingId", "inputData.userId", "inputData.email"),
    "detail_log": ("detailsDataLog.trackingID", "detailsDataLog.userId", "detailsDataLog.email"),
    "hotel_bookings": ("tid", "uid", "email"),
}


def _identifier(kind: str, value: Column) -> Column:
    return F.when(F.trim(value) != "", F.concat(F.lit(f"{kind}:"), value))


def linked_identities(rows: DataFrame) -> DataFrame:
    """Each identifier with its ``person``, the smallest identifier it is connected to, and that person's ``identifiers``.

    ``rows`` has the text columns ``tracking``, ``user`` and ``email``. What stands in one row belongs to one person, and
    so does all that any chain of rows connects. Tracking and user ids are kept as they are, e-mail addresses
    compared in lower case without outer spaces. NULL, empty and blank values are no identifiers.
    """
    named = F.array(_identifier("tracking", F.col("tracking")), _identifier("user", F.col("user")), _identifier("email", F.lower(F.trim("email"))))
    together = written(rows.select(F.array_compact(named).alias("ids")).where(F.size("ids") > 0).distinct(), "identifiers")
    # Linking the first identifier of a row to the others is enough to connect them all.
    links = together.select(F.col("ids")[0].alias("a"), F.explode(F.slice("ids", 2, 2)).alias("b"))
    groups = connected_components(links)
    alone = together.select(F.explode("ids").alias("node")).distinct().join(groups.hint("merge"), "node", "left_anti")
    people = written(groups.unionByName(alone.withColumn("component", F.col("node"))), "people")
    sizes = people.groupBy("component").agg(F.count(F.lit(1)).alias("identifiers"))
    return people.join(sizes.hint("merge"), "component").select(F.col("node").alias("identifier"), F.col("component").alias("person"), "identifiers")


def visitor_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The identifiers of all searches, views and bookings, untracked ones included, grouped into persons."""
    parts = [read_table(spark, tables_dir, name).select(*[F.col(c).cast("string").alias(kind) for kind, c in zip(("tracking", "user", "email"), columns)])
             for name, columns in SOURCES.items()]
    return linked_identities(parts[0].unionByName(parts[1]).unionByName(parts[2]))


VISITOR_IDENTITIES_SQL = """
WITH RECURSIVE logged AS (
  SELECT inputData.trackingId AS t, inputData.userId AS u, inputData.email AS e FROM search_log
  UNION SELECT detailsDataLog.trackingID, detailsDataLog.userId, detailsDataLog.email FROM detail_log
  UNION SELECT tid, uid, email FROM hotel_bookings),
named AS (SELECT DISTINCT list_filter([CASE WHEN trim(t) <> '' THEN 'tracking:' || t END, CASE WHEN trim(u) <> '' THEN 'user:' || u END,
                                       CASE WHEN trim(e) <> '' THEN 'email:' || lower(trim(e)) END], lambda i: i IS NOT NULL) AS ids FROM logged),
links AS (SELECT DISTINCT a, b FROM (SELECT ids[1] AS a, unnest(ids) AS b FROM named) UNION SELECT DISTINCT b, a FROM (SELECT ids[1] AS a, unnest(ids) AS b FROM named)),
reached AS (SELECT a AS node, a AS least FROM links UNION SELECT b, least FROM reached JOIN links ON a = node WHERE least < b),
people AS (SELECT node, min(least) AS person FROM reached GROUP BY node)
SELECT node AS identifier, person, count(*) OVER (PARTITION BY person) AS identifiers FROM people
"""
