"""Merging the occurrence change feed into the snapshot.

The feed holds upserts and deletes in arrival order, with exact
redeliveries and late, stale versions. A record's versions are its snapshot
row (counted as arriving before every change) and its distinct feed rows;
the winner has the greatest ``lastinterpreted``, then the latest arrival,
and a delete beats an upsert on a full tie.

The feed is reduced to one winning change per record before it meets the
snapshot in one outer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.staging import replace_table, stage_table
from tessera.sources.tables import OCCURRENCE, OCCURRENCE_DELTA, read_table

SNAPSHOT_ARRIVAL = -(1 << 62)    # arrival key of snapshot rows: before every change
PAYLOAD = ["datasetkey", "specieskey", "countrycode", "decimallatitude", "decimallongitude",
           "eventdate", "lastinterpreted"]
OCCURRENCE_COLUMNS = ["gbifid", "datasetkey", "occurrenceid", "basisofrecord", "specieskey",
                      "countrycode", "decimallatitude", "decimallongitude",
                      "coordinateuncertaintyinmeters", "eventdate", "year", "issue", "locality",
                      "lastinterpreted"]


def dedupe_feed(delta: DataFrame) -> DataFrame:
    """Distinct feed rows, every column compared (nulls equal to nulls)."""
    return delta.distinct()


def dedupe_delta_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_feed(read_table(spark, tables_dir, OCCURRENCE_DELTA))


def _arrival(c: str = "ingested_at"):
    return F.unix_micros(F.col(c))


def stale_rows(occurrences: DataFrame, delta: DataFrame) -> DataFrame:
    """Feed rows older than a version of the same record that arrived earlier."""
    feed = dedupe_feed(delta)
    touched = occurrences.join(feed.select("gbifid").distinct(), "gbifid", "left_semi")
    snap = touched.select("gbifid", F.lit(None).cast("string").alias("op"), "lastinterpreted",
                          F.lit(None).cast("timestamp").alias("ingested_at"),
                          F.lit(SNAPSHOT_ARRIVAL).alias("_arr"), F.lit(False).alias("_feed"))
    changes = feed.select("gbifid", "op", "lastinterpreted", "ingested_at",
                          _arrival().alias("_arr"), F.lit(True).alias("_feed"))
    w = (Window.partitionBy("gbifid").orderBy("_arr")
         .rangeBetween(Window.unboundedPreceding, -1))
    versions = snap.unionByName(changes).withColumn("newer_lastinterpreted", F.max("lastinterpreted").over(w))
    return (versions.where(F.col("_feed") & (F.col("lastinterpreted") < F.col("newer_lastinterpreted")))
            .select("gbifid", "op", "lastinterpreted", "ingested_at", "newer_lastinterpreted"))


def stale_delta_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stale_rows(read_table(spark, tables_dir, OCCURRENCE), read_table(spark, tables_dir, OCCURRENCE_DELTA))


def latest_changes(delta: DataFrame) -> DataFrame:
    """The winning change of every record the feed touches, as one struct per id."""
    version = F.struct("lastinterpreted", _arrival().alias("arrival"), (F.col("op") == "delete").alias("deleted"),
                       *[F.col(c) for c in PAYLOAD if c != "lastinterpreted"])
    return delta.select("gbifid", version.alias("_change")).groupBy("gbifid").agg(F.max("_change").alias("_change"))


def merge_feed(occurrences: DataFrame, delta: DataFrame) -> DataFrame:
    """The snapshot with the feed applied: one row per live record.

    The snapshot counts as arriving before every change, so a change wins
    unless the snapshot's version is newer. One outer join reads each table once.
    """
    change = F.col("_change")
    wins = change.isNotNull() & (F.col("lastinterpreted").isNull() | (change["lastinterpreted"] >= F.col("lastinterpreted")))
    merged = occurrences.join(latest_changes(delta), "gbifid", "full_outer").withColumn("_wins", wins)
    return merged.where(~(F.col("_wins") & change["deleted"])).select(*[
        F.when(F.col("_wins"), change[c]).otherwise(F.col(c)).alias(c) if c in PAYLOAD else F.col(c)
        for c in OCCURRENCE_COLUMNS])


def upsert_occurrences(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Merge the feed into the snapshot, save the merged table and read it back.

    ``output`` may be the snapshot itself: the merged table is written in full
    beside it before it takes its place, and the old version is kept.
    """
    merged = merge_feed(read_table(spark, tables_dir, OCCURRENCE),
                        read_table(spark, tables_dir, OCCURRENCE_DELTA))
    return replace_table(merged, output) if output else stage_table(merged, name="occurrence_merged")


# --- reference SQL (DuckDB) ---

DEDUPE_DELTA_FEED_SQL = "SELECT DISTINCT * FROM occurrence_delta"

STALE_DELTA_ROWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM occurrence_delta),
v AS (
  SELECT gbifid, lastinterpreted, ingested_at, FALSE AS snapshot FROM d
  UNION ALL
  SELECT gbifid, lastinterpreted, NULL, TRUE FROM occurrence
  WHERE gbifid IN (SELECT gbifid FROM d)),
s AS (
  SELECT d.gbifid, d.op, d.lastinterpreted, d.ingested_at,
         (SELECT max(v.lastinterpreted) FROM v
          WHERE v.gbifid = d.gbifid AND (v.snapshot OR v.ingested_at < d.ingested_at)) AS newer_lastinterpreted
  FROM d)
SELECT * FROM s WHERE lastinterpreted < newer_lastinterpreted
"""
