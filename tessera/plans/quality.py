"""Record-level coordinate quality: problem categories, quarantine, republished copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.coords import LAT, LON, coordinate_category, is_complete, positive_zero
from tessera.session import fresh_dir
from tessera.sources.tables import OCCURRENCE, read_table

QUARANTINE = ("missing", "nan", "out_of_range")


def coordinate_validity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per coordinate problem; the counts sum to the table's size."""
    occ = read_table(spark, tables_dir, OCCURRENCE)
    return occ.groupBy(coordinate_category().alias("category")).agg(F.count(F.lit(1)).alias("n_rows"))


def split_by_coordinates(occurrences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean records unchanged, quarantined records with their reason)."""
    tagged = occurrences.withColumn("_cat", coordinate_category())
    clean = tagged.where(~F.col("_cat").isin(*QUARANTINE)).drop("_cat")
    bad = tagged.where(F.col("_cat").isin(*QUARANTINE)).select(
        "gbifid", "datasetkey", LAT, LON, F.col("_cat").alias("reason"))
    return clean, bad


def quarantine_invalid_coordinates(spark: SparkSession, tables_dir: str,
                                   output: str | None = None) -> DataFrame:
    """Write the geocodable table and the quarantine (replacing both); return the quarantine."""
    clean, bad = split_by_coordinates(read_table(spark, tables_dir, OCCURRENCE))
    base = output or fresh_dir(spark, "quarantine_invalid_coordinates")
    clean.write.mode("overwrite").parquet(f"{base}/clean")
    bad.write.mode("overwrite").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def duplicate_clusters(occ: DataFrame) -> DataFrame:
    """Records republished under other ids: same species, coordinates and event date.

    Groups are aggregated first (partial aggregation absorbs a huge group),
    then only members of groups of two or more are joined back.
    """
    keys = ["specieskey", "eventdate", "_lat", "_lon"]
    cand = (occ.where(F.col("specieskey").isNotNull() & F.col("eventdate").isNotNull() & is_complete())
            .select("gbifid", "datasetkey", "specieskey", "eventdate",
                    positive_zero(LAT).alias("_lat"), positive_zero(LON).alias("_lon")))
    groups = (cand.groupBy(*keys)
              .agg(F.min("gbifid").alias("cluster_id"), F.count(F.lit(1)).alias("n_records"),
                   F.countDistinct("datasetkey").alias("n_datasets"))
              .where(F.col("n_records") >= 2))
    members = cand.join(groups, on=keys, how="inner")
    return members.select("gbifid", "cluster_id", "n_records", "n_datasets")


def duplicate_occurrence_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Republished records of the occurrence table, with the size of their cluster."""
    return duplicate_clusters(read_table(spark, tables_dir, OCCURRENCE))


# --- reference SQL (DuckDB) ---

COORDINATE_VALIDITY_SUMMARY_SQL = """
SELECT category, count(*) AS n_rows FROM (
  SELECT CASE
    WHEN decimallatitude IS NULL OR decimallongitude IS NULL THEN 'missing'
    WHEN isnan(decimallatitude) OR isnan(decimallongitude) THEN 'nan'
    WHEN abs(decimallatitude) > 90 OR abs(decimallongitude) > 180 THEN 'out_of_range'
    WHEN decimallatitude = 0 AND decimallongitude = 0 THEN 'zero'
    ELSE 'valid' END AS category
  FROM occurrence) AS t
GROUP BY category
"""

DUPLICATE_OCCURRENCE_CLUSTERS_SQL = """
WITH c AS (
  SELECT gbifid, datasetkey, specieskey, eventdate, decimallatitude AS lat, decimallongitude AS lon
  FROM occurrence
  WHERE specieskey IS NOT NULL AND eventdate IS NOT NULL
    AND decimallatitude IS NOT NULL AND decimallongitude IS NOT NULL
    AND NOT isnan(decimallatitude) AND NOT isnan(decimallongitude)),
g AS (
  SELECT specieskey, eventdate, lat, lon, min(gbifid) AS cluster_id, count(*) AS n_records,
         count(DISTINCT datasetkey) AS n_datasets
  FROM c GROUP BY specieskey, eventdate, lat, lon HAVING count(*) >= 2)
SELECT c.gbifid, g.cluster_id, g.n_records, g.n_datasets
FROM c JOIN g ON c.specieskey = g.specieskey AND c.eventdate = g.eventdate
             AND c.lat = g.lat AND c.lon = g.lon
"""


def decimal_places(c: str) -> "F.Column":
    """Decimal places of a double's shortest round-tripping decimal text.

    Trailing zeros do not count (``180.0`` has none) and an exponent shifts
    the count (``1.5E-4`` has five).
    """
    text = F.col(c).cast("string")
    fraction = F.regexp_replace(F.regexp_extract(text, r"^-?[0-9]+\.?([0-9]*)", 1), "0+$", "")
    exponent = F.coalesce(F.regexp_extract(text, r"[eE]([-+]?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    return F.greatest(F.length(fraction) - exponent, F.lit(0)).cast("int")


def coordinate_precision_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with both coordinates present per number of decimal places.

    The precision of a record is the larger of its latitude's and
    longitude's decimal places; many records at 0-2 places point to coarse,
    often country- or grid-level, georeferencing. Non-finite values are
    excluded.
    """
    occ = read_table(spark, tables_dir, OCCURRENCE).where(
        is_complete() & (F.abs(F.col(LAT)) < float("inf")) & (F.abs(F.col(LON)) < float("inf")))
    places = F.greatest(decimal_places(LAT), decimal_places(LON)).alias("decimals")
    return occ.groupBy(places).agg(F.count(F.lit(1)).alias("n_rows"))
