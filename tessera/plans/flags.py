"""Geocoding against the buffer layers: records near centroids and institutions.

Records within 2 km of a country centroid often carry coordinates assigned
at country level; records near a zoo, herbarium or museum are often captive
or stored material. The point set is geocoded once against the buffers; the
matches are checkpointed, so the planner knows their size in bytes. When they
are small (the usual case: few coordinates lie inside buffers) it broadcasts
them to the records, so the large occurrence table streams through a map-side join without a
shuffle and without skew on shared coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.coords import LAT, LON, is_complete
from tessera.operators.join_back import complete_records, join_back, weights_per_coordinate
from tessera.operators.spatial_join import spatial_join
from tessera.operators.staging import checkpoint
from tessera.plans.buffers import centroid_buffer_layer, institution_buffer_layer
from tessera.plans.geocoding import distinct_coordinates
from tessera.plans.grid import hex_grid_layer_from
from tessera.session import fresh_dir
from tessera.sources.tables import GRID_VERTICES, OCCURRENCE, read_table

CENTROID_ATTRS = ["ID", "iso2", "iso3", "source"]
INSTITUTION_ATTRS = ["ID", "type", "iso3", "source"]


def _occ(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, OCCURRENCE)


def spatial_join_centroid_buffers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct coordinates inside (or on) a 2 km country-centroid buffer."""
    layer = centroid_buffer_layer(spark, tables_dir)
    m = spatial_join(distinct_coordinates(spark, tables_dir), layer)
    return m.select(*CENTROID_ATTRS, LAT, LON)


def spatial_join_institution_buffers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct coordinates inside (or on) a 2 km institution buffer."""
    layer = institution_buffer_layer(spark, tables_dir)
    m = spatial_join(distinct_coordinates(spark, tables_dir), layer)
    return m.select(*INSTITUTION_ATTRS, LAT, LON)


def _records_in(matches: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Inner join of matches to complete records on exact coordinates."""
    occ = complete_records(occurrences).select("gbifid", "datasetkey", LAT, LON)
    return occ.join(matches, on=[LAT, LON], how="inner")


def centroid_join_back_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroid-buffer matches with the ids of the records at each coordinate."""
    m = checkpoint(spatial_join_centroid_buffers(spark, tables_dir))
    rows = join_back(m.select("iso2", "iso3", "source", F.col(LAT).alias("lat"), F.col(LON).alias("lon")),
                     _occ(spark, tables_dir), match_lat="lat", match_lon="lon")
    return rows.select("iso2", "iso3", "source", "lat", "lon", "gbifid")


def institution_join_back_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Institution-buffer matches with the ids of the records at each coordinate."""
    m = checkpoint(spatial_join_institution_buffers(spark, tables_dir))
    rows = join_back(m.select("ID", "type", "iso3", "source", F.col(LAT).alias("lat"),
                              F.col(LON).alias("lon")),
                     _occ(spark, tables_dir), match_lat="lat", match_lon="lon")
    return rows.select("ID", "type", "iso3", "source", "lat", "lon", "gbifid")


def centroid_flagged_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records within 2 km of a country centroid: buffer count and sorted iso3 codes."""
    m = checkpoint(spatial_join_centroid_buffers(spark, tables_dir))
    rows = _records_in(m, _occ(spark, tables_dir))
    return rows.groupBy("gbifid").agg(F.count(F.lit(1)).alias("n_buffers"),
                                      F.array_sort(F.collect_set("iso3")).alias("iso3s"))


def institution_flagged_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records within 2 km of an institution: buffer count and sorted types."""
    m = checkpoint(spatial_join_institution_buffers(spark, tables_dir))
    rows = _records_in(m, _occ(spark, tables_dir))
    return rows.groupBy("gbifid").agg(F.count(F.lit(1)).alias("n_buffers"),
                                      F.array_sort(F.collect_set("type")).alias("types"))


def flag_rates_by_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: records, records with coordinates, and records flagged by each layer.

    Only records with coordinates are joined, and summed up per coordinate
    before, so neither missing nor popular coordinates gather in one task.
    """
    centroid = spatial_join_centroid_buffers(spark, tables_dir).select(LAT, LON, F.lit(1).alias("c"), F.lit(0).alias("i"))
    institution = spatial_join_institution_buffers(spark, tables_dir).select(
        LAT, LON, F.lit(0).alias("c"), F.lit(1).alias("i"))
    points = checkpoint(centroid.union(institution).groupBy(LAT, LON).agg(F.max("c").alias("c"), F.max("i").alias("i")))
    occ = _occ(spark, tables_dir)
    flagged = (weights_per_coordinate(occ, ["datasetkey"]).join(points, on=[LAT, LON])
               .groupBy(F.col("datasetkey").alias("of"))
               .agg(F.sum(F.col("n") * F.col("c")).alias("n_centroid"), F.sum(F.col("n") * F.col("i")).alias("n_institution")))
    totals = occ.groupBy("datasetkey").agg(F.count(F.lit(1)).alias("n_rows"),
                                           F.count_if(is_complete()).alias("n_with_coordinates"))
    return totals.join(flagged, F.col("datasetkey").eqNullSafe(F.col("of")), "left").select(
        "datasetkey", "n_rows", "n_with_coordinates", F.coalesce("n_centroid", F.lit(0)).alias("n_centroid"),
        F.coalesce("n_institution", F.lit(0)).alias("n_institution"))


def _counts_by(matches: DataFrame, occurrences: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the left join of matches to records, counted by ``keys``.

    Records are pre-aggregated per coordinate, so the join never sees more
    than one row per coordinate; a match without records counts once.
    """
    weights = weights_per_coordinate(occurrences)
    joined = matches.join(weights, on=[LAT, LON], how="left")
    return joined.groupBy(*keys).agg(F.sum(F.coalesce(F.col("n"), F.lit(1))).alias("count"))


def occurrences_by_centroid_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined rows inside centroid buffers per (iso3, source)."""
    m = spatial_join_centroid_buffers(spark, tables_dir)
    return _counts_by(m, _occ(spark, tables_dir), ["iso3", "source"])


def occurrences_by_institution_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined rows inside institution buffers per institution type."""
    m = spatial_join_institution_buffers(spark, tables_dir)
    return _counts_by(m, _occ(spark, tables_dir), ["type"])


def all_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four layers as one polygon table: (layer, polygon_id, geometry)."""
    vertices = read_table(spark, tables_dir, GRID_VERTICES)
    parts = [
        hex_grid_layer_from(vertices, 5).select(F.lit("hex5").alias("layer"), F.col("id").alias("polygon_id"), "geometry"),
        hex_grid_layer_from(vertices, 6).select(F.lit("hex6").alias("layer"), F.col("id").alias("polygon_id"), "geometry"),
        centroid_buffer_layer(spark, tables_dir).select(F.lit("centroid").alias("layer"), F.col("ID").alias("polygon_id"), "geometry"),
        institution_buffer_layer(spark, tables_dir).select(F.lit("institution").alias("layer"), F.col("ID").alias("polygon_id"), "geometry"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def geocode_all_layers(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Geocode the point set against all four layers in one spatial join.

    Each point is tested once per cell size in use; matches are written
    partitioned by layer, replacing earlier output, and read back.
    """
    m = spatial_join(distinct_coordinates(spark, tables_dir), all_layers(spark, tables_dir))
    target = output or fresh_dir(spark, "geocode_all_layers")
    m.select("layer", "polygon_id", LAT, LON).write.mode("overwrite").partitionBy("layer").parquet(target)
    back = spark.read.parquet(target)
    return back.select("layer", F.col("polygon_id").cast("long"), LAT, LON)


def country_mismatch_near_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records within 2 km of a country centroid of a country other than the one they state.

    A record whose coordinates sit on another country's centroid usually
    had its coordinates filled in from a country name; a record stating no
    country is not compared. Columns: gbifid, countrycode and the sorted
    iso2 codes of the centroid buffers it lies in.
    """
    m = checkpoint(spatial_join_centroid_buffers(spark, tables_dir))
    occ = complete_records(_occ(spark, tables_dir)).select("gbifid", "countrycode", LAT, LON)
    rows = occ.join(m, on=[LAT, LON], how="inner")
    per = rows.groupBy("gbifid", "countrycode").agg(F.array_sort(F.collect_set("iso2")).alias("centroid_iso2s"))
    return per.where(F.col("countrycode").isNotNull()
                     & ~F.array_contains(F.col("centroid_iso2s"), F.col("countrycode")))
