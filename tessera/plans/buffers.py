"""Geodesic buffer layers around country centroids and institutions.

Each buffer is a 20-sided ring whose vertices lie 2 km from the centre on
the WGS84 ellipsoid (azimuths 90, 108, ..., 432 degrees), which is what
buffering in an azimuthal equidistant projection centred on the point and
projecting back gives. Rings that cross ±180 are cut there, one row per
part with the same attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.coords import is_complete
from tessera.functions.dateline import enclosed_pole, wrap_dateline
from tessera.functions.geodesy import with_destination
from tessera.functions.geometry import close_ring, set_crs
from tessera.functions.names import clean_column_names
from tessera.operators.relational import explode_polygons, filter_min, union_all
from tessera.operators.row_ids import assign_row_ids
from tessera.plans.centroids import centroid_catalog
from tessera.sources.tables import INSTITUTIONS, POLAR_STATIONS, POLAR_ZONES, read_table

BUFFER_RADIUS_M = 2000.0
BUFFER_SIDES = 20
MIN_LAND_AREA_KM2 = 10_000.0


def buffer_rings(df: DataFrame, lon: str, lat: str, attrs: list[str],
                 radius_m: float = BUFFER_RADIUS_M, sides: int = BUFFER_SIDES) -> DataFrame:
    """One row per buffer: the attributes and its closed ``ring``, not yet cut at ±180.

    Vertices are computed one row each in generated code, then gathered back
    into rings by a per-buffer key (a bounded group of ``sides`` rows).
    """
    step = 360.0 / sides
    centres = df.select(*attrs, F.col(lon).cast("double").alias("_lon"),
                        F.col(lat).cast("double").alias("_lat")).withColumn(
        "_bid", F.monotonically_increasing_id())
    vertices = centres.select("_bid", *attrs, "_lon", "_lat", F.explode(
        F.sequence(F.lit(0), F.lit(sides - 1))).alias("_k"))
    vertices = vertices.withColumn("_az", F.lit(90.0) + F.col("_k").cast("double") * step)
    vertices = with_destination(vertices, "_lon", "_lat", "_az", radius_m, "_x", "_y")
    rings = vertices.groupBy("_bid").agg(
        *[F.first(a, ignorenulls=False).alias(a) for a in attrs],
        F.array_sort(F.collect_list(F.struct("_k", "_x", "_y"))).alias("_v"))
    ring = F.transform("_v", lambda p: F.struct(p["_x"].alias("x"), p["_y"].alias("y")))
    return rings.select(*attrs, F.concat(ring, F.array(F.get(ring, 0))).alias("ring"))


def buffer_polygons(df: DataFrame, lon: str, lat: str, attrs: list[str],
                    radius_m: float = BUFFER_RADIUS_M, sides: int = BUFFER_SIDES) -> DataFrame:
    """One row per buffer polygon (cut at ±180): the attributes and ``geometry``."""
    rings = buffer_rings(df, lon, lat, attrs, radius_m, sides)
    return set_crs(explode_polygons(rings.withColumn("_parts", wrap_dateline(F.array("ring"))).drop("ring"), "_parts"))


def centroid_buffer_layer_from(catalog: DataFrame, min_area_km2: float = MIN_LAND_AREA_KM2,
                               radius_m: float = BUFFER_RADIUS_M) -> DataFrame:
    """Buffers around catalog centroids of countries with enough land area."""
    large = filter_min(catalog, "area_km2", min_area_km2)
    numbered = assign_row_ids(large, ["iso2", "centroid_source", "lon", "lat"], "ID")
    layer = buffer_polygons(numbered.withColumnRenamed("centroid_source", "source"),
                            "lon", "lat", ["ID", "iso2", "iso3", "source"], radius_m)
    return layer


def centroid_buffer_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buffers around the catalog centroids; the numbering step materialises the catalog."""
    return centroid_buffer_layer_from(centroid_catalog(spark, tables_dir, stage=False))


def institution_buffer_layer_from(institutions: DataFrame, radius_m: float = BUFFER_RADIUS_M) -> DataFrame:
    """Buffers around institutions with both coordinates; ID is the list order."""
    inst = clean_column_names(institutions).withColumn("ID", F.col("src_order").cast("long"))
    located = inst.where(is_complete("decimal_latitude", "decimal_longitude"))
    return buffer_polygons(located.withColumnRenamed("country", "iso3"),
                           "decimal_longitude", "decimal_latitude",
                           ["ID", "type", "iso3", "source"], radius_m)


def institution_buffer_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return institution_buffer_layer_from(read_table(spark, tables_dir, INSTITUTIONS))


def pole_buffer_layer_from(zones: DataFrame, stations: DataFrame, radius_m: float = BUFFER_RADIUS_M) -> DataFrame:
    """Polar survey zones and buffers around stations as simple polygons: kind, ID, pole and geometry.

    ``zones`` has a row for each vertex (zone_id, seq, lon, lat), ``stations`` one for each
    station (station_id, lon, lat). A ring that runs once around the globe encloses the pole
    named by ``pole`` and reaches up to it. There is a row for each connected part.
    """
    vertices = F.array_sort(F.array_distinct(F.collect_list(F.struct("seq", F.col("lon").alias("x"), F.col("lat").alias("y")))))
    rings = zones.groupBy(F.col("zone_id").cast("long").alias("ID")).agg(vertices.alias("vertices")).select(
        F.lit("zone").alias("kind"), "ID", close_ring(F.transform(
            "vertices", lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y")))).alias("ring"))
    located = stations.where(is_complete("lat", "lon")).select(
        F.lit("station").alias("kind"), F.col("station_id").cast("long").alias("ID"), "lon", "lat")
    areas = union_all(rings, buffer_rings(located, "lon", "lat", ["kind", "ID"], radius_m))
    return set_crs(areas.select("kind", "ID", enclosed_pole(F.col("ring")).alias("pole"),
                                F.explode(wrap_dateline(F.array("ring"))).alias("geometry")))


def pole_buffer_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The layer that polar records are geocoded with."""
    return pole_buffer_layer_from(read_table(spark, tables_dir, POLAR_ZONES), read_table(spark, tables_dir, POLAR_STATIONS))


def combined_buffer_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centroid and institution buffers in one layer, tagged by origin."""
    cols = ["layer", "ID", "iso2", "iso3", "type", "source", "geometry"]
    centroids = (centroid_buffer_layer(spark, tables_dir)
                 .withColumn("layer", F.lit("centroid")).withColumn("type", F.lit(None).cast("string")))
    institutions = (institution_buffer_layer(spark, tables_dir)
                    .withColumn("layer", F.lit("institution")).withColumn("iso2", F.lit(None).cast("string")))
    return union_all(centroids.select(*cols), institutions.select(*cols))


def clean_institution_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The institution list with lower snake-case column names, values unchanged."""
    return clean_column_names(read_table(spark, tables_dir, INSTITUTIONS))


CLEAN_COLUMN_NAMES_SQL = """
SELECT src_order, type, country, source, institutionName AS institution_name,
       cityName AS city_name, decimalLongitude AS decimal_longitude,
       decimalLatitude AS decimal_latitude
FROM institutions
"""
