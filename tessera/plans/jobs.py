"""The batch geocoder and the jobs around its saved files.

``geocode`` is the job as submitted to a cluster: it reads an occurrence
table and a shapefile layer, matches the distinct complete coordinates to
every covering polygon, and saves the matches as headerless TSV (polygon
WKT, the layer's attributes, point WKT, latitude, longitude). Run it with

    spark-submit --py-files tessera.zip tessera/plans/jobs.py LAYER_PATH OUTPUT_PATH OCCURRENCE_TABLE

or ``python -m tessera.plans.jobs ...``. The other functions build a layer
from the input tables with Spark, save it, run the geocoder on it and read
its output back.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.coords import LAT, LON
from tessera.functions.geometry import point_wkt, polygon_wkt, set_crs
from tessera.operators.join_back import join_back
from tessera.operators.spatial_join import spatial_join
from tessera.operators.staging import checkpoint
from tessera.plans.buffers import centroid_buffer_layer, institution_buffer_layer, pole_buffer_layer
from tessera.plans.geocoding import distinct_coordinates_of, spatial_join_hex
from tessera.plans.grid import hex_grid_layer
from tessera.session import build_session, fresh_dir
from tessera.sources.shapefile import read_shapefile, write_shapefile
from tessera.sources.tables import OCCURRENCE, read_table, scan_occurrences
from tessera.sources.tsv import read_geocoded_tsv, write_geocoded_tsv

PREVIEW_ROWS = 20


def match_file_schema(layer: DataFrame, geometry: str = "geometry") -> T.StructType:
    """Schema of the TSV the geocoder writes for ``layer``, in file order."""
    attrs = [f for f in layer.schema.fields if f.name != geometry]
    return T.StructType([T.StructField("polygon_wkt", T.StringType()), *attrs,
                         T.StructField("point_wkt", T.StringType()),
                         T.StructField("latitude", T.DoubleType()),
                         T.StructField("longitude", T.DoubleType())])


def geocode(spark: SparkSession, layer_path: str, output_path: str, occurrence_table: str,
            report: bool = True) -> DataFrame:
    """Geocode distinct occurrence coordinates against a saved layer and save TSV.

    Returns the saved matches read back with explicit types. The match count
    is taken while writing (``observe``) and printed with a preview.
    """
    from pyspark.sql import Observation
    occ = scan_occurrences(spark, occurrence_table)
    points = distinct_coordinates_of(occ)
    layer = read_shapefile(spark, layer_path)
    attrs = [c for c in layer.columns if c != "geometry"]
    matches = spatial_join(points, layer, keep_geometry=True)
    out = matches.select(polygon_wkt("geometry").alias("polygon_wkt"), *attrs,
                         point_wkt(LON, LAT).alias("point_wkt"),
                         F.col(LAT).alias("latitude"), F.col(LON).alias("longitude"))
    obs = Observation("geocode")
    write_geocoded_tsv(out.observe(obs, F.count(F.lit(1)).alias("n_matches")), output_path)
    saved = read_geocoded_tsv(spark, output_path, match_file_schema(layer))
    if report:
        print(f"matches: {obs.get.get('n_matches', 0)}")
        saved.orderBy(*attrs, "latitude", "longitude").show(PREVIEW_ROWS, truncate=60)
    return saved


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) != 3:
        print("usage: jobs LAYER_PATH OUTPUT_PATH OCCURRENCE_TABLE", file=sys.stderr)
        return 2
    spark = build_session(app_name="tessera-geocode")
    geocode(spark, *args)
    return 0


# --- jobs that build a layer from the tables and run the geocoder on it ---------

def _register_occurrences(spark: SparkSession, tables_dir: str, name: str = OCCURRENCE) -> str:
    read_table(spark, tables_dir, OCCURRENCE).createOrReplaceTempView(name)
    return name


def save_layer(layer: DataFrame, name: str) -> str:
    """Save a layer as a shapefile folder never used before; return its path."""
    path = fresh_dir(layer.sparkSession, name)
    write_shapefile(layer, path)
    return path


def saved(layer: DataFrame, name: str) -> DataFrame:
    """Save a layer as shapefiles and return its rows."""
    layer = set_crs(checkpoint(layer, name))
    save_layer(layer, f"{name}_shapefile")
    return layer


def saved_hex_grid_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The res-5 hexagon layer, saved for the geocoder."""
    return saved(hex_grid_layer(spark, tables_dir), "hex_grid_layer")


def saved_centroid_buffer_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buffers around country centroids, saved for the geocoder."""
    return saved(centroid_buffer_layer(spark, tables_dir), "centroid_buffer_layer")


def saved_institution_buffer_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buffers around institutions, saved for the geocoder."""
    return saved(institution_buffer_layer(spark, tables_dir), "institution_buffer_layer")


def saved_pole_buffer_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polar survey zones and buffers around stations, saved for the geocoder."""
    return saved(pole_buffer_layer(spark, tables_dir), "pole_buffer_layer")


def geocode_hex_layer_job(spark: SparkSession, tables_dir: str, res: int = 5) -> DataFrame:
    """The geocoder run on the saved res-5 hexagon layer (attribute ``id``)."""
    layer_path = save_layer(hex_grid_layer(spark, tables_dir, res), f"hex{res}_layer")
    table = _register_occurrences(spark, tables_dir)
    return geocode(spark, layer_path, fresh_dir(spark, f"hex{res}_matches"), table)


def occurrences_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved centroid-buffer matches joined back to records, counted per source.

    The joined rows (iso2, iso3, source, lat, lon, gbifid) are persisted for
    reuse by further counts.
    """
    layer_path = save_layer(centroid_buffer_layer(spark, tables_dir), "centroid_layer")
    table = _register_occurrences(spark, tables_dir)
    out = fresh_dir(spark, "centroid_matches")
    saved = geocode(spark, layer_path, out, table, report=False)
    matches = saved.select("iso2", "iso3", "source", F.col("latitude").alias("lat"),
                           F.col("longitude").alias("lon"))
    joined = join_back(matches, read_table(spark, tables_dir, OCCURRENCE),
                       match_lat="lat", match_lon="lon").persist()
    return joined.groupBy("source").agg(F.count(F.lit(1)).alias("count"))


def geocoded_tsv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hexagon matches written as headerless TSV and read back by position."""
    path = fresh_dir(spark, "hex5_tsv")
    write_geocoded_tsv(spatial_join_hex(spark, tables_dir), path)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField(LAT, T.DoubleType()),
                           T.StructField(LON, T.DoubleType())])
    return read_geocoded_tsv(spark, path, schema)


def write_hex_shapefile(spark: SparkSession, tables_dir: str, res: int = 5) -> DataFrame:
    """Save the hexagon layer as shapefile sets; return one row per file set written."""
    path = save_layer(hex_grid_layer(spark, tables_dir, res), f"hex{res}_layer")
    layer = read_shapefile(spark, path)
    return (layer.withColumn("file", F.regexp_extract(F.input_file_name(), r"([^/]*)$", 1))
            .groupBy("file").agg(F.count(F.lit(1)).alias("n_polygons"),
                           F.countDistinct("id").alias("n_cells"))
            .withColumn("path", F.lit(path)))


def read_hex_shapefile(spark: SparkSession, tables_dir: str, res: int = 5) -> DataFrame:
    """The saved hexagon layer loaded back in parallel: (id, geometry)."""
    path = save_layer(hex_grid_layer(spark, tables_dir, res), f"hex{res}_layer")
    return read_shapefile(spark, path).select("id", "geometry")


def subset_layer_from(layer_path: str, spark: SparkSession, column: str, value,
                      output_path: str) -> DataFrame:
    """Features of a saved layer whose ``column`` equals ``value``, saved as simple polygons."""
    layer = read_shapefile(spark, layer_path)
    subset = layer.where(F.col(column) == F.lit(value))
    write_shapefile(subset, output_path)
    return read_shapefile(spark, output_path)


def subset_hex_layer(spark: SparkSession, tables_dir: str, value: int = 1) -> DataFrame:
    """Cell ``value`` of the saved res-5 layer (both parts for a cut cell)."""
    path = save_layer(hex_grid_layer(spark, tables_dir, 5), "hex5_layer")
    out = fresh_dir(spark, "hex5_subset")
    return subset_layer_from(path, spark, "id", value, out).select("id", "geometry")


if __name__ == "__main__":
    sys.exit(main())
