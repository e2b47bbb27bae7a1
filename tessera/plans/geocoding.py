"""Geocoding occurrence coordinates against the hexagon layers.

Every job here starts from the occurrence table and a layer built by Spark
from the vertex table. Jobs that only need counts per cell never join the
matches back to individual records: they pre-aggregate the records per
coordinate (and per extra key) first, geocode the coordinates, and sum. A hot
coordinate shared by millions of records is then a single row before the
first shuffle, and the spatial join runs once per distinct coordinate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.coords import LAT, LON, is_complete, point_hash
from tessera.operators.join_back import join_back, weights_per_coordinate
from tessera.operators.spatial_join import spatial_join
from tessera.operators.staging import checkpoint
from tessera.plans.grid import hex_grid_layer_from
from tessera.sources.tables import GRID_VERTICES, OCCURRENCE, read_table

THETA_LG_CELLS = 12        # sketches are exact up to 4,096 distinct values
THETA_LG_POINTS = 16       # and up to 65,536 for the point-set estimate


def _occ(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, OCCURRENCE)


def _hex(spark: SparkSession, tables_dir: str, res: int) -> DataFrame:
    return hex_grid_layer_from(read_table(spark, tables_dir, GRID_VERTICES), res)


def distinct_coordinates_of(occurrences: DataFrame) -> DataFrame:
    """Distinct complete (latitude, longitude) pairs; nothing is rounded."""
    return occurrences.where(is_complete()).select(LAT, LON).distinct()


def distinct_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The point set every geocoding run uses."""
    return distinct_coordinates_of(_occ(spark, tables_dir))


def geocode_points(points: DataFrame, layer: DataFrame, id_col: str = "id") -> DataFrame:
    """(id, latitude, longitude) for each polygon covering each point."""
    return spatial_join(points, layer.select(id_col, "geometry")).select(id_col, LAT, LON)


def placed_records(records: DataFrame, vertices: DataFrame, res: int = 5) -> DataFrame:
    """``records`` with the ``id`` of each hexagon cell that covers their coordinate; others are dropped.

    Polygons are tested against distinct coordinates only.
    """
    return records.join(geocode_points(distinct_coordinates_of(records), hex_grid_layer_from(vertices, res)), on=[LAT, LON])


def spatial_join_hex(spark: SparkSession, tables_dir: str, res: int = 5) -> DataFrame:
    """Distinct coordinates matched to every hexagon polygon covering them."""
    return geocode_points(distinct_coordinates(spark, tables_dir), _hex(spark, tables_dir, res))


def spatial_join_hex_res6(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial_join_hex(spark, tables_dir, res=6)


def join_back_hex(spark: SparkSession, tables_dir: str, res: int = 5) -> DataFrame:
    """Hexagon matches with the ids of the records at each exact coordinate."""
    matches = checkpoint(spatial_join_hex(spark, tables_dir, res))
    return join_back(matches, _occ(spark, tables_dir)).select("id", LAT, LON, "gbifid")


def _cell_totals(spark: SparkSession, tables_dir: str, keys: list[str], res: int = 5) -> DataFrame:
    """Records per coordinate and keys, once for each cell that covers the coordinate.

    Polygons are tested against distinct coordinates only, however many
    values of the keys a coordinate has.
    """
    weights = weights_per_coordinate(_occ(spark, tables_dir), keys)
    if not keys:
        return spatial_join(weights, _hex(spark, tables_dir, res).select("id", "geometry"))
    return weights.join(spatial_join_hex(spark, tables_dir, res), on=[LAT, LON])


def occurrences_per_cell(spark: SparkSession, tables_dir: str, res: int = 5) -> DataFrame:
    """Records per cell; a record on an edge shared by two cells counts in both."""
    placed = _cell_totals(spark, tables_dir, [], res)
    return placed.groupBy("id").agg(F.sum("n").alias("n_occurrences"))


def occurrences_per_cell_res6(spark: SparkSession, tables_dir: str) -> DataFrame:
    return occurrences_per_cell(spark, tables_dir, res=6)


def occurrences_per_cell_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per cell and stated year (a null year is its own group)."""
    placed = _cell_totals(spark, tables_dir, ["year"])
    return placed.groupBy("id", "year").agg(F.sum("n").alias("n_occurrences"))


def species_richness_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct non-null species per cell."""
    placed = _cell_totals(spark, tables_dir, ["specieskey"])
    return placed.groupBy("id").agg(F.sum("n").alias("n_occurrences"),
                                    F.countDistinct("specieskey").alias("n_species"))


def approx_species_richness_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per cell and a theta-sketch estimate of distinct species.

    The sketch keeps exact hashes up to 4,096 species per cell (so small
    counts are exact) and has a relative standard error near 1.6% above.
    Only one fixed-size sketch per cell and task crosses the shuffle.
    """
    placed = _cell_totals(spark, tables_dir, ["specieskey"])
    sketch = F.theta_sketch_agg(F.col("specieskey"), THETA_LG_CELLS)
    return placed.groupBy("id").agg(
        F.sum("n").alias("n_occurrences"),
        F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long").alias("n_species_est"))


def top_datasets_per_cell(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` datasets with most records in each cell (ties by key, byte order)."""
    placed = _cell_totals(spark, tables_dir, ["datasetkey"])
    per = placed.groupBy("id", "datasetkey").agg(F.sum("n").alias("n_occurrences"))
    w = Window.partitionBy("id").orderBy(F.col("n_occurrences").desc(), F.col("datasetkey").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("id", "rank", "datasetkey", "n_occurrences")


def multi_match_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates covered by two or more cells: points on shared edges and corners."""
    m = spatial_join_hex(spark, tables_dir)
    return (m.groupBy(LAT, LON).agg(F.countDistinct("id").alias("n_cells"))
            .where(F.col("n_cells") >= 2))


def unmatched_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct coordinates that no hexagon polygon covers."""
    points = distinct_coordinates(spark, tables_dir)
    matched = geocode_points(points, _hex(spark, tables_dir, 5)).select(LAT, LON)
    return points.join(matched, on=[LAT, LON], how="left_anti")


def cells_without_occurrences(spark: SparkSession, tables_dir: str, res: int = 5) -> DataFrame:
    """Cell ids of the layer that hold no record at all."""
    vertices = read_table(spark, tables_dir, GRID_VERTICES)
    ids = vertices.where((F.col("res") == res) & (F.col("centroid") == 0)).select("id").distinct()
    used = spatial_join_hex(spark, tables_dir, res).select("id").distinct()
    return ids.join(used, on="id", how="left_anti")


def count_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of (coordinate, polygon) pairs of the res-5 geocoding run."""
    return spatial_join_hex(spark, tables_dir).agg(F.count(F.lit(1)).alias("n_matches"))


def preview_matches(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` matches ordered by id, latitude, longitude."""
    order = [F.col("id"), F.col(LAT), F.col(LON)]
    top = spatial_join_hex(spark, tables_dir).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "id", LAT, LON)


def hot_coordinates(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` coordinates shared by most records: the join-back's skewed keys."""
    counts = (_occ(spark, tables_dir).where(is_complete())
              .groupBy(LAT, LON).agg(F.count(F.lit(1)).alias("n_occurrences")))
    order = [F.col("n_occurrences").desc(), F.col(LAT).asc(), F.col(LON).asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      LAT, LON, "n_occurrences")


def approx_distinct_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact complete-record count and a sketch estimate of distinct pairs."""
    occ = _occ(spark, tables_dir).where(is_complete())
    sketch = F.theta_sketch_agg(point_hash(), THETA_LG_POINTS)
    return occ.agg(F.count(F.lit(1)).alias("n_rows"),
                   F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long").alias("n_points_est"))


def spatial_extent_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record count, distinct pairs and bounding box of the complete coordinates."""
    per_point = (_occ(spark, tables_dir).where(is_complete())
                 .groupBy(LAT, LON).agg(F.count(F.lit(1)).alias("n")))
    return per_point.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
                         F.count(F.lit(1)).alias("n_points"),
                         F.min(LON).alias("min_lon"), F.max(LON).alias("max_lon"),
                         F.min(LAT).alias("min_lat"), F.max(LAT).alias("max_lat"))


def dataset_spatial_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: complete records and their bounding box."""
    occ = _occ(spark, tables_dir).where(is_complete())
    return occ.groupBy("datasetkey").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(LON).alias("min_lon"), F.max(LON).alias("max_lon"),
        F.min(LAT).alias("min_lat"), F.max(LAT).alias("max_lat"))


# --- reference SQL (DuckDB) for the queries whose result SQL states exactly ---

_COMPLETE = ("decimallatitude IS NOT NULL AND decimallongitude IS NOT NULL "
             "AND NOT isnan(decimallatitude) AND NOT isnan(decimallongitude)")

DISTINCT_COORDINATES_SQL = f"""
SELECT DISTINCT decimallatitude, decimallongitude
FROM occurrence WHERE {_COMPLETE}
"""

HOT_COORDINATES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_occurrences DESC, decimallatitude, decimallongitude) AS INTEGER) AS rank,
       decimallatitude, decimallongitude, n_occurrences
FROM (SELECT decimallatitude, decimallongitude, count(*) AS n_occurrences
      FROM occurrence WHERE {_COMPLETE} GROUP BY decimallatitude, decimallongitude) AS c
ORDER BY n_occurrences DESC, decimallatitude, decimallongitude
LIMIT 100
"""

SPATIAL_EXTENT_POINTS_SQL = f"""
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows, count(*) AS n_points,
       min(decimallongitude) AS min_lon, max(decimallongitude) AS max_lon,
       min(decimallatitude) AS min_lat, max(decimallatitude) AS max_lat
FROM (SELECT decimallatitude, decimallongitude, count(*) AS n
      FROM occurrence WHERE {_COMPLETE} GROUP BY decimallatitude, decimallongitude) AS p
"""

DATASET_SPATIAL_EXTENT_SQL = f"""
SELECT datasetkey, count(*) AS n_rows,
       min(decimallongitude) AS min_lon, max(decimallongitude) AS max_lon,
       min(decimallatitude) AS min_lat, max(decimallatitude) AS max_lat
FROM occurrence WHERE {_COMPLETE}
GROUP BY datasetkey
"""
