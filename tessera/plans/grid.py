"""Hexagon grid layers built from vertex tables.

The vertex table has one row per vertex: cell ``id``, resolution ``res``,
``centroid`` (1 for the cell-centre row), ring position ``seq`` and the
vertex ``lon``/``lat``. Rings are assembled with one ``groupBy`` per cell
(bounded: a cell has a handful of vertices), ordered by ``seq`` rather than
by row order, and cut at the dateline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dateline import crosses_dateline, wrap_dateline
from tessera.functions.geometry import close_ring, polygon_area, set_crs
from tessera.sources.tables import GRID_VERTICES, read_table


def grid_rings(vertices: DataFrame, res: int | None = None, close: bool = True) -> DataFrame:
    """One ring per (res, id) from the non-centre vertex rows, in ``seq`` order.

    Exact copies of a vertex row are removed; the ring is closed unless
    ``close`` is False, in which case it is exactly the stored vertices.
    """
    v = vertices.where(F.col("centroid") == 0)
    if res is not None:
        v = v.where(F.col("res") == res)
    ordered = F.array_sort(F.array_distinct(F.collect_list(
        F.struct("seq", F.col("lon").alias("x"), F.col("lat").alias("y")))))
    rings = v.groupBy("res", "id").agg(ordered.alias("_v"))
    ring = F.transform("_v", lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y")))
    return rings.select("res", "id", (close_ring(ring) if close else ring).alias("ring"))


def grid_parts(vertices: DataFrame, res: int | None = None) -> DataFrame:
    """Cells as simple polygons cut at ±180: (res, id, part, geometry)."""
    rings = grid_rings(vertices, res)
    parts = rings.select("res", "id", F.posexplode(wrap_dateline(F.array("ring"))).alias("part", "geometry"))
    return parts.withColumn("part", F.col("part").cast("int"))


def hex_grid_layer_from(vertices: DataFrame, res: int = 5) -> DataFrame:
    """One row per simple polygon of resolution ``res``: (id, geometry), WGS84."""
    return set_crs(grid_parts(vertices, res).select("id", "geometry"))


def hex_grid_layer(spark: SparkSession, tables_dir: str, res: int = 5) -> DataFrame:
    """The hexagon layer of one resolution, cut at the dateline."""
    return hex_grid_layer_from(read_table(spark, tables_dir, GRID_VERTICES), res)


def hex_grid_layer_res6(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hex_grid_layer(spark, tables_dir, res=6)


def cell_grid_layer_from(vertices: DataFrame, res: int = 6, ids: list[int] | None = None) -> DataFrame:
    """Chosen cells as polygons exactly as stored, with no dateline cut."""
    ids = [246] if ids is None else ids
    chosen = vertices.where(F.col("id").isin([int(i) for i in ids]))
    rings = grid_rings(chosen, res, close=False)
    return set_crs(rings.select("id", F.array("ring").alias("geometry")))


def cell_grid_layer(spark: SparkSession, tables_dir: str, res: int = 6,
                    ids: list[int] | None = None) -> DataFrame:
    return cell_grid_layer_from(read_table(spark, tables_dir, GRID_VERTICES), res, ids)


def dateline_cut_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells whose ring jumps across ±180, with the number of polygons kept."""
    rings = grid_rings(read_table(spark, tables_dir, GRID_VERTICES))
    return (rings.where(crosses_dateline(F.col("ring")))
            .select("res", "id", F.size(wrap_dateline(F.array("ring"))).cast("int").alias("n_parts")))


def hex_cell_areas(spark: SparkSession, tables_dir: str, res: int = 5) -> DataFrame:
    """Planar area in square degrees of each cell after the cut, and its part count."""
    parts = grid_parts(read_table(spark, tables_dir, GRID_VERTICES), res)
    return (parts.groupBy("id")
            .agg(F.sum(polygon_area("geometry")).alias("area"),
                 F.count(F.lit(1)).cast("int").alias("n_parts")))


def spatial_extent_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per resolution: distinct cells, polygons and the bounding box of all vertices."""
    parts = grid_parts(read_table(spark, tables_dir, GRID_VERTICES))
    pts = F.flatten("geometry")
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    per_polygon = parts.select("res", "id", F.array_min(xs).alias("x0"), F.array_max(xs).alias("x1"),
                               F.array_min(ys).alias("y0"), F.array_max(ys).alias("y1"))
    return (per_polygon.groupBy("res")
            .agg(F.countDistinct("id").alias("n_cells"), F.count(F.lit(1)).alias("n_polygons"),
                 F.min("x0").alias("min_x"), F.max("x1").alias("max_x"),
                 F.min("y0").alias("min_y"), F.max("y1").alias("max_y")))


def polygons_to_vertices_from(layer: DataFrame, divisor: float = 1.0,
                              key: str = "id", part: str | None = None) -> DataFrame:
    """One row per vertex: key, part, ring, seq, x / divisor, y / divisor.

    ``part`` names a column numbering the polygons of one key; without it
    the polygons of a key are numbered by their position after sorting.
    """
    if part is None:
        from pyspark.sql.window import Window
        w = Window.partitionBy(key).orderBy(F.col("geometry"))
        layer = layer.withColumn("_part", (F.row_number().over(w) - 1).cast("int"))
        part = "_part"
    rings = layer.select(key, F.col(part).cast("int").alias("part"),
                         F.posexplode("geometry").alias("ring", "_r"))
    verts = rings.select(key, "part", F.col("ring").cast("int"),
                         F.posexplode("_r").alias("seq", "_p"))
    d = F.lit(float(divisor))
    return verts.select(key, "part", "ring", F.col("seq").cast("int"),
                        (F.col("_p")["x"] / d).alias("x"), (F.col("_p")["y"] / d).alias("y"))


def polygons_to_vertices(spark: SparkSession, tables_dir: str, res: int = 5,
                         divisor: float = 1.0) -> DataFrame:
    """Vertices of every polygon of the hexagon layer in ring order, scaled."""
    parts = grid_parts(read_table(spark, tables_dir, GRID_VERTICES), res)
    return polygons_to_vertices_from(parts, divisor, key="id", part="part")
