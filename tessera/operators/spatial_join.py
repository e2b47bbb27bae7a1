"""Point-in-polygon join written as an equi-join on grid cells.

Catalyst would plan a bare containment condition as a nested-loop join, so
the join supplies its own equality key (partition-and-refine, after Patel
and DeWitt's partition-based spatial merge join):

1. Each polygon gets a cell width, a power of two in degrees at least half
   the larger side of its bounding box, so its box spans at most 3 x 3
   cells. Cells of a detailed outline are lower than wide, by as much as it
   takes to leave some dozens of edges in each.
2. Each cell keeps the edges that can decide about its points: those that
   reach its latitudes and don't lie wholly to its west.
3. Each point gets, for every kind of cell in use, the one cell containing
   it. Both sides compute the cell with the same expression, so a point on a
   cell border can never miss a polygon that touches it.
4. Points and polygon cells are equi-joined on (kind, cell x, cell y);
   the bounding box is checked next and the exact test last.
5. The exact test is the crossing-number rule with boundary inclusion:
   a point on an edge or vertex matches, inside a hole does not.

A point has one cell per kind and a polygon one kind, so a (point, polygon)
pair meets exactly once and no ``distinct`` is needed; duplicate polygons
stay duplicate matches.

The polygon side is broadcast only after its size has been measured to fit
under ``broadcast_limit_bytes``; otherwise both sides are shuffled on the
cell key and adaptive execution splits cells that hold very many points.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.coords import is_complete
from tessera.functions.geometry import covers, polygon_bbox, polygon_edges
from tessera.functions.lambdas import let
from tessera.operators.staging import checkpoint

MIN_LEVEL = -24          # cells of 2^-24 degrees (about 7 mm)
MAX_LEVEL = 9            # cells of 512 degrees (the whole globe)
COORD_BOUND = 1.0e6      # coordinates are clamped here before taking cells
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024

EDGES_PER_ROW = 64       # rows of cells are made lower while they hold more edges on average
LOWER_STEP = 3           # by three halvings at a time, so that few kinds of cells are in use

_LEVEL, _CX, _CY = "_sj_level", "_sj_cx", "_sj_cy"
_LOWER = "_sj_lower"     # halvings of the cell's height
_BBOX, _EDGES = "_sj_bbox", "_sj_edges"


def _clamp(c: Column) -> Column:
    return F.greatest(F.least(c, F.lit(COORD_BOUND)), F.lit(-COORD_BOUND))


def cell_of(c: Column, level: Column) -> Column:
    """Index of the cell of size 2^level holding coordinate ``c``."""
    return F.floor(_clamp(c) / F.pow(F.lit(2.0), level)).cast("long")


MAX_RAISE = 2            # doublings by which a polygon's cells may exceed its natural size

_NATURAL = "_sj_natural"


def _prepare(polygons: DataFrame, geometry: str) -> DataFrame:
    """Polygons with bounding box, edges, their natural cell width and how much lower their cells are."""
    bbox = F.col(_BBOX)
    span = F.greatest(bbox["maxx"] - bbox["minx"], bbox["maxy"] - bbox["miny"], F.lit(2.0 ** -40))
    level = F.least(F.greatest(F.ceil(F.log2(span / 2)), F.lit(MIN_LEVEL)), F.lit(MAX_LEVEL))
    steps = F.ceil(F.log2(F.size(_EDGES) / (2.0 * EDGES_PER_ROW)) / LOWER_STEP)
    return (polygons
            .withColumn(_BBOX, polygon_bbox(geometry))
            .withColumn(_EDGES, polygon_edges(geometry))
            .where(bbox["minx"].isNotNull() & bbox["miny"].isNotNull())
            .withColumn(_NATURAL, level.cast("int"))
            .withColumn(_LOWER, (F.greatest(steps, F.lit(0)) * LOWER_STEP).cast("int")))


def choose_levels(counts: dict[int, int]) -> dict[int, int]:
    """Map each natural cell size to the size used, at most ``MAX_RAISE`` doublings larger.

    A point is probed once per size in use, so neighbouring sizes share one. A
    polygon never moves to cells much larger than itself, where every point
    around would meet it: small polygons stay apart from a global one.
    """
    mapping: dict[int, int] = {}
    group: list[int] = []
    for level in sorted(counts):
        if group and level > group[0] + MAX_RAISE:
            group = []
        group.append(level)
        mapping.update(dict.fromkeys(group, level))
    return mapping


def _rows_of_cells(edges: Column, level: Column) -> Column:
    """The edges dealt to rows of cells of height 2^level: ``ARRAY<STRUCT<cy, edges>>``.

    Sorted once and cut where the row changes, so the work grows with the number of edges.
    """
    dealt = F.sort_array(F.flatten(F.transform(edges, lambda e: F.transform(
        F.sequence(cell_of(F.least(e["y0"], e["y1"]), level), cell_of(F.greatest(e["y0"], e["y1"]), level)),
        lambda cy: F.struct(cy.alias("cy"), e.alias("edge"))))))

    def cut(placed):
        starts = F.filter(F.sequence(F.lit(0), F.size(placed) - 1),
                          lambda i: (i == 0) | (placed[i]["cy"] != F.get(placed, F.greatest(i - 1, F.lit(0)))["cy"]))
        return let(starts, lambda at: F.transform(at, lambda start, k: F.struct(
            placed[start]["cy"].alias("cy"), F.transform(
                F.slice(placed, start + 1, F.coalesce(F.get(at, k + 1), F.size(placed)) - start), lambda p: p["edge"]).alias("edges"))))
    return let(dealt, cut)


def polygon_cells(prepared: DataFrame, mapping: dict[int, int] | None = None) -> DataFrame:
    """Prepared polygons, one row per grid cell with the edges that matter in it."""
    natural = F.col(_NATURAL)
    level = natural
    for src, dst in sorted((mapping or {}).items()):
        if src != dst:
            level = F.when(natural == src, F.lit(dst)).otherwise(level)
    bbox, lvl = F.col(_BBOX), F.col(_LEVEL)
    rest = [c for c in prepared.columns if c not in (_NATURAL, _EDGES)]
    rows = (prepared.withColumn(_LEVEL, level.cast("int"))
            .select(*rest, _LEVEL, F.inline(_rows_of_cells(F.col(_EDGES), lvl - F.col(_LOWER))).alias(_CY, _EDGES)))
    west = F.col(_CX) * F.pow(F.lit(2.0), lvl)
    return (rows.withColumn(_CX, F.explode(F.sequence(cell_of(bbox["minx"], lvl), cell_of(bbox["maxx"], lvl))))
            # Beyond the clamp a cell has no western border.
            .withColumn(_EDGES, F.filter(_EDGES, lambda e: (F.greatest(e["x0"], e["x1"]) >= west) | (F.abs(west) >= COORD_BOUND / 2))))


@dataclass
class PolygonIndex:
    """A polygon layer prepared for joining; ``kinds`` are the (width, halvings of the height) of its cells."""
    cells: DataFrame
    kinds: list[tuple[int, int]]
    broadcast: bool
    attrs: list[str]
    geometry: str


def _bytes_of(column: str, kind: T.DataType) -> Column:
    """About how many bytes a value takes in memory."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(column), F.lit(0)) + 24
    if isinstance(kind, (T.ArrayType, T.MapType, T.StructType)):
        return F.coalesce(F.octet_length(F.to_json(F.struct(column))), F.lit(0)) + 24
    return F.lit(24)


def index_polygons(polygons: DataFrame, geometry: str = "geometry", keep_geometry: bool = False,
                   broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> PolygonIndex:
    """Prepare and measure the polygons once for all joins that use them.

    They are written to the shared folder, so a costly layer (buffers, dateline
    cuts) is built once, survives lost executors and leaves nothing cached. One
    small aggregate brings at most a row for each kind of cell to the driver.
    """
    attrs = [c for c in polygons.columns if c != geometry]
    keep = attrs + ([geometry] if keep_geometry else [])
    prepared = checkpoint(_prepare(polygons, geometry).select(_NATURAL, _LOWER, _BBOX, _EDGES, *keep), "polygons")
    own = sum((_bytes_of(f"`{c}`", prepared.schema[c].dataType) for c in keep), F.lit(96))
    # A polygon has up to three rows of cells, times its halvings, of up to three cells each.
    rows = 9 * F.pow(F.lit(2.0), _LOWER)
    kinds = prepared.groupBy(_NATURAL, _LOWER).agg(
        F.count("*").alias("n"), F.sum(F.least(rows, F.lit(9.0) * F.size(_EDGES)) * own + F.size(_EDGES) * 6 * 48).alias("bytes")).collect()
    mapping = choose_levels({k[_NATURAL]: k["n"] for k in kinds})
    used = sorted({(mapping[k[_NATURAL]], k[_LOWER]) for k in kinds})
    size = sum(k["bytes"] for k in kinds)
    return PolygonIndex(polygon_cells(prepared, mapping), used or [(0, 0)], size <= broadcast_limit_bytes, keep, geometry)


def spatial_join(points: DataFrame, polygons: DataFrame | PolygonIndex, *,
                 x: str = "decimallongitude", y: str = "decimallatitude",
                 geometry: str = "geometry", keep_geometry: bool = False,
                 broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """All (point, polygon) pairs where the polygon covers the point.

    ``points`` needs columns ``x`` and ``y``; rows with a null or NaN
    coordinate never match, and out-of-range or infinite values never raise.
    ``polygons`` is a layer with the polygon column ``geometry`` (its other
    columns are carried to the output) or an index built by
    ``index_polygons``. The result has every column of ``points`` followed
    by the polygon attributes (and the geometry if ``keep_geometry``).
    ``points`` may be a streaming DataFrame.
    """
    index = polygons if isinstance(polygons, PolygonIndex) else index_polygons(
        polygons, geometry, keep_geometry, broadcast_limit_bytes)

    px, py = F.col(x), F.col(y)
    keys = F.array(*[F.struct(F.lit(level).alias(_LEVEL), F.lit(lower).alias(_LOWER), cell_of(px, F.lit(level)).alias(_CX),
                              cell_of(py, F.lit(level - lower)).alias(_CY)) for level, lower in index.kinds])
    pts = points.where(is_complete(y, x)).select("*", F.inline(keys))

    right = F.broadcast(index.cells) if index.broadcast else index.cells
    bbox = F.col(_BBOX)
    joined = (pts.join(right, on=[_LEVEL, _LOWER, _CX, _CY], how="inner")
              .where((bbox["minx"] <= px) & (px <= bbox["maxx"])
                     & (bbox["miny"] <= py) & (py <= bbox["maxy"]))
              .where(covers(_EDGES, px, py)))
    return joined.select(*points.columns, *index.attrs)
