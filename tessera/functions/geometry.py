"""Planar geometry on longitude/latitude degrees as Spark column expressions.

Geometries use plain Spark types so that they travel through shuffles,
Parquet and Arrow without a custom type:

* point   ``STRUCT<x: DOUBLE, y: DOUBLE>`` (x is longitude, y latitude)
* ring    ``ARRAY<point>``, closed (the last point repeats the first)
* polygon ``ARRAY<ring>``, the shell first and then any holes

Edges are straight lines in degrees, as in the layers being geocoded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.lambdas import let, let_struct

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(POINT)
POLYGON = T.ArrayType(RING)
EDGE = T.StructType([T.StructField(n, T.DoubleType()) for n in ("x0", "y0", "x1", "y1")])

WGS84 = "EPSG:4326"
WGS84_WKT = ('GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137,'
             '298.257223563]],PRIMEM["Greenwich",0],UNIT["Degree",0.017453292519943295]]')


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def make_point(x: str | Column, y: str | Column) -> Column:
    """A point from longitude ``x`` and latitude ``y``."""
    return F.struct(_col(x).cast("double").alias("x"), _col(y).cast("double").alias("y"))


def close_ring(ring: str | Column) -> Column:
    """Append the first point when the ring does not already end with it."""
    ring = _col(ring)
    first = F.get(ring, 0)
    last = F.get(ring, F.size(ring) - 1)
    return (F.when(F.size(ring) == 0, ring)
            .when((first["x"] == last["x"]) & (first["y"] == last["y"]), ring)
            .otherwise(F.concat(ring, F.array(first))))


def set_crs(df, column: str = "geometry", crs: str = WGS84):
    """Label a geometry column with its coordinate system; no point moves."""
    return df.withMetadata(column, {"crs": crs})


def shell(geom: str | Column) -> Column:
    return F.get(_col(geom), 0)


def polygon_bbox(geom: str | Column) -> Column:
    """``STRUCT<minx, maxx, miny, maxy>`` of a polygon's shell."""
    s = shell(geom)
    xs = F.transform(s, lambda p: p["x"])
    ys = F.transform(s, lambda p: p["y"])
    return F.struct(F.array_min(xs).alias("minx"), F.array_max(xs).alias("maxx"),
                    F.array_min(ys).alias("miny"), F.array_max(ys).alias("maxy"))


def ring_edges(ring: Column) -> Column:
    """The edges of one closed ring as ``ARRAY<STRUCT<x0, y0, x1, y1>>``."""
    n = F.size(ring)
    idx = F.when(n >= 2, F.sequence(F.lit(0), n - 2)).otherwise(F.array().cast("array<int>"))
    return F.transform(idx, lambda i: F.struct(
        ring[i]["x"].alias("x0"), ring[i]["y"].alias("y0"),
        ring[i + 1]["x"].alias("x1"), ring[i + 1]["y"].alias("y1")))


def polygon_edges(geom: str | Column) -> Column:
    """All edges of a polygon, shell and holes together."""
    return F.flatten(F.transform(_col(geom), ring_edges))


# Relative error bound of the floating-point orientation determinant
# (Shewchuk 1997, ccwerrboundA = (3 + 16 eps) eps with eps = 2^-53).
_EPS = 2.0 ** -53
ORIENT_ERRBOUND = (3.0 + 16.0 * _EPS) * _EPS


def _with_tail(high: Column, tail: Column) -> Column:
    return F.array(high, tail)


def _difference(a: Column, b: Column) -> Column:
    """``a - b`` exactly, as its rounded value and what rounding left out."""
    def tail(d):
        part = a - d
        return _with_tail(d, (a - (d + part)) + (part - b))
    return let(a - b, tail)


def _product(a: Column, b: Column) -> Column:
    """``a * b`` exactly, as its rounded value and what rounding left out (Dekker's splitting)."""
    split = F.lit(134217729.0)

    def tail(v):
        high_a = v["ca"] - (v["ca"] - a)
        high_b = v["cb"] - (v["cb"] - b)
        return let_struct(lambda h: _with_tail(
            v["p"], (a - h["a"]) * (b - h["b"]) - (((v["p"] - h["a"] * h["b"]) - (a - h["a"]) * h["b"])
                                                  - h["a"] * (b - h["b"]))), a=high_a, b=high_b)
    return let_struct(tail, p=a * b, ca=split * a, cb=split * b)


def _sign_of_sum(terms: Column) -> Column:
    """Exact sign of a sum of doubles: each is added to a list of parts that don't overlap."""
    def add(parts, term):
        def step(acc, part):
            def exact(total):
                back = total - acc["q"]
                return F.struct(total.alias("q"), F.concat(acc["parts"], F.array(
                    (acc["q"] - (total - back)) + (part - back))).alias("parts"))
            return let(acc["q"] + part, exact)
        start = F.struct(term.alias("q"), F.array().cast("array<double>").alias("parts"))
        return F.aggregate(parts, start, step, lambda acc: F.concat(acc["parts"], F.array(acc["q"])))
    parts = F.aggregate(terms, F.array().cast("array<double>"), add)
    # The last part that isn't zero outweighs all before it.
    return F.aggregate(parts, F.lit(0), lambda sign, part: F.when(part == 0, sign).otherwise(F.signum(part).cast("int")))


def _sign_by_parts(x0, y0, x1, y1, px, py) -> Column:
    """Exact sign of (x1-x0)(py-y0) - (px-x0)(y1-y0) for doubles of any size and mixture of sizes.

    Exact as long as no product of two parts leaves the range of doubles.
    """
    def terms(d):
        pairs = [(d[a][i], d[b][j]) for a, b in (("x", "py"), ("px", "y")) for i in (0, 1) for j in (0, 1)]
        pairs = F.array(*[F.struct(a.alias("a"), b.alias("b")) for a, b in pairs])
        return _sign_of_sum(F.flatten(F.transform(pairs, lambda pair: _product(pair["a"], pair["b"]))))
    return let_struct(terms, x=_difference(x1, x0), py=_difference(py, y0), px=_difference(x0, px), y=_difference(y1, y0))


def _orient_parts(e: Column, px: Column, py: Column) -> tuple[Column, Column]:
    x0, y0, x1, y1 = e["x0"], e["y0"], e["x1"], e["y1"]
    left = (x1 - x0) * (py - y0)
    right = (y1 - y0) * (px - x0)
    return left - right, F.lit(ORIENT_ERRBOUND) * (F.abs(left) + F.abs(right))


def orient_sign(e: Column, px: Column, py: Column) -> Column:
    """Sign of the orientation of (edge start, edge end, point): 1, 0 or -1.

    Zero when the point lies on the edge's line. The floating-point value
    decides whenever it exceeds its rounding-error bound; otherwise the
    sign is recomputed exactly.
    """
    det, bound = _orient_parts(e, px, py)
    fallback = F.signum(det).cast("int")
    return (F.when(F.abs(det) > bound, fallback)
            .when(bound == 0, fallback)
            .otherwise(_sign_by_parts(e["x0"], e["y0"], e["x1"], e["y1"], px, py)))


def covers(edges: str | Column, px: str | Column, py: str | Column) -> Column:
    """Point inside the polygon or on its boundary (holes excluded, their edges not).

    Only edges that reach the point's latitude count, and each gets one
    orientation test. The point is on the boundary if it lies on one of them.
    It is inside if the ray towards +x crosses an odd number: an edge is crossed
    when just one end lies above the point and the point is on its left, seen upwards.
    """
    px, py = _col(px), _col(py)
    level = F.filter(_col(edges), lambda e: (F.least(e["y0"], e["y1"]) <= py) & (py <= F.greatest(e["y0"], e["y1"])))
    tested = F.transform(level, lambda e: F.struct(
        orient_sign(e, px, py).alias("side"),
        ((F.least(e["x0"], e["x1"]) <= px) & (px <= F.greatest(e["x0"], e["x1"]))).alias("beside"),
        ((e["y0"] > py) != (e["y1"] > py)).alias("straddles"), (e["y1"] > e["y0"]).alias("upward")))
    return let(tested, lambda t: F.exists(t, lambda e: e["beside"] & (e["side"] == 0)) | (
        F.size(F.filter(t, lambda e: e["straddles"] & ((e["side"] > 0) == e["upward"]))) % 2 == 1))


def ring_signed_area(ring: str | Column) -> Column:
    """Signed planar area of a closed ring in square degrees (counter-clockwise > 0).

    Coordinates are taken relative to the first vertex, which keeps the sum
    exact for a ring lying on one meridian (its area is then exactly 0).
    """
    ring = _col(ring)
    o = F.get(ring, 0)
    n = F.size(ring)
    idx = F.when(n >= 2, F.sequence(F.lit(0), n - 2)).otherwise(F.array().cast("array<int>"))
    terms = F.transform(idx, lambda i: (
        (ring[i]["x"] - o["x"]) * (ring[i + 1]["y"] - o["y"])
        - (ring[i + 1]["x"] - o["x"]) * (ring[i]["y"] - o["y"])))
    return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t) / 2


def polygon_area(geom: str | Column) -> Column:
    """Planar area of a polygon: the shell's absolute area minus its holes'."""
    areas = F.transform(_col(geom), lambda r: F.abs(ring_signed_area(r)))
    holes = F.aggregate(F.filter(areas, lambda a, i: i > 0), F.lit(0.0), lambda acc, a: acc + a)
    return F.coalesce(F.get(areas, 0), F.lit(0.0)) - holes


def number_text(c: str | Column) -> Column:
    """Lossless decimal text of a double (reads back to the same value)."""
    return _col(c).cast("string")


def point_wkt(x: str | Column, y: str | Column) -> Column:
    """``POINT (x y)`` with longitude first."""
    return F.concat(F.lit("POINT ("), number_text(x), F.lit(" "), number_text(y), F.lit(")"))


def polygon_wkt(geom: str | Column) -> Column:
    """``POLYGON ((x y, ...), (...))`` for a polygon column."""
    rings = F.transform(_col(geom), lambda r: F.concat(
        F.lit("("),
        F.array_join(F.transform(r, lambda p: F.concat(number_text(p["x"]), F.lit(" "),
                                                       number_text(p["y"]))), ", "),
        F.lit(")")))
    return F.concat(F.lit("POLYGON ("), F.array_join(rings, ", "), F.lit(")"))
