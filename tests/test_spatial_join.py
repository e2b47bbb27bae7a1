"""Containment rules of the spatial join on hand-built polygons and points."""

import math
import random
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.functions.geometry import POLYGON
from tessera.operators.spatial_join import index_polygons, spatial_join

SQUARE_WITH_HOLE = [[(0, 0), (0, 10), (10, 10), (10, 0), (0, 0)],
                    [(4, 4), (6, 4), (6, 6), (4, 6), (4, 4)]]
U_SHAPE = [[(0, 0), (0, 6), (2, 6), (2, 2), (4, 2), (4, 6), (6, 6), (6, 0), (0, 0)]]


def layer(spark, polys):
    rows = [(i, [[(float(x), float(y)) for x, y in ring] for ring in p]) for i, p in polys]
    return spark.createDataFrame(rows, f"pid long, geometry {POLYGON.simpleString()}")


def points(spark, pts):
    return spark.createDataFrame([(float(y), float(x)) for x, y in pts],
                                 "decimallatitude double, decimallongitude double")


def matched(spark, polys, pts):
    out = spatial_join(points(spark, pts), layer(spark, polys)).collect()
    return sorted((r.pid, r.decimallongitude, r.decimallatitude) for r in out)


def test_square_with_hole(spark):
    pts = [(2, 2), (0, 5), (10, 10), (5, 5), (4, 5), (11, 5), (-1, 10)]
    got = {(x, y) for _, x, y in matched(spark, [(1, SQUARE_WITH_HOLE)], pts)}
    assert got == {(2, 2), (0, 5), (10, 10), (4, 5)}


def test_u_shape(spark):
    pts = [(3, 4), (1, 2), (3, 2), (3, 6)]
    got = {(x, y) for _, x, y in matched(spark, [(1, U_SHAPE)], pts)}
    assert got == {(1, 2), (3, 2)}


def test_duplicate_polygons_give_duplicate_rows(spark):
    got = matched(spark, [(1, SQUARE_WITH_HOLE), (1, SQUARE_WITH_HOLE), (1, SQUARE_WITH_HOLE)], [(2, 2)])
    assert got == [(1, 2.0, 2.0)] * 3


def test_empty_layer_gives_no_rows(spark):
    empty = spark.createDataFrame([], f"pid long, geometry {POLYGON.simpleString()}")
    assert spatial_join(points(spark, [(2, 2)]), empty).count() == 0


def test_bad_coordinates_never_raise(spark):
    pts = spark.createDataFrame([(None, 2.0), (float("nan"), 2.0), (float("inf"), 2.0),
                                 (1e300, -1e300), (2.0, 2.0)],
                                "decimallatitude double, decimallongitude double")
    out = spatial_join(pts, layer(spark, [(1, SQUARE_WITH_HOLE)])).collect()
    assert [(r.decimallatitude, r.decimallongitude) for r in out] == [(2.0, 2.0)]


def test_plus_and_minus_180_differ(spark):
    east = [[(170, 0), (170, 10), (180, 10), (180, 0), (170, 0)]]
    got = {(x, y) for _, x, y in matched(spark, [(1, east)], [(180, 5), (-180, 5)])}
    assert got == {(180, 5)}


def test_plan_has_no_cartesian_or_python(spark):
    df = spatial_join(points(spark, [(2, 2)]), layer(spark, [(1, SQUARE_WITH_HOLE)]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def _covers_exact(rings, x, y):
    X, Y = Fraction(x), Fraction(y)
    inside = False
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, ring[1:]):
            x0, y0, x1, y1 = map(Fraction, (ax, ay, bx, by))
            d = (x1 - x0) * (Y - y0) - (X - x0) * (y1 - y0)
            if d == 0 and min(x0, x1) <= X <= max(x0, x1) and min(y0, y1) <= Y <= max(y0, y1):
                return True
            if (y0 > Y) != (y1 > Y) and X < x0 + (Y - y0) * (x1 - x0) / (y1 - y0):
                inside = not inside
    return inside


coord = st.integers(-40, 40).map(lambda v: v / 4)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(coord, coord), min_size=1, max_size=30),
       st.lists(st.tuples(st.integers(-8, 8), st.integers(-8, 8), st.integers(1, 6), st.integers(1, 6)),
                min_size=1, max_size=6))
def test_matches_brute_force(spark, pts, boxes):
    polys = []
    for i, (x, y, w, h) in enumerate(boxes):
        # A triangle and a box per entry, with edges on quarter-degree points.
        polys.append((2 * i, [[(x, y), (x + w, y), (x, y + h), (x, y)]]))
        polys.append((2 * i + 1, [[(x, y), (x, y + h), (x + w, y + h), (x + w, y), (x, y)]]))
    expected = sorted((pid, float(px), float(py)) for pid, rings in polys for px, py in pts
                      if _covers_exact(rings, px, py))
    assert matched(spark, polys, pts) == expected


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(1, 999)), min_size=1, max_size=25))
def test_points_near_slanted_edges_match_exact_arithmetic(spark, picks):
    # Slanted edges with decimal vertices; the test points are interpolated
    # along them in floating point, so most lie a rounding error off the line.
    tri = [(0.1, 0.3), (7.7, 2.9), (3.3, 9.1), (0.1, 0.3)]
    quad = [(37.5, 15.625), (41.25, 14.375), (41.25, 11.875), (37.5, 10.625), (33.75, 11.875),
            (33.75, 14.375), (37.5, 15.625)]
    polys = [(1, [tri]), (2, [quad])]
    edges = list(zip(tri, tri[1:])) + list(zip(quad, quad[1:]))
    pts = []
    for which, t in picks:
        (ax, ay), (bx, by) = edges[which * 2 % len(edges)]
        f = t / 1000
        pts.append((ax + f * (bx - ax), ay + f * (by - ay)))
    expected = sorted((pid, float(px), float(py)) for pid, rings in polys for px, py in pts
                      if _covers_exact(rings, px, py))
    assert matched(spark, polys, pts) == expected


def test_shuffled_path_equals_broadcast_path(spark, data_dir):
    # A polygon side over the size limit is shuffled on the cell key instead of broadcast.
    from tessera.plans.geocoding import distinct_coordinates
    from tessera.plans.grid import hex_grid_layer
    tables = f"{data_dir}/sf0.001"
    pts = distinct_coordinates(spark, tables)
    layer = hex_grid_layer(spark, tables, 5)
    small = spatial_join(pts, layer)
    big = spatial_join(pts, layer, broadcast_limit_bytes=0)
    plan = big._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, big.collect()))


def test_detailed_outline_costs_a_point_only_nearby_edges(spark):
    spark.catalog.clearCache()  # tables that other tests keep in memory
    # A wavy outline of 100,000 vertices around (10, 20), and points of which some lie on it.
    n = 100_000
    outline = []
    for k in range(n):
        angle, radius = 2 * math.pi * k / n, 8 + math.sin(40 * 2 * math.pi * k / n) + 0.001 * (k % 3)
        outline.append((10 + radius * math.cos(angle), 20 + radius * math.sin(angle)))
    outline.append(outline[0])
    layer = spark.createDataFrame([(1, [outline])], f"id int, geometry {POLYGON.simpleString()}")
    pick = random.Random(4)
    points = [(pick.uniform(0, 20), pick.uniform(10, 30)) for _ in range(300)] + outline[::5000]
    index = index_polygons(layer)
    sizes = index.cells.selectExpr("max(size(_sj_edges))", "sum(size(_sj_edges))").first()
    assert sizes[0] < 2_000 and sizes[1] < 6 * n
    found = spatial_join(spark.createDataFrame(points, "decimallongitude double, decimallatitude double"), index).collect()

    def inside(x, y):
        return (x, y) in on_outline or sum((b > y) != (d > y) and x < a + (y - b) * (c - a) / (d - b)
                                           for (a, b), (c, d) in zip(outline, outline[1:])) % 2 == 1
    on_outline = set(outline)
    assert sorted((r.decimallongitude, r.decimallatitude) for r in found) == sorted(p for p in points if inside(*p))
    assert not spark.sparkContext._jsc.getPersistentRDDs()
