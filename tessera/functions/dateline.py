"""Cutting rings that cross the ±180° meridian, however often, and closing those around a pole.

A ring crosses the dateline when two consecutive vertices are more than 180
degrees of longitude apart, except for a step between exactly -180 and exactly
180 (the same meridian written two ways). Each vertex of such a ring gets the
number of turns made around the globe up to it, so longitudes stay as they are
stored. A ring that has turned once when it ends encloses the pole of its
hemisphere and is closed along ±90.

At each meridian that it crosses, the ring is cut into chains. In the order of
their latitudes, every two crossings bound one stretch of the meridian inside
the ring, and that stretch joins the ends of chains on either side. So each
connected part becomes a ring of its own. Parts without area are dropped: a
cell that merely stores its eastern edge as -180 stays one polygon.

Only polygons that cross are sent to Python, in Arrow batches. Written as column
expressions, the same steps take Spark's analyzer seconds for each query.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.geometry import POLYGON


class Vertex(NamedTuple):
    x: float
    y: float
    turn: int = 0


def _edge_index(ring: Column) -> Column:
    n = F.size(ring)
    return F.when(n >= 2, F.sequence(F.lit(0), n - 2)).otherwise(F.array().cast("array<int>"))


def _turn(ring: Column, i: Column) -> Column:
    """1 where the ring crosses ±180 eastwards after vertex ``i``, -1 westwards, else 0."""
    a, b = ring[i]["x"], ring[i + 1]["x"]
    return F.when((F.abs(b - a) <= 180.0) | ((F.abs(a) == 180.0) & (a == -b)), 0).when(b < a, 1).otherwise(-1)


def crosses_dateline(ring: Column) -> Column:
    """True when some step of the ring jumps across ±180."""
    return F.exists(_edge_index(ring), lambda i: _turn(ring, i) != 0)


def enclosed_pole(ring: Column) -> Column:
    """``N`` or ``S`` for a ring that runs once around the globe, else null."""
    turns = F.aggregate(_edge_index(ring), F.lit(0), lambda total, i: total + _turn(ring, i))
    return F.when(turns != 0, F.when(F.get(ring, 0)["y"] >= 0, F.lit("N")).otherwise(F.lit("S")))


def _turned(ring: list[Vertex]) -> list[Vertex]:
    """The ring with the turns made up to each vertex, closed along ±90 if it runs around a pole."""
    jumps = {}
    for i, (a, b) in enumerate(zip(ring, ring[1:])):
        if abs(b.x - a.x) > 180 and not (abs(a.x) == 180 and a.x == -b.x):
            jumps[i] = 1 if b.x < a.x else -1
    if sum(jumps.values()):
        # Begin where the ring crosses nearest to the pole, so no other crossing lies between that point and the pole.
        def latitude(i: int) -> float:
            a, b, edge = ring[i], ring[i + 1], 180.0 * jumps[i]
            return a.y + (edge - a.x) * (b.y - a.y) / (b.x + 2 * edge - a.x)
        first = max(jumps, key=lambda i: abs(latitude(i)))
        y, edge = latitude(first), 180.0 * jumps.pop(first)
        pole = 90.0 if y >= 0 else -90.0
        n = len(ring) - 1
        jumps = {(i - first) % n: turn for i, turn in jumps.items()}
        ring = [Vertex(-edge, y), *ring[first + 1:n], *ring[:first + 1], Vertex(edge, y)]
        closing = [Vertex(edge, pole), Vertex(-edge, pole), Vertex(-edge, y)]
    else:
        closing = []
    turn, out = 0, []
    for i, p in enumerate(ring):
        out.append(p._replace(turn=turn))
        turn += jumps.get(i, 0)
    return out + closing


def _sides(ring: list[Vertex], m: int) -> tuple[list[list[Vertex]], list[list[Vertex]]]:
    """The parts of a closed ring west and east of the meridian that ends turn ``m``."""
    west = [p.turn <= m or (p.turn == m + 1 and p.x == -180) for p in ring]
    crossings = []
    for i in range(len(ring) - 1):
        if west[i] != west[i + 1]:
            (a, b) = (ring[i], ring[i + 1]) if west[i] else (ring[i + 1], ring[i])
            start = a.x + 360.0 * (a.turn - m)
            slope = (b.y - a.y) / (b.x + 360.0 * (b.turn - m) - start)
            crossings.append((a.y + (180.0 - start) * slope, slope, i))
    if not crossings:
        return ([ring], []) if west[0] else ([], [ring])
    # A vertex on the meridian counts as west of it; just beyond, edges from there lie in the order of their slopes.
    ordered = sorted(crossings)
    partner = {}
    for one, other in zip(ordered[::2], ordered[1::2]):
        partner[one[2]], partner[other[2]] = other[2], one[2]
    position = {edge: k for k, (_, _, edge) in enumerate(crossings)}
    sides = []
    for side, x, turn in ((True, 180.0, m), (False, -180.0, m + 1)):
        parts, waiting = [], {edge for _, _, edge in crossings if west[edge + 1] == side}
        while waiting:
            part, enters = [], min(waiting)
            while enters in waiting:
                waiting.remove(enters)
                leaves = crossings[(position[enters] + 1) % len(crossings)][2]
                chain = ring[enters + 1:leaves + 1] if leaves > enters else ring[enters + 1:-1] + ring[:leaves + 1]
                part += [Vertex(x, crossings[position[enters]][0], turn), *chain, Vertex(x, crossings[position[leaves]][0], turn)]
                enters = partner[leaves]
            parts.append(part + part[:1])
        sides.append(parts)
    return sides[0], sides[1]


def _area(ring: list[tuple[float, float]]) -> float:
    """Twice the signed area, from the first vertex, so that a ring on one meridian has exactly none."""
    x, y = ring[0]
    return sum((a[0] - x) * (b[1] - y) - (b[0] - x) * (a[1] - y) for a, b in zip(ring, ring[1:]))


def cut_ring(ring: list[tuple[float, float]]) -> list[list[tuple[float, float]]]:
    """The connected parts of a closed ring between the meridians, each a closed ring in [-180, 180]."""
    rest, parts = [_turned([Vertex(x, y) for x, y in ring])], []
    turns = [p.turn for p in rest[0]]
    for m in range(min(turns), max(turns) + 1):
        sides = [_sides(piece, m) for piece in rest]
        rest = [east for _, easts in sides for east in easts]
        for west in (west for wests, _ in sides for west in wests):
            points = [(p.x + 360.0 * (p.turn - m), p.y) for p in west[1:]]
            points = [p for k, p in enumerate(points) if p != points[k - 1]]
            if len(points) >= 3 and _area(closed := [*points, points[0]]) != 0:
                parts.append(closed)
    return parts


def _surrounds(ring: list[tuple[float, float]], hole: list[tuple[float, float]]) -> bool:
    """Whether a hole lies in a part, by one of its vertices off the meridian."""
    x, y = next(p for p in hole if abs(p[0]) != 180)
    return sum((a[1] > y) != (b[1] > y) and x < a[0] + (y - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
               for a, b in zip(ring, ring[1:])) % 2 == 1


def cut_polygon(polygon: list[list[tuple[float, float]]]) -> list[list[list[tuple[float, float]]]]:
    """Shell and holes are cut alike; each part of the shell keeps the holes that lie in it."""
    shells, holes = cut_ring(polygon[0]), [part for hole in polygon[1:] for part in cut_ring(hole)]
    return [[shell, *(hole for hole in holes if _surrounds(shell, hole))] for shell in shells]


@F.arrow_udf(T.ArrayType(POLYGON))
def _cut(polygons: pa.Array) -> pa.Array:
    kind = pa.list_(pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())]))))
    cut = [None if polygon is None else [
        [[{"x": x, "y": y} for x, y in ring] for ring in part]
        for part in cut_polygon([[(p["x"], p["y"]) for p in ring] for ring in polygon])] for polygon in polygons.to_pylist()]
    return pa.array(cut, kind)


def wrap_dateline(geom: Column) -> Column:
    """Cut a polygon at ±180 into ``ARRAY<polygon>``, one for each connected part.

    A polygon that does not cross is returned whole; one around a pole reaches up to it.
    """
    crosses = crosses_dateline(F.get(geom, 0))
    return F.coalesce(_cut(F.when(crosses, geom)), F.array(geom))
