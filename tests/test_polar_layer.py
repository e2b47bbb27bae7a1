"""Areas that cross ±180 several times or enclose a pole, against a ray towards the pole for random points."""

import math
import random

import pytest

from tessera.functions.dateline import cut_polygon, cut_ring
from tessera.plans.buffers import pole_buffer_layer, pole_buffer_layer_from


def shifts(ring):
    """Edges with longitudes that go on beyond ±180 instead of jumping, and the turns made in all."""
    x, edges = ring[0][0], []
    for (a, b), (c, d) in zip(ring, ring[1:]):
        step = c - a
        if abs(step) > 180 and not (abs(a) == 180 and a == -c):
            step -= math.copysign(360, step)
        edges.append((x, b, x + step, d))
        x += step
    return edges, round((x - ring[0][0]) / 360)


def in_area(ring, x, y):
    """Whether a ray along the meridian towards the pole leaves the area: after an odd number of edges, or even around a pole."""
    edges, turns = shifts(ring)
    towards = 1 if ring[0][1] >= 0 else -1
    crossed = 0
    for a, b, c, d in edges:
        for turn in range(-3, 4):
            at = x + 360 * turn
            if (a > at) != (c > at) and towards * (b + (at - a) * (d - b) / (c - a)) > towards * y:
                crossed += 1
    return (crossed + turns) % 2 == 1


def in_ring(ring, x, y):
    return sum((b > y) != (d > y) and x < a + (y - b) * (c - a) / (d - b)
               for (a, b), (c, d) in zip(ring, ring[1:])) % 2 == 1


def check(ring, parts, pick, n=300):
    lowest, highest = min(y for _, y in ring), max(y for _, y in ring)
    for part in parts:
        assert part[0] == part[-1] and all(-180 <= x <= 180 and -90 <= y <= 90 for x, y in part)
    for _ in range(n):
        x = pick.choice([pick.uniform(-180, 180), pick.choice(ring)[0] + pick.uniform(-3, 3)])
        x, y = (x + 180) % 360 - 180, pick.uniform(max(lowest - 1, -90), min(highest + 1, 90))
        assert sum(in_ring(part, x, y) for part in parts) == in_area(ring, x, y), (x, y)


def comb(teeth, north=True):
    """A strip on the western side with arms that reach across ±180."""
    ring = [(170.0, 60.0)]
    for k in range(teeth):
        ring += [(178.0, 60.0 + 4 * k), (-172.0 + k, 60.0 + 4 * k), (-172.0, 62.0 + 4 * k), (178.0, 62.0 + 4 * k)]
    ring += [(170.0, 58.0 + 4 * teeth), (170.0, 60.0)]
    return ring if north else [(x, -y) for x, y in reversed(ring)]


@pytest.mark.parametrize("teeth", [1, 2, 5])
@pytest.mark.parametrize("north", [True, False])
def test_arms_across_the_dateline_are_parts_of_their_own(teeth, north):
    ring = comb(teeth, north)
    parts = cut_ring(ring)
    assert len(parts) == teeth + 1
    check(ring, parts, random.Random(teeth))


def test_vertices_on_the_dateline():
    touching = [(170.0, 70.0), (180.0, 72.0), (175.0, 74.0), (-180.0, 76.0), (-170.0, 78.0), (-175.0, 80.0), (165.0, 80.0), (170.0, 70.0)]
    check(touching, cut_ring(touching), random.Random(1))


@pytest.mark.parametrize("side", [1, -1])
@pytest.mark.parametrize("start", range(0, 9, 2))
def test_ring_around_a_pole_with_overhanging_crossings(side, start):
    # Crosses ±180 three times: forward at 70, back at 75 and forward again at 80.
    ring = [(0.0, 72.0), (90.0, 74.0), (175.0, 70.0), (-170.0, 70.0), (-170.0, 75.0), (175.0, 75.0), (175.0, 80.0),
            (-165.0, 80.0), (-90.0, 73.0)]
    ring = [(x, side * y) for x, y in ring[start:] + ring[:start]]
    for one in (ring, ring[::-1]):
        closed = [*one, one[0]]
        parts = cut_ring(closed)
        assert max(side * y for part in parts for _, y in part) == 90
        check(closed, parts, random.Random(start))


def test_holes_stay_with_the_part_around_them():
    def box(west, south, east, north):
        return [(west, south), (east, south), (east, north), (west, north), (west, south)]
    shell = comb(2)
    parts = cut_polygon([shell, box(172.0, 61.0, 173.0, 62.0), box(-178.0, 64.5, -177.0, 65.0), box(179.5, 60.5, -179.5, 61.0)])
    assert sorted(len(part) - 1 for part in parts) == [1, 1, 2]


def test_every_zone_of_the_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = pole_buffer_layer(spark, folder).collect()
    vertices = {}
    for r in spark.read.parquet(f"{folder}/polar_zones.parquet").orderBy("zone_id", "seq").collect():
        vertices.setdefault(r.zone_id, []).append((r.lon, r.lat))
    assert {r.ID for r in rows if r.kind == "zone"} == set(vertices)
    pick = random.Random(9)
    for zone, ring in vertices.items():
        found = [r for r in rows if r.kind == "zone" and r.ID == zone]
        assert {r.pole for r in found} == {None if not shifts(ring)[1] else "N" if ring[0][1] > 0 else "S"}
        check(ring, [[(p.x, p.y) for p in r.geometry[0]] for r in found], pick, 150)


def position(lon, lat):
    """Metres from the Earth's centre along three axes, on the WGS84 ellipsoid."""
    a, e2 = 6378137.0, 0.0066943799901413165
    lon, lat = math.radians(lon), math.radians(lat)
    n = a / math.sqrt(1 - e2 * math.sin(lat) ** 2)
    return n * math.cos(lat) * math.cos(lon), n * math.cos(lat) * math.sin(lon), n * (1 - e2) * math.sin(lat)


def test_station_buffers_near_the_poles(spark):
    places = [(1, 0.0, 90.0), (2, -45.0, -90.0), (3, 120.0, 89.9999), (4, 180.0, 89.5), (5, -180.0, -75.0), (6, 10.0, 89.99)]
    zones = spark.createDataFrame([], "zone_id long, seq int, lon double, lat double")
    rows = pole_buffer_layer_from(zones, spark.createDataFrame(places, "station_id long, lon double, lat double")).collect()
    assert {(r.ID, r.pole) for r in rows} == {(1, "N"), (2, "S"), (3, "N"), (4, None), (5, None), (6, "N")}
    for r in rows:
        station = next(position(lon, lat) for i, lon, lat in places if i == r.ID)
        # A straight line to a vertex is 8 micrometres shorter than the way on the surface.
        near = [p for p in r.geometry[0] if abs(p.x) != 180 and abs(p.y) != 90]
        assert near and all(abs(math.dist(position(p.x, p.y), station) - 2000) < 0.001 for p in near)
