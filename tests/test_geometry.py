"""Dateline cut, areas, WKT and geodesic buffers."""

import pytest
from pyspark.sql import functions as F

from tessera.functions.dateline import wrap_dateline
from tessera.functions.geodesy import buffer_ring, destination, distance
from tessera.functions.geometry import POLYGON, polygon_area, polygon_wkt


def _cut(spark, ring):
    df = spark.createDataFrame([([ring],)], f"g {POLYGON.simpleString()}")
    return df.select(wrap_dateline(F.col("g")).alias("parts"),
                     polygon_area(F.col("g")).alias("a")).first()


def test_ring_across_dateline_splits_in_two(spark):
    ring = [(175.0, -70.0), (-175.0, -65.0), (-165.0, -70.0), (-165.0, -80.0), (-175.0, -85.0),
            (175.0, -80.0), (175.0, -70.0)]
    row = _cut(spark, ring)
    parts = [[(p.x, p.y) for p in part[0]] for part in row.parts]
    assert len(parts) == 2
    for part in parts:
        xs = [x for x, _ in part]
        assert all(-180 <= x <= 180 for x in xs)
        assert part[0] == part[-1]
    west = next(p for p in parts if max(x for x, _ in p) == 180.0)
    assert set(west) == {(180.0, -82.5), (175.0, -80.0), (175.0, -70.0), (180.0, -67.5)}


def test_east_edge_stored_as_minus_180_stays_one_polygon(spark):
    ring = [(176.25, 0.0), (-180.0, 1.25), (-180.0, 3.75), (176.25, 5.0), (172.5, 3.75),
            (172.5, 1.25), (176.25, 0.0)]
    row = _cut(spark, ring)
    assert len(row.parts) == 1
    assert max(p.x for p in row.parts[0][0]) == 180.0


def test_ring_without_crossing_is_unchanged(spark):
    ring = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0)]
    row = _cut(spark, ring)
    assert [[(p.x, p.y) for p in part[0]] for part in row.parts] == [ring]
    assert row.a == 1.0


def test_cut_preserves_area(spark):
    ring = [(178.0, 0.0), (-178.0, 0.0), (-178.0, 2.0), (178.0, 2.0), (178.0, 0.0)]
    df = spark.createDataFrame([([ring],)], f"g {POLYGON.simpleString()}")
    parts = df.select(F.explode(wrap_dateline(F.col("g"))).alias("p"))
    total = parts.select(F.sum(polygon_area("p"))).first()[0]
    assert total == pytest.approx(8.0)


def test_polygon_wkt(spark):
    df = spark.createDataFrame([([[(0.0, 0.0), (0.5, 1e-7), (0.0, 0.0)]],)], f"g {POLYGON.simpleString()}")
    assert df.select(polygon_wkt("g")).first()[0] == "POLYGON ((0.0 0.0, 0.5 1.0E-7, 0.0 0.0))"


@pytest.mark.parametrize("lon,lat,az,ex,ey", [
    (0.0, 0.0, 0.0, 0.0, 0.018087390), (0.0, 0.0, 90.0, 0.017966306, 0.0),
    (10.0, 60.0, 0.0, 10.0, 60.017951317), (10.0, 60.0, 90.0, 10.035842289, 59.999995137)])
def test_destination_known_values(spark, lon, lat, az, ex, ey):
    p = spark.range(1).select(destination(F.lit(lon), F.lit(lat), F.lit(az), F.lit(2000.0)).alias("p")).first().p
    assert p.x == pytest.approx(ex, abs=1e-9)
    assert p.y == pytest.approx(ey, abs=1e-9)


def test_buffer_ring_round_trip_distance(spark):
    df = spark.createDataFrame([(179.99, 0.0), (-45.5, -33.25)], "lon double, lat double")
    rings = df.select("lon", "lat", F.explode(buffer_ring(F.col("lon"), F.col("lat"))).alias("p"))
    d = rings.select(distance(F.col("lon"), F.col("lat"), F.col("p.x"), F.col("p.y")).alias("d")).collect()
    assert len(d) == 42
    assert all(abs(r.d - 2000.0) < 1e-6 for r in d)
