"""Per-batch geocoding of new coordinates against a brute-force computation."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions.geometry import POLYGON
from tessera.operators.spatial_join import index_polygons
from tessera.streaming.delta_stream import FEED_SCHEMA, NewCoordinateGeocoder

SQUARES = {1: (0, 0), 2: (1, 0)}
T0 = dt.datetime(2020, 1, 1)


def _square(x0, y0):
    ring = [(x0, y0), (x0 + 1.0, y0), (x0 + 1.0, y0 + 1.0), (x0, y0 + 1.0), (x0, y0)]
    return [[{"x": float(x), "y": float(y)} for x, y in ring]]


def _change(gid, op, lat, lon, s):
    return (gid, op, "d", 1, "XX", lat, lon, T0, T0, T0 + dt.timedelta(seconds=s))


BATCHES = [
    [_change(1, "upsert", 0.5, 0.5, 1),       # new, in square 1
     _change(2, "upsert", 0.5, 0.5, 2),       # same coordinate again in the batch
     _change(3, "upsert", 0.25, 0.25, 3),     # already in the snapshot
     _change(4, "upsert", 0.5, 1.0, 4),       # on the shared side: both squares
     _change(5, "delete", 0.75, 0.75, 5),     # deletes bring no coordinate
     _change(6, "upsert", None, 0.5, 6),
     _change(7, "upsert", 9.0, 9.0, 7)],      # matches nothing
    [_change(8, "upsert", 0.5, 0.5, 8),       # seen in the first batch
     _change(9, "upsert", 9.0, 9.0, 9),       # seen, matched nothing
     _change(10, "upsert", 0.0, -0.0, 10),    # equals (0.0, 0.0) of the snapshot
     _change(11, "upsert", 0.5, 1.5, 11)],    # new, in square 2
]


def test_new_coordinates_once_each(spark, scratch):
    layer = spark.createDataFrame([(i, _square(*xy)) for i, xy in SQUARES.items()],
                                  f"id long, geometry {POLYGON.simpleString()}")
    snapshot = spark.createDataFrame([(0.25, 0.25), (0.0, 0.0)], "decimallatitude double, decimallongitude double")
    out = f"{scratch}/matches"
    geocoder = NewCoordinateGeocoder(spark, snapshot, index_polygons(layer), out, n_buckets=4)
    for batch_id, rows in enumerate(BATCHES):
        geocoder.apply(spark.createDataFrame(rows, FEED_SCHEMA), batch_id)
    geocoder.apply(spark.createDataFrame(BATCHES[1], FEED_SCHEMA), 1)    # a replayed batch
    got = sorted(tuple(r) for r in spark.read.parquet(out)
                 .select("id", "decimallatitude", "decimallongitude", F.col("batch").cast("long")).collect())
    assert got == [(1, 0.5, 0.5, 0), (1, 0.5, 1.0, 0), (2, 0.5, 1.0, 0), (2, 0.5, 1.5, 1)]
