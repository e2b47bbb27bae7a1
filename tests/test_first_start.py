"""A stream whose first start was stopped while it wrote its tables begins with whole ones."""

import pytest
from pyspark.sql import functions as F

from tessera.functions.geometry import POLYGON
from tessera.operators.relational import lookup_complete
from tessera.operators.spatial_join import index_polygons
from tessera.streaming.delta_stream import CellCountState, NewCoordinateGeocoder


@pytest.fixture()
def index(spark):
    square = [[(0.0, 0.0), (0.0, 9.0), (9.0, 9.0), (9.0, 0.0), (0.0, 0.0)]]
    return index_polygons(spark.createDataFrame([(1, square)], f"id long, geometry {POLYGON.simpleString()}"))


def snapshot(spark, stops):
    """Forty records; a table that ``stops`` fails after some of its files are written."""
    rows = spark.range(40).repartition(4).select(
        F.col("id").alias("gbifid"), F.lit("2026-01-01").cast("timestamp").alias("lastinterpreted"),
        (F.col("id") % 9).cast("double").alias("decimallatitude"), F.lit(1.0).alias("decimallongitude"))
    stop = F.when((F.col("gbifid") == 39) & F.lit(stops), F.raise_error(F.lit("stopped"))).otherwise(F.lit(True))
    return rows.withColumn("decimallatitude", F.when(stop.cast("boolean"), F.col("decimallatitude")))


def test_new_coordinates(spark, scratch, index):
    with pytest.raises(Exception, match="stopped"):
        NewCoordinateGeocoder(spark, snapshot(spark, True), index, f"{scratch}/out", n_buckets=3)
    geocoder = NewCoordinateGeocoder(spark, snapshot(spark, False), index, f"{scratch}/out", n_buckets=3)
    assert geocoder.known.count() == 40
    # A later start keeps the first one's tables.
    again = NewCoordinateGeocoder(spark, snapshot(spark, False).limit(1), index, f"{scratch}/out", n_buckets=5)
    assert (again.known.count(), again.n_buckets) == (40, 3)


def test_cell_counts(spark, scratch, index):
    counts = spark.createDataFrame([(1, 40)], "id long, n_occurrences long")
    with pytest.raises(Exception, match="stopped"):
        CellCountState(spark, f"{scratch}/state", snapshot(spark, True), index, counts, n_buckets=3)
    state = CellCountState(spark, f"{scratch}/state", snapshot(spark, False), index, counts, n_buckets=3)
    assert state.snapshot.count() == 40 and state.latest_counts(-1).first().n_occurrences == 40


def test_complete_lookup_drops_nulls_only(spark):
    left = spark.createDataFrame([("a", 1.0), ("b", float("nan")), ("c", None)], "k string, v double")
    right = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    assert sorted(r.k for r in lookup_complete(left, right).collect()) == ["a", "b"]
