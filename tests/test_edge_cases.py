"""Edge cases of joins, merges, layers and staged tables, each against an independent computation."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tessera.functions.dateline import wrap_dateline
from tessera.functions.gazetteer import is_valid_json
from tessera.functions.geometry import POLYGON, covers, polygon_edges
from tessera.operators.spatial_join import MAX_RAISE, choose_levels, index_polygons, spatial_join
from tessera.operators.staging import replace_table, stage_table
from tessera.plans.delta import OCCURRENCE_COLUMNS, merge_feed, upsert_occurrences
from tessera.sources.shapefile import read_shapefile, split_record_rings, write_shapefile


def _ring(*points):
    return [tuple(map(float, p)) for p in points]


def _layer(spark, polygons):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("geometry", POLYGON)])
    return spark.createDataFrame(polygons, schema)


@pytest.mark.parametrize("unit", [1.0, 0.003, 1e-9, 1e-40])
def test_containment_is_exact_at_any_size(spark, unit):
    """Points close to the edge y = x / 3, near the origin and near both axes."""
    rng = random.Random(1)
    triangle = [(0.0, 0.0), (3 * unit, unit), (0.0, unit), (0.0, 0.0)]
    points = []
    for _ in range(400):
        x = rng.uniform(0, 3) * unit * rng.choice([1, 1e-3, 1e-12])
        y = x / 3
        points.append((x, y * (1 + rng.choice([0, 0, 1, -1, 2]) * 2.0 ** -52)))

    def inside(x, y):
        x, y = Fraction(x), Fraction(y)
        return x >= 0 and y <= Fraction(unit) and y * Fraction(3 * unit) >= x * Fraction(unit)

    joined = spark.createDataFrame(points, "x double, y double").crossJoin(_layer(spark, [(1, [triangle])]))
    got = joined.withColumn("edges", polygon_edges("geometry")).select("x", "y", covers("edges", "x", "y").alias("c")).collect()
    assert [r for r in got if r.c != inside(r.x, r.y)] == []


def test_small_polygons_stay_apart_from_a_global_one(spark):
    square = lambda x, y, d: [_ring((x, y), (x, y + d), (x + d, y + d), (x + d, y), (x, y))]
    layer = _layer(spark, [(i, square(i * 3.0, 0.0, 0.01)) for i in range(50)] + [(99, square(-170.0, -80.0, 160.0))])
    cells = index_polygons(layer).cells
    most = cells.groupBy("_sj_level", "_sj_cx", "_sj_cy").count().agg(F.max("count")).first()[0]
    assert most == 1
    points = spark.createDataFrame([(0.005, 3.005), (0.5, 3.5), (-10.0, -100.0)], "decimallatitude double, decimallongitude double")
    assert sorted(r.id for r in spatial_join(points, layer).collect()) == [1, 99]
    for source, used in choose_levels({k: 1 for k in range(-8, 9)}).items():
        assert source <= used <= source + MAX_RAISE


def test_merge_replaces_the_snapshot(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    for name in ("occurrence", "occurrence_delta"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    snapshot, feed = (spark.read.parquet(f"{source}/{n}.parquet") for n in ("occurrence", "occurrence_delta"))
    expected = {r.gbifid: (r.lastinterpreted, r.decimallatitude) for r in snapshot.collect()}
    best = {}
    for r in feed.collect():
        key = (r.lastinterpreted, r.ingested_at, r.op == "delete")
        if r.gbifid not in best or key > best[r.gbifid][0]:
            best[r.gbifid] = (key, r)
    for i, (_, r) in best.items():
        if i not in expected or r.lastinterpreted >= expected[i][0]:
            expected[i] = (r.lastinterpreted, r.decimallatitude) if r.op != "delete" else None
    expected = {i: v for i, v in expected.items() if v}
    path = f"{scratch}/occurrence.parquet"
    for _ in range(2):  # a second run changes nothing
        merged = upsert_occurrences(spark, scratch, output=path)
        assert merged.columns == OCCURRENCE_COLUMNS
        rows = merged.collect()
        assert len(rows) == len(expected)
        same = lambda a, b: a == b or (a != a and b != b)
        assert all(r.lastinterpreted == expected[r.gbifid][0] and same(r.decimallatitude, expected[r.gbifid][1]) for r in rows
                   if r.gbifid not in best or best[r.gbifid][1].op != "delete")
    broken = merge_feed(merged, feed).withColumn("year", F.raise_error(F.lit("stop")).cast("int"))
    with pytest.raises(Exception, match="stop"):
        replace_table(broken, path)
    assert spark.read.parquet(path).count() == len(expected)


def test_staged_tables_stay_apart(spark):
    first, second = (stage_table(spark.range(n), name="numbers") for n in (3, 5))
    assert (first.count(), second.count()) == (3, 5)


def test_layer_saves(spark, scratch):
    square = lambda x: [_ring((x, 0), (x, 1), (x + 1, 1), (x + 1, 0), (x, 0))]
    path = f"{scratch}/layer"
    write_shapefile(_layer(spark, [(i, square(2 * i)) for i in range(8)]).repartition(4), path)
    assert read_shapefile(spark, path).count() == 8
    write_shapefile(_layer(spark, [(i, square(2 * i)) for i in range(2)]).coalesce(1), path)
    assert sorted(r.id for r in read_shapefile(spark, path).collect()) == [0, 1]
    write_shapefile(read_shapefile(spark, path).where("id = 77"), f"{scratch}/none")
    assert read_shapefile(spark, f"{scratch}/none").collect() == []


def test_holes_follow_their_shell():
    a = _ring((0, 0), (0, 10), (10, 10), (10, 0), (0, 0))
    b = _ring((20, 0), (20, 10), (30, 10), (30, 0), (20, 0))
    hole = _ring((2, 2), (4, 2), (4, 4), (2, 4), (2, 2))
    assert split_record_rings([a, b, hole]) == [[a, hole], [b]]
    assert split_record_rings([hole, a, b]) == [[a, hole], [b]]


def test_dateline_cut_keeps_holes(spark):
    shell = _ring((170, 0), (170, 20), (-170, 20), (-170, 0), (170, 0))
    whole = _ring((172, 2), (174, 2), (174, 4), (172, 4), (172, 2))
    crossing = _ring((178, 8), (-178, 8), (-178, 12), (178, 12), (178, 8))
    parts = _layer(spark, [(1, [shell, whole, crossing])]).select(wrap_dateline(F.col("geometry")).alias("p")).first().p
    sides = {max(x for x, _ in part[0]) > 0: part for part in parts}
    assert {side: len(part) - 1 for side, part in sides.items()} == {True: 2, False: 1}
    assert all((x > 0) == side for side, part in sides.items() for ring in part for x, _ in ring)


def test_json_bodies_count_as_a_whole(spark):
    bodies = {'{"a": 1}': True, '{"a": 1, "a": 2}': True, '{"a": 1} tail': False, '{"a": 1}] tail': False, '{"a": [1, 2': False,
              "[]": True, "": False, "1, 2": False, "{'a': 1}": False}
    got = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", is_valid_json("body").alias("ok")).collect()
    assert {r.body: r.ok for r in got} == bodies
