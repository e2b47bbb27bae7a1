"""Species jobs against plain Python on the occurrence table and on rows made for hard cases."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tessera.plans import species
from tessera.plans.geocoding import join_back_hex, spatial_join_hex

SCHEMA = "specieskey long, decimallatitude double, decimallongitude double"


@pytest.fixture(scope="module")
def records(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/occurrence.parquet").select(
        "gbifid", "specieskey", "decimallatitude", "decimallongitude").collect()
    return [tuple(r) for r in rows]


def points_of(rows):
    found = defaultdict(Counter)
    for key, lat, lon in rows:
        if key is not None and lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180:
            found[key][lat + 0.0, lon + 0.0] += 1
    return found


def km(a, b):
    (p, l), (q, m) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2)))


def plain_outliers(rows, radius):
    out = []
    for key, points in points_of(rows).items():
        core = [p for p in points if sum(km(p, q) <= radius for q in points) >= 3]
        if core:
            out += [(key, *p, n) for p, n in points.items() if all(km(p, q) > radius for q in core)]
    return sorted(out)


def test_outliers_across_the_dateline_and_poles(spark):
    pick = random.Random(2)
    rows = [(1, pick.uniform(-5, 5), pick.choice([-1, 1]) * pick.uniform(172, 180)) for _ in range(60)]
    rows += [(2, pick.uniform(80, 90), pick.uniform(-180, 180)) for _ in range(40)] + [(2, 90.0, 10.0), (2, -90.0, 0.0)] * 2
    rows += [(3, pick.uniform(-90, 90), pick.uniform(-180, 180)) for _ in range(300)]
    rows += [(4, 10.0, 10.0), (4, 10.0, 10.0), (4, 11.0, 10.0), (5, 0.0, -0.0), (5, -0.0, 0.0), (5, 1.0, 1.0), (5, 2.0, 2.0), (5, 50.0, 50.0)]
    rows += [(None, 1.0, 1.0), (3, None, 1.0), (3, float("nan"), 1.0), (3, 91.0, 1.0), (3, 1.0, float("inf"))]
    for radius in (300.0, 1000.0, 4000.0):
        found = species.coordinate_outliers(spark.createDataFrame(rows, SCHEMA), radius).collect()
        assert sorted(tuple(r) for r in found) == plain_outliers(rows, radius), radius


def generated_rows(plan):
    """Rows that the explode steps of an executed plan put out."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return generated_rows(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return generated_rows(plan.plan())
    own = plan.metrics().get("numOutputRows").get().value() if kind == "GenerateExec" else 0
    return own + sum(generated_rows(plan.children().apply(k)) for k in range(plan.children().size()))


def test_scattered_points_are_not_multiplied(spark, monkeypatch):
    rows = [(key, key % 160 - 80.0 + step, key * 7 % 340 - 170.0) for key in range(500) for step in (0, 3)]
    save, generated = species.checkpoint, []

    def counted(df, name):
        df.collect()
        generated.append(generated_rows(df._jdf.queryExecution().executedPlan()))
        return save(df, name)
    monkeypatch.setattr(species, "checkpoint", counted)
    assert species.coordinate_outliers(spark.createDataFrame(rows, SCHEMA)).collect() == []
    assert 0 < sum(generated) < 10 * len(rows)


def test_outliers_of_the_table(spark, data_dir, records):
    found = species.species_coordinate_outliers(spark, f"{data_dir}/sf0.001").collect()
    assert sorted(tuple(r) for r in found) == plain_outliers([r[1:] for r in records], 1000.0)


def area(points):
    """Area of the convex hull, by removing what lies inside: each edge has all points on one side."""
    points = sorted({(6371.0072 * math.radians(lon), 6371.0072 * math.sin(math.radians(lat))) for lat, lon in points})

    def half(rows):
        out = []
        for p in rows:
            while len(out) > 1 and (out[-1][0] - out[-2][0]) * (p[1] - out[-2][1]) <= (out[-1][1] - out[-2][1]) * (p[0] - out[-2][0]):
                out.pop()
            out.append(p)
        return out[:-1]
    ring = half(points) + half(points[::-1])
    return abs(sum(a[0] * b[1] - a[1] * b[0] for a, b in zip(ring, ring[1:] + ring[:1]))) / 2


def test_range_sizes_of_the_table(spark, data_dir, records):
    cells = defaultdict(set)
    for r in spatial_join_hex(spark, f"{data_dir}/sf0.001", res=6).collect():
        cells[r.decimallatitude + 0.0, r.decimallongitude + 0.0].add(r.id)
    found = {r.specieskey: r for r in species.species_range_sizes(spark, f"{data_dir}/sf0.001").collect()}
    expected = points_of(r[1:] for r in records)
    assert set(found) == set(expected)
    for key, points in expected.items():
        r = found[key]
        assert (r.n_occurrences, r.n_points, r.n_cells) == (
            sum(points.values()), len(points), len(set().union(*(cells[p] for p in points))))
        assert r.extent_km2 == pytest.approx(area(points), rel=1e-9, abs=1e-3)


def test_hull_of_points_in_many_batches(spark):
    pick = random.Random(8)
    points = [(pick.uniform(-60, 60), pick.uniform(-100, 100)) for _ in range(20_000)]
    lines = {2: [(float(k), 7.0) for k in range(5)], 3: [(1.0, 1.0)], 4: [(5.0, float(k)) for k in range(9)]}
    rows = [(1, *p) for p in points] + [(key, *p) for key, line in lines.items() for p in line]
    found = {r._species: r.extent_km2 for r in species.convex_extents(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()}
    assert found.pop(1) == pytest.approx(area(points), rel=1e-9)
    assert found == {2: 0, 3: 0, 4: 0}


def cells_of(spark, data_dir, records):
    key_of = {r[0]: r[1] for r in records}
    found = defaultdict(Counter)
    for r in join_back_hex(spark, f"{data_dir}/sf0.001").collect():
        if key_of.get(r.gbifid) is not None:
            found[r.id][key_of[r.gbifid]] += 1
    return found


def test_expected_species_of_the_table(spark, data_dir, records):
    expected = {}
    for cell, counts in cells_of(spark, data_dir, records).items():
        total = sum(counts.values())
        if total >= 50:
            expected[cell] = (total, len(counts), sum(1 - math.comb(total - n, 50) / math.comb(total, 50) for n in counts.values()))
    found = {r.id: (r.n_occurrences, r.n_species, r.es50) for r in species.es50_per_cell(spark, f"{data_dir}/sf0.001").collect()}
    assert found.keys() == expected.keys()
    for cell, row in expected.items():
        assert found[cell] == pytest.approx(row, rel=1e-9)


@pytest.mark.parametrize("total, own", [(50, 1), (10 ** 9, 1), (10 ** 9, 10 ** 9 - 49), (10 ** 12, 3), (10 ** 9, 5 * 10 ** 8), (60, 11), (60, 10)])
def test_expected_species_in_cells_of_any_size(spark, total, own):
    from fractions import Fraction
    from pyspark.sql import functions as F
    found = spark.range(1).select(species.expected_species(F.lit(total), F.lit(own))).first()[0]
    missed = Fraction(math.comb(total - own, 50), math.comb(total, 50))
    assert found == pytest.approx(float(1 - missed), rel=1e-9)


def test_turnover_of_the_table(spark, data_dir, records):
    rings = defaultdict(dict)
    for r in spark.read.parquet(f"{data_dir}/sf0.001/grid_vertices.parquet").where("res = 5 and centroid = 0").collect():
        rings[r.id][r.seq] = (-180.0 if r.lon == 180 else r.lon, r.lat)
    owners = defaultdict(set)
    for cell, ring in rings.items():
        for k in range(6):
            owners[frozenset((ring[k], ring[k + 1]))].add(cell)
    cells = cells_of(spark, data_dir, records)
    expected = []
    for a, b in {tuple(sorted(pair)) for pair in owners.values() if len(pair) == 2}:
        if cells[a] and cells[b]:
            shared = len(cells[a].keys() & cells[b].keys())
            expected.append((a, b, len(cells[a]), len(cells[b]), shared, 1 - shared / len(cells[a].keys() | cells[b].keys())))
    assert any(abs(rings[a][0][0] - rings[b][0][0]) > 300 for a, b, *_ in expected)
    assert sorted(tuple(r) for r in species.neighbour_cell_turnover(spark, f"{data_dir}/sf0.001").collect()) == sorted(expected)
