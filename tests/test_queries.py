"""Jobs over the shared tables, checked against independent computations."""

import math
import os
from fractions import Fraction

import duckdb
import pytest
from pyspark.sql import functions as F

from tessera.plans import buffers, centroids, geocoding, grid, oracle


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _duck(tables_dir, sql):
    con = duckdb.connect()
    for name in ("occurrence", "occurrence_delta", "country_codes", "institutions"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _norm(v):
    if isinstance(v, float) and v == 0:
        return 0.0
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return (v - v.utcoffset()).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(oracle.reference_sql()))
def test_reference_sql(spark, tables, name):
    from tessera.plans import delta, quality
    func = {"distinct_coordinates": geocoding.distinct_coordinates,
            "hot_coordinates": geocoding.hot_coordinates,
            "spatial_extent_points": geocoding.spatial_extent_points,
            "dataset_spatial_extent": geocoding.dataset_spatial_extent,
            "coordinate_validity_summary": quality.coordinate_validity_summary,
            "duplicate_occurrence_clusters": quality.duplicate_occurrence_clusters,
            "country_name_variants": centroids.country_name_variants,
            "clean_column_names": buffers.clean_institution_columns,
            "dedupe_delta_feed": delta.dedupe_delta_feed,
            "stale_delta_rows": delta.stale_delta_rows}[name]
    got = sorted((tuple(_norm(v) for v in r) for r in func(spark, tables).collect()), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in _duck(tables, oracle.reference_sql()[name])), key=_key)
    assert got == exp


def _covers(rings, x, y):
    X, Y = Fraction(x), Fraction(y)
    inside = False
    for ring in rings:
        for a, b in zip(ring, ring[1:]):
            x0, y0, x1, y1 = map(Fraction, (a.x, a.y, b.x, b.y))
            d = (x1 - x0) * (Y - y0) - (X - x0) * (y1 - y0)
            if d == 0 and min(x0, x1) <= X <= max(x0, x1) and min(y0, y1) <= Y <= max(y0, y1):
                return True
            if (y0 > Y) != (y1 > Y) and X < x0 + (Y - y0) * (x1 - x0) / (y1 - y0):
                inside = not inside
    return inside


@pytest.mark.parametrize("res", [5, 6])
def test_spatial_join_hex_brute_force(spark, tables, res):
    polys = grid.hex_grid_layer(spark, tables, res).collect()
    pts = geocoding.distinct_coordinates(spark, tables).collect()
    got = sorted((r.id, r.decimallatitude + 0.0, r.decimallongitude + 0.0)
                 for r in geocoding.spatial_join_hex(spark, tables, res).collect())
    exp = []
    for p in pts:
        y, x = p.decimallatitude, p.decimallongitude
        if not (math.isfinite(x) and math.isfinite(y)):
            continue
        for poly in polys:
            xs = [q.x for q in poly.geometry[0]]
            ys = [q.y for q in poly.geometry[0]]
            if min(xs) <= x <= max(xs) and min(ys) <= y <= max(ys) and _covers(poly.geometry, x, y):
                exp.append((poly.id, y + 0.0, x + 0.0))
    assert got == sorted(exp)


def test_hex_layer_cut_keeps_area(spark, tables):
    areas = grid.hex_cell_areas(spark, tables).collect()
    rings = grid.grid_rings(spark.read.parquet(f"{tables}/grid_vertices.parquet"), 5).collect()
    unwrapped = {}
    for r in rings:
        pts = [(p.x + 360.0 if p.x < 0 else p.x, p.y) for p in r.ring]
        crosses = any(abs(b.x - a.x) > 180 and not {a.x, b.x} == {-180.0, 180.0}
                      for a, b in zip(r.ring, r.ring[1:]))
        use = pts if crosses else [(p.x, p.y) for p in r.ring]
        s = sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(use, use[1:]))
        unwrapped[r.id] = abs(s) / 2
    for a in areas:
        assert a.area == pytest.approx(unwrapped[a.id], rel=1e-12, abs=1e-9)


def test_per_cell_counts_equal_join_back(spark, tables):
    counts = {r.id: r.n_occurrences for r in geocoding.occurrences_per_cell(spark, tables).collect()}
    rows = geocoding.join_back_hex(spark, tables).groupBy("id").count().collect()
    assert counts == {r.id: r["count"] for r in rows}


def test_species_estimate_exact_when_small(spark, tables):
    exact = {r.id: r.n_species for r in geocoding.species_richness_per_cell(spark, tables).collect()}
    approx = {r.id: r.n_species_est for r in geocoding.approx_species_richness_per_cell(spark, tables).collect()}
    assert exact == approx


def test_approx_distinct_coordinates_exact_when_small(spark, tables):
    row = geocoding.approx_distinct_coordinates(spark, tables).first()
    assert row.n_points_est == geocoding.distinct_coordinates(spark, tables).count()


def test_buffer_layers_shape(spark, tables):
    layer = buffers.institution_buffer_layer(spark, tables)
    rows = layer.select("ID", F.size(F.col("geometry")[0]).alias("n")).collect()
    assert rows and all(r.n >= 4 for r in rows)
    whole = [r for r in rows if r.n == 21]
    assert len(whole) >= len(rows) - 50


def test_centroid_ids_are_gap_free(spark, tables):
    ids = sorted({r.ID for r in buffers.centroid_buffer_layer(spark, tables).select("ID").collect()})
    assert ids == list(range(1, len(ids) + 1))


def test_country_mismatch_near_centroids(spark, tables):
    from tessera.plans import flags
    rows = flags.centroid_join_back_rows(spark, tables).where("gbifid is not null").collect()
    stated = {r.gbifid: r.countrycode for r in spark.read.parquet(f"{tables}/occurrence.parquet")
              .select("gbifid", "countrycode").collect()}
    per = {}
    for r in rows:
        per.setdefault(r.gbifid, set()).add(r.iso2)
    exp = sorted((g, stated[g], sorted(s)) for g, s in per.items()
                 if stated[g] is not None and stated[g] not in s)
    got = sorted((r.gbifid, r.countrycode, list(r.centroid_iso2s))
                 for r in flags.country_mismatch_near_centroids(spark, tables).collect())
    assert got == exp
