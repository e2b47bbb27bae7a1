"""Jobs that build on geocoded coordinates, recomputed row by row in Python.

The matches themselves are compared with a brute-force containment test, here
for the buffer layers and in ``test_queries`` for the hexagons.
"""

import math
import os
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tessera.plans import buffers, flags, geocoding, jobs, quality


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def records(spark, tables):
    rows = spark.read.parquet(f"{tables}/occurrence.parquet").select(
        "gbifid", "datasetkey", "specieskey", "year", "decimallatitude", "decimallongitude").collect()
    return [(r, _point(r.decimallatitude, r.decimallongitude)) for r in rows]


@pytest.fixture(scope="module")
def cells(spark, tables):
    """Cell ids of each coordinate."""
    found = defaultdict(list)
    for r in geocoding.spatial_join_hex(spark, tables).collect():
        found[_point(r.decimallatitude, r.decimallongitude)].append(r.id)
    return found


def _point(lat, lon):
    """The coordinate with signed zeros made equal, or None where a part is missing."""
    return None if lat is None or lon is None or math.isnan(lat) or math.isnan(lon) else (lat + 0.0, lon + 0.0)


def _covers(ring, lat, lon):
    x, y, inside = Fraction(lon), Fraction(lat), False
    for a, b in zip(ring, ring[1:]):
        x0, y0, x1, y1 = map(Fraction, (a.x, a.y, b.x, b.y))
        side = (x1 - x0) * (y - y0) - (x - x0) * (y1 - y0)
        if side == 0 and min(x0, x1) <= x <= max(x0, x1) and min(y0, y1) <= y <= max(y0, y1):
            return True
        if (y0 > y) != (y1 > y) and (side > 0) == (y1 > y0):
            inside = not inside
    return inside


def _inside(layer, records):
    """Polygon rows of each coordinate, by testing every coordinate against every polygon."""
    points = {p for _, p in records if p and all(map(math.isfinite, p))}
    found = defaultdict(list)
    for poly in layer.collect():
        ring = poly.geometry[0]
        west, east = min(p.x for p in ring), max(p.x for p in ring)
        south, north = min(p.y for p in ring), max(p.y for p in ring)
        for lat, lon in points:
            if south <= lat <= north and west <= lon <= east and _covers(ring, lat, lon):
                found[lat, lon].append(poly)
    return found


@pytest.fixture(scope="module")
def near_centroids(spark, tables, records):
    return _inside(buffers.centroid_buffer_layer(spark, tables), records)


@pytest.fixture(scope="module")
def near_institutions(spark, tables, records):
    return _inside(buffers.institution_buffer_layer(spark, tables), records)


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v + 0.0 if isinstance(v, float) else v for v in r)
                   for r in df.collect())


def test_counts_per_cell_and_key(spark, tables, records, cells):
    years, datasets, species, total = Counter(), defaultdict(Counter), defaultdict(set), Counter()
    for r, point in records:
        for cell in cells.get(point, ()) if r.gbifid is not None else ():
            years[cell, r.year] += 1
            datasets[cell][r.datasetkey] += 1
            species[cell] |= {r.specieskey} - {None}
            total[cell] += 1
    assert _rows(geocoding.occurrences_per_cell_year(spark, tables)) == Counter((*k, n) for k, n in years.items())
    assert _rows(geocoding.species_richness_per_cell(spark, tables)) == Counter(
        (cell, n, len(species[cell])) for cell, n in total.items())
    assert _rows(geocoding.top_datasets_per_cell(spark, tables)) == Counter(
        (cell, rank, key, n) for cell, per in datasets.items()
        for rank, (key, n) in enumerate(sorted(per.items(), key=lambda kn: (-kn[1], kn[0] or ""))[:3], 1))


def test_coordinates_by_number_of_cells(spark, tables, records, cells):
    assert _rows(geocoding.multi_match_coordinates(spark, tables)) == Counter(
        (*point, len(ids)) for point, ids in cells.items() if len(ids) > 1)
    assert _rows(geocoding.unmatched_coordinates(spark, tables)) == Counter({p for _, p in records if p} - set(cells))
    matches = sorted((cell, *point) for point, ids in cells.items() for cell in ids)
    assert geocoding.count_matches(spark, tables).first()[0] == len(matches)
    assert _rows(geocoding.preview_matches(spark, tables)) == Counter(
        (rank, *match) for rank, match in enumerate(matches[:20], 1))
    layer = {r.id for r in spark.read.parquet(f"{tables}/grid_vertices.parquet").where("res = 5").select("id").collect()}
    assert _rows(geocoding.cells_without_occurrences(spark, tables)) == Counter(
        (cell,) for cell in layer - {cell for cell, *_ in matches})


def test_records_near_centroids(spark, tables, records, near_centroids):
    assert near_centroids
    assert _rows(flags.spatial_join_centroid_buffers(spark, tables)) == Counter(
        (b.ID, b.iso2, b.iso3, b.source, *p) for p, found in near_centroids.items() for b in found)
    flagged = [(r, near_centroids[p]) for r, p in records if r.gbifid is not None and p in near_centroids]
    assert _rows(flags.centroid_flagged_occurrences(spark, tables)) == Counter(
        (r.gbifid, len(found), tuple(sorted({b.iso3 for b in found} - {None}))) for r, found in flagged)
    assert _rows(flags.occurrences_by_centroid_country(spark, tables)) == Counter(
        (*key, n) for key, n in Counter((b.iso3, b.source) for _, found in flagged for b in found).items())


def test_records_near_institutions(spark, tables, records, near_institutions):
    assert near_institutions
    flagged = [(r, p, near_institutions[p]) for r, p in records if r.gbifid is not None and p in near_institutions]
    assert _rows(flags.institution_join_back_rows(spark, tables)) == Counter(
        (b.ID, b.type, b.iso3, b.source, *p, r.gbifid) for r, p, found in flagged for b in found)
    assert _rows(flags.institution_flagged_occurrences(spark, tables)) == Counter(
        (r.gbifid, len(found), tuple(sorted({b.type for b in found} - {None}))) for r, _, found in flagged)
    assert _rows(flags.occurrences_by_institution_type(spark, tables)) == Counter(
        (*key, n) for key, n in Counter((b.type,) for *_, found in flagged for b in found).items())


def test_flag_rates(spark, tables, records, near_centroids, near_institutions):
    rates = defaultdict(lambda: [0, 0, 0, 0])
    for r, p in records:
        named = r.gbifid is not None
        for i, counts in enumerate((True, p is not None, named and p in near_centroids, named and p in near_institutions)):
            rates[r.datasetkey][i] += counts
    assert _rows(flags.flag_rates_by_dataset(spark, tables)) == Counter((key, *n) for key, n in rates.items())


def test_all_layers_and_sources(spark, tables, records, cells, near_centroids, near_institutions):
    fine = _rows(geocoding.spatial_join_hex_res6(spark, tables).select("id", "decimallatitude", "decimallongitude"))
    want = Counter(("hex6", *row) for row in fine.elements())
    want.update(("hex5", cell, *p) for p, found in cells.items() for cell in found)
    want.update(("centroid", b.ID, *p) for p, found in near_centroids.items() for b in found)
    want.update(("institution", b.ID, *p) for p, found in near_institutions.items() for b in found)
    assert _rows(flags.geocode_all_layers(spark, tables)) == want
    per_cell = Counter()
    at = Counter(p for r, p in records if r.gbifid is not None)
    for cell, *p in fine.elements():
        per_cell[cell] += at[tuple(p)]
    assert _rows(geocoding.occurrences_per_cell_res6(spark, tables)) == Counter(per_cell.items())
    assert _rows(jobs.occurrences_by_source(spark, tables)) == Counter(Counter(
        b.source for _, p in records for b in near_centroids.get(p, ())).items())


def test_geocoder_job(spark, tables, cells, capsys):
    saved = jobs.geocode_hex_layer_job(spark, tables)
    matches = Counter((cell, *p) for p, found in cells.items() for cell in found)
    assert f"matches: {matches.total()}" in capsys.readouterr().out
    assert _rows(saved.select("id", "latitude", "longitude")) == matches


def test_bad_coordinates_are_set_aside(spark, tables, records):
    def reason(lat, lon):
        return ("missing" if lat is None or lon is None else "nan" if math.isnan(lat) or math.isnan(lon)
                else "out_of_range" if abs(lat) > 90 or abs(lon) > 180 else None)
    bad = Counter((r.gbifid, reason(r.decimallatitude, r.decimallongitude)) for r, _ in records)
    assert _rows(quality.quarantine_invalid_coordinates(spark, tables).select("gbifid", "reason")) == Counter(
        {key: n for key, n in bad.items() if key[1]})
