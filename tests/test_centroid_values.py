"""The centroid catalog and the grid reports, recomputed row by row in Python."""

import json
import math
import os
from collections import Counter, defaultdict

import pytest

from tessera.plans import centroids, grid


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def read(spark, tables):
    return lambda name: spark.read.parquet(f"{tables}/{name}.parquet").collect()


def _rows(df):
    return Counter(map(tuple, df.collect()))


def _features(body):
    """The feature list of a response, or None where it can't be used."""
    try:
        found = json.loads(body, parse_float=str, parse_int=str)["resultSet"]["features"]
    except (TypeError, ValueError, KeyError):
        return None
    return found if isinstance(found, list) else None


@pytest.fixture(scope="module")
def spellings(read):
    names = ("genc_name", "iso_name_en", "cldr_short_en", "cldr_variant_en", "country_name_en")
    return {(r.iso2c, r.iso3c, r[name]) for r in read("country_codes") for name in names
            if None not in (r.iso2c, r.iso3c, r[name]) and "&" not in r[name]}


@pytest.fixture(scope="module")
def country_points(read):
    """Distinct (name, lon, lat) of the features that stand for a whole country."""
    found = set()
    for r in read("gazetteer_responses"):
        for f in _features(r.body) or ():
            place, about = (f.get("geometry") or {}).get("coordinates") or (), f.get("properties") or {}
            if len(place) >= 2 and None not in place[:2] and about.get("parsePattern") is not None \
                    and about.get("uncertaintyRadiusMeters") == "301":
                found.add((about["parsePattern"], *place[:2]))
    return found


@pytest.fixture(scope="module")
def gazetteer(spellings, country_points):
    return Counter((iso2, iso3, name, float(lon), float(lat)) for iso2, iso3, name in spellings
                   for pattern, lon, lat in country_points if pattern == name)


@pytest.fixture(scope="module")
def catalog(read, gazetteer):
    points = Counter()
    for (iso2, iso3, _, lon, lat), n in gazetteer.items():
        points[iso2, iso3, lon, lat, "http://geo-locate.org"] += n
    for r in read("country_reference"):
        if r.type == "country":
            points[r.iso2, r.iso3, r.centroid_lon, r.centroid_lat, "CoordinateCleaner"] += 1
    titles, areas = defaultdict(list), defaultdict(list)
    for r in read("countries"):
        titles[r.iso2, r.iso3].append(r.title)
    for r in read("land_area"):
        areas[r.iso2c].append(r.value)
    rows = Counter()
    for point, n in points.items():
        for title in titles[point[:2]]:
            if None not in (*point, title):
                for area in areas[point[0]] or [None]:
                    rows[(*point, title, area)] += n
    return rows


def test_gazetteer_points(spark, tables, spellings, country_points, gazetteer):
    assert gazetteer
    assert _rows(centroids.gazetteer_centroids(spark, tables).select("iso2c", "iso3c", "value", "lon", "lat")) == gazetteer
    known = {name for *_, name in spellings}
    assert _rows(centroids.gazetteer_unmatched_patterns(spark, tables)) == Counter(
        Counter(name for name, *_ in country_points if name not in known).items())
    found = {(iso3, name) for _, iso3, name, *_ in gazetteer}
    assert _rows(centroids.names_without_gazetteer_point(spark, tables)) == Counter(
        s for s in spellings if s[1:] not in found)


def test_failed_responses(spark, tables, read):
    def reason(r):
        return ("status" if r.http_status != 200 else "no_body" if r.body is None
                else "unparseable" if _features(r.body) is None else None)
    assert _rows(centroids.gazetteer_fetch_failures(spark, tables)) == Counter(
        (r.response_id, r.query, r.http_status, reason(r)) for r in read("gazetteer_responses") if reason(r))


def test_catalog(spark, tables, read, catalog):
    assert catalog
    assert _rows(centroids.centroid_catalog(spark, tables)) == catalog
    listed = {r.iso3 for r in read("countries")}
    left_out = min(row[1] for row in catalog)
    assert _rows(centroids.centroids_with_outline(spark, tables, [left_out])) == Counter(
        {row: n for row, n in catalog.items() if row[1] in listed - {left_out}})


def test_source_offsets(spark, tables, catalog):
    points = {row[:5] for row in catalog}
    want = Counter((a[1], *a[2:4], *b[2:4]) for a in points for b in points
                   if a[:2] == b[:2] and a[4] == "http://geo-locate.org" and b[4] == "CoordinateCleaner")
    got = centroids.centroid_source_offsets(spark, tables).collect()
    assert want and Counter(tuple(r)[:5] for r in got) == want
    for r in got:  # a sphere's distances differ from the ellipsoid's by less than 0.6 percent
        lon0, lat0, lon1, lat1 = map(math.radians, tuple(r)[1:5])
        chord = math.sin((lat1 - lat0) / 2) ** 2 + math.cos(lat0) * math.cos(lat1) * math.sin((lon1 - lon0) / 2) ** 2
        assert r.distance_m == pytest.approx(2 * 6371008.8 * math.asin(math.sqrt(chord)), rel=0.006, abs=0.01)


def test_grid_reports(spark, tables, read):
    rings, vertices = defaultdict(list), sorted({tuple(r[c] for c in ("res", "id", "seq", "lon", "lat"))
                                                 for r in read("grid_vertices") if r.centroid == 0})
    for res, cell, _, lon, lat in vertices:
        rings[res, cell].append((lon, lat))
    cut = {key for key, ring in rings.items()
           if any(abs(a[0] - b[0]) > 180 for a, b in zip(ring, ring[1:] + ring[:1]))}
    assert cut
    parts = {(r.res, r.id): r.n_parts for r in grid.dateline_cut_cells(spark, tables).collect()}
    assert set(parts) == cut
    for r in grid.spatial_extent_layer(spark, tables).collect():
        own = [key for key in rings if key[0] == r.res]
        lons, lats = zip(*(p for key in own for p in rings[key]))
        edge = [-180.0, 180.0] if cut & set(own) else []
        assert tuple(r) == (r.res, len(own), sum(parts.get(key, 1) for key in own), min([*lons, *edge]),
                            max([*lons, *edge]), min(lats), max(lats))
    stored = grid.cell_grid_layer(spark, tables).collect()
    assert [(r.id, [(p.x, p.y) for p in r.geometry[0]]) for r in stored] == [
        (cell, ring) for (res, cell), ring in rings.items() if (res, cell) == (6, 246)]
    listed = defaultdict(list)
    for r in sorted(grid.polygons_to_vertices(spark, tables, divisor=2.0).collect()):
        listed[r.id].append((r.x * 2, r.y * 2))
    whole = {cell: ring for (res, cell), ring in rings.items() if res == 5 and (res, cell) not in cut}
    for cell, ring in whole.items():
        assert listed[cell] == (ring if ring[0] == ring[-1] else [*ring, ring[0]])
    assert set(listed) == {cell for res, cell in rings if res == 5}
