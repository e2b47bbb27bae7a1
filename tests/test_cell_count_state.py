"""Per-batch cell-count state against a brute-force recount of the merged records."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tessera.functions.geometry import POLYGON
from tessera.operators.spatial_join import index_polygons
from tessera.streaming.delta_stream import (BUCKET, FEED_SCHEMA, CellCountState, id_bucket, lookup,
                                            touched_buckets)

# Four unit squares; a point on a shared side or corner lies in each square it touches.
SQUARES = {1: (0, 0), 2: (1, 0), 3: (0, 1), 4: (1, 1)}
T0 = dt.datetime(2020, 1, 1)


def _square(x0, y0):
    ring = [(float(x0), float(y0)), (x0 + 1.0, float(y0)), (x0 + 1.0, y0 + 1.0), (float(x0), y0 + 1.0),
            (float(x0), float(y0))]
    return [[{"x": x, "y": y} for x, y in ring]]


def _covering(lat, lon):
    if lat is None or lon is None:
        return []
    return [i for i, (x0, y0) in SQUARES.items() if x0 <= lon <= x0 + 1 and y0 <= lat <= y0 + 1]


def _snapshot_rows():
    rows = []
    for i in range(1, 41):
        lat, lon = (i % 7) * 0.3, (i % 5) * 0.45
        rows.append((i, T0, lat, lon))
    rows.append((41, T0, 1.0, 1.0))       # the shared corner of all four squares
    rows.append((42, T0, None, 0.5))      # no latitude: in no square
    rows.append((43, T0, 5.0, 5.0))       # outside every square
    return rows


def _feed_batches():
    def change(gid, op, lat, lon, li_days, arrival_s):
        return (gid, op, "d", 1, "XX", lat, lon, T0, T0 + dt.timedelta(days=li_days),
                T0 + dt.timedelta(days=30, seconds=arrival_s))
    first = [
        change(1, "upsert", 1.5, 1.5, 1, 1),      # moves to square 4
        change(1, "upsert", 1.5, 1.5, 1, 1),      # repeated row
        change(2, "delete", None, None, 1, 2),    # leaves
        change(3, "upsert", 0.1, 0.1, -1, 3),     # older than the snapshot: ignored
        change(42, "upsert", 0.5, 0.5, 1, 4),     # gains a latitude
        change(100, "upsert", 1.0, 0.5, 1, 5),    # new record on the side of squares 1 and 3
        change(4, "upsert", None, 1.2, 1, 6),     # loses its latitude
    ]
    second = [
        change(1, "upsert", 0.2, 0.2, 2, 10),     # moves again, to square 1
        change(2, "upsert", 0.5, 1.5, 1, 11),     # same time as its delete, arrives later: back
        change(100, "delete", None, None, 2, 12),
        change(41, "upsert", 1.9, 0.1, 0, 13),    # same time as the snapshot, arrives later: wins
        change(101, "upsert", 1.5, 0.5, 1, 14),
        change(101, "delete", None, None, 1, 15),  # delete arrives after the upsert at the same time
    ]
    return [first, second]


def _brute_counts(snapshot, batches):
    versions = {}
    for gid, li, lat, lon in snapshot:
        versions.setdefault(gid, []).append((li, -1, 0, lat, lon))
    for batch in batches:
        for gid, op, _, _, _, lat, lon, _, li, arr in set(batch):
            versions.setdefault(gid, []).append((li, arr.timestamp(), 1 if op == "delete" else 0, lat, lon))
    counts = {}
    for vs in versions.values():
        li, arr, rank, lat, lon = max(vs, key=lambda v: v[:3])
        if rank == 0:
            for cell in _covering(lat, lon):
                counts[cell] = counts.get(cell, 0) + 1
    return counts


def _run(spark, scratch, n_buckets):
    snapshot_rows = _snapshot_rows()
    snapshot = spark.createDataFrame(snapshot_rows, "gbifid long, lastinterpreted timestamp, "
                                                    "decimallatitude double, decimallongitude double")
    layer = spark.createDataFrame([(i, _square(*xy)) for i, xy in SQUARES.items()],
                                  f"id long, geometry {POLYGON.simpleString()}")
    initial = spark.createDataFrame(list(_brute_counts(snapshot_rows, []).items()), "id long, n_occurrences long")
    state = CellCountState(spark, f"{scratch}/state", snapshot, index_polygons(layer), initial,
                           n_buckets=n_buckets)
    batches = _feed_batches()
    for batch_id, rows in enumerate(batches):
        state.apply(spark.createDataFrame(rows, FEED_SCHEMA), batch_id)
    got = {r.id: r.n_occurrences for r in state.latest_counts(len(batches) - 1).collect()}
    return state, got, _brute_counts(snapshot_rows, batches)


def test_counts_match_recount_with_buckets(spark, scratch):
    state, got, want = _run(spark, scratch, 8)
    assert got == want
    assert state.snapshot.select(BUCKET).distinct().count() > 1


def test_counts_match_recount_sized_buckets(spark, scratch):
    _, got, want = _run(spark, scratch, None)
    assert got == want


def test_batches_write_only_their_buckets(spark, scratch):
    state, got, want = _run(spark, scratch, 64)
    assert got == want
    for batch_id, rows in enumerate(_feed_batches()):
        ids = spark.createDataFrame([(row[0],) for row in rows], "gbifid long").select(id_bucket(64))
        folders = {f for f in os.listdir(f"{scratch}/state/versions/batch={batch_id}") if f.startswith(BUCKET)}
        assert folders == {f"{BUCKET}={b}" for b in touched_buckets(ids)}
    changed = {row[0] for rows in _feed_batches() for row in rows}
    assert sorted(r.gbifid for r in state.versions(list(range(64)), 1).collect()) == sorted(changed)


def test_new_state_object_goes_on_and_replays(spark, scratch):
    _, _, want = _run(spark, scratch, 8)
    grown = spark.createDataFrame([(i, T0, 0.5, 0.5) for i in range(500, 600)],
                                  "gbifid long, lastinterpreted timestamp, decimallatitude double, decimallongitude double")
    layer = spark.createDataFrame([(i, _square(*xy)) for i, xy in SQUARES.items()],
                                  f"id long, geometry {POLYGON.simpleString()}")
    again = CellCountState(spark, f"{scratch}/state", grown, index_polygons(layer),
                           spark.createDataFrame([], "id long, n_occurrences long"), n_buckets=3)
    again.apply(spark.createDataFrame(_feed_batches()[1], FEED_SCHEMA), 1)
    assert {r.id: r.n_occurrences for r in again.latest_counts(1).collect()} == want


def test_snapshot_lookup_prunes_buckets(spark, scratch, capsys):
    state, _, _ = _run(spark, scratch, 8)
    ids = spark.createDataFrame([(1,), (2,)], "gbifid long").select(id_bucket(8), "gbifid")
    buckets = touched_buckets(ids)
    assert 1 <= len(buckets) <= 2
    found = lookup(state.snapshot, ids, buckets)
    capsys.readouterr()
    found.explain("formatted")
    scan_filters = [ln for ln in capsys.readouterr().out.splitlines() if ln.startswith("PartitionFilters:")]
    assert scan_filters and all("_bucket" in ln and " IN (" in ln for ln in scan_filters)
    assert sorted(r.gbifid for r in found.select(F.col("gbifid")).collect()) == [1, 2]
