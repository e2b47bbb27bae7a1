"""Shapefile and TSV round trips, and shapefile bytes built by hand."""

import os
import struct

import pytest
from pyspark.sql import types as T

from tessera.functions.geometry import POLYGON, WGS84_WKT
from tessera.sources.shapefile import DbfField, build_dbf, read_shapefile, write_shapefile
from tessera.sources.tsv import read_geocoded_tsv, write_geocoded_tsv


def test_shapefile_round_trip(spark, scratch):
    rows = [(1, "NA", "Zoo", [[(0.0, 0.0), (0.0, 10.0), (10.0, 10.0), (10.0, 0.0), (0.0, 0.0)],
                             [(4.0, 4.0), (6.0, 4.0), (6.0, 6.0), (4.0, 6.0), (4.0, 4.0)]]),
            (2, "Ünïcode", None, [[(179.99999999999997, 0.30000000000000004), (1e-7, 1.0),
                                   (0.5, 0.5), (179.99999999999997, 0.30000000000000004)]])]
    df = spark.createDataFrame(rows, f"ID long, iso2 string, type string, geometry {POLYGON.simpleString()}")
    path = os.path.join(scratch, "layer")
    write_shapefile(df.repartition(2), path)
    back = read_shapefile(spark, path).collect()
    assert sorted((r.ID, r.iso2, r.type) for r in back) == [(1, "NA", "Zoo"), (2, "Ünïcode", None)]
    for r in back:
        orig = next(x for x in rows if x[0] == r.ID)[3]
        got = [[(p.x, p.y) for p in ring] for ring in r.geometry]
        # Rings may be reversed to the file's orientation; vertices are bit-exact.
        for a, b in zip(got, orig):
            assert a == b or a == b[::-1]


def _record(rings):
    """Polygon record content written field by field from the format description."""
    pts = [p for r in rings for p in r]
    xs, ys = [p[0] for p in pts], [p[1] for p in pts]
    starts, n = [], 0
    for r in rings:
        starts.append(n)
        n += len(r)
    return (struct.pack("<i4d2i", 5, min(xs), min(ys), max(xs), max(ys), len(rings), n)
            + struct.pack(f"<{len(rings)}i", *starts)
            + struct.pack(f"<{2 * n}d", *[c for p in pts for c in p]))


def _files(contents):
    shp, shx, offset = b"", b"", 50
    for num, content in enumerate(contents, start=1):
        shp += struct.pack(">2i", num, len(content) // 2) + content
        shx += struct.pack(">2i", offset, len(content) // 2)
        offset += 4 + len(content) // 2

    def header(words):
        return (struct.pack(">7i", 9994, 0, 0, 0, 0, 0, words) + struct.pack("<2i", 1000, 5)
                + struct.pack("<8d", 0, 0, 6, 6, 0, 0, 0, 0))
    return header(50 + len(shp) // 2) + shp, header(50 + len(shx) // 2) + shx


def _hand_built(folder, shape_type=5, prj=WGS84_WKT, deleted=False):
    os.makedirs(folder, exist_ok=True)
    # Clockwise rings: each one is a separate part of a multi-part record.
    square = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0)]
    other = [(5.0, 5.0), (5.0, 6.0), (6.0, 6.0), (6.0, 5.0), (5.0, 5.0)]
    shp, shx = _files([_record([square]), struct.pack("<i", 0), _record([square, other])])
    if shape_type != 5:
        shp = shp[:32] + struct.pack("<i", shape_type) + shp[36:]
    dbf = bytearray(build_dbf([DbfField("NAME", "C", 8, 0)], [["a"], ["b"], ["c"]]))
    if deleted:
        header_len = struct.unpack("<H", dbf[8:10])[0]
        dbf[header_len] = ord("*")
    for ext, data in ((".shp", shp), (".shx", shx), (".dbf", bytes(dbf)), (".prj", prj.encode())):
        with open(os.path.join(folder, "layer" + ext), "wb") as f:
            f.write(data)


def test_hand_built_null_multipart_deleted(spark, scratch):
    folder = os.path.join(scratch, "hand")
    _hand_built(folder, deleted=True)
    rows = read_shapefile(spark, folder).collect()
    assert sorted(r.NAME for r in rows) == ["c", "c"]


def test_non_polygon_type_is_rejected(spark, scratch):
    folder = os.path.join(scratch, "points")
    _hand_built(folder, shape_type=1)
    with pytest.raises(Exception):
        read_shapefile(spark, folder).collect()


def test_other_coordinate_system_is_rejected(spark, scratch):
    folder = os.path.join(scratch, "utm")
    _hand_built(folder, prj='PROJCS["WGS_1984_UTM_Zone_33N",GEOGCS["GCS_WGS_1984"]]')
    with pytest.raises(Exception):
        read_shapefile(spark, folder).collect()


def test_tsv_round_trip_is_bit_exact(spark, scratch):
    vals = [(1, 0.30000000000000004, 179.99999999999997, "a\tb"), (2, 1e-7, -0.0, "line\nbreak"),
            (3, -180.0, 180.0, "NA")]
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("lat", T.DoubleType()),
                           T.StructField("lon", T.DoubleType()), T.StructField("txt", T.StringType())])
    path = os.path.join(scratch, "tsv")
    write_geocoded_tsv(spark.createDataFrame(vals, schema), path)
    back = sorted(tuple(r) for r in read_geocoded_tsv(spark, path, schema).collect())
    assert back == sorted(vals)
