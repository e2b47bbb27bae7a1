"""Shapefile layers as a Spark data source (format name ``shapefile``).

Reading: every ``.shp`` file of a layer folder is split into record ranges
using its ``.shx`` index, and each range is one input partition, so large
layers load in parallel. Each polygon record becomes one row per simple
polygon (a clockwise ring starts a polygon, counter-clockwise rings are its
holes) with the record's ``.dbf`` attributes repeated. Null shapes and
deleted records give no row; other shape types and coordinate systems other
than WGS84 are errors.

Writing: each task writes one ``.shp``/``.shx``/``.dbf``/``.prj``/``.cpg``
set into a staging folder; the driver moves the sets of successful tasks
into the layer folder on commit and lists them in ``_layer.txt``. A layer is
what that list names, so a later save replaces it as a whole; a folder
without a list is read in full. Shells are written clockwise and holes
counter-clockwise, as the format requires.

Files are reached through ``pyarrow.fs`` so the same code reads local,
HDFS or object-store paths. The layout follows the ESRI Shapefile
Technical Description (1998) and the dBASE III table format.
"""

from __future__ import annotations

import datetime
import re
import struct
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, InputPartition,
                                    WriterCommitMessage)

from tessera.functions.geometry import POLYGON, WGS84_WKT

FORMAT = "shapefile"
SHAPE_NULL = 0
SHAPE_POLYGON = 5
RECORDS_PER_PARTITION = 50_000
_WGS84_MARKERS = ("WGS_1984", "WGS 84", "WGS84")


class ShapefileError(ValueError):
    pass


# --- file system ----------------------------------------------------------

def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme: without one, Spark's default file system holds it."""
    full = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = full.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return re.sub(r"^file:/+", "file:///", files.makeQualified(full).toString())


def _fs(path: str):
    from pyarrow import fs
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def _read_bytes(filesystem, path: str, offset: int = 0, length: int | None = None) -> bytes:
    with filesystem.open_input_file(path) as f:
        if offset:
            f.seek(offset)
        return f.read(length) if length is not None else f.read()


def _list(filesystem, folder: str, suffix: str) -> list[str]:
    from pyarrow import fs
    infos = filesystem.get_file_info(fs.FileSelector(folder, recursive=False))
    return sorted(i.path for i in infos if i.type == fs.FileType.File and i.path.lower().endswith(suffix))


LAYER_LIST = "_layer.txt"


def _layer_files(filesystem, folder: str) -> list[str]:
    """The ``.shp`` files of a layer: those the last save listed, or all of the folder."""
    from pyarrow import fs
    if filesystem.get_file_info(f"{folder}/{LAYER_LIST}").type == fs.FileType.File:
        return [f"{folder}/{name}.shp" for name in _read_bytes(filesystem, f"{folder}/{LAYER_LIST}").decode().split()]
    return _list(filesystem, folder, ".shp")


# --- coordinate system -------------------------------------------------------

def check_wgs84(prj_text: str | None, name: str = "layer") -> None:
    """Raise unless the ``.prj`` text is a geographic WGS84 system."""
    if prj_text is None:
        raise ShapefileError(f"{name}: no coordinate-system (.prj) file")
    text = prj_text.strip()
    if text.upper().startswith("PROJCS") or not any(m in text for m in _WGS84_MARKERS):
        raise ShapefileError(f"{name}: coordinate system is not WGS84: {text[:80]}")


# --- dBASE ----------------------------------------------------------------------

@dataclass
class DbfField:
    name: str
    kind: str
    length: int
    decimals: int


def parse_dbf_header(data: bytes) -> tuple[int, int, int, list[DbfField]]:
    n_records, header_len, record_len = struct.unpack("<IHH", data[4:12])
    fields = []
    pos = 32
    while pos < header_len - 1 and data[pos] != 0x0D:
        raw = data[pos:pos + 32]
        name = raw[:11].split(b"\x00")[0].decode("ascii", "replace").strip()
        fields.append(DbfField(name, chr(raw[11]), raw[16], raw[17]))
        pos += 32
    return n_records, header_len, record_len, fields


def dbf_field_type(f: DbfField) -> T.DataType:
    if f.kind in ("N", "F"):
        return T.LongType() if f.decimals == 0 and f.kind == "N" else T.DoubleType()
    if f.kind == "L":
        return T.BooleanType()
    return T.StringType()


def _decode_value(raw: bytes, f: DbfField, encoding: str):
    text = raw.decode(encoding, "replace")
    if f.kind in ("N", "F"):
        s = text.strip()
        if not s or set(s) <= {"*"}:
            return None
        return int(s) if f.decimals == 0 and f.kind == "N" else float(s)
    if f.kind == "L":
        s = text.strip().upper()
        return True if s in ("T", "Y") else False if s in ("F", "N") else None
    s = text.rstrip(" ")
    return s if s else None


def _encode_value(value, f: DbfField, encoding: str) -> bytes:
    if value is None:
        return b" " * f.length
    if f.kind == "N":
        text = str(int(value)) if f.decimals == 0 else repr(float(value))
        raw = text.encode("ascii")
        if len(raw) > f.length:
            raise ShapefileError(f"value {value!r} does not fit field {f.name}")
        return raw.rjust(f.length)
    if f.kind == "L":
        return b"T" if value else b"F"
    raw = str(value).encode(encoding)
    if len(raw) > f.length:
        raise ShapefileError(f"text of {len(raw)} bytes does not fit field {f.name}")
    return raw.ljust(f.length)


def dbf_fields_for(schema: T.StructType, geometry: str, rows: list) -> list[DbfField]:
    fields = []
    for i, sf in enumerate(schema.fields):
        if sf.name == geometry:
            continue
        name = sf.name[:10]
        if isinstance(sf.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            fields.append(DbfField(name, "N", 19, 0))
        elif isinstance(sf.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            fields.append(DbfField(name, "N", 24, 15))
        elif isinstance(sf.dataType, T.BooleanType):
            fields.append(DbfField(name, "L", 1, 0))
        else:
            longest = max([len(str(r[i]).encode("utf-8")) for r in rows if r[i] is not None] or [1])
            fields.append(DbfField(name, "C", min(max(longest, 1), 254), 0))
    return fields


def build_dbf(fields: list[DbfField], records: list[list], encoding: str = "utf-8") -> bytes:
    today = datetime.date.today()
    header_len = 32 + 32 * len(fields) + 1
    record_len = 1 + sum(f.length for f in fields)
    out = bytearray(struct.pack("<BBBBIHH", 3, today.year - 1900, today.month, today.day,
                                len(records), header_len, record_len))
    out += b"\x00" * 20
    for f in fields:
        desc = f.name.encode("ascii")[:10].ljust(11, b"\x00") + f.kind.encode("ascii")
        desc += b"\x00" * 4 + bytes([f.length, f.decimals]) + b"\x00" * 14
        out += desc
    out += b"\x0d"
    for rec in records:
        out += b" " + b"".join(_encode_value(v, f, encoding) for v, f in zip(rec, fields))
    out += b"\x1a"
    return bytes(out)


# --- shapes ---------------------------------------------------------------------

def _signed_area(ring) -> float:
    x0, y0 = ring[0]
    s = 0.0
    for (xa, ya), (xb, yb) in zip(ring, ring[1:]):
        s += (xa - x0) * (yb - y0) - (xb - x0) * (ya - y0)
    return s / 2


def split_record_rings(rings: list[list[tuple[float, float]]]) -> list[list]:
    """Group a record's rings into polygons: clockwise shells, each followed by the holes it contains.

    A hole belongs to the smallest shell around it, wherever it comes in the
    record. One without such a shell stays with the shell before it. Without
    any shell the first ring is taken as one.
    """
    rings = [r for r in rings if len(r)]
    areas = [_signed_area(r) for r in rings]
    shells = [i for i, a in enumerate(areas) if a <= 0] or [0][:len(rings)]
    polygons = {i: [rings[i]] for i in shells}
    for i, ring in enumerate(rings):
        if i not in polygons:
            around = [s for s in shells if _contains(rings[s], ring)]
            before = [s for s in shells if s < i] or shells
            polygons[min(around, key=lambda s: abs(areas[s])) if around else before[-1]].append(ring)
    return list(polygons.values())


def _contains(shell, ring) -> bool:
    """Whether most corners of ``ring`` lie inside ``shell``; corners on its edge may fall either way."""
    def inside(x, y):
        odd = False
        for (xa, ya), (xb, yb) in zip(shell, shell[1:]):
            if (ya > y) != (yb > y) and x < xa + (y - ya) / (yb - ya) * (xb - xa):
                odd = not odd
        return odd
    corners = ring[:-1] or ring
    return 2 * sum(inside(x, y) for x, y in corners) > len(corners)


def parse_polygon_content(content: bytes) -> list[list] | None:
    """Polygons of one record's content, or None for a null shape."""
    shape_type = struct.unpack("<i", content[:4])[0]
    if shape_type == SHAPE_NULL:
        return None
    if shape_type != SHAPE_POLYGON:
        raise ShapefileError(f"shape type {shape_type} is not a polygon")
    n_parts, n_points = struct.unpack("<ii", content[36:44])
    starts = list(struct.unpack(f"<{n_parts}i", content[44:44 + 4 * n_parts]))
    base = 44 + 4 * n_parts
    coords = struct.unpack(f"<{2 * n_points}d", content[base:base + 16 * n_points])
    pts = list(zip(coords[0::2], coords[1::2]))
    bounds = starts + [n_points]
    rings = [pts[bounds[i]:bounds[i + 1]] for i in range(n_parts)]
    return split_record_rings(rings)


def polygon_content(polygon: list[list]) -> tuple[bytes, tuple[float, float, float, float]]:
    """Record content of one polygon (shell clockwise, holes counter-clockwise)."""
    rings = []
    for i, ring in enumerate(polygon):
        pts = [(float(p[0]), float(p[1])) for p in ring]
        clockwise = _signed_area(pts) < 0
        if (i == 0) != clockwise:
            pts = pts[::-1]
        rings.append(pts)
    allpts = [p for r in rings for p in r]
    xs = [p[0] for p in allpts]
    ys = [p[1] for p in allpts]
    box = (min(xs), min(ys), max(xs), max(ys))
    starts, n = [], 0
    for r in rings:
        starts.append(n)
        n += len(r)
    body = struct.pack("<i4dii", SHAPE_POLYGON, *box, len(rings), n)
    body += struct.pack(f"<{len(starts)}i", *starts)
    body += struct.pack(f"<{2 * n}d", *[c for p in allpts for c in p])
    return body, box


def _header(file_len_words: int, shape_type: int, box) -> bytes:
    return (struct.pack(">7i", 9994, 0, 0, 0, 0, 0, file_len_words)
            + struct.pack("<2i", 1000, shape_type) + struct.pack("<4d", *box) + struct.pack("<4d", 0, 0, 0, 0))


def build_shp_shx(polygons: list[list | None]) -> tuple[bytes, bytes]:
    shp, shx = bytearray(), bytearray()
    boxes = []
    offset = 50
    for num, poly in enumerate(polygons, start=1):
        if poly is None or not poly:
            content = struct.pack("<i", SHAPE_NULL)
        else:
            content, box = polygon_content(poly)
            boxes.append(box)
        words = len(content) // 2
        shp += struct.pack(">2i", num, words) + content
        shx += struct.pack(">2i", offset, words)
        offset += 4 + words
    box = (min(b[0] for b in boxes), min(b[1] for b in boxes), max(b[2] for b in boxes),
           max(b[3] for b in boxes)) if boxes else (0.0, 0.0, 0.0, 0.0)
    shp_bytes = _header(50 + len(shp) // 2, SHAPE_POLYGON, box) + bytes(shp)
    shx_bytes = _header(50 + len(shx) // 2, SHAPE_POLYGON, box) + bytes(shx)
    return shp_bytes, shx_bytes


# --- data source ------------------------------------------------------------------

class _Range(InputPartition):
    def __init__(self, shp: str, first: int, last: int):
        super().__init__((shp, first, last))
        self.shp, self.first, self.last = shp, first, last


def _sibling(path: str, ext: str) -> str:
    return path[:-4] + ext


class ShapefileReader(DataSourceReader):
    def __init__(self, path: str, schema: T.StructType, geometry: str):
        self.path, self.schema, self.geometry = path, schema, geometry

    def partitions(self):
        filesystem, folder = _fs(self.path)
        parts = []
        for shp in _layer_files(filesystem, folder):
            size = filesystem.get_file_info(_sibling(shp, ".shx")).size
            n = max((size - 100) // 8, 0)
            for first in range(0, n, RECORDS_PER_PARTITION):
                parts.append(_Range(shp, first, min(first + RECORDS_PER_PARTITION, n)))
        return parts

    def read(self, partition):
        if partition is None:  # a layer without records has no partitions
            return
        filesystem, _ = _fs(self.path)
        shp, first, last = partition.shp, partition.first, partition.last
        if last <= first:
            return
        header = _read_bytes(filesystem, shp, 0, 100)
        if struct.unpack("<i", header[32:36])[0] not in (SHAPE_NULL, SHAPE_POLYGON):
            raise ShapefileError(f"{shp}: shape type is not polygon")
        index = _read_bytes(filesystem, _sibling(shp, ".shx"), 100 + 8 * first, 8 * (last - first))
        offsets = [struct.unpack(">2i", index[8 * i:8 * i + 8]) for i in range(last - first)]
        start = offsets[0][0] * 2
        end = offsets[-1][0] * 2 + 8 + offsets[-1][1] * 2
        blob = _read_bytes(filesystem, shp, start, end - start)

        dbf_path = _sibling(shp, ".dbf")
        dbf_head = _read_bytes(filesystem, dbf_path, 0, 32)
        header_len, record_len = struct.unpack("<HH", dbf_head[8:12])
        fields = parse_dbf_header(_read_bytes(filesystem, dbf_path, 0, header_len))[3]
        encoding = _encoding(filesystem, shp)
        records = _read_bytes(filesystem, dbf_path, header_len + first * record_len,
                              (last - first) * record_len)
        wanted = [f.name for f in self.schema.fields if f.name != self.geometry]
        by_name = {f.name: i for i, f in enumerate(fields)}
        for i, (off, words) in enumerate(offsets):
            rec = records[i * record_len:(i + 1) * record_len]
            if not rec or rec[0:1] == b"*":
                continue
            c0 = off * 2 - start + 8
            polys = parse_polygon_content(blob[c0:c0 + words * 2])
            if polys is None:
                continue
            values, pos = [], 1
            for f in fields:
                values.append(_decode_value(rec[pos:pos + f.length], f, encoding))
                pos += f.length
            attrs = [values[by_name[n]] if n in by_name else None for n in wanted]
            for poly in polys:
                yield tuple(attrs) + ([[tuple(p) for p in ring] for ring in poly],)


def _encoding(filesystem, shp: str) -> str:
    try:
        return _read_bytes(filesystem, _sibling(shp, ".cpg")).decode("ascii").strip() or "utf-8"
    except (FileNotFoundError, OSError):
        return "latin-1"


@dataclass
class _Written(WriterCommitMessage):
    staging: str
    stem: str
    n_records: int


class ShapefileWriter(DataSourceWriter):
    def __init__(self, path: str, schema: T.StructType, geometry: str, run: str):
        self.path, self.schema, self.geometry, self.run = path, schema, geometry, run

    def write(self, iterator):
        from pyspark import TaskContext
        ctx = TaskContext.get()
        pid = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        rows = list(iterator)
        filesystem, folder = _fs(self.path)
        staging = f"{folder}/_staging-{self.run}/{pid:05d}-{attempt}"
        filesystem.create_dir(staging, recursive=True)
        stem = f"part-{pid:05d}-{self.run}"
        gi = self.schema.names.index(self.geometry)
        keep = [i for i in range(len(self.schema.fields)) if i != gi]
        fields = dbf_fields_for(self.schema, self.geometry, rows)
        shapes = [[[(p[0], p[1]) for p in ring] for ring in r[gi]] if r[gi] else None for r in rows]
        shp, shx = build_shp_shx(shapes)
        dbf = build_dbf(fields, [[r[i] for i in keep] for r in rows])
        for ext, data in ((".shp", shp), (".shx", shx), (".dbf", dbf),
                          (".prj", WGS84_WKT.encode("ascii")), (".cpg", b"UTF-8")):
            with filesystem.open_output_stream(f"{staging}/{stem}{ext}") as out:
                out.write(data)
        return _Written(staging, stem, len(rows))

    def commit(self, messages):
        filesystem, folder = _fs(self.path)
        for m in messages:
            if m is None:
                continue
            for ext in (".shp", ".shx", ".dbf", ".prj", ".cpg"):
                filesystem.move(f"{m.staging}/{m.stem}{ext}", f"{folder}/{m.stem}{ext}")
        with filesystem.open_output_stream(f"{folder}/_staging-{self.run}/{LAYER_LIST}") as out:
            out.write("\n".join(sorted(m.stem for m in messages if m is not None)).encode())
        filesystem.move(f"{folder}/_staging-{self.run}/{LAYER_LIST}", f"{folder}/{LAYER_LIST}")
        filesystem.delete_dir(f"{folder}/_staging-{self.run}")

    def abort(self, messages):
        filesystem, folder = _fs(self.path)
        try:
            filesystem.delete_dir(f"{folder}/_staging-{self.run}")
        except (FileNotFoundError, OSError):
            pass


class ShapefileDataSource(DataSource):
    """``spark.read.format("shapefile").load(folder)`` and the matching writer."""

    @classmethod
    def name(cls):
        return FORMAT

    def _geometry(self) -> str:
        return self.options.get("geometry", "geometry")

    def schema(self):
        path = self.options["path"]
        filesystem, folder = _fs(path)
        shps = _layer_files(filesystem, folder)
        if not shps:
            raise ShapefileError(f"{path}: no .shp file")
        for shp in shps:
            try:
                prj = _read_bytes(filesystem, _sibling(shp, ".prj")).decode("ascii", "replace")
            except (FileNotFoundError, OSError):
                prj = None
            check_wgs84(prj, shp)
        dbf = _sibling(shps[0], ".dbf")
        head = _read_bytes(filesystem, dbf, 0, 32)
        header_len = struct.unpack("<H", head[8:10])[0]
        fields = parse_dbf_header(_read_bytes(filesystem, dbf, 0, header_len))[3]
        return T.StructType([T.StructField(f.name, dbf_field_type(f)) for f in fields]
                            + [T.StructField(self._geometry(), POLYGON)])

    def reader(self, schema):
        self.schema()
        return ShapefileReader(self.options["path"], schema, self._geometry())

    def writer(self, schema, overwrite):
        return ShapefileWriter(self.options["path"], schema, self._geometry(), uuid.uuid4().hex[:12])


def register(spark: SparkSession) -> None:
    """Register the data source; its code travels to the Python workers by value."""
    import tessera
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(tessera)
    spark.dataSource.register(ShapefileDataSource)


def read_shapefile(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Load a layer folder: attribute columns plus ``geometry`` (one row per simple polygon)."""
    register(spark)
    reader = spark.read.format(FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(qualified(spark, path))


def write_shapefile(df: DataFrame, path: str, geometry: str = "geometry") -> None:
    """Save a polygon layer (attributes and geometry) as one shapefile set per task."""
    register(df.sparkSession)
    names = [c[:10] for c in df.columns if c != geometry]
    if len(set(names)) != len(names):
        raise ShapefileError("attribute names must stay unique within 10 characters")
    df.write.format(FORMAT).option("geometry", geometry).mode("append").save(qualified(df.sparkSession, path))
