"""What the records say about each species: its range, its outliers, and how communities change from cell to cell.

Records are reduced to the distinct coordinates of a species first, so a place
that is recorded a million times is one row from then on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import add, and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.coords import LAT, LON, positive_zero
from tessera.operators.staging import checkpoint
from tessera.plans.geocoding import placed_records
from tessera.sources.tables import GRID_VERTICES, OCCURRENCE, read_table

EARTH_RADIUS_KM = 6371.0
AUTHALIC_RADIUS_KM = 6371.0072
OUTLIER_RADIUS_KM = 1000.0
SAMPLE_SIZE = 50
SPECIES = "specieskey"


def species_points(occurrences: DataFrame) -> DataFrame:
    """specieskey, latitude, longitude and n: a species' records at each place on the globe."""
    on_globe = (F.abs(F.col(LAT)) <= 90) & (F.abs(F.col(LON)) <= 180)  # false for NaN, null for null
    return (occurrences.where(F.col(SPECIES).isNotNull() & on_globe)
            .groupBy(SPECIES, positive_zero(LAT).alias(LAT), positive_zero(LON).alias(LON)).agg(F.count("*").alias("n")))


# --- outliers ----------------------------------------------------------------------

#: Cubes on each side of the regions in which emptier cubes look for neighbours.
REGION = 32
CUBE = ["_cx", "_cy", "_cz"]


def _on_unit_sphere(lat: Column, lon: Column) -> list[Column]:
    lat, lon = F.radians(lat), F.radians(lon)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def _place(of: str = "") -> Column:
    return F.struct(F.col(of + LAT).alias(LAT), F.col(of + LON).alias(LON))


def _within(reach: float, a: str, b: str) -> Column:
    """Whether two places, whose columns have these prefixes, lie within ``reach`` through the unit sphere."""
    ends = zip(*[_on_unit_sphere(F.col(of + LAT), F.col(of + LON)) for of in (a, b)])
    return reduce(add, [F.pow(x - y, 2) for x, y in ends]) <= reach ** 2


def _near_points(cubes: DataFrame, reach: float) -> DataFrame:
    """The points of emptier cubes with what lies around them.

    n_near counts the points of emptier cubes within reach, itself included, and other is
    one of them; crowded lists the crowded cubes that may have more. Each cube is copied to the
    regions it touches, nearly always one, and meets the points that live there.
    """
    region = ["_rx", "_ry", "_rz"]
    asking = cubes.where("n_points < 3").withColumn("_of", F.explode(F.expr(
        f"filter(array(struct(a_{LAT} as lat, a_{LON} as lon, a_n as n), if(n_points = 2, "
        f"struct(b_{LAT} as lat, b_{LON} as lon, b_n as n), null)), x -> x is not null)")))
    asking = asking.select(SPECIES, *[F.floor((F.col(c) + 2) / REGION).cast("int").alias(r) for c, r in zip(CUBE, region)],
                           *[F.col(c).alias(f"o{c}") for c in CUBE], F.col("_of.lat").alias(f"o_{LAT}"),
                           F.col("_of.lon").alias(f"o_{LON}"), F.col("_of.n").alias("n_occurrences"))
    for c, r in zip(CUBE, region):
        cubes = cubes.withColumn(r, F.explode(F.array_distinct(F.array(
            F.floor(F.col(c) / REGION).cast("int"), F.floor((F.col(c) + 4) / REGION).cast("int")))))
    # Two cubes further on, a cube is still within reach.
    beside = reduce(and_, [F.abs(F.col(c) - F.col(f"o{c}")) <= 2 for c in CUBE])
    first = (F.col("n_points") < 3) & _within(reach, "a_", "o_")
    second = (F.col("n_points") == 2) & _within(reach, "b_", "o_")
    other = F.greatest(*[F.when(near & (_place(of) != _place("o_")), _place(of)) for near, of in ((first, "a_"), (second, "b_"))])
    return (asking.join(cubes, [SPECIES, *region]).where(beside)
            .groupBy(SPECIES, *region, f"o_{LAT}", f"o_{LON}", "n_occurrences")
            .agg(F.sum(first.cast("int") + second.cast("int")).alias("n_near"), F.max(other).alias("other"),
                 F.collect_list(F.when(F.col("n_points") >= 3, F.struct(*CUBE))).alias("crowded"))
            .select(SPECIES, F.col(f"o_{LAT}").alias(LAT), F.col(f"o_{LON}").alias(LON), "n_occurrences", "n_near", "other", "crowded"))


def coordinate_outliers(occurrences: DataFrame, radius_km: float = OUTLIER_RADIUS_KM) -> DataFrame:
    """Points of a species that have none of its core points within the radius.

    A core point has three or more points of its species within the radius, itself
    included. Points are put on a sphere and into cubes so small that any two in one
    cube lie within the radius. Three points in a cube are thus core points, however
    many more there are, and are compared with nothing. Only points in emptier cubes,
    one or two in each, look for neighbours in the occupied cubes around. There is no
    seam at ±180 and nothing special about the poles.

    Returns specieskey, latitude, longitude and n_occurrences. Species without core
    points have no rows; records without a species or off the globe are ignored.
    """
    reach = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    side = reach / math.sqrt(3) * (1 - 1e-9)
    place = [SPECIES, LAT, LON]
    points = checkpoint(species_points(occurrences), "species_points")
    points = points.select("*", *[F.floor((x + 1) / side).cast("int").alias(c)
                                  for x, c in zip(_on_unit_sphere(F.col(LAT), F.col(LON)), CUBE)])
    # The first and the last of one or two points are all of them.
    ends = [end(c).alias(of + c) for end, of in ((F.first, "a_"), (F.last, "b_")) for c in (LAT, LON, "n")]
    cubes = points.groupBy(SPECIES, *CUBE).agg(F.count("*").alias("n_points"), *ends)
    cubes = checkpoint(cubes, "species_cubes")
    near = checkpoint(_near_points(cubes, reach), "near_points")

    with_core = cubes.where("n_points >= 3").select(SPECIES).union(near.where("n_near >= 3").select(SPECIES)).distinct()
    few = near.where("n_near < 3")
    in_crowd = (few.select(SPECIES, F.col(LAT).alias(f"o_{LAT}"), F.col(LON).alias(f"o_{LON}"), F.explode("crowded").alias("_c"))
                .select("*", "_c.*").drop("_c").join(points, [SPECIES, *CUBE]).where(_within(reach, "", "o_"))
                .groupBy(SPECIES, F.col(f"o_{LAT}").alias(LAT), F.col(f"o_{LON}").alias(LON)).agg(F.count("*").alias("n_core")))
    # Fewer than three near points: at most one other, which is no core point if it is among these itself.
    lonely = checkpoint(few.drop("crowded").join(with_core, SPECIES, "left_semi").join(in_crowd, place, "left")
                        .withColumn("n_core", F.coalesce("n_core", F.lit(0))).where("n_near + n_core < 3"), "lonely_points")
    company = lonely.select(SPECIES, _place().alias("other"), F.lit(True).alias("_lonely"))
    return (lonely.where("n_core = 0").join(company, [SPECIES, "other"], "left").where("other is null or _lonely")
            .select(*place, "n_occurrences"))


def species_coordinate_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates far from everywhere their species is repeatedly recorded: likely misidentified or misplaced."""
    return coordinate_outliers(read_table(spark, tables_dir, OCCURRENCE))


# --- range sizes -------------------------------------------------------------------

def convex_hull(points: np.ndarray) -> np.ndarray:
    """Corners of the convex hull of (x, y) rows, counter-clockwise; all distinct points if they are two or fewer."""
    points = np.unique(points, axis=0)
    if len(points) < 3:
        return points
    # Only the lowest and the highest point of each x can be corners.
    first = np.flatnonzero(np.diff(points[:, 0], prepend=np.nan) != 0)
    last = np.append(first[1:], len(points)) - 1

    def chain(rows: np.ndarray) -> list[tuple[float, float]]:
        out: list[tuple[float, float]] = []
        for x, y in rows.tolist():
            while len(out) > 1 and ((out[-1][0] - out[-2][0]) * (y - out[-2][1])
                                    <= (out[-1][1] - out[-2][1]) * (x - out[-2][0])):
                out.pop()
            out.append((x, y))
        return out
    lower, upper = chain(points[first]), chain(points[last][::-1])
    return np.unique(np.array(lower + upper), axis=0) if len(lower) + len(upper) < 3 else np.array(
        lower + [p for p in upper if p not in (lower[0], lower[-1])])


def hull_area(corners: np.ndarray) -> float:
    x, y = (corners - corners[0]).T
    return float(abs(np.dot(x, np.roll(y, -1)) - np.dot(y, np.roll(x, -1))) / 2)


def _hulls(final: bool):
    """Replace each run of a species' points by the corners of their hull, or at last by its area.

    Only the corners found so far and one batch are held, so a species may have any number of points.
    """
    def result(species: int, corners: np.ndarray) -> pa.RecordBatch:
        if final:
            return pa.record_batch({"_species": pa.array([species], pa.int64()), "extent_km2": pa.array([hull_area(corners)])})
        return pa.record_batch({"_species": np.full(len(corners), species), "x": corners[:, 0], "y": corners[:, 1]})

    def hulls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        species, corners, done = None, None, []
        for batch in batches:
            keys, points = batch["_species"].to_numpy(), np.stack([batch["x"].to_numpy(), batch["y"].to_numpy()], axis=1)
            order = np.argsort(keys, kind="stable")
            keys, points = keys[order], points[order]
            starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)) if len(keys) else []
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                if species == keys[start]:
                    corners = convex_hull(np.concatenate([corners, points[start:end]]))
                    continue
                if species is not None:
                    done.append(result(species, corners))
                species, corners = int(keys[start]), convex_hull(points[start:end])
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
                done = []
        if species is not None:
            yield result(species, corners)
    return hulls


def convex_extents(points: DataFrame) -> DataFrame:
    """_species and extent_km2: the area of the convex hull of a species' points on an equal-area map.

    Hulls are taken where the points lie, and only their corners are sent on and merged.
    """
    km = AUTHALIC_RADIUS_KM
    on_map = points.select(F.col(SPECIES).cast("long").alias("_species"), (km * F.radians(LON)).alias("x"), (km * F.sin(F.radians(LAT))).alias("y"))
    corners = on_map.mapInArrow(_hulls(final=False), "_species long, x double, y double")
    return corners.repartition("_species").sortWithinPartitions("_species").mapInArrow(_hulls(final=True), "_species long, extent_km2 double")


def species_range_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per species: records, places, occupied res-6 cells and the area of its convex range.

    Extinction risk is assessed by the last two. Longitudes aren't wrapped at ±180.
    """
    points = checkpoint(species_points(read_table(spark, tables_dir, OCCURRENCE)), "species_points")
    sizes = points.groupBy(SPECIES).agg(F.sum("n").alias("n_occurrences"), F.count("*").alias("n_points"))
    cells = placed_records(points, read_table(spark, tables_dir, GRID_VERTICES), 6).groupBy(F.col(SPECIES).alias("_of")).agg(
        F.countDistinct("id").alias("n_cells"))
    return (sizes.join(convex_extents(points), F.col(SPECIES) == F.col("_species"))
            .join(cells, F.col(SPECIES) == F.col("_of"), "left")
            .select(SPECIES, "n_occurrences", "n_points", F.coalesce("n_cells", F.lit(0)).alias("n_cells"), "extent_km2"))


# --- communities of cells --------------------------------------------------------------

def species_of_cells(spark: SparkSession, tables_dir: str, res: int = 5) -> DataFrame:
    """id, specieskey and n: each species' records in each cell; a record on a shared edge counts in both cells."""
    # Also coordinates off the globe, as far as a cell of the grid covers them.
    records = (read_table(spark, tables_dir, OCCURRENCE).where(F.col(SPECIES).isNotNull())
               .groupBy(SPECIES, LAT, LON).agg(F.count("*").alias("n")))
    placed = placed_records(records, read_table(spark, tables_dir, GRID_VERTICES), res)
    return placed.groupBy("id", SPECIES).agg(F.sum("n").alias("n"))


def expected_species(total: Column, own: Column, sample: int = SAMPLE_SIZE) -> Column:
    """The chance that a sample of ``sample`` records, drawn from ``total``, has one of a species' ``own`` records.

    It is 1 - C(total - own, sample) / C(total, sample). The quotient is a product of
    1 - own / (total - k); as a sum of logarithms it stays exact for rare species in cells of any size.
    """
    total, own = total.cast("double"), own.cast("double")
    missed = reduce(add, [F.log1p(-own / (total - k)) for k in range(sample)])
    return F.when(total - own < sample, F.lit(1.0)).otherwise(-F.expm1(missed))


def es50_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Species to expect among 50 random records of a cell: diversity that doesn't grow with the sampling effort."""
    own = checkpoint(species_of_cells(spark, tables_dir), "species_of_cells")
    totals = own.groupBy("id").agg(F.sum("n").alias("n_occurrences"), F.count("*").alias("n_species")).where(
        F.col("n_occurrences") >= SAMPLE_SIZE)
    expected = own.join(totals, "id").groupBy("id").agg(F.sum(expected_species(F.col("n_occurrences"), F.col("n"))).alias("es50"))
    return totals.join(expected, "id").select("id", "n_occurrences", "n_species", "es50")


def neighbouring_cells(vertices: DataFrame, res: int = 5) -> DataFrame:
    """id_a < id_b for cells that share an edge, also where they meet at ±180; a shared corner isn't enough."""
    ring = (vertices.where((F.col("res") == res) & (F.col("centroid") == 0))
            .select("id", "seq", F.struct(F.when(F.col("lon") == 180, -180.0).otherwise(F.col("lon")).alias("x"), F.col("lat").alias("y")).alias("p")).distinct())
    onward = ring.select("id", (F.col("seq") - 1).alias("seq"), F.col("p").alias("q"))
    edges = ring.join(onward, ["id", "seq"]).select("id", F.least("p", "q").alias("p"), F.greatest("p", "q").alias("q")).where("p != q").distinct()
    return (edges.withColumnRenamed("id", "id_a").join(edges.withColumnRenamed("id", "id_b"), ["p", "q"])
            .where("id_a < id_b").select("id_a", "id_b").distinct())


def neighbour_cell_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the species of neighbouring cells differ: 0 for the same species, 1 for none in common."""
    found = checkpoint(species_of_cells(spark, tables_dir).select("id", SPECIES), "species_of_cells")
    sizes = found.groupBy("id").agg(F.count("*").alias("n"))
    pairs = checkpoint(neighbouring_cells(read_table(spark, tables_dir, GRID_VERTICES)), "neighbours")
    shared = (found.withColumnRenamed("id", "id_a").join(pairs, "id_a")
              .join(found.withColumnRenamed("id", "id_b"), ["id_b", SPECIES]).groupBy("id_a", "id_b").agg(F.count("*").alias("n_shared")))
    both = (pairs.join(sizes.select(F.col("id").alias("id_a"), F.col("n").alias("n_a")), "id_a")
            .join(sizes.select(F.col("id").alias("id_b"), F.col("n").alias("n_b")), "id_b")
            .join(shared, ["id_a", "id_b"], "left").withColumn("n_shared", F.coalesce("n_shared", F.lit(0))))
    return both.select("id_a", "id_b", "n_a", "n_b", "n_shared",
                       (1 - F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))).alias("dissimilarity"))
