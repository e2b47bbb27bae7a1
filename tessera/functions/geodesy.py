"""Geodesics on the WGS84 ellipsoid as Spark column expressions.

``destination`` solves the direct problem (start point, azimuth, distance
to end point) and ``distance`` the inverse problem (two points to the
shortest distance), both with Vincenty's (1975) series. For the short lines
used here (2 km buffers, country-centroid offsets) both are accurate far
below a millimetre. Iterations are written with ``aggregate`` over a fixed
count and intermediate values are bound once with ``let``, so the
expressions stay small.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.lambdas import let, let_struct

WGS84_A = 6378137.0                     # semi-major axis, metres
WGS84_F = 1.0 / 298.257223563           # flattening
WGS84_B = WGS84_A * (1.0 - WGS84_F)     # semi-minor axis, metres
_E2 = (WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2   # second eccentricity squared

DIRECT_ITERATIONS = 8
INVERSE_ITERATIONS = 200


def _lit(v: float) -> Column:
    return F.lit(float(v))


def normalize_longitude(lon: Column) -> Column:
    """Longitude wrapped into [-180, 180)."""
    return F.pmod(lon + 180.0, _lit(360.0)) - 180.0


def _series_a(u2: Column) -> Column:
    return 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))


def _series_b(u2: Column) -> Column:
    return u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))


def _delta_sigma(b: Column, sin_s: Column, cos_s: Column, cos2sm: Column) -> Column:
    return b * sin_s * (cos2sm + b / 4 * (
        cos_s * (-1 + 2 * cos2sm * cos2sm)
        - b / 6 * cos2sm * (-3 + 4 * sin_s * sin_s) * (-3 + 4 * cos2sm * cos2sm)))


def destination(lon: Column, lat: Column, azimuth_deg: Column, distance_m: Column) -> Column:
    """``STRUCT<x, y>``: the point ``distance_m`` from (lon, lat) at ``azimuth_deg``.

    The azimuth is measured clockwise from north. Longitude is returned in
    [-180, 180).
    """
    f = _lit(WGS84_F)

    def after_setup(p):
        def step(sigma, _i):
            return let_struct(
                lambda t: p["s0"] + _delta_sigma(p["B"], F.sin(sigma), F.cos(sigma), t["c2"]),
                c2=F.cos(2 * p["sigma1"] + sigma))
        sigma = F.aggregate(F.sequence(F.lit(1), F.lit(DIRECT_ITERATIONS)), p["s0"],
                            lambda acc, i: step(acc, i))

        def finish(q):
            sin_s, cos_s, c2 = q["sin_s"], q["cos_s"], q["c2"]
            tmp = p["sinU1"] * sin_s - p["cosU1"] * cos_s * p["cosA1"]
            lat2 = F.atan2(p["sinU1"] * cos_s + p["cosU1"] * sin_s * p["cosA1"],
                           (1 - f) * F.sqrt(p["sinA"] * p["sinA"] + tmp * tmp))
            lam = F.atan2(sin_s * p["sinA1"], p["cosU1"] * cos_s - p["sinU1"] * sin_s * p["cosA1"])
            c = f / 16 * p["cos2A"] * (4 + f * (4 - 3 * p["cos2A"]))
            big_l = lam - (1 - c) * f * p["sinA"] * (
                q["sigma"] + c * sin_s * (c2 + c * cos_s * (-1 + 2 * c2 * c2)))
            return F.struct(normalize_longitude(p["lon"] + F.degrees(big_l)).alias("x"),
                            F.degrees(lat2).alias("y"))
        return let(sigma, lambda s: let_struct(finish, sigma=s, sin_s=F.sin(s), cos_s=F.cos(s),
                                               c2=F.cos(2 * p["sigma1"] + s)))

    def setup(a):
        tan_u1 = (1 - f) * F.tan(a["phi1"])
        cos_u1 = 1 / F.sqrt(1 + tan_u1 * tan_u1)
        return let_struct(lambda b: let_struct(
            lambda c: let_struct(
                after_setup,
                lon=a["lon"], sinA1=a["sinA1"], cosA1=a["cosA1"], sinU1=b["sinU1"], cosU1=b["cosU1"],
                sigma1=b["sigma1"], sinA=b["sinA"], cos2A=c["cos2A"],
                B=_series_b(c["u2"]), s0=a["s"] / (_lit(WGS84_B) * _series_a(c["u2"]))),
            cos2A=1 - b["sinA"] * b["sinA"],
            u2=(1 - b["sinA"] * b["sinA"]) * _lit(_E2)),
            sinU1=tan_u1 * cos_u1, cosU1=cos_u1,
            sigma1=F.atan2(tan_u1, a["cosA1"]), sinA=cos_u1 * a["sinA1"])

    alpha = F.radians(azimuth_deg)
    return let_struct(setup, lon=lon.cast("double"), phi1=F.radians(lat),
                      sinA1=F.sin(alpha), cosA1=F.cos(alpha), s=distance_m.cast("double"))


def distance(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Shortest distance in metres between two points along the ellipsoid."""
    f = _lit(WGS84_F)

    def terms(p, lam):
        sin_l, cos_l = F.sin(lam), F.cos(lam)
        sin_s = F.sqrt((p["cosU2"] * sin_l) ** 2
                       + (p["cosU1"] * p["sinU2"] - p["sinU1"] * p["cosU2"] * cos_l) ** 2)
        cos_s = p["sinU1"] * p["sinU2"] + p["cosU1"] * p["cosU2"] * cos_l

        def rest(t):
            sin_a = F.when(t["sin_s"] == 0, F.lit(0.0)).otherwise(
                p["cosU1"] * p["cosU2"] * F.sin(lam) / t["sin_s"])
            return let(sin_a, lambda sa: let(1 - sa * sa, lambda c2a: F.struct(
                t["sin_s"].alias("sin_s"), t["cos_s"].alias("cos_s"),
                F.atan2(t["sin_s"], t["cos_s"]).alias("sigma"), sa.alias("sin_a"),
                c2a.alias("cos2a"),
                F.when(c2a == 0, F.lit(0.0)).otherwise(
                    t["cos_s"] - 2 * p["sinU1"] * p["sinU2"] / c2a).alias("c2sm"))))
        return let_struct(rest, sin_s=sin_s, cos_s=cos_s)

    def next_lambda(p, lam):
        def upd(t):
            c = f / 16 * t["cos2a"] * (4 + f * (4 - 3 * t["cos2a"]))
            return p["L"] + (1 - c) * f * t["sin_a"] * (
                t["sigma"] + c * t["sin_s"] * (t["c2sm"] + c * t["cos_s"] * (-1 + 2 * t["c2sm"] ** 2)))
        return let(terms(p, lam), upd)

    def solve(p):
        lam = F.aggregate(F.sequence(F.lit(1), F.lit(INVERSE_ITERATIONS)), p["L"],
                          lambda acc, i: next_lambda(p, acc))

        def final(t):
            u2 = t["cos2a"] * _lit(_E2)
            return let_struct(lambda ab: _lit(WGS84_B) * ab["A"] * (
                t["sigma"] - _delta_sigma(ab["B"], t["sin_s"], t["cos_s"], t["c2sm"])),
                A=_series_a(u2), B=_series_b(u2))
        return let(terms(p, lam), final)

    def setup(a):
        return let_struct(solve, L=a["L"],
                          sinU1=F.sin(a["U1"]), cosU1=F.cos(a["U1"]),
                          sinU2=F.sin(a["U2"]), cosU2=F.cos(a["U2"]))

    return let_struct(setup, L=F.radians(lon2 - lon1),
                      U1=F.atan((1 - f) * F.tan(F.radians(lat1))),
                      U2=F.atan((1 - f) * F.tan(F.radians(lat2))))


def buffer_ring(lon: Column, lat: Column, radius_m: float = 2000.0, sides: int = 20,
                start_azimuth: float = 90.0) -> Column:
    """A closed ring of ``sides`` points at ``radius_m`` around (lon, lat).

    Vertex k lies at azimuth ``start_azimuth + k * 360 / sides`` (clockwise
    from north, due east first); the last point repeats the first.
    """
    step = 360.0 / sides

    def ring(c):
        pts = F.transform(F.sequence(F.lit(0), F.lit(sides - 1)), lambda k: destination(
            c["lon"], c["lat"], F.lit(start_azimuth) + k.cast("double") * step, F.lit(radius_m)))
        return let(pts, lambda p: F.concat(p, F.array(F.get(p, 0))))
    return let_struct(ring, lon=lon.cast("double"), lat=lat.cast("double"))


def with_destination(df, lon: str, lat: str, azimuth_deg: str, distance_m: float | str,
                     x: str = "x", y: str = "y", iterations: int = 5):
    """Add columns ``x``, ``y``: the direct geodesic problem for every row.

    The same formula as ``destination``, written as a chain of projections
    whose columns refer to earlier ones. Spark keeps a projection separate
    when merging it would copy a costly expression, so the chain stays
    linear in size, and all of it runs in generated code. Five iterations
    bring the series below 1e-14 radians for any line shorter than a
    quarter of the globe.
    """
    from pyspark.sql import functions as F
    f = WGS84_F
    dist = F.col(distance_m) if isinstance(distance_m, str) else F.lit(float(distance_m))
    c = (df.withColumn("_g_a1", F.radians(F.col(azimuth_deg)))
         .withColumn("_g_sina1", F.sin("_g_a1")).withColumn("_g_cosa1", F.cos("_g_a1"))
         .withColumn("_g_tanu1", (1 - f) * F.tan(F.radians(F.col(lat)))))
    c = (c.withColumn("_g_cosu1", 1 / F.sqrt(1 + F.col("_g_tanu1") * F.col("_g_tanu1")))
         .withColumn("_g_sinu1", F.col("_g_tanu1") * F.col("_g_cosu1"))
         .withColumn("_g_sigma1", F.atan2(F.col("_g_tanu1"), F.col("_g_cosa1"))))
    c = (c.withColumn("_g_sina", F.col("_g_cosu1") * F.col("_g_sina1"))
         .withColumn("_g_cos2a", 1 - F.col("_g_sina") * F.col("_g_sina")))
    c = (c.withColumn("_g_u2", F.col("_g_cos2a") * _E2)
         .withColumn("_g_bb", _series_b(F.col("_g_u2")))
         .withColumn("_g_s0", dist / (WGS84_B * _series_a(F.col("_g_u2"))))
         .withColumn("_g_sigma", F.col("_g_s0")))
    for _ in range(iterations):
        c = (c.withColumn("_g_c2", F.cos(2 * F.col("_g_sigma1") + F.col("_g_sigma")))
             .withColumn("_g_sigma", F.col("_g_s0") + _delta_sigma(
                 F.col("_g_bb"), F.sin("_g_sigma"), F.cos("_g_sigma"), F.col("_g_c2"))))
    c = (c.withColumn("_g_c2", F.cos(2 * F.col("_g_sigma1") + F.col("_g_sigma")))
         .withColumn("_g_sins", F.sin("_g_sigma")).withColumn("_g_coss", F.cos("_g_sigma")))
    sin_s, cos_s, c2 = F.col("_g_sins"), F.col("_g_coss"), F.col("_g_c2")
    sinu1, cosu1, cosa1, sina1, sina = (F.col("_g_sinu1"), F.col("_g_cosu1"), F.col("_g_cosa1"),
                                        F.col("_g_sina1"), F.col("_g_sina"))
    c = c.withColumn("_g_tmp", sinu1 * sin_s - cosu1 * cos_s * cosa1)
    c = c.withColumn("_g_cc", f / 16 * F.col("_g_cos2a") * (4 + f * (4 - 3 * F.col("_g_cos2a"))))
    lat2 = F.atan2(sinu1 * cos_s + cosu1 * sin_s * cosa1,
                   (1 - f) * F.sqrt(sina * sina + F.col("_g_tmp") * F.col("_g_tmp")))
    lam = F.atan2(sin_s * sina1, cosu1 * cos_s - sinu1 * sin_s * cosa1)
    cc = F.col("_g_cc")
    big_l = lam - (1 - cc) * f * sina * (
        F.col("_g_sigma") + cc * sin_s * (c2 + cc * cos_s * (-1 + 2 * c2 * c2)))
    c = c.withColumn(x, normalize_longitude(F.col(lon) + F.degrees(big_l))).withColumn(y, F.degrees(lat2))
    return c.drop(*[n for n in c.columns if n.startswith("_g_")])
