"""Column predicates and normalisations for latitude/longitude values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LAT = "decimallatitude"
LON = "decimallongitude"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: str | Column) -> Column:
    """True when a double is neither null nor NaN (Spark's ``na.drop`` rule)."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def is_complete(lat: str | Column = LAT, lon: str | Column = LON) -> Column:
    """Both coordinates present: the point set of every geocoding run."""
    return is_present(lat) & is_present(lon)


def positive_zero(c: str | Column) -> Column:
    """Map -0.0 to 0.0 so that hashing treats the two as one value.

    Grouping and join keys already normalise signed zeros; hashes and
    sketches do not, so their inputs pass through this first.
    """
    c = _col(c)
    return F.when(c == F.lit(0.0), F.lit(0.0)).otherwise(c)


def coordinate_category(lat: str | Column = LAT, lon: str | Column = LON) -> Column:
    """The first coordinate problem that applies to a record.

    ``missing`` (a null), ``nan``, ``out_of_range`` (|lat| > 90 or
    |lon| > 180, infinities included), ``zero`` (exactly 0, 0) or ``valid``.
    """
    lat, lon = _col(lat), _col(lon)
    return (F.when(lat.isNull() | lon.isNull(), F.lit("missing"))
            .when(F.isnan(lat) | F.isnan(lon), F.lit("nan"))
            .when((F.abs(lat) > 90) | (F.abs(lon) > 180), F.lit("out_of_range"))
            .when((lat == 0) & (lon == 0), F.lit("zero"))
            .otherwise(F.lit("valid")))


def point_hash(lat: str | Column = LAT, lon: str | Column = LON) -> Column:
    """A 64-bit hash of a coordinate pair, equal for 0.0 and -0.0."""
    return F.xxhash64(positive_zero(lat), positive_zero(lon))
