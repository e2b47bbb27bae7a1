"""Reading saved gazetteer responses (JSON text) with Spark's JSON functions.

A usable body is valid JSON whose ``resultSet.features`` is a list. Each
feature carries ``geometry.coordinates`` as ``[lon, lat]`` and
``properties`` with ``parsePattern`` and ``uncertaintyRadiusMeters``.
Every leaf is read as text: a JSON number becomes its decimal text, so the
radius 301 and the string "301" compare equal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BODY_SCHEMA = (
    "struct<resultSet: struct<features: array<struct<"
    "geometry: struct<coordinates: array<string>>, "
    "properties: struct<parsePattern: string, uncertaintyRadiusMeters: string>>>>>")

GEOLOCATE_SOURCE = "http://geo-locate.org"   # source label of gazetteer centroids
COUNTRY_RADIUS = "301"                       # radius text marking a country-level answer


def is_valid_json(body: str | Column) -> Column:
    """True when the whole body is one JSON document; objects may repeat a key.

    The body is parsed as the first of two list entries, so text after the
    document breaks the list or changes its length.
    """
    body = F.col(body) if isinstance(body, str) else body
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit(",0]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.size(parsed) == 2, F.lit(False))


def features(body: str | Column) -> Column:
    """``resultSet.features`` of a body, or null when it is not a list."""
    return F.from_json(body, BODY_SCHEMA)["resultSet"]["features"]


def usable(body: str | Column) -> Column:
    """Valid JSON with a feature list (possibly empty)."""
    body = F.col(body) if isinstance(body, str) else body
    return body.isNotNull() & is_valid_json(body) & features(body).isNotNull()


def feature_fields(feature: Column) -> list[Column]:
    """parse_pattern, radius, lon_text, lat_text of one feature."""
    coords = feature["geometry"]["coordinates"]
    return [feature["properties"]["parsePattern"].alias("parse_pattern"),
            feature["properties"]["uncertaintyRadiusMeters"].alias("radius"),
            F.get(coords, 0).alias("lon_text"), F.get(coords, 1).alias("lat_text")]
