"""Country centroid catalog: name spellings, gazetteer points, reference centroids.

The catalog combines two sources of country centroids - points a gazetteer
returned for country names, and a reference list - keeps those of listed
countries, and adds the country title and land area. All inputs are small
lookup tables, but every step is a DataFrame plan, so it runs the same way
on a cluster and stages its results as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.gazetteer import (COUNTRY_RADIUS, GEOLOCATE_SOURCE, feature_fields,
                                         features, usable)
from tessera.functions.geodesy import distance
from tessera.operators.relational import (cast_coordinates, distinct_rows, drop_missing,
                                          exclude_pattern, filter_equals, keep_with_key_in,
                                          lookup_complete, lookup_left, project_columns, tag_source,
                                          union_all, unpivot_names)
from tessera.operators.staging import stage_table
from tessera.sources.tables import (COUNTRIES, COUNTRY_CODES, COUNTRY_REFERENCE,
                                    GAZETTEER_RESPONSES, LAND_AREA, read_table)
from tessera.session import fresh_dir

NAME_COLUMNS = ["genc_name", "iso_name_en", "cldr_short_en", "cldr_variant_en", "country_name_en"]
REFERENCE_SOURCE = "CoordinateCleaner"   # source label of reference centroids


# --- name spellings -------------------------------------------------------

def country_name_variants_from(codes: DataFrame) -> DataFrame:
    """Distinct (iso2c, iso3c, value) spellings without '&' and without nulls."""
    long = unpivot_names(codes, ["iso2c", "iso3c"], NAME_COLUMNS)
    kept = exclude_pattern(project_columns(long, ["iso2c", "iso3c", "value"]), "value", "&")
    return distinct_rows(drop_missing(kept))


def country_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_name_variants_from(read_table(spark, tables_dir, COUNTRY_CODES))


# --- gazetteer responses ----------------------------------------------------

def gazetteer_features_from(responses: DataFrame) -> DataFrame:
    """One row per feature of every usable response; an empty list gives one null row."""
    ok = responses.where(usable(F.col("body")))
    exploded = ok.select("response_id", F.posexplode_outer(features(F.col("body"))).alias("pos", "f"))
    return exploded.select("response_id", F.col("pos").cast("int").alias("feature_index"),
                           *feature_fields(F.col("f")))


def gazetteer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gazetteer_features_from(read_table(spark, tables_dir, GAZETTEER_RESPONSES))


def country_level_features(responses: DataFrame) -> DataFrame:
    """Distinct complete features whose radius text is exactly the country marker."""
    f = gazetteer_features_from(responses)
    cols = ["parse_pattern", "radius", "lon_text", "lat_text"]
    complete = f.where(F.col("parse_pattern").isNotNull() & F.col("radius").isNotNull()
                       & F.col("lon_text").isNotNull() & F.col("lat_text").isNotNull())
    return complete.where(F.col("radius") == COUNTRY_RADIUS).select(*cols).distinct()


def gazetteer_centroids_from(responses: DataFrame, variants: DataFrame) -> DataFrame:
    """Country-level gazetteer points with codes attached by exact name match."""
    feats = country_level_features(responses)
    matched = feats.join(variants, feats["parse_pattern"] == variants["value"], "inner")
    parsed = matched.select("iso2c", "iso3c", "value",
                            cast_coordinates("lon_text").alias("lon"),
                            cast_coordinates("lat_text").alias("lat"))
    return tag_source(parsed.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()), GEOLOCATE_SOURCE)


def gazetteer_centroids(spark: SparkSession, tables_dir: str, stage: bool = True) -> DataFrame:
    """Gazetteer centroids, saved as a staged table."""
    df = gazetteer_centroids_from(read_table(spark, tables_dir, GAZETTEER_RESPONSES),
                                  country_name_variants(spark, tables_dir))
    return stage_table(df, fresh_dir(spark, "gazetteer_centroids")) if stage else df


def gazetteer_unmatched_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country-level names that match no known spelling, with their feature counts."""
    feats = country_level_features(read_table(spark, tables_dir, GAZETTEER_RESPONSES))
    variants = country_name_variants(spark, tables_dir).select("value").distinct()
    unmatched = feats.join(variants, feats["parse_pattern"] == variants["value"], "left_anti")
    return unmatched.groupBy("parse_pattern").agg(F.count(F.lit(1)).alias("n_features"))


def gazetteer_fetch_failures_from(responses: DataFrame) -> DataFrame:
    """Responses that cannot be used, with the first reason that applies."""
    reason = (F.when(F.col("http_status") != 200, F.lit("status"))
              .when(F.col("body").isNull(), F.lit("no_body"))
              .when(~usable(F.col("body")), F.lit("unparseable")))
    return (responses.select("response_id", "query", "http_status", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def gazetteer_fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed responses, written to a quarantine table."""
    failures = gazetteer_fetch_failures_from(read_table(spark, tables_dir, GAZETTEER_RESPONSES))
    return stage_table(failures, fresh_dir(spark, "gazetteer_responses"))


def names_without_gazetteer_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings for which the gazetteer gave no usable country-level point."""
    variants = country_name_variants(spark, tables_dir)
    found = gazetteer_centroids(spark, tables_dir, stage=False).select("iso3c", "value").distinct()
    return variants.join(found, on=["iso3c", "value"], how="left_anti").select("iso2c", "iso3c", "value")


# --- catalog --------------------------------------------------------------

def centroid_catalog_from(gaz: DataFrame, reference: DataFrame, countries: DataFrame,
                          land_area: DataFrame) -> DataFrame:
    """Stack both centroid sources, keep listed countries, add title and land area."""
    g = project_columns(gaz, {"iso2": "iso2c", "iso3": "iso3c", "lon": "lon", "lat": "lat",
                              "source": "source"})
    r = tag_source(project_columns(filter_equals(reference, "type", "country"),
                                   {"iso2": "iso2", "iso3": "iso3", "lon": "centroid_lon",
                                    "lat": "centroid_lat"}), REFERENCE_SOURCE)
    stacked = union_all(g, r)
    complete = lookup_complete(stacked, project_columns(countries, ["iso2", "iso3", "title"]))
    area = project_columns(land_area, {"iso2": "iso2c", "area_km2": "value"})
    with_area = lookup_left(complete, area)
    return with_area.select("iso2", "iso3", "lon", "lat", F.col("source").alias("centroid_source"),
                            F.col("title").alias("country_name"), "area_km2")


def centroid_catalog(spark: SparkSession, tables_dir: str, stage: bool = True) -> DataFrame:
    """The centroid catalog, saved as a staged table."""
    df = centroid_catalog_from(gazetteer_centroids(spark, tables_dir, stage=stage),
                               read_table(spark, tables_dir, COUNTRY_REFERENCE),
                               read_table(spark, tables_dir, COUNTRIES),
                               read_table(spark, tables_dir, LAND_AREA))
    return stage_table(df, fresh_dir(spark, "centroid_catalog")) if stage else df


def centroids_with_outline(spark: SparkSession, tables_dir: str,
                           excluded: list[str] | None = None) -> DataFrame:
    """Catalog rows whose iso3 is a listed country and not excluded."""
    catalog = centroid_catalog(spark, tables_dir)
    outlines = read_table(spark, tables_dir, COUNTRIES).select("iso3")
    if excluded:
        outlines = outlines.where(~F.col("iso3").isin(list(excluded)))
    return keep_with_key_in(catalog, outlines, "iso3").select(*catalog.columns)


def centroid_source_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geodesic distance from each gazetteer centroid to its country's reference centroids."""
    cat = centroid_catalog(spark, tables_dir).select(
        "iso2", "iso3", "lon", "lat", "centroid_source").distinct()
    gaz = cat.where(F.col("centroid_source") == GEOLOCATE_SOURCE).select(
        "iso2", "iso3", F.col("lon").alias("gaz_lon"), F.col("lat").alias("gaz_lat"))
    ref = cat.where(F.col("centroid_source") == REFERENCE_SOURCE).select(
        "iso2", "iso3", F.col("lon").alias("ref_lon"), F.col("lat").alias("ref_lat"))
    pairs = gaz.join(ref, on=["iso2", "iso3"], how="inner")
    return pairs.select("iso3", "gaz_lon", "gaz_lat", "ref_lon", "ref_lat",
                        distance(F.col("gaz_lon"), F.col("gaz_lat"),
                                 F.col("ref_lon"), F.col("ref_lat")).alias("distance_m"))


# --- reference SQL (DuckDB) ---

COUNTRY_NAME_VARIANTS_SQL = """
SELECT DISTINCT iso2c, iso3c, value FROM (
  SELECT iso2c, iso3c, genc_name AS value FROM country_codes
  UNION ALL SELECT iso2c, iso3c, iso_name_en FROM country_codes
  UNION ALL SELECT iso2c, iso3c, cldr_short_en FROM country_codes
  UNION ALL SELECT iso2c, iso3c, cldr_variant_en FROM country_codes
  UNION ALL SELECT iso2c, iso3c, country_name_en FROM country_codes) AS t
WHERE value IS NOT NULL AND iso2c IS NOT NULL AND iso3c IS NOT NULL AND strpos(value, '&') = 0
"""
