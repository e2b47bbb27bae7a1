"""Table-level jobs on small rows built here, including odd rows."""

import datetime as dt
import time

from pyspark.sql import functions as F

from tessera.functions.names import unique_snake_names
from tessera.operators.staging import RELEASE_SHUFFLES, checkpoint
from tessera.plans.centroids import country_name_variants_from, gazetteer_features_from
from tessera.plans.delta import merge_feed, stale_rows


def test_snake_names():
    assert unique_snake_names(["Country Name", "centroid.lon", "areaTotal", "decimalLongitude",
                               "area_total"]) == ["country_name", "centroid_lon", "area_total",
                                                  "decimal_longitude", "area_total_2"]


def test_name_variants_keep_case_blanks_and_na(spark):
    codes = spark.createDataFrame(
        [("NA", "NAM", "Namibia", "namibia", "Namibia ", None, "Namibia"),
         (None, "XXX", "Gone", None, None, None, "Gone"),
         ("TT", "TTO", "Trinidad & Tobago", None, None, None, "Trinidad")],
        "iso2c string, iso3c string, genc_name string, iso_name_en string, cldr_short_en string, "
        "cldr_variant_en string, country_name_en string")
    got = sorted(tuple(r) for r in country_name_variants_from(codes).collect())
    assert got == [("NA", "NAM", "Namibia"), ("NA", "NAM", "Namibia "), ("NA", "NAM", "namibia"),
                   ("TT", "TTO", "Trinidad")]


def test_gazetteer_features(spark):
    # Response bodies made up for the test.
    bodies = [
        (1, '{"resultSet":{"features":[{"geometry":{"coordinates":[1.5,"2.25"]},'
            '"properties":{"parsePattern":"A ","uncertaintyRadiusMeters":301}}]}}'),
        (2, '{"resultSet":{"features":[]}}'),
        (3, '{"resultSet":{"features":[{"geometry":'),
        (4, None),
    ]
    df = spark.createDataFrame(bodies, "response_id long, body string")
    got = sorted(tuple(r) for r in gazetteer_features_from(df).collect())
    assert got == [(1, 0, "A ", "301", "1.5", "2.25"), (2, None, None, None, None, None)]


def _ts(day, hour=0):
    return dt.datetime(2026, 11, day, hour)


def test_merge_feed_against_brute_force(spark):
    occ = spark.createDataFrame(
        [(1, "d1", "o1", "HUMAN_OBSERVATION", 10, "DE", 1.0, 1.0, None, None, 2000, [], "x", _ts(1)),
         (2, "d1", "o2", "HUMAN_OBSERVATION", 11, "DE", 2.0, 2.0, None, None, 2001, [], None, _ts(1)),
         (3, "d2", None, "PRESERVED_SPECIMEN", None, None, 3.0, 3.0, 5.0, None, None, ["A"], "y", _ts(5))],
        "gbifid long, datasetkey string, occurrenceid string, basisofrecord string, specieskey long, "
        "countrycode string, decimallatitude double, decimallongitude double, "
        "coordinateuncertaintyinmeters double, eventdate timestamp, year int, issue array<string>, "
        "locality string, lastinterpreted timestamp")
    feed_rows = [
        (1, "upsert", "d9", 10, "DE", 9.0, 9.0, None, _ts(3), _ts(4)),     # moves record 1
        (1, "upsert", "d9", 10, "DE", 9.0, 9.0, None, _ts(3), _ts(4)),     # exact redelivery
        (2, "delete", None, None, None, None, None, None, _ts(3), _ts(4)),  # deletes record 2
        (3, "upsert", "d3", 1, None, 7.0, 7.0, None, _ts(2), _ts(6)),      # stale: older than snapshot
        (4, "upsert", "d4", 4, None, 4.0, 4.0, None, _ts(3), _ts(3)),      # new record
        (4, "delete", None, None, None, None, None, None, _ts(3, 1), _ts(5)),
        (4, "upsert", "d4", 4, None, 4.5, 4.5, None, _ts(3, 2), _ts(7)),  # revived
    ]
    feed = spark.createDataFrame(
        feed_rows, "gbifid long, op string, datasetkey string, specieskey long, countrycode string, "
                   "decimallatitude double, decimallongitude double, eventdate timestamp, "
                   "lastinterpreted timestamp, ingested_at timestamp")
    got = {r.gbifid: r for r in merge_feed(occ, feed).collect()}
    assert sorted(got) == [1, 3, 4]
    assert (got[1].datasetkey, got[1].decimallatitude, got[1].occurrenceid, got[1].year) == ("d9", 9.0, "o1", 2000)
    assert got[3].decimallatitude == 3.0
    assert (got[4].decimallatitude, got[4].occurrenceid) == (4.5, None)
    stale = stale_rows(occ, feed).collect()
    assert [(r.gbifid, r.newer_lastinterpreted) for r in stale] == [(3, _ts(5))]


def test_decimal_places(spark):
    from tessera.plans.quality import decimal_places
    vals = [(180.0, 0), (64.691, 3), (-0.5, 1), (1e-7, 7), (1.5e-4, 5), (0.30000000000000004, 17),
            (-12.25, 2), (0.0, 0)]
    df = spark.createDataFrame([(v,) for v, _ in vals], "v double")
    got = [r[0] for r in df.select(decimal_places("v")).collect()]
    assert got == [n for _, n in vals]


def test_saved_step_leaves_no_shuffle_files(spark):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (files.apply(k).getName() for k in range(files.size())) if name.startswith("shuffle_")}
    before = shuffled()
    saved = checkpoint(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count())
    until = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < until:  # executors delete them in the background
        time.sleep(0.1)
    assert not shuffled() - before
    assert saved.count() == 100 and spark.conf.get(RELEASE_SHUFFLES) == "false"
