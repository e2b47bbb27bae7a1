"""The clean table and the rejected records together hold every occurrence, and change together."""

import pytest
from pyspark.sql import functions as F

from tessera.operators.staging import latest_version, publish_together, published
from tessera.plans.cleaning import clean_occurrences
from tessera.plans.flags import centroid_flagged_occurrences, institution_flagged_occurrences
from tessera.plans.quality import duplicate_occurrence_clusters


def problem(lat, lon):
    if lat is None or lon is None:
        return "missing"
    if lat != lat or lon != lon:
        return "nan"
    if abs(lat) > 90 or abs(lon) > 180:
        return "out_of_range"
    return "zero" if lat == lon == 0 else None


def test_reasons_and_clean_rows(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    rejected = {r.gbifid: r for r in clean_occurrences(spark, folder, f"{scratch}/out").collect()}
    occurrences = spark.read.parquet(f"{folder}/occurrence.parquet")
    centroid = {r.gbifid for r in centroid_flagged_occurrences(spark, folder).collect()}
    institution = {r.gbifid for r in institution_flagged_occurrences(spark, folder).collect()}
    copies = {r.gbifid for r in duplicate_occurrence_clusters(spark, folder).where("cluster_id != gbifid").collect()}
    expected = {}
    for r in occurrences.select("gbifid", "datasetkey", "decimallatitude", "decimallongitude").collect():
        reasons = [problem(r.decimallatitude, r.decimallongitude), "centroid" if r.gbifid in centroid else None,
                   "institution" if r.gbifid in institution else None, "duplicate" if r.gbifid in copies else None]
        if any(reasons):
            expected[r.gbifid] = (r.datasetkey, sorted(x for x in reasons if x))
    assert {k: (r.datasetkey, r.reasons) for k, r in rejected.items()} == expected
    clean = published(spark, f"{scratch}/out", "clean")
    assert clean.schema == occurrences.schema
    kept = occurrences.where(~F.col("gbifid").isin(list(expected)))
    assert clean.count() == kept.count() and clean.exceptAll(kept).count() == 0


def test_tables_are_replaced_together(spark, scratch):
    path = f"{scratch}/set"
    rows = lambda n: spark.range(n).withColumn("run", F.lit(n))
    publish_together({"a": rows(3), "b": rows(3)}, path)
    broken = rows(5).withColumn("run", F.when(F.col("id") == 4, F.raise_error(F.lit("stopped"))).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        publish_together({"a": rows(5), "b": broken}, path)
    assert latest_version(spark, path) == 1
    assert [published(spark, path, name).count() for name in "ab"] == [3, 3]
    found = publish_together({"a": rows(7), "b": rows(7)}, path)
    assert [found[name].count() for name in "ab"] == [7, 7] and latest_version(spark, path) == 2
