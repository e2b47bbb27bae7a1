"""The occurrence table ready for analysis, and the records that were left out of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.coords import LAT, LON, coordinate_category
from tessera.operators.spatial_join import spatial_join
from tessera.operators.staging import checkpoint, publish_together
from tessera.plans.buffers import centroid_buffer_layer, institution_buffer_layer
from tessera.plans.geocoding import distinct_coordinates_of
from tessera.plans.quality import duplicate_clusters
from tessera.session import fresh_dir
from tessera.sources.tables import OCCURRENCE, read_table


def rejected_records(occurrences: DataFrame, suspicious_areas: DataFrame) -> DataFrame:
    """gbifid, datasetkey and sorted reasons of records that aren't fit for analysis.

    A reason is the problem of a coordinate that can't be used, the ``reason`` of an area
    of ``suspicious_areas`` (reason, geometry) that the record lies in, or ``duplicate`` for a
    republished copy of a record with a smaller id. Only these narrow columns are read.
    """
    near = checkpoint(spatial_join(distinct_coordinates_of(occurrences), suspicious_areas)
                      .groupBy(LAT, LON).agg(F.collect_set("reason").alias("areas")), "suspicious_coordinates")
    copies = duplicate_clusters(occurrences).where("cluster_id != gbifid").select(F.col("gbifid").alias("_copy"))
    problem = F.when(coordinate_category() != "valid", coordinate_category())
    reasons = F.concat(F.coalesce("areas", F.array().cast("array<string>")),
                       F.array(problem, F.when(F.col("_copy").isNotNull(), F.lit("duplicate"))))
    return (occurrences.select("gbifid", "datasetkey", LAT, LON).join(near, [LAT, LON], "left")
            .join(copies, F.col("gbifid") == F.col("_copy"), "left")
            .select("gbifid", "datasetkey", F.array_sort(F.array_compact(reasons)).alias("reasons")).where(F.size("reasons") > 0))


def clean_occurrences(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Publish the clean occurrence table and the rejected records together; return the rejected ones.

    At ``output`` the tables ``clean`` (all columns unchanged) and ``rejected`` form one
    version, which replaces the last one in a single step.
    """
    occurrences = read_table(spark, tables_dir, OCCURRENCE)
    areas = (centroid_buffer_layer(spark, tables_dir).select(F.lit("centroid").alias("reason"), "geometry")
             .unionByName(institution_buffer_layer(spark, tables_dir).select(F.lit("institution").alias("reason"), "geometry")))
    rejected = checkpoint(rejected_records(occurrences, areas), "rejected")
    clean = occurrences.join(rejected.select("gbifid"), "gbifid", "left_anti").select(*occurrences.columns)
    return publish_together({"clean": clean, "rejected": rejected},
                            output or fresh_dir(spark, "clean_occurrences"))["rejected"]
