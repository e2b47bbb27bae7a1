"""Reference SQL for the queries whose result plain SQL states exactly.

Each statement runs in DuckDB over the input tables registered as views
under their own names; tests compare it with the Spark job of the same
name. The statements live beside the jobs they check.
"""

from __future__ import annotations

from tessera.plans import buffers, centroids, delta, geocoding, quality


def reference_sql() -> dict[str, str]:
    return {
        "distinct_coordinates": geocoding.DISTINCT_COORDINATES_SQL,
        "hot_coordinates": geocoding.HOT_COORDINATES_SQL,
        "spatial_extent_points": geocoding.SPATIAL_EXTENT_POINTS_SQL,
        "dataset_spatial_extent": geocoding.DATASET_SPATIAL_EXTENT_SQL,
        "coordinate_validity_summary": quality.COORDINATE_VALIDITY_SUMMARY_SQL,
        "duplicate_occurrence_clusters": quality.DUPLICATE_OCCURRENCE_CLUSTERS_SQL,
        "country_name_variants": centroids.COUNTRY_NAME_VARIANTS_SQL,
        "clean_column_names": buffers.CLEAN_COLUMN_NAMES_SQL,
        "dedupe_delta_feed": delta.DEDUPE_DELTA_FEED_SQL,
        "stale_delta_rows": delta.STALE_DELTA_ROWS_SQL,
    }
