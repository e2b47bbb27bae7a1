"""Scans of the input tables.

Every table is a Parquet file ``<tables_dir>/<name>.parquet``. Scans are
lazy; column pruning and filter pushdown reach the Parquet reader because
callers select and filter on the returned DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OCCURRENCE = "occurrence"
OCCURRENCE_DELTA = "occurrence_delta"
GRID_VERTICES = "grid_vertices"
GAZETTEER_RESPONSES = "gazetteer_responses"
COUNTRY_CODES = "country_codes"
COUNTRY_REFERENCE = "country_reference"
COUNTRIES = "countries"
LAND_AREA = "land_area"
INSTITUTIONS = "institutions"
POLAR_ZONES = "polar_zones"
POLAR_STATIONS = "polar_stations"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.parquet(table_path(tables_dir, name))


def scan_occurrences(spark: SparkSession, source: str) -> DataFrame:
    """Read the occurrence table by catalog name or by folder of tables.

    A name registered in the catalog (a table or temporary view) is read with
    ``spark.table``; anything else is taken as a folder of Parquet tables.
    """
    if spark.catalog.tableExists(source):
        return spark.table(source)
    return read_table(spark, source, OCCURRENCE)
