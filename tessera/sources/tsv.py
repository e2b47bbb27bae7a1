"""Headerless tab-separated match files.

Doubles are written with Spark's shortest round-tripping text, so they read
back bit for bit; text containing a tab, quote or newline is quoted, and
files are read back in multi-line mode so such values survive. Columns are
named by position on reading, with an explicit schema: types are never
inferred, so a code such as ``NA`` stays text and no key is rounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TSV_OPTIONS = {"sep": "\t", "header": "false", "quote": '"', "escape": '"',
               "nullValue": "", "emptyValue": '""'}


def write_geocoded_tsv(df: DataFrame, path: str) -> None:
    """Save rows as headerless TSV, replacing earlier output at ``path``."""
    df.write.mode("overwrite").options(**TSV_OPTIONS).csv(path)


def read_geocoded_tsv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read headerless TSV by position with the given schema."""
    return (spark.read.options(**TSV_OPTIONS).option("multiLine", "true")
            .option("mode", "FAILFAST").schema(schema).csv(path))
