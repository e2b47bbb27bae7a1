"""Table operators used by the layer recipes, each one DataFrame plan.

They state the semantics the recipes rely on in one place: natural joins
default to the shared columns and never match null keys, "complete" means
no null (and no NaN) in any column, unions go by column name and keep
duplicates.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_columns(df: DataFrame, columns: dict[str, str] | list[str]) -> DataFrame:
    """Select columns, renaming with ``{new: old}`` (a column may be copied)."""
    if isinstance(columns, dict):
        return df.select(*[F.col(old).alias(new) for new, old in columns.items()])
    return df.select(*columns)


def drop_missing(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any column, or in any of ``subset``."""
    return df.na.drop(how="any", subset=subset)


def filter_equals(df: DataFrame, column: str, value, keep: bool = True) -> DataFrame:
    """Keep (or exclude) rows whose ``column`` equals ``value``; nulls never equal."""
    cond = F.col(column) == F.lit(value)
    return df.where(cond if keep else ~cond)


def filter_min(df: DataFrame, column: str, minimum: float) -> DataFrame:
    """Rows with ``column >= minimum``; a missing value is dropped."""
    return df.where(F.col(column) >= F.lit(minimum))


def exclude_pattern(df: DataFrame, column: str, pattern: str, regex: bool = False) -> DataFrame:
    """Drop rows whose ``column`` contains ``pattern``; a missing value passes."""
    hit = F.col(column).rlike(pattern) if regex else F.col(column).contains(pattern)
    return df.where(~F.coalesce(hit, F.lit(False)))


def tag_source(df: DataFrame, value: str, column: str = "source") -> DataFrame:
    """Add a constant column naming where the rows came from."""
    return df.withColumn(column, F.lit(value))


def unpivot_names(df: DataFrame, ids: list[str], columns: list[str],
                  name: str = "name", value: str = "value") -> DataFrame:
    """One ``(ids..., name, value)`` row per listed column, missing values kept."""
    return df.unpivot(ids, columns, name, value)


def _shared(left: DataFrame, right: DataFrame, on: list[str] | None) -> list[str]:
    return on if on is not None else [c for c in left.columns if c in set(right.columns)]


def lookup_left(left: DataFrame, right: DataFrame, on: list[str] | None = None) -> DataFrame:
    """Left join on the shared (or given) columns; unmatched rows stay, null keys never match."""
    return left.join(right, _shared(left, right, on), "left")


def lookup_complete(left: DataFrame, right: DataFrame, on: list[str] | None = None) -> DataFrame:
    """Join on the shared (or given) columns, then drop rows with a null in any column; NaN is a value."""
    joined = left.join(right, _shared(left, right, on), "inner")
    return joined.where(reduce(and_, [F.col(f"`{c}`").isNotNull() for c in joined.columns]))


def attach_attributes(geometries: DataFrame, attributes: DataFrame, key: str = "ID") -> DataFrame:
    """Inner join of geometries to their attribute rows on ``key``."""
    return geometries.join(attributes, key, "inner")


def keep_with_key_in(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose ``key`` occurs in ``right`` (each row once)."""
    return left.join(right.select(key).distinct(), key, "left_semi")


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct rows, or the distinct values of ``columns``."""
    return (df.select(*columns) if columns else df).distinct()


def union_all(*frames: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def count_by_attribute(df: DataFrame, *columns: str, name: str = "count") -> DataFrame:
    """Rows per value of the given columns."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def spatial_extent(df: DataFrame, x: str | None = None, y: str | None = None,
                   geometry: str | None = None) -> DataFrame:
    """Row count and bounding box of a point table (``x``, ``y``) or a layer (``geometry``)."""
    if geometry is not None:
        pts = F.flatten(F.col(geometry))
        xs = F.transform(pts, lambda p: p["x"])
        ys = F.transform(pts, lambda p: p["y"])
        per = df.select(F.array_min(xs).alias("_x0"), F.array_max(xs).alias("_x1"),
                        F.array_min(ys).alias("_y0"), F.array_max(ys).alias("_y1"))
    else:
        per = df.select(F.col(x).alias("_x0"), F.col(x).alias("_x1"),
                        F.col(y).alias("_y0"), F.col(y).alias("_y1"))
    return per.agg(F.count(F.lit(1)).alias("n"), F.min("_x0").alias("min_x"), F.max("_x1").alias("max_x"),
                   F.min("_y0").alias("min_y"), F.max("_y1").alias("max_y"))


def explode_polygons(df: DataFrame, parts: str, geometry: str = "geometry",
                     part: str | None = None) -> DataFrame:
    """One row per polygon of a multipolygon column, attributes repeated."""
    keep = [c for c in df.columns if c != parts]
    if part:
        return df.select(*keep, F.posexplode(parts).alias(part, geometry))
    return df.select(*keep, F.explode(parts).alias(geometry))


def cast_coordinates(c: str | Column, to: T.DataType | str = "double") -> Column:
    """Cast text or numbers to a coordinate type; what does not parse becomes null."""
    return (F.col(c) if isinstance(c, str) else c).try_cast(to)
