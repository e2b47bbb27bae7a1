"""Joining coordinate matches back to the records that carry the coordinate.

Many records can share one coordinate (a site may hold a third of a table),
so a plain left join would send every record of a hot coordinate to one
task, and Spark cannot split the non-preserved side of a left join. The
left join is therefore written as

* an inner join, which adaptive execution may split on either side, plus
* the matches whose coordinate no record has, found with an anti join
  against the *distinct* coordinates of the records (no skew after the
  partial aggregation),

which together give exactly the left join's rows. When the match table is
measured to be small it is broadcast instead, and the records are never
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.coords import LAT, LON, is_complete


def complete_records(occurrences: DataFrame, id_col: str = "gbifid",
                     lat: str = LAT, lon: str = LON) -> DataFrame:
    """Records with an id and both coordinates present (not null, not NaN)."""
    return occurrences.where(F.col(id_col).isNotNull() & is_complete(lat, lon))


def join_back(matches: DataFrame, occurrences: DataFrame, *,
              match_lat: str = LAT, match_lon: str = LON,
              occ_lat: str = LAT, occ_lon: str = LON, id_col: str = "gbifid",
              extra: list[str] | None = None) -> DataFrame:
    """Left join of ``matches`` to complete records on exact coordinates.

    Each match pairs with every record whose latitude and longitude equal
    its own (-0.0 equals 0.0; nothing is rounded); a match with no such
    record is kept once with a null id. Output: the match columns, then
    ``id_col`` and any ``extra`` record columns.

    Checkpoint the matches first: the size of their files tells the planner
    whether to broadcast them.
    """
    extra = extra or []
    occ = complete_records(occurrences, id_col, occ_lat, occ_lon).select(
        F.col(occ_lat).alias("_jb_lat"), F.col(occ_lon).alias("_jb_lon"),
        F.col(id_col), *[F.col(c) for c in extra])
    cond_cols = (F.col(match_lat) == F.col("_jb_lat")) & (F.col(match_lon) == F.col("_jb_lon"))
    keys = matches.select(F.col(match_lat).alias("_jb_lat"), F.col(match_lon).alias("_jb_lon"))
    inner = occ.join(matches, cond_cols, "inner").select(*matches.columns, id_col, *extra)
    present = occ.join(keys, ["_jb_lat", "_jb_lon"], "left_semi").select("_jb_lat", "_jb_lon").distinct()
    missing = matches.join(present, cond_cols, "left_anti")
    missing = missing.select(*matches.columns,
                             F.lit(None).cast(occurrences.schema[id_col].dataType).alias(id_col),
                             *[F.lit(None).cast(occurrences.schema[c].dataType).alias(c) for c in extra])
    return inner.unionByName(missing)


def weights_per_coordinate(occurrences: DataFrame, keys: list[str] | None = None, *,
                           id_col: str = "gbifid", lat: str = LAT, lon: str = LON) -> DataFrame:
    """Complete records pre-aggregated per coordinate (and optional extra keys).

    Columns: lat, lon, the extra keys and ``n`` (records). Aggregating
    before the spatial join makes a coordinate shared by millions of records
    one row, and the partial aggregation runs before any shuffle.
    """
    keys = keys or []
    return (complete_records(occurrences, id_col, lat, lon)
            .groupBy(lat, lon, *keys).agg(F.count(F.lit(1)).alias("n")))
