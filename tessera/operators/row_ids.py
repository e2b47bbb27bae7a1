"""Gap-free row numbers 1..n in a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row to one task.
Instead the rows are range-sorted across partitions, numbered within each
partition, and shifted by the number of rows in all earlier partitions. The
sorted, numbered table is checkpointed first, so the per-partition counts
and the numbering read the same partitioning even after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.staging import checkpoint

_LOCAL_BITS = 33   # monotonically_increasing_id keeps the row index in the low 33 bits


def assign_row_ids(df: DataFrame, order: list[str | Column], id_col: str = "ID") -> DataFrame:
    """Add ``id_col`` numbering rows 1..n by ``order`` (ties in any order)."""
    numbered = checkpoint(df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    local = F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = numbered.groupBy(part.alias("_rp")).agg(F.count(F.lit(1)).alias("_rn"))
    # One row per partition: the running total is a small table.
    offsets = counts.select("_rp", F.coalesce(F.sum("_rn").over(
        Window.orderBy("_rp").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_ro"))
    out = (numbered.withColumn("_rp", part)
           .join(F.broadcast(offsets), on="_rp", how="inner")
           .withColumn(id_col, (F.col("_ro") + local + 1).cast("long")))
    return out.drop("_rid", "_rp", "_ro")
