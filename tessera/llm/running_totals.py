"""Running totals within groups of any size.

A window over one large group is the work of one task. Here each group is cut
into buckets: totals of the buckets are small and give each bucket its start,
and the window runs within a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Buckets of a group; a run over 10**10 rows keeps some ten million rows in a bucket of a group with a third of them.
BUCKETS = 256


def with_running_total(rows: DataFrame, group: str, order: list[str], amount: Column, name: str,
                       buckets: int = BUCKETS) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows before this one in its group.

    The order is fixed by ``order``: first by a hash of these columns, then by
    the columns. Null groups and null order values are values like others;
    rows equal in all order columns follow each other in no fixed order.
    """
    rows = rows.withColumns({"_bucket": F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"), "_amount": amount})
    totals = rows.groupBy(group, "_bucket").agg(F.sum("_amount").alias("_total"))
    before = W.partitionBy(group).orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    starts = totals.select(F.col(group).alias("_group"), F.col("_bucket").alias("_start_bucket"),
                           F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    within = W.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    return (rows.withColumn("_within", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_start_bucket")))
            .withColumn(name, F.col("_start") + F.col("_within"))
            .drop("_bucket", "_amount", "_within", "_group", "_start_bucket", "_start"))
