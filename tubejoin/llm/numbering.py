"""Running totals within groups of any size.

A plain window over a group puts the whole group into one task. Here each group
is first spread over a fixed number of buckets by the leading bits of an order
hash; totals of buckets are summed up over the few bucket rows, and only rows
of one bucket meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def running_total(df: DataFrame, group: str, order: Column, ties: list[str], value: str, out: str) -> DataFrame:
    """Add `out`: the sum of `value` over all rows of the same `group` that come before a row.

    Rows come in the order of the 64-bit hash `order`, then of the columns `ties`; rows equal in all of
    these may change places. A null group is a group of its own; null values count as 0.
    """
    df = df.withColumn("_order", order).withColumn("_bucket", F.shiftright("_order", 54) + BUCKETS // 2)
    df = df.withColumn("_value", F.coalesce(F.col(value), F.lit(0)).cast("long"))
    totals = df.groupBy(F.col(group).alias("_g"), F.col("_bucket").alias("_b")).agg(F.sum("_value").alias("_total"))
    before = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_g", "_b", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(group, "_bucket").orderBy("_order", *ties).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    joined = df.join(totals, df[group].eqNullSafe(totals["_g"]) & (df["_bucket"] == totals["_b"]))
    return joined.withColumn(out, F.col("_base") + F.col("_inside")).drop("_order", "_bucket", "_value", "_g", "_b", "_base", "_inside")
