"""Join of each row to the last row of another table that came before it.

Both sides become one sequence per key, and the last right row is carried along
it, so a left row meets one right row and never all of its key. Sequences are cut
into slices of time: a key with very many rows is spread over many tasks. What
a slice needs from earlier ones is a single row, worked out from the last right row
of each slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubejoin.operators.keyed import LANDING_ORDER, latest_per_key


def asof_join(left: DataFrame, right: DataFrame, on: str, attach, order=LANDING_ORDER, time: str = "received_at", unit: str = "day") -> DataFrame:
    """Each row of ``left`` with the columns ``attach`` of the latest row of ``right`` that has its key and no later ``time``.

    Keys match as exact text; NULL matches nothing. Rows of one ``time`` are told apart by the columns ``order``, the greatest
    being the latest. Left rows without a match get NULLs. ``unit`` is the length of a slice, as ``date_trunc`` names it.
    """
    attach = list(attach)
    clash = set(attach) & set(left.columns)
    if clash:
        raise ValueError(f"both sides have the columns {sorted(clash)}")
    cut = F.date_trunc(unit, F.col(time)).alias("slice")
    rights = right.where(F.col(on).isNotNull() & F.col(time).isNotNull()).select(
        F.col(on).alias("key"), cut, F.col(time).alias("at"), F.struct(*order).alias("order"), F.struct(*attach).alias("right")
    )
    lefts = left.select(F.col(on).alias("key"), cut, F.col(time).alias("at"), F.struct(*[F.col(c) for c in left.columns]).alias("left"))

    ends = latest_per_key(rights, ["key", "slice"], ("order",), ["right"])
    slices = lefts.where("key is not null").select("key", "slice").distinct().unionByName(ends, allowMissingColumns=True)
    slices = slices.groupBy("key", "slice").agg(F.max("right").alias("right"))  # one row each, whichever sides have it
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("key", "slice", F.last("right", ignorenulls=True).over(earlier).alias("right")).where("right is not null")

    # In a slice, the row carried into it comes first, and of equal times the right rows come before the left ones.
    both = rights.withColumn("side", F.lit(1)).unionByName(carried.withColumn("side", F.lit(0)), allowMissingColumns=True)
    both = both.unionByName(lefts.withColumn("side", F.lit(2)), allowMissingColumns=True)
    so_far = Window.partitionBy("key", "slice").orderBy(F.col("at").asc_nulls_first(), "side", "order").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("right", F.last("right", ignorenulls=True).over(so_far)).where("side = 2")
    return found.select("left.*", *[F.col(f"right.{c}").alias(c) for c in attach])
