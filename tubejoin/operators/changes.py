"""From landed rows of a key to the times between which its value stayed the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tubejoin.operators.keyed import LANDING_ORDER, in_parts, latest_per_key


def value_periods(rows: DataFrame, key: str, value: Column, order=LANDING_ORDER, unit: str = "day") -> DataFrame:
    """Periods (key, valid_from, valid_to, value) in which the latest row of a key has the same ``value``; the last one has no end.

    The first column of ``order`` is the time; of rows of one time only the greatest counts. NULL equals NULL and is also the value
    before a key's first row. Rows with a NULL key or time are left out. Rows that repeat the value before them go within slices of time
    (``unit``, as ``date_trunc`` names it) first, so that a very common key is left with its changes when its rows come together.
    """
    time = order[0]
    known = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull()).withColumn("value", value)
    known = latest_per_key(in_parts(known.select(key, *order, "value"), key), [key, time], order[1:], ["value"]).withColumnRenamed(time, "valid_from")
    in_slice = Window.partitionBy(key, F.date_trunc(unit, "valid_from")).orderBy("valid_from")
    before = F.lag(F.struct("value")).over(in_slice)
    left = known.withColumn("before", before).where("before is null or not (before.value <=> value)").drop("before")
    in_time = Window.partitionBy(key).orderBy("valid_from")
    changes = left.withColumn("before", F.lag("value").over(in_time)).where("not (before <=> value)")
    return changes.select(key, "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "value")
