"""Pick one row per key.

Both helpers keep the first row of each key under a window ordering with
``row_number() = 1``. Spark plans this as a partial ``WindowGroupLimit``
before the shuffle and a final one after it, so every task forwards at most
one row per key: a key holding a large share of the rows costs one row per
task in the shuffle, never a giant sorted group.

The window groups by the key with an empty text added. That makes the same
groups, but Spark doesn't take the result as partitioned by the key, so a join
on it shuffles both sides. Only then does adaptive execution split the rows of
a hot key on the other side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Order that makes a row the current one: latest landing, then file, then line.
LANDING_ORDER = ("received_at", "src_file", "src_line")


def in_parts(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` into parts of the size that adaptive execution advises, a very common key into several.

    The limit before the shuffle sorts all rows of its task, and tasks that scan files grow with the table. Put whole tables
    through this first, so that the memory of a task doesn't grow with them.
    """
    return df.hint("rebalance", *keys)


def top_one_per_key(df: DataFrame, keys, order, columns, latest: bool) -> DataFrame:
    keys = [keys] if isinstance(keys, str) else list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    ordering = [F.col(c).desc_nulls_last() if latest else F.col(c).asc_nulls_first() for c in order]
    w = Window.partitionBy(*[F.concat(F.col(k).cast("string"), F.lit("")) for k in keys]).orderBy(*ordering)
    return (
        df.withColumn("__pick_rank", F.row_number().over(w))
        .where(F.col("__pick_rank") == 1)
        .select(*keys, *columns)
    )


def latest_per_key(df: DataFrame, keys, order=LANDING_ORDER, columns=None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Output columns: the keys, then ``columns`` (default: all other columns).
    """
    return top_one_per_key(df, keys, order, columns, latest=True)


def first_per_key(df: DataFrame, keys, order, columns=None) -> DataFrame:
    """One row per key: the row with the least ``order`` tuple."""
    return top_one_per_key(df, keys, order, columns, latest=False)
