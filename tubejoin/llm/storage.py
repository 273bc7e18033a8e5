"""Intermediate tables in the shared folder, which outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubejoin.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet under the session's shared folder and read it back from there."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed_once(df: DataFrame, keys: list[str]) -> DataFrame:
    """Each row of `df` as (key, row): a hash of `keys` and the whole row. Of rows equal in `keys` one stays, the same each time."""
    others = [c for c in df.columns if c not in keys]
    order = F.to_json(F.struct(*[F.col(f"row.`{c}`") for c in others])) if others else F.lit(0)
    packed = df.select(F.xxhash64(*keys).alias("key"), F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))
    return packed.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy(order))).where("copy = 1").drop("copy")
