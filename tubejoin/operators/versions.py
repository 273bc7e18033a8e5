"""Tables kept as a folder of complete versions.

A merge reads the last complete version before its own number and writes its
own folder. If it stops half-way, the earlier version is still the current one;
if it runs again, it replaces only what it wrote itself. No step leaves a time
without a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def complete_versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the versions whose write has ended. Only folder names are listed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
    return sorted(int(n[2:]) for n in names if n.startswith("v=") and fs.exists(path(f"{folder}/{n}/_SUCCESS")))


def write_version(df: DataFrame, folder: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/v={version:012d}")


def read_version(spark: SparkSession, folder: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The last complete version, or the last with a number under `before`; empty if there is none."""
    found = [v for v in complete_versions(spark, folder) if before is None or v < before]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/v={found[-1]:012d}")


def read_parts(spark: SparkSession, folder: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All complete versions with a number under `before` together, for folders where each one only adds rows."""
    found = [f"{folder}/v={v:012d}" for v in complete_versions(spark, folder) if before is None or v < before]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(*found).select(*schema.names)
