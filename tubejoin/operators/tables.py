"""Publishing catalog tables that are replaced only after a load passes.

A failed ``mode('overwrite').saveAsTable`` can leave no table at all, so a
publish writes a staging table first, counting rows with an observation on
the write itself (no second scan), and swaps it in only when the caller's
check passes. The old table is renamed aside first, and comes back at the next
publish if a run stops in between.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def create_empty_table(spark: SparkSession, name: str, schema) -> None:
    """Replace ``name`` with an empty table of ``schema``."""
    replace_table(spark.createDataFrame([], schema), name)


def stage_table(df: DataFrame, name: str, metrics=None, partition_by=None) -> tuple[str, dict]:
    """Write ``df`` to a new staging table next to ``name``.

    ``metrics`` are extra aggregate columns observed during the write; the row
    count of the write is always observed as ``rows_written``. Returns the
    staging table name and the observed metrics.
    """
    spark = df.sparkSession
    restore_table(spark, name)
    staging = f"{name}__staging_{uuid.uuid4().hex[:8]}"
    obs = Observation(f"stage_{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows_written"), *(metrics or []))
    writer = observed.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    spark.sql(f"DROP TABLE IF EXISTS {_quote(staging)}")
    writer.saveAsTable(staging)
    return staging, dict(obs.get)


def _aside(name: str) -> str:
    return f"{name}__previous"


def restore_table(spark: SparkSession, name: str) -> None:
    """Bring back the previous table after a stop in the middle of ``swap_in``."""
    if spark.catalog.tableExists(_aside(name)):
        if spark.catalog.tableExists(name):
            spark.sql(f"DROP TABLE {_quote(_aside(name))}")
        else:
            spark.sql(f"ALTER TABLE {_quote(_aside(name))} RENAME TO {_quote(name)}")


def swap_in(spark: SparkSession, staging: str, name: str) -> None:
    """Replace ``name`` by the staging table. The old one is dropped only when the new one is in its place."""
    restore_table(spark, name)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {_quote(name)} RENAME TO {_quote(_aside(name))}")
    spark.sql(f"ALTER TABLE {_quote(staging)} RENAME TO {_quote(name)}")
    spark.sql(f"DROP TABLE IF EXISTS {_quote(_aside(name))}")


def discard(spark: SparkSession, staging: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {_quote(staging)}")


def replace_table(df: DataFrame, name: str, check=None, metrics=None, partition_by=None) -> dict:
    """Publish ``df`` as table ``name`` if ``check(metrics)`` passes.

    Returns the observed metrics plus ``replaced``. On a failed check (or a
    failed write) the previous table is kept as it was.
    """
    spark = df.sparkSession
    staging, got = stage_table(df, name, metrics, partition_by)
    ok = True if check is None else bool(check(got))
    if ok:
        swap_in(spark, staging, name)
    else:
        discard(spark, staging)
    got["replaced"] = ok
    return got
