"""Helpers shared by the jobs: the publishing database and lookup shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubejoin.operators.tables import ensure_database
from tubejoin.schemas import COMPONENT_ATTRIBUTES, slot_attributes, slot_key
from tubejoin.session import work_dir

# Database the jobs publish their tables to, located in the shared work folder.
DATABASE = "tubejoin"


def publish_database(spark: SparkSession, database: str = DATABASE) -> str:
    """Create (once) the publishing database under the work folder; return its name."""
    ensure_database(spark, database, f"{work_dir(spark)}/warehouse/{database}.db")
    return database


def slot_lookup(components: DataFrame, n: int) -> DataFrame:
    """Component rows renamed for slot ``n``: ``component_id_n`` and ``comp<n>_*``."""
    return components.select(
        F.col("component_id").alias(slot_key(n)),
        *[F.col(a).alias(p) for a, p in zip(COMPONENT_ATTRIBUTES, slot_attributes(n))],
    )
