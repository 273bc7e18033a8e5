"""Readers for the landed feed tables, stored as Parquet.

A feed table holds each CSV field as text next to its lineage: source file,
line and landing time. Readers select only the columns a job needs, so the
Parquet scan reads no other column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tubejoin.schemas import BILL_FIELDS, COMPONENT_FIELDS, LINEAGE, QUOTE_FIELDS

TABLE_FIELDS = {
    "price_quote": QUOTE_FIELDS,
    "bill_of_materials": BILL_FIELDS,
    "comp_boss": COMPONENT_FIELDS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Read table ``name`` from ``data_dir``, keeping ``columns`` if given."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_feed(
    spark: SparkSession, data_dir: str, name: str, lineage: bool = True
) -> DataFrame:
    """A feed table's source fields, with its lineage columns when asked."""
    cols = list(TABLE_FIELDS[name]) + (list(LINEAGE) if lineage else [])
    return read_table(spark, data_dir, name, cols)


def read_quotes(spark, data_dir, lineage=True) -> DataFrame:
    return read_feed(spark, data_dir, "price_quote", lineage)


def read_bills(spark, data_dir, lineage=True) -> DataFrame:
    return read_feed(spark, data_dir, "bill_of_materials", lineage)


def read_components(spark, data_dir, lineage=True) -> DataFrame:
    return read_feed(spark, data_dir, "comp_boss", lineage)


def read_feed_lines(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")
