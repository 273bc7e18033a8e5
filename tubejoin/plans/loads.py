"""Table loads: landed CSV lines into typed catalog tables, all or nothing.

A load reads its feed's data lines once. The same pass types the fields,
flags bad lines, counts lines read and bad (an observation on the write) and
writes the good rows to a staging table. Only when the bad lines are within
the budget is the staging table swapped in for the published one; otherwise
it is dropped and the previous table stays as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tubejoin.functions.casts import to_type_strict
from tubejoin.operators.tables import create_empty_table, replace_table
from tubejoin.plans.common import publish_database
from tubejoin.plans.landed_files import CHECK_BAD_RECORDS_SQL, line_is_bad
from tubejoin.schemas import FEEDS, QUOTE_TYPES
from tubejoin.sources.landed import csv_data_lines
from tubejoin.sources.tables import read_feed_lines

REPORT_SCHEMA = "table_name string, rows_read bigint, bad_rows bigint, rows_loaded bigint, status string"


def feed_types(feed: str) -> dict:
    """Declared type of each field of ``feed``: quotes typed, the rest text."""
    if feed == "price_quote":
        return dict(QUOTE_TYPES)
    return {n: T.StringType() for n in FEEDS[feed]}


def typed_rows(lines: DataFrame, feed: str) -> DataFrame:
    """CSV data lines of ``feed`` (with ``fields`` and ``field_count``) as
    typed columns plus ``_bad``; empty text becomes NULL."""
    fields = F.col("fields")
    types = feed_types(feed)
    return lines.select(
        *[to_type_strict(F.get(fields, i), types[n]).alias(n) for i, n in enumerate(FEEDS[feed])],
        line_is_bad(feed, fields, F.col("field_count")).alias("_bad"),
    )


def load_feed(lines: DataFrame, feed: str, table: str, max_bad_records: int = 0) -> dict:
    """Load one feed's CSV data lines into ``table`` if bad lines are within budget.

    Returns the load report: table_name, rows_read, bad_rows, rows_loaded, status.
    """
    flagged = typed_rows(lines, feed)
    # Lines read and bad are observed before the filter; rows written after it.
    obs = Observation(f"load_{feed}_{uuid.uuid4().hex[:8]}")
    good = (
        flagged.observe(obs, F.count(F.lit(1)).alias("rows_read"), F.count_if("_bad").alias("bad_rows"))
        .where(~F.col("_bad"))
        .drop("_bad")
    )
    got = replace_table(good, table, check=lambda _: obs.get["bad_rows"] <= max_bad_records)
    read, bad = int(obs.get["rows_read"]), int(obs.get["bad_rows"])
    loaded = got["replaced"]
    return {
        "table_name": feed,
        "rows_read": read,
        "bad_rows": bad,
        "rows_loaded": int(got["rows_written"]) if loaded else 0,
        "status": "loaded" if loaded else "rejected",
    }


def create_feed_table(spark: SparkSession, feed: str, table: str) -> None:
    """Replace ``table`` with an empty one that has the declared columns of ``feed``."""
    create_empty_table(spark, table, T.StructType([T.StructField(n, t) for n, t in feed_types(feed).items()]))


def _load(spark: SparkSession, data_dir: str, feed: str, max_bad_records: int, database: str | None) -> DataFrame:
    database = database or publish_database(spark)
    lines = csv_data_lines(read_feed_lines(spark, data_dir), feed)
    report = load_feed(lines, feed, f"{database}.{feed}", max_bad_records)
    return spark.createDataFrame([report], REPORT_SCHEMA)


def load_price_quote(spark: SparkSession, data_dir: str, max_bad_records: int = 0, database: str | None = None) -> DataFrame:
    """Replace the typed price_quote table from the landed quote files."""
    return _load(spark, data_dir, "price_quote", max_bad_records, database)


def load_bill_of_materials(spark: SparkSession, data_dir: str, max_bad_records: int = 0, database: str | None = None) -> DataFrame:
    """Replace the bill_of_materials table (17 required text columns)."""
    return _load(spark, data_dir, "bill_of_materials", max_bad_records, database)


def load_comp_boss(spark: SparkSession, data_dir: str, max_bad_records: int = 0, database: str | None = None) -> DataFrame:
    """Replace the comp_boss table (15 nullable text columns)."""
    return _load(spark, data_dir, "comp_boss", max_bad_records, database)


def load_all_tables(spark: SparkSession, data_dir: str, max_bad_records: int = 0, database: str | None = None) -> DataFrame:
    """Load quotes, bills and components from the landing folder ``data_dir``
    in that order, stopping after the first rejected load; loads already done
    stay. One report row per attempted table, with its position."""
    database = database or publish_database(spark)
    fl = read_feed_lines(spark, data_dir)
    reports = []
    for position, feed in enumerate(("price_quote", "bill_of_materials", "comp_boss"), start=1):
        report = load_feed(csv_data_lines(fl, feed), feed, f"{database}.{feed}", max_bad_records)
        reports.append({"position": position, **report})
        if report["status"] == "rejected":
            break
    return spark.createDataFrame(reports, "position int, " + REPORT_SCHEMA)


def _report_sql(feed: str) -> str:
    return (
        "SELECT table_name, rows_read, bad_rows, "
        "CASE WHEN bad_rows <= 0 THEN rows_read - bad_rows ELSE 0 END AS rows_loaded, "
        "CASE WHEN bad_rows <= 0 THEN 'loaded' ELSE 'rejected' END AS status "
        f"FROM ({CHECK_BAD_RECORDS_SQL}) WHERE table_name = '{feed}'"
    )


LOAD_PRICE_QUOTE_SQL = _report_sql("price_quote")
LOAD_BILL_OF_MATERIALS_SQL = _report_sql("bill_of_materials")
LOAD_COMP_BOSS_SQL = _report_sql("comp_boss")

LOAD_ALL_TABLES_SQL = f"""
WITH r AS (
  SELECT 1 AS position, * FROM ({LOAD_PRICE_QUOTE_SQL})
  UNION ALL SELECT 2, * FROM ({LOAD_BILL_OF_MATERIALS_SQL})
  UNION ALL SELECT 3, * FROM ({LOAD_COMP_BOSS_SQL}))
SELECT position::INT AS position, table_name, rows_read, bad_rows, rows_loaded, status FROM r
WHERE position <= COALESCE((SELECT min(position) FROM r WHERE status = 'rejected'), 3)
"""
