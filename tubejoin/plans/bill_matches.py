"""Quotes next to the bills of their assembly: the one in force when a quote landed, and co-groups turned back into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubejoin.operators.asof import asof_join
from tubejoin.operators.cogroup import cogroup, unnest_cogroup
from tubejoin.schemas import BILL_FIELDS, BILL_SLOT_FIELDS, QUOTE_FIELDS
from tubejoin.sources.tables import read_bills, read_quotes, read_table


def quotes_with_bill_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote line with the bill that was its assembly's latest when the quote landed, and when that bill had landed."""
    bills = read_bills(spark, data_dir).withColumn("bill_received_at", F.col("received_at"))
    return asof_join(read_quotes(spark, data_dir), bills, "tube_assembly_id", [*BILL_SLOT_FIELDS, "bill_received_at"])


QUOTES_WITH_BILL_IN_FORCE_SQL = f"""
SELECT q.*, {', '.join(f'b.{c}' for c in BILL_SLOT_FIELDS)}, b.received_at AS bill_received_at
FROM (SELECT {', '.join(QUOTE_FIELDS)}, src_file, src_line, received_at FROM price_quote) q
ASOF LEFT JOIN (SELECT * FROM bill_of_materials QUALIFY row_number() OVER (
    PARTITION BY tube_assembly_id, received_at ORDER BY src_file DESC, src_line DESC) = 1) b
  ON q.tube_assembly_id = b.tube_assembly_id AND q.received_at >= b.received_at
"""


def unnest_quote_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes, bills and bill batches grouped by assembly, then every quote merged with one row of each of the others."""
    inputs = {
        "quotes": read_quotes(spark, data_dir, lineage=False),
        "bills": read_bills(spark, data_dir, lineage=False),
        "batches": read_table(spark, data_dir, "bill_batches", [*BILL_FIELDS, "batch"]),
    }
    return unnest_cogroup(cogroup(inputs, "tube_assembly_id"), "quotes", "tube_assembly_id")


def _least_sql(table: str, columns) -> str:
    order = ", ".join(f"{c} NULLS FIRST" for c in columns)
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY tube_assembly_id ORDER BY {order}) = 1)"


UNNEST_QUOTE_GROUPS_SQL = f"""
SELECT {', '.join(f'q.{c}' for c in QUOTE_FIELDS)},
  {', '.join(f'CASE WHEN n.tube_assembly_id IS NOT NULL THEN n.{c} ELSE b.{c} END AS {c}' for c in BILL_SLOT_FIELDS)}, n.batch
FROM price_quote q LEFT JOIN {_least_sql('bill_of_materials', BILL_SLOT_FIELDS)} b USING (tube_assembly_id)
LEFT JOIN {_least_sql('bill_batches', (*BILL_SLOT_FIELDS, 'batch'))} n USING (tube_assembly_id)
"""
